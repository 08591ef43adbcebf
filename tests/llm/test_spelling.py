"""Spelling variants against a comparison of all pairs; the words are made up for the tests."""

import random

from kirana.llm.spelling import count_words, group_variants, near_words, words_of


def differ_by_one(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_neighbours_equal_those_of_all_pairs(spark):
    pick = random.Random(3)
    words = {"".join(pick.choices("abé", k=pick.randint(1, 9))) for _ in range(500)}
    words |= {"x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499, "xyz"}
    got = sorted(tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect())
    assert got == sorted((a, b) for a in words for b in words if a != b and differ_by_one(a, b))


def test_forms_are_followed_to_the_most_frequent_word(spark):
    counts = [("separate", 1000), ("seperate", 100), ("seperat", 10), ("seperatt", 1), ("seperats", 9), ("alone", 5), (None, 3)]
    got = {r.word: tuple(r)[1:] for r in group_variants(spark.createDataFrame(counts, "word string, n long")).collect()}
    assert got == {"separate": (None, "separate", 1000, 1, None), "seperate": ("separate", "separate", 100, 4, 1000),
                   "seperat": ("seperate", "separate", 10, 3, 100), "seperatt": ("seperate", "separate", 1, 3, 100),
                   "seperats": ("seperate", "separate", 9, 3, 100), "alone": (None, "alone", 5, 0, None)}


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([("Élan VITAL-x2y ÉÀ",), ("",), (None,)], "text string")
    assert [r[0] for r in docs.select(words_of("text")).collect()] == [["Élan", "vital", "x", "y", "ÉÀ"], [], None]
    words = spark.createDataFrame([("letters",), ("letters",), ("letterz",), ("short",), ("short",), (None,)], "word string")
    assert [tuple(r) for r in count_words(words).collect()] == [("letters", 2)]


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
