"""Passage removal against a direct application of its definition."""

import hashlib
import random

from kirana.llm.passages import remove_repeats, repeated_passages_job


def expected(docs, window):
    """Word by word, for rows with distinct ids: whether a window over it starts earlier too."""
    first, kept = {}, {}
    split = {i: (t or "").encode().split() for i, t in docs}
    for i in sorted(split):
        words = split[i]
        for s in range(len(words) - window + 1):
            first.setdefault(tuple(words[s:s + window]), (i, s))
    for i, words in split.items():
        gone = {w for s in range(len(words) - window + 1) if first[tuple(words[s:s + window])] < (i, s)
                for w in range(s, s + window)}
        kept[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return kept


def sample():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["é", "x y"]
    passage = " ".join(rng.choices(words, k=37))
    docs = [" ".join(rng.choices(words, k=rng.randint(0, 90))) for _ in range(60)]
    docs += [f"{docs[i]} {passage}\n{docs[i + 1]}" for i in range(8)] + [docs[3], docs[3], docs[4]]
    docs += ["a " * 70, "a b " * 40, None, "", " \t\n", "one two", " ".join(passage.split()[:20]), passage.replace(" ", "\t")]
    return list(enumerate(docs))


def test_matches_the_definition(spark):
    docs = sample()
    for window in (20, 7):
        df = spark.createDataFrame([(i, t, i * 2, "k") for i, t in docs], "doc_id long, text string, start long, seed string")
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
               for r in remove_repeats(df, window, keep_layout=False).repartition(5).collect()}
        assert got == expected(docs, window)


def test_layout_and_other_columns_are_kept(spark):
    shared = " ".join(f"s{i}" for i in range(20))
    df = spark.createDataFrame([(1, f"head\n{shared}  end", 5), (2, f"\nfirst  line\n{shared}\nlast\tline ", 6), (3, " a  b ", None)],
                               "doc_id long, text string, text_key int")
    got = {r.doc_id: (r.kept_text, r.row.text_key) for r in remove_repeats(df).collect()}
    assert got == {1: (f"head\n{shared}  end", 5), 2: ("\nfirst  line\nlast\tline ", 6), 3: (" a  b ", None)}


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(f"s{i}" for i in range(25))
    rows = [(1, text), (1, text), (None, text), (2, "x " + text)]
    got = sorted((r.doc_id or 0, r.n_removed) for r in
                 remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(0, 25), (1, 0), (1, 0), (2, 25)]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stored_documents(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages_job(spark, sf0001).collect()}
    assert got == {i: (n, gone, hashlib.sha256(text.encode()).hexdigest())
                   for i, (n, gone, text) in expected(docs, 20).items()}
