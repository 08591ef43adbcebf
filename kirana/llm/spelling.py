"""Grouping of spelling variants: words that differ by one letter.

All words are spelled into a trie, forwards and backwards, whose edges form a
table; letters between two branches share one edge.  Every word walks it as a set
of states (word, position, node, edited).  A round joins all states with the edges
behind their nodes: a state goes on where the letters match, and one that is not
edited yet may replace or insert a letter.  A state that has used up its word
behind one edit has found a neighbour.  Two words that differ by one letter share
the first half of either spelling, so each walk starts there, where few edges
branch off.

Among its neighbours a word takes a much more frequent one as its usual form.
Counts grow along such links, so following them takes few steps.

Defined cases: repeated words count together; null words are left out; words
without neighbours stand for themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.llm.storage import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Least letters and occurrences of a word, and how many times as frequent its usual form must be.
MIN_LETTERS, MIN_COUNT, MUCH_MORE = 7, 2, 10


def words_of(text: Column | str) -> Column:
    """Runs of Latin letters in a text, with A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(LETTERS), F.lit(0))


def count_words(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``words(word)`` -> ``word, n`` of those long and frequent enough."""
    return (words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def shared_with_previous(strings: DataFrame) -> DataFrame:
    """``strings(path, ...)`` of distinct paths with ``shared``: the letters in common with the one before in order."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            paths = batch.column("path").to_pylist()
            shared = [None if a is None else len(commonprefix((a, b))) for a, b in zip([before, *paths], paths, strict=False)]
            before = paths[-1] if paths else before
            yield batch.append_column("shared", pa.array(shared, pa.int32()))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in strings.schema)
    rows = stored(strings.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(compare, f"{schema}, shared int")
                  .withColumn("slice", F.spark_partition_id()), "trie_paths")
    # What the first path of each task shares with the last one of the task before: one short row a task.
    ends = sorted(rows.groupBy("slice").agg(F.min("path"), F.max("path")).collect())
    first = [(ends[i][0], len(commonprefix((ends[i - 1][2], ends[i][1]))) if i else 0) for i in range(len(ends))]
    firsts = strings.sparkSession.createDataFrame(first, "slice int, across int")
    return (rows.join(F.broadcast(firsts), "slice").withColumn("shared", F.coalesce("shared", "across"))
            .drop("slice", "across"))


def trie_edges(paths: DataFrame) -> DataFrame:
    """``paths(path, start)`` -> ``parent, label, child, is_word, ahead``, with a node at the start of every path.

    ``ahead`` holds the first letters of the edges behind the child.
    """
    words = shared_with_previous(paths)
    nodes = (words.select("path", F.lit(True).alias("is_word"))
             .unionAll(words.select(F.left("path", "shared"), F.lit(False)))
             .unionAll(words.select(F.left("path", "start"), F.lit(False)))
             .groupBy("path").agg(F.max("is_word").alias("is_word")))
    edges = stored(shared_with_previous(nodes).select(
        F.left("path", "shared").alias("parent"), F.substring("path", F.col("shared") + 1, F.length("path")).alias("label"),
        F.col("path").alias("child"), "is_word"), "trie_edges")
    ahead = edges.groupBy(F.col("parent").alias("child")).agg(F.array_join(F.collect_set(F.left("label", F.lit(1))), "").alias("ahead"))
    return edges.join(ahead, "child", "left").withColumn("ahead", F.coalesce("ahead", F.lit("")))


def near_words(words: DataFrame) -> DataFrame:
    """``words(word)`` of distinct words -> all pairs ``word, near`` that differ by one letter, both ways round."""
    half = F.floor(F.length("word") / 2)
    paths = stored(words.select(F.concat(F.lit(">"), "word").alias("path"), (half + 1).cast("int").alias("start"))
                   .unionAll(words.select(F.concat(F.lit("<"), F.reverse("word")), (F.length("word") - half + 1).cast("int"))), "paths")
    edges = stored(trie_edges(paths), "trie")
    frontier = paths.select("path", F.col("start").alias("position"), F.left("path", "start").alias("node"), F.lit(False).alias("edited"))
    found = []
    size = F.length("label")

    def after(letters: Column) -> Column:
        """Whether an edited state can go on behind this edge, or ends with a word."""
        following = F.substring("path", F.col("position") + letters + 1, F.lit(1))
        return F.when(following == "", F.col("is_word")).otherwise(F.contains("ahead", following))

    same = F.col("rest") == F.col("label")
    goes_on = same & (~F.col("edited") | after(size))
    fresh = ~F.col("edited") & ~same
    replaces = fresh & (F.length("rest") == size) & after(size) & (F.levenshtein("rest", "label", 1) == 1)
    inserts = (fresh & (F.length("rest") >= size - 1) & after(size - 1)
               & (F.levenshtein(F.left("rest", size - 1), "label", 1) == 1))

    def step(letters: Column, edited: Column) -> Column:
        return F.struct((F.col("position") + letters).cast("int").alias("position"), edited.alias("edited"))

    steps = F.array(F.when(goes_on, step(size, F.col("edited"))), F.when(replaces, step(size, F.lit(True))),
                    F.when(inserts, step(size - 1, F.lit(True))))
    while True:
        # The letters of the word that lie beside those of the edge.
        beside = frontier.join(edges, F.col("node") == F.col("parent")).withColumn(
            "rest", F.substring("path", F.col("position") + 1, F.length("label")))
        states = stored(beside.where(goes_on | replaces | inserts)
                        .select("path", "child", "is_word", F.explode(steps).alias("to")).where("to is not null")
                        .select("path", "to.position", F.col("child").alias("node"), "to.edited", "is_word"), "frontier")
        done = F.col("edited") & (F.col("position") == F.length("path"))
        found.append(states.where(done & F.col("is_word")).select("path", "node"))
        frontier = states.where(~done).drop("is_word")
        if frontier.isEmpty():
            break
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionAll(more)

    def spelled(path: str) -> Column:
        letters = F.substring(path, F.lit(2), F.length(path))
        return F.when(F.startswith(path, F.lit("<")), F.reverse(letters)).otherwise(letters)

    pairs = pairs.select(spelled("path").alias("word"), spelled("node").alias("near"))
    # Letters are only inserted on the way, so the longer word of such a pair gets its neighbour here.
    longer = pairs.where(F.length("word") < F.length("near")).select("near", "word")
    return pairs.unionAll(longer).distinct()


def group_variants(counts: DataFrame, much_more: int = MUCH_MORE) -> DataFrame:
    """``counts(word, n)`` -> ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent neighbour, if it is ``much_more`` times as
    frequent; ``root`` is where following the forms ends.
    """
    counts = stored(counts.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    near = near_words(counts.select("word")).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = F.coalesce(-F.col("best.less") >= much_more * F.col("n"), F.lit(False))
    words = stored(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "words")
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # Each round doubles the length of the chains that are followed.
        roots = stored(roots, "word_roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return (words.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
