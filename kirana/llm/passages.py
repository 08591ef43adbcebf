"""Removal of word passages that already occurred earlier in the corpus.

A window is a run of ``window`` consecutive words of one document.  A word goes
when a window that covers it also starts earlier: in a document with a smaller
id, or earlier in the same one.  Repeats are found level by level.  The first
level compares windows of half the length, and of those only the one with the
smallest hash around each position, which equal passages choose alike.  Only
what repeats there is extended to twice the length and compared again, so text
that never repeats costs a sixth of its words in the first shuffle and nothing
afterwards.

Defined cases: a null text has no words; rows with equal texts count as one
passage source, so all but the smallest id lose every word if they fill a
window; repeated rows of one id are treated alike; among windows at one start of
rows that share an id but not a text, a hash of the text decides; a null id
sorts after all others.  Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm import arrow_text as at
from kirana.llm.storage import stored

LAST = 2**63 - 1
NONE = np.uint64(2**64 - 1)


def _chosen(words: np.ndarray, rows: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Half-length window hashes, the smallest hash within each full window, and where a full window starts."""
    half = window // 2
    halves = at.window_hashes(words, half)
    smallest = at.sliding(halves, window - half + 1, np.minimum)
    whole = np.zeros(len(words) + 1, np.int64)
    np.add.at(whole, rows[:-1], 1)
    np.add.at(whole, np.maximum(rows[:-1], rows[1:] - window + 1), -1)
    return halves, smallest, np.cumsum(whole)[:len(smallest)] > 0


def _seeds(window: int):
    """Per row the half-length windows chosen by at least one full window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.slices(batches):
            words, rows = at.word_hashes(batch.column("text"))
            if len(words) < window:
                continue
            halves, smallest, whole = _chosen(words, rows, window)
            reach = window - window // 2
            padded = np.zeros(len(smallest) + 2 * reach, np.uint64)
            padded[reach:-reach] = np.where(whole, smallest, np.uint64(0))
            picked = np.flatnonzero(at.sliding(padded, reach + 1, np.maximum)[:len(halves)] == halves)
            row = np.searchsorted(rows, picked, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[picked].view(np.int64)), batch.column("text_key").take(pa.array(row)),
                 pa.array((picked - rows[row]).astype(np.int32))], ["seed", "text_key", "start"])
    return run


def _repeated(batch: pa.RecordBatch, words: np.ndarray, rows: np.ndarray, window: int) -> np.ndarray:
    """First word of every full window whose chosen half-length window is among the row's ``seeds``."""
    if len(words) < window:
        return np.zeros(0, np.int64)
    halves, smallest, whole = _chosen(words, rows, window)
    alive = np.full(len(halves), NONE)
    at_word = _positions(batch.column("seeds"), rows)
    alive[at_word] = halves[at_word]
    return np.flatnonzero((at.sliding(alive, window - window // 2 + 1, np.minimum) == smallest) & whole)


def _positions(starts: pa.Array, rows: np.ndarray) -> np.ndarray:
    """Starts within each row as positions among all words."""
    counts = pc.fill_null(starts.value_lengths(), 0).to_numpy()
    return np.repeat(rows[:-1], counts) + starts.flatten().to_numpy()


def _windows(window: int):
    """Full windows around the surviving half-length windows of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.slices(batches):
            batch = batch.filter(batch.column("seeds").is_valid())
            words, rows = at.word_hashes(batch.column("text"))
            found = _repeated(batch, words, rows, window)
            if not len(found):
                continue
            row = np.searchsorted(rows, found, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(at.window_hashes(words, window)[found].view(np.int64)),
                 batch.column("id").take(pa.array(row)), batch.column("text_key").take(pa.array(row)),
                 pa.array((found - rows[row]).astype(np.int32))], ["passage", "id", "text_key", "start"])
    return run


def _without(text: bytes, starts: np.ndarray, ends: np.ndarray, gone: np.ndarray, keep_layout: bool) -> bytes:
    """A text without some of its words, each with the white space that follows it."""
    if keep_layout:
        until = np.append(starts[1:], len(text))
        bounds = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
        kept = zip(bounds[::2], bounds[1::2], strict=True)
        return text[:starts[0]] + b"".join([text[starts[a]:until[b - 1]] for a, b in kept])
    return b" ".join([text[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist(), strict=True)])


def _cut(window: int, keep_layout: bool):
    """Each text without the words that windows with an earlier start cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.slices(batches):
            data, bounds = at.text_bytes(batch.column("text"))
            starts, ends, rows = at.word_bounds(data, bounds)
            words = at.run_hashes(at.BYTE_VALUE[data], starts, ends)
            repeated = np.zeros(len(words) + 1, np.int32)
            repeated[_repeated(batch, words, rows, window)] = 1
            repeated[_positions(batch.column("firsts"), rows)] = 0
            cover = repeated.copy()
            cover[window:] -= repeated[:-window]
            gone = np.cumsum(cover[:-1]) > 0
            n_words = np.diff(rows)
            gone |= np.repeat(pc.fill_null(batch.column("copy"), False).to_numpy(zero_copy_only=False) & (n_words >= window), n_words)
            n_removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[rows])
            texts = []
            for i, (a, b) in enumerate(zip(rows[:-1], rows[1:], strict=True)):
                text = data[bounds[i]:bounds[i + 1]].tobytes()
                if not keep_layout or n_removed[i]:
                    text = _without(text, starts[a:b] - bounds[i], ends[a:b] - bounds[i], gone[a:b], keep_layout)
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array(texts, pa.binary()), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64())], ["id", "row", "kept", "n_words", "n_removed"])
    return run


def remove_repeats(docs: DataFrame, window: int = 20, keep_layout: bool = True) -> DataFrame:
    """``docs(doc_id, text, ...)`` -> ``doc_id, row, kept_text, n_words, n_removed``.

    ``row`` holds the input's other columns.  With ``keep_layout`` the white
    space between kept words stays as it was; otherwise kept words are joined
    by one space.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    row = F.struct(*[docs[c] for c in others]) if others else F.lit(None).cast("struct<none:int>")
    texts = docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("id"),
                        F.coalesce("text", F.lit("")).alias("text"), row.alias("row"),
                        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    key = ["id", "text_key"]

    seeds = (texts.select("text", "text_key")
             .mapInArrow(_seeds(window), "seed long, text_key long, start int"))
    # Both are stored, which leaves Spark free to split a very frequent seed or text over several tasks.
    repeated = stored(seeds.groupBy("seed").count().where("count > 1").select("seed"), "repeated_seeds")
    first_ids = stored(texts.groupBy("text_key").agg(F.min("id").alias("id")), "first_ids")
    alive = (seeds.join(repeated, "seed").groupBy("text_key").agg(F.collect_set("start").alias("seeds"))
             .join(first_ids, "text_key").select(*key, "seeds", F.lit(False).alias("copy")))
    copies = (texts.select(*key).distinct().join(first_ids.withColumnRenamed("id", "first_id"), "text_key")
              .where("id > first_id").select(*key, F.lit(None).cast("array<int>").alias("seeds"), F.lit(True).alias("copy")))
    marked = texts.join(alive.unionByName(copies), key, "left")

    firsts = (marked.select(*key, "row", "text", "seeds")
              .mapInArrow(_windows(window), "passage long, id long, text_key long, start int")
              .groupBy("passage").agg(F.min(F.struct("id", "start", "text_key")).alias("first"))
              .groupBy("first.id", "first.text_key").agg(F.collect_list("first.start").alias("firsts")))
    cut = marked.join(firsts, key, "left").select("id", "row", "text", "seeds", "copy", "firsts")
    schema = f"id long, row {cut.schema['row'].dataType.simpleString()}, kept binary, n_words long, n_removed long"
    return (cut.mapInArrow(_cut(window, keep_layout), schema)
            .select(F.when(F.col("id") != LAST, F.col("id")).alias("doc_id"), "row",
                    F.col("kept").cast("string").alias("kept_text"), "n_words", "n_removed"))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document its words, the words removed as repeats of earlier text, and the digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return (remove_repeats(docs, keep_layout=False)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def drop_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs(doc_id, text, ...)`` with repeated passages cut from the texts.

    Documents of which nothing is left are dropped, others keep all their
    columns; a column ``n_chars`` follows the new text.
    """
    cut = remove_repeats(docs, window).where("n_removed = 0 or n_removed < n_words")
    new = {"doc_id": F.col("doc_id"), "text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return cut.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])
