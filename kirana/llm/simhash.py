"""Near-duplicate documents by SimHash fingerprints.

A 64-bit fingerprint takes, bit by bit, the majority over the hashes of a
text's word shingles.  Fingerprints at most ``max_distance`` bits apart are
linked.  Cut into ``max_distance + 2`` blocks, two such fingerprints agree in at
least two blocks, so it is enough to compare those that share a pair of blocks.
The comparison is bit-sliced: bit planes of all fingerprints of a task are
stored vertically, carry-save counters update 64 distances per machine word,
and words whose distances all exceed the radius are abandoned.

Defined cases: a null or empty text has fingerprint zero, which links like any
other; a text with fewer words than a shingle is one shingle; a null id never
names a component unless all its ids are null; repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm import arrow_text as at
from kirana.llm.components import connected_components, local_roots
from kirana.llm.storage import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 4096
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit majority of the XXH64 hashes of a text's shingles (A-Z in lower case)."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, spans = b" ".join(words), []
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in spans], np.uint64)
    lanes = hashes.view(np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(lanes[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs(doc_id, text)`` -> ``doc_id, text_key, fingerprint`` (the fingerprint as a signed number)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.slices(batches):
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(prints.view(np.int64))],
                ["doc_id", "text_key", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(run, "doc_id long, text_key long, fingerprint long"))


def _planes(bits: np.ndarray) -> np.ndarray:
    """0/1 values packed 64 to a word, with a spare word at the end."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    spare = -packed.shape[-1] % 8 + 8
    return np.concatenate([packed, np.zeros((*packed.shape[:-1], spare), np.uint8)], -1).view(np.uint64)


def _moved(planes: np.ndarray, words: np.ndarray, shift: int) -> np.ndarray:
    """For the given words, the bits that lie ``shift`` rows further on."""
    skip, bits = divmod(shift, 64)
    low = planes[..., np.minimum(words + skip, planes.shape[-1] - 1)]
    if not bits:
        return low
    high = planes[..., np.minimum(words + skip + 1, planes.shape[-1] - 1)]
    return (low >> np.uint64(bits)) | (high << np.uint64(64 - bits))


def close_pairs(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> np.ndarray:
    """For rows sorted by key, the smallest row that links lead to from each row, links within one key only."""
    n, roots = len(keys), np.arange(len(keys))
    if n < 2:
        return roots
    lanes = prints.view(np.uint8).reshape(-1, 8)
    planes = _planes(np.unpackbits(lanes, axis=1, bitorder="little").T)
    counters = int(max_distance + 1).bit_length()
    for shift in range(1, n):
        same = keys[:-shift] == keys[shift:]
        if not same.any():
            break
        valid = _planes(same.astype(np.uint8))
        words = np.flatnonzero(valid)
        open_pairs = valid[words]
        counts = np.zeros((counters, len(words)), np.uint64)
        for plane in planes:
            carry = (plane[words] ^ _moved(plane, words, shift)) & open_pairs
            for c in counts:
                c ^= carry
                carry &= ~c
            over = counts[0].copy() if (max_distance + 1) & 1 else ~counts[0]
            for i in range(1, counters):
                over &= counts[i] if (max_distance + 1) >> i & 1 else ~counts[i]
            open_pairs &= ~over
            if not open_pairs.all():
                going = open_pairs != 0
                if not going.any():
                    break
                if going.sum() < 0.5 * len(going):
                    words, open_pairs, counts = words[going], open_pairs[going], counts[:, going]
        hit, bit = np.nonzero(np.unpackbits(open_pairs.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        left = words[hit] * 64 + bit
        roots = local_roots(n, left, left + shift, roots)
    return roots


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Distinct ``fingerprint`` values -> links ``(a, b)`` that connect all pairs within the distance."""
    blocks = max_distance + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    part = [F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
            for low, high in zip(cuts, cuts[1:])]
    keys = [F.xxhash64(F.lit(i), part[a], part[b]) for i, (a, b) in enumerate(combinations(range(blocks), 2))]
    keyed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    # A key shared by many fingerprints is cut into parts; each pair of parts is a tile of its own.
    large = stored(keyed.groupBy("key").count().where(F.col("count") > TILE_ROWS)
                   .select("key", F.ceil(F.col("count") / (TILE_ROWS // 2)).cast("int").alias("parts")), "tiles")
    own = F.pmod(F.hash("fingerprint"), "parts")
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    keyed = (keyed.join(large, "key", "left")
             .select("fingerprint", F.explode(F.when(F.col("parts").isNull(), F.array("key"))
                                              .otherwise(tiles)).alias("key")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(b.column("key").to_numpy(), b.column("fingerprint").to_numpy()) for b in batches]
        if not columns:
            return
        keys, values = map(np.concatenate, zip(*columns, strict=True))
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
        shared = np.zeros(len(keys), bool)
        shared[1:] = keys[1:] == keys[:-1]
        shared[:-1] |= shared[1:]
        keys, values = keys[shared], values[shared]
        roots = close_pairs(keys, values.view(np.uint64), max_distance)
        linked = roots != np.arange(len(roots))
        yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[roots[linked]])], ["a", "b"])

    return keyed.repartition("key").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs(doc_id, text)`` -> ``doc_id, text_key, fingerprint, component_id, kept_key``.

    ``component_id`` is the smallest id that links lead to.  ``kept_key`` is the
    ``text_key`` of the row which stands for the component.
    """
    prints = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint")
                      .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")), "distinct")
    roots = connected_components(near_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("kept"))
    groups = stored(rooted.join(named, "root").select(
        "fingerprint", F.col("kept.doc_id").alias("component_id"), F.col("kept.text_key").alias("kept_key")), "groups")
    return prints.join(groups, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id", "kept_key")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document its SimHash fingerprint and the near-duplicate component it belongs to."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                                        "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs(doc_id, text, ...)`` with one document left of each near-duplicate component."""
    marked = near_duplicates(docs.select("doc_id", "text"), shingle_words, max_distance)
    kept = stored(marked.where(F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("kept_key")))
                  .select(F.struct("doc_id", "text_key").alias("key")).distinct(), "kept")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    key = F.struct(F.col("row.doc_id").cast("long").alias("doc_id"), F.xxhash64("row.text").alias("text_key"))
    return rows.withColumn("key", key).join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
