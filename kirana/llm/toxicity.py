"""Toxicity scores from the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over all words of
the examples.  Words and word beginnings that labelled toxic texts hold
significantly more often than clean ones weigh more, so that one insult in a
long text is not drowned by its other words; near copies of a text count once
when these are chosen.  The examples lie in inverted lists cut into blocks, and
each block knows the largest weight of every term; what the most common words
add comes from one matrix product.  A query visits the blocks with the highest
cosine they could hold, and then only those that can still hold a nearer example
than the ones found.  The nearest examples vote with a power of their cosine as
weight, joined by a small vote of the share of toxic examples, which keeps
scores calibrated where evidence is weak.

Defined cases: a text without any known word (also null or empty) scores that
share; without labelled examples every text scores 0.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm import arrow_text as at
from kirana.llm.fingerprints import EMPTY, shingles, smallest_hashes

#: Most labelled examples taken for the index, toxic and clean.
TOXIC_EXAMPLES, CLEAN_EXAMPLES = 3000, 6000
BEGINNINGS = range(4, 11)
#: Least share of toxic texts among those that hold a term.
MOSTLY_TOXIC = 0.8
#: Least share of common shingles that makes a text a near copy.
COPY, COPY_BINS = 0.8, 64
NEAREST, BLOCK_EXAMPLES, PRIOR_VOTE = 12, 64, 0.25
#: Factor on the weight of telling terms, weight of a word that all examples hold, and power of the cosine in votes.
TELLING_WEIGHT, LEAST_IDF, SHARPNESS = 8.0, 0.1, 3
COMMON_TERMS, TEXTS_AT_ONCE, FIRST_BLOCKS, ROUNDING = 1024, 64, 8, 1e-6
TOXIC_FROM = 0.7
#: Text taken at once, and largest piece of a built index.
PART_BYTES, PIECE_BYTES = 1 << 18, 1 << 18
SCORE = "score double, evidence array<struct<doc_id: long, cosine: double>>"


def hashed_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and row of every word of a text column, then of every word beginning by the lengths in use."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(column, "")), r"\PL+", " ")
    data, bounds = at.text_bytes(plain)
    starts, ends, rows = at.word_bounds(data, bounds)
    letters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    first = np.searchsorted(letters, starts)
    length = np.searchsorted(letters, ends) - first
    long = [np.flatnonzero(length >= n) for n in BEGINNINGS]
    until = np.concatenate([ends, *[letters[first[word] + n] for n, word in zip(BEGINNINGS, long, strict=True)]])
    word = np.concatenate([np.arange(len(starts)), *long])
    hashes = at.run_hashes(at.BYTE_VALUE[data], starts[word], until)
    row = np.repeat(np.arange(len(column)), np.diff(rows))
    # Inverted, a word differs from the beginning of a longer one.
    return ~hashes[:len(starts)], row, hashes[len(starts):], row[word[len(starts):]]


def text_parts(texts: list[str | None]) -> Iterator[pa.Array]:
    """Texts in parts of limited size."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    return (part.column("text") for part in at.slices([batch], limit=PART_BYTES))


def texts_with(texts: list[str], among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Every term (or those ``among`` some) and the number of texts that hold it."""
    terms, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for column in text_parts(texts):
        words, word_row, starts, start_row = hashed_terms(column)
        found, row = np.concatenate([words, starts]), np.concatenate([word_row, start_row])
        if among is not None:
            known = np.isin(found, among)
            found, row = found[known], row[known]
        order = np.lexsort((row, found))
        found, row = found[order], row[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
        found, n = np.unique(found[new], return_counts=True)
        terms, place = np.unique(np.concatenate([terms, found]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, n]), len(terms)).astype(np.int64)
    return terms, counts


def overlap(left: str, right: str) -> float:
    """Share of the shingles of two texts that both hold."""
    hashes, row = shingles(pa.array([left, right], pa.string()))
    sets = [np.unique(hashes[row == i]) for i in (0, 1)]
    both = len(np.intersect1d(*sets, assume_unique=True))
    return both / max(1, len(sets[0]) + len(sets[1]) - both)


def originals(texts: list[str]) -> list[bool]:
    """Whether no earlier original shares at least ``COPY`` of its shingles with each text.

    Smallest hashes only choose the pairs to compare.
    """
    seen, rows, out = np.zeros((len(texts), COPY_BINS), np.uint32), [], []
    for column in text_parts(texts):
        smallest = smallest_hashes(column, COPY_BINS)
        for low, filled in zip(smallest.astype(np.uint32), smallest != EMPTY, strict=True):
            equal = ((seen[:len(rows)] == low) & filled).sum(1)
            alike = np.flatnonzero(equal > filled.sum() / 2)
            text = texts[len(out)]
            out.append(not any(overlap(texts[rows[i]], text) >= COPY for i in alike[np.argsort(-equal[alike])]))
            if out[-1]:
                seen[len(rows)] = low
                rows.append(len(out) - 1)
    return out


def telling_terms(toxic: list[str], clean: list[str], clean_weight: float = 1.0) -> np.ndarray:
    """Terms held mostly by toxic texts, and by a larger share of them than chance allows over all terms tested.

    A clean text stands for ``clean_weight`` times as many as a toxic one.
    Chance depends on the texts seen, so there each counts once.
    """
    terms, a = texts_with(toxic)
    terms, a = terms[a >= 4], a[a >= 4]
    if not len(terms) or not clean:
        return terms
    b = np.zeros(len(terms))
    held, n = texts_with(clean, terms)
    b[np.searchsorted(terms, held)] = n
    level = 2 * math.log(max(2, len(terms))) + 4
    share = len(toxic) / (len(toxic) + len(clean))
    ratio = 2 * (a * np.log(a / ((a + b) * share)) + b * np.log(np.maximum(b, 1) / ((a + b) * (1 - share))))
    return terms[(a / (a + b) > share) & (a / (a + clean_weight * b) > MOSTLY_TOXIC) & (ratio > level)]


def spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start up to its end, one span after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Cells(NamedTuple):
    """Parts of inverted lists within one block: those of term ``t`` are from ``bounds[t]`` to ``bounds[t + 1]``."""

    bounds: np.ndarray
    block: np.ndarray
    start: np.ndarray
    end: np.ndarray
    largest: np.ndarray


@dataclass
class ExampleIndex:
    """Labelled examples in inverted lists, which are cut into cells of one term and block.

    ``terms`` holds the hashes of ``n_words`` words, then those of the telling
    beginnings, both in order.  Term ``t`` has the postings from ``edges[t]`` to
    ``edges[t + 1]``.  The ``common`` terms have no cells, as a dense product is
    faster for them.  Cells and dense weights follow from the postings, so they are
    left out when an index is sent on, and made once where it is used.
    """

    terms: np.ndarray
    n_words: int
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    clean_weight: float = 1.0
    prior: float = 0.0
    common: np.ndarray | None = None
    edges: np.ndarray | None = None
    examples: np.ndarray | None = None
    weights: np.ndarray | None = None

    @cached_property
    def dense(self) -> np.ndarray:
        """Weights of the common terms in all examples, whose number is rounded up to whole blocks."""
        out = np.zeros((len(self.common), -(-len(self.ids) // BLOCK_EXAMPLES) * BLOCK_EXAMPLES), np.float32)
        for row, start, end in zip(out, self.edges[self.common], self.edges[self.common + 1], strict=True):
            row[self.examples[start:end]] = self.weights[start:end]
        return out

    @cached_property
    def cells(self) -> Cells:
        """The postings cut where the term or the block of examples changes."""
        term = np.repeat(np.arange(len(self.terms), dtype=np.int32), np.diff(self.edges))
        block = (self.examples // BLOCK_EXAMPLES).astype(np.int32)
        new = np.ones(len(term), bool)
        new[1:] = (term[1:] != term[:-1]) | (block[1:] != block[:-1])
        start = np.flatnonzero(new)
        largest = np.maximum.reduceat(self.weights, start) if len(start) else np.zeros(0, np.float32)
        end = np.append(start[1:], len(term))
        kept = ~np.isin(term[start], self.common)
        start, end, largest = start[kept], end[kept], largest[kept]
        return Cells(np.searchsorted(term[start], np.arange(len(self.terms) + 1)), block[start], start.astype(np.int32),
                     end.astype(np.int32), largest)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("dense", "cells")}

    def common_dots(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        """What the common terms add to the cosines of ``n`` texts with all examples."""
        place = np.minimum(np.searchsorted(self.common, terms), max(0, len(self.common) - 1))
        known = np.flatnonzero(self.common[place] == terms) if len(self.common) else np.zeros(0, np.int64)
        texts = np.zeros((n, len(self.common)), np.float32)
        texts[rows[known], place[known]] = weights[known]
        return texts @ self.dense

    def vectors(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bounds of each text's terms, the terms, and their normalised TF-IDF weights."""
        words, word_row, starts, start_row = hashed_terms(column)
        keys = []
        for found, row, first, last in ((words, word_row, 0, self.n_words), (starts, start_row, self.n_words, len(self.terms))):
            if first < last:
                place = np.minimum(np.searchsorted(self.terms[first:last], found) + first, last - 1)
                known = self.terms[place] == found
                keys.append(row[known] * len(self.terms) + place[known])
        key, counts = np.unique(np.concatenate(keys) if keys else np.zeros(0, np.int64), return_counts=True)
        row, term = np.divmod(key, max(1, len(self.terms)))
        weights = (1 + np.log(counts)) * self.idf[term]
        norms = np.sqrt(np.bincount(row, weights**2, len(column)))
        return np.searchsorted(row, np.arange(len(column) + 1)), term, weights / norms[row]

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Terms of a text and their weights."""
        return self.vectors(pa.array([text], pa.string()))[1:]

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEAREST,
                dots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Exactly the ``k`` examples of the highest cosine, and these cosines; ``dots`` are the common terms' part."""
        if dots is None:
            dots = self.common_dots(np.zeros(len(terms), np.int64), terms, weights, 1)[0]
        first, last = self.cells.bounds[terms], self.cells.bounds[terms + 1]
        cells, weight = spans(first, last), np.repeat(weights, last - first)
        block = self.cells.block[cells]
        by_block = dots.reshape(-1, BLOCK_EXAMPLES)
        highest = by_block.max(1) + np.bincount(block, weight * self.cells.largest[cells], len(by_block))
        order = np.argsort(-highest, kind="stable")
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        # The first blocks give a bound that most of the others cannot reach.
        for visited in (order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]):
            least = cosines[-1] if len(best) == k else 0.0
            visited = visited[(highest[visited] > 0) & (highest[visited] >= least - ROUNDING)]
            if not len(visited):
                break
            chosen = np.zeros(len(order), bool)
            chosen[visited] = True
            inside = np.flatnonzero(chosen[block])
            start, end = self.cells.start[cells[inside]], self.cells.end[cells[inside]]
            postings = spans(start, end)
            whole = np.bincount(self.examples[postings], np.repeat(weight[inside], end - start) * self.weights[postings], len(dots))
            whole = whole.reshape(by_block.shape)[visited] + by_block[visited]
            if whole.size > k:
                least = max(least, np.partition(whole.ravel(), -k)[-k])
            row, column = np.nonzero((whole > 0) & (whole >= least - ROUNDING))
            best, cosines = np.append(best, visited[row] * BLOCK_EXAMPLES + column), np.append(cosines, whole[row, column])
            first = np.lexsort((best, -cosines))[:k]
            best, cosines = best[first], cosines[first]
        return best, cosines

    def scores(self, texts: list[str | None]) -> list[tuple[float, list[dict]]]:
        """Per text the weighted share of toxic votes, and the three nearest examples."""
        out = []
        for column in text_parts(texts):
            bounds, terms, weights = self.vectors(column)
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                if i % TEXTS_AT_ONCE == 0:
                    ends = bounds[i:i + TEXTS_AT_ONCE + 1]
                    part = slice(ends[0], ends[-1])
                    rows = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
                    dots = self.common_dots(rows, terms[part], weights[part], len(ends) - 1)
                if a == b:
                    out.append((self.prior, []))
                    continue
                best, cosines = self.nearest(terms[a:b], weights[a:b], dots=dots[i % TEXTS_AT_ONCE])
                votes = cosines**SHARPNESS * np.where(self.toxic[best] == 1, 1.0, self.clean_weight)
                score = (float(votes @ self.toxic[best]) + PRIOR_VOTE * self.prior) / (float(votes.sum()) + PRIOR_VOTE)
                out.append((score, [{"doc_id": int(self.ids[i]), "cosine": min(1.0, float(c))}
                                    for i, c in zip(best[:3], cosines[:3], strict=True)]))
        return out

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """Score and nearest examples of one text."""
        return self.scores([text])[0]


def build_index(ids: list[int], texts: list[str], toxic: list[int], clean_weight: float = 1.0) -> ExampleIndex:
    """Index labelled examples over all their words.

    If clean ones were sampled more thinly than toxic ones, ``clean_weight`` is
    how many times as many each of them stands for.
    """
    labels = np.array(toxic, np.float64)
    single = []
    for label in (0, 1):
        own = [t for t, y in zip(texts, toxic, strict=True) if y == label]
        single.append([t for t, first in zip(own, originals(own), strict=True) if first])
    telling = telling_terms(single[1], single[0], clean_weight)
    words = np.unique(np.concatenate([np.zeros(0, np.uint64), *[np.unique(hashed_terms(c)[0]) for c in text_parts(texts)]]))
    terms = np.concatenate([words, np.setdiff1d(telling, words)])
    index = ExampleIndex(terms, len(words), np.ones(len(terms)), np.array(ids, np.int64), labels, clean_weight)
    index.prior = float(labels.sum() / (labels.sum() + clean_weight * (1 - labels).sum() + 1))

    held = np.zeros(len(terms), np.int64)
    for column in text_parts(texts):
        held += np.bincount(index.vectors(column)[1], minlength=len(terms))
    index.idf = np.log((1 + len(texts)) / (1 + held)) + LEAST_IDF
    index.idf[np.isin(terms, telling)] *= TELLING_WEIGHT
    index.edges = np.concatenate([[0], np.cumsum(held)]).astype(np.int32)
    index.examples, index.weights = np.zeros(index.edges[-1], np.int32), np.zeros(index.edges[-1], np.float32)
    # Texts come in order, so each fills the next free place of its terms.
    free, first = index.edges[:-1].copy(), 0
    for column in text_parts(texts):
        bounds, term, weight = index.vectors(column)
        order = np.argsort(term, kind="stable")
        term = term[order]
        place = free[term] + np.arange(len(term)) - np.searchsorted(term, term)
        index.examples[place] = np.repeat(np.arange(first, first + len(column)), np.diff(bounds))[order]
        index.weights[place] = weight[order]
        free += np.bincount(term, minlength=len(terms)).astype(np.int32)
        first += len(column)
    often = np.argsort(-held, kind="stable")[:COMMON_TERMS]
    index.common = np.sort(often[held[often] > BLOCK_EXAMPLES])
    return index


def fit_examples(labelled: DataFrame, toxic_examples: int = TOXIC_EXAMPLES,
                 clean_examples: int = CLEAN_EXAMPLES) -> ExampleIndex:
    """Index a sample of ``labelled(doc_id, text, toxic)``, chosen by a hash of the id."""
    labelled = labelled.where("text is not null and toxic in (0, 1)")
    counts = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, toxic_examples / max(1, counts.get(1, 0))).otherwise(
        clean_examples / max(1, counts.get(0, 0)))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # With the ids known, only the texts of examples are moved to join their labels.
    ids = [r.doc_id for r in chosen.select("doc_id").distinct().collect()]

    def build(examples: pa.Table) -> pa.Table:
        rows = sorted(examples.to_pylist(), key=lambda r: (r["doc_id"], r["toxic"], r["text"]))
        taken = sum(r["toxic"] for r in rows)
        stands_for = counts.get(1, 0) / max(1, taken), counts.get(0, 0) / max(1, len(rows) - taken)
        index = build_index([r["doc_id"] for r in rows], [r["text"] for r in rows], [r["toxic"] for r in rows],
                            stands_for[1] / stands_for[0] if all(stands_for) else 1.0)
        packed = zlib.compress(pickle.dumps(index), 1)
        pieces = [packed[i:i + PIECE_BYTES] for i in range(0, len(packed), PIECE_BYTES)]
        return pa.table({"place": pa.array(range(len(pieces)), pa.int32()), "piece": pa.array(pieces, pa.binary())})

    # The sample is bounded, so one task can index it.  The driver hands the result on and takes it in small pieces,
    # as one large row costs it many times its size.
    built = (chosen.where(F.col("doc_id").isin(ids)).select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"), F.lit(0).alias("all"))
             .groupBy("all").applyInArrow(build, "place int, piece binary").repartition(32, "place"))
    pieces = sorted((r.place, r.piece) for r in built.toLocalIterator())
    return pickle.loads(zlib.decompress(b"".join(piece for _, piece in pieces))) if pieces else build_index([], [], [])


def score_toxicity(index: ExampleIndex, text: Column) -> Column:
    """A struct of ``score`` and ``evidence`` (the nearest examples) for each whole text."""
    shared = SparkContext.getOrCreate().broadcast(index)

    @F.arrow_udf(SCORE)
    def score(column: pa.Array) -> pa.Array:
        parts = at.slices([pa.RecordBatch.from_arrays([column], ["text"])], limit=PART_BYTES)
        found = [score for part in parts for score in shared.value.scores(part.column("text").to_pylist())]
        evidence = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.float64()),
                                           pa.array([e for _, e in found], evidence)], ["score", "evidence"])

    return score(text)


def held_out_part(doc_id: str = "doc_id") -> Column:
    """The third of all ids that never serve as examples."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def labelled_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a toxicity label, without those that are held out."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic").where("toxic is not null")
    return docs.select("doc_id", "text").where(~held_out_part()).join(labels.distinct(), "doc_id")


def score_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score, decision and evidence for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    index = fit_examples(labelled_documents(spark, docs, root))
    return (docs.select("doc_id", held_out_part().alias("held_out"), score_toxicity(index, F.col("text")).alias("s"))
            .select("doc_id", "held_out", "s.score", (F.col("s.score") >= TOXIC_FROM).cast("int").alias("predicted"),
                    "s.evidence"))


def drop_toxic(index: ExampleIndex, docs: DataFrame, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs(text, ...)`` that score below the threshold."""
    return docs.where(score_toxicity(index, docs["text"])["score"] < toxic_from)
