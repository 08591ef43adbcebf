"""Language identification from hashed subwords.

A text is the average of the embeddings of its letter n-grams inside words,
hashed into a table of fixed size; a softmax over languages reads the average.
Both are trained here by stochastic gradient descent on a bounded sample of
labelled documents, whole ones and short runs of their words.  A part of the
sample that is held back sets the temperature which makes scores calibrated,
and the score below which a text is rejected as being in no learned language.

Defined cases: a text that is null or has no letter gets ``und`` with score 0;
if no labelled text exists, every text does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.arrow_text import mix

#: Most labelled documents taken for training, shared evenly among the languages.
SAMPLE_DOCUMENTS = 6000
BUCKETS, DIMENSIONS, LENGTHS = 1 << 16, 12, (2, 3, 4)
BLOCK_CHARS = 1 << 20
ACCEPTED_ACCURACY = 0.99
NOT_LETTERS = re.compile(r"[\W\d_]+")
PREDICTION = "lang string, score double, rejected boolean"


def subwords(text: str) -> Iterator[np.ndarray]:
    """Table rows of the n-grams inside the words of a text, block by block."""
    first = 0
    while first < len(text):
        last = len(text)
        if last - first > BLOCK_CHARS:
            last = text.rfind(" ", first, first + BLOCK_CHARS) + 1 or first + BLOCK_CHARS
        letters = f" {NOT_LETTERS.sub(' ', text[first:last].lower()).strip()} "
        first = last
        if len(letters) < 3:
            continue
        points = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        blank = points == 32
        grams, inside, found = points, np.ones(len(points), bool), []
        for n in range(2, LENGTHS[-1] + 1):
            grams = grams[:-1] * np.uint64(0x100000001B3) + points[n - 1:]
            inside = inside[:-1] & ~blank[n - 2:-1] if n > 2 else inside[:-1]
            if n in LENGTHS:
                found.append(mix(grams[inside]) % np.uint64(BUCKETS))
        yield np.concatenate(found).astype(np.int32)


@dataclass
class LanguageModel:
    """Per table row its contribution to each language, already divided by the temperature."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    least_score: float

    def logits(self, text: str | None) -> np.ndarray | None:
        total, count = np.zeros(len(self.languages)), 0
        for rows in subwords(text or ""):
            total += self.table[rows].sum(0, dtype=np.float64)
            count += len(rows)
        return total / count + self.bias if count and self.languages else None

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Most likely language, its probability, and whether that is too low to be trusted."""
        logits = self.logits(text) if any(map(str.isalpha, text or "")) else None
        if logits is None:
            return "und", 0.0, True
        odds = np.exp(logits - logits.max())
        best = int(odds.argmax())
        score = float(odds[best] / odds.sum())
        return self.languages[best], score, score < self.least_score


def train(texts: list[str], labels: list[str], epochs: int = 4, rate: float = 1.0, seed: int = 1) -> LanguageModel:
    """Fit embeddings and softmax on labelled texts, then calibrate on every fifth one."""
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    examples: tuple[list, list] = ([], [])
    for i, (text, label) in enumerate(zip(texts, labels, strict=True)):
        words = text.split()
        spans = [text]
        for n in (2, 6, 20):
            at = int(rng.integers(0, max(1, len(words) - n)))
            spans.append(" ".join(words[at:at + n]))
        for span in spans:
            if parts := list(subwords(span)):
                rows, counts = np.unique(np.concatenate(parts), return_counts=True)
                examples[i % 5 == 4].append((rows, (counts / counts.sum()).astype(np.float32), languages.index(label)))
    fit, held = examples[0], examples[1] or examples[0]
    embed = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    weight, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps, done = max(1, epochs * len(fit)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(fit)):
            rows, share, label = fit[i]
            hidden = share @ embed[rows]
            odds = np.exp((z := hidden @ weight + bias) - z.max())
            error = odds / odds.sum()
            error[label] -= 1
            step = rate * (1 - done / steps)
            # Shares are small, so embeddings take a larger step than the softmax.
            embed[rows] -= 10 * step * np.outer(share, weight @ error)
            weight -= step * np.outer(hidden, error)
            bias -= 0.1 * step * error
            done += 1
    table = embed @ weight
    logits = np.array([share @ table[rows] + bias for rows, share, _ in held], np.float64)
    truth = np.array([label for *_, label in held], int)

    def odds_at(temperature: float) -> np.ndarray:
        odds = np.exp((z := logits / temperature) - z.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def loss(temperature: float) -> float:
        return -np.log(odds_at(temperature)[np.arange(len(truth)), truth] + 1e-12).mean()

    best = min(np.geomspace(0.05, 20, 60), key=loss)
    odds = odds_at(best)
    order = np.argsort(-odds.max(1))
    right = np.cumsum(odds.argmax(1)[order] == truth[order]) / np.arange(1, len(order) + 1)
    accepted = np.flatnonzero(right >= ACCEPTED_ACCURACY)
    least = float(odds.max(1)[order][accepted[-1]]) if len(accepted) else 1.0
    return LanguageModel(languages, (table / best).astype(np.float32), bias / best, least)


def fit_language_model(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Train on an even sample of ``labelled(doc_id, text, lang)``, chosen by a hash of the id."""
    labelled = labelled.where("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return train([], [])
    each = max(1, sample_documents // len(counts))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, each / n))])
    rows = (labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
            .select("doc_id", "text", "lang").collect())
    rows.sort(key=lambda r: (r.doc_id is None, r.doc_id, r.text))
    return train([r.text for r in rows], [r.lang for r in rows])


def predict_language(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang``, ``score`` and ``rejected`` for each whole text."""
    @F.arrow_udf(PREDICTION)
    def predict(column: pa.Array) -> pa.Array:
        found = [model.predict(text.as_py()) for text in column]
        lang, score, rejected = zip(*found, strict=True) if found else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
            ["lang", "score", "rejected"])

    return predict(text)


def identify_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = fit_language_model(docs.where(~held_out).select("doc_id", "text", "lang"))
    return (docs.select("doc_id", held_out.alias("held_out"), predict_language(model, F.col("text")).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected"))
