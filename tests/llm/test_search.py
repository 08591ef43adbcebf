"""Exact search against all pairs; the vectors are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from kirana.llm.search import search, whole_numbers

NAN, INF = float("nan"), float("inf")


def best_pairs(rows, asks, k):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v in usable:
        if asks(i):
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in usable if j != i and len(w) == len(v))
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)]
    return sorted(out)


def found(spark, rows, k, tile):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", whole_numbers("embedding").alias("vector"))
    return sorted(tuple(r) for r in search(vectors, F.col("vec_id") % 5 == 0, k, tile).collect())


@pytest.mark.parametrize("tile", [1000, 16, 1])
def test_ties_odd_vectors_and_every_tile_size(spark, tile):
    rows = [(i, [math.sin(i * j % 7) for j in range(1, 5)]) for i in range(60)]
    rows += [(100, None), (105, []), (110, [1.0, None, 1.0, 1.0]), (115, [NAN] * 4), (120, [INF] * 4), (125, [0.0] * 4),
             (130, [1.0, 2.0]), (131, [2.0, 1.0]), (None, [9.0] * 4)]
    assert found(spark, rows, 3, tile) == best_pairs(rows, lambda i: i % 5 == 0, 3)


def test_scores_beyond_double_precision_stay_exact(spark):
    rows = [(i, [float(2**20 + i), float(2**19 + 1), 1 / 256]) for i in range(12)]
    assert found(spark, rows, 4, 1000) == best_pairs(rows, lambda i: i % 5 == 0, 4)


def test_fewer_candidates_than_asked_for_and_none(spark):
    assert found(spark, [(0, [1.0]), (1, [2.0])], 5, 10) == [(0, 1, 1, 256 * 512)]
    assert found(spark, [(0, [1.0])], 5, 10) == found(spark, [], 5, 10) == []
