"""Distributed row numbering equals a sorted enumeration."""

import random

from pyspark.sql import functions as F

from kirana.operators.ranking import global_row_number


def test_global_row_number_matches_sorted_enumeration(spark):
    rng = random.Random(7)
    # Made-up values with many ties on the first key and a unique second key.
    rows = [(rng.choice([-3.0, -1.5, 0.0, 2.0, None]), f"k{i:05d}") for i in range(5000)]
    df = spark.createDataFrame(rows, "v double, k string").repartition(13)
    got = sorted((r.rank, r.k) for r in
                 global_row_number(df, [F.col("v").asc_nulls_first(), F.col("k").asc()], "rank", 6).collect())
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0.0, r[1]))
    assert got == [(i + 1, k) for i, (_, k) in enumerate(want)]


def test_global_row_number_on_empty_input(spark):
    df = spark.createDataFrame([], "v double, k string")
    assert global_row_number(df, [F.col("v"), F.col("k")], "rank").count() == 0
