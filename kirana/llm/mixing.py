"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources equal) and 1 (as found), normalised.  The exponent is bisected to
the value nearest 1 that reaches a target entropy, but stays high enough that no
source is repeated more often than a limit; without a target, the limit alone
decides.  The weights become token budgets.
Each source fills its budget with whole permutations of its documents and part
of a last one, and the result is dealt into blocks that all hold the sources at
their weights.  By default the budget lets every document appear at least once.

Positions come from running token sums over slices of a source's permutation;
the number of slices follows the source's share of rows, so that a source with
a third of all rows is spread over many tasks.  Everything is built from
DataFrame functions.

Defined cases: documents without a source form a source of their own; a source
without any token is passed through once; repeated rows count as often as they
occur; an input column named like an output column is replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.storage import stored

#: Share of the highest possible entropy to reach, and most passes over a source per pass over the rarest used.
ENTROPY_SHARE, MAX_REPETITION = 0.95, 2.0
BLOCK_TOKENS = 1 << 24
STEPS = 24
OUTPUTS = ("mix_epoch", "mix_block", "mix_slot")


def count_tokens(text: Column) -> Column:
    """Words of a text, as a measure of its tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _bisect(meets) -> float:
    """The largest exponent in [0, 1] that meets a condition which holds below some point."""
    if meets(1.0):
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if meets(middle) else (low, middle)
    return low


def source_weights(sources: DataFrame, entropy_share: float | None = ENTROPY_SHARE,
                   max_repetition: float | None = MAX_REPETITION) -> DataFrame:
    """``sources(tokens, ...)``, one row each, with their ``weight``."""
    sized = sources.where("tokens > 0")
    n, total, least, most = sized.agg(F.count("*"), F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    exponent = 1.0 if max_repetition is None or entropy_share is not None else 0.0
    if n and entropy_share is not None:
        def even_enough(value: float) -> bool:
            power = F.pow(F.col("tokens") / total, F.lit(value))
            norm, sum_ = sized.agg(F.sum(power), F.sum(power * F.log(F.col("tokens") / total))).first()
            return math.log(norm) - value * sum_ / norm >= entropy_share * math.log(n)
        exponent = _bisect(even_enough)
    if n and max_repetition is not None and least < most:
        exponent = max(exponent, 1 - math.log(max_repetition) / math.log(most / least))
    power = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / (total or 1), F.lit(exponent))).otherwise(0.0)
    norm = sources.agg(F.sum(power)).first()[0] or 1.0
    return sources.withColumn("weight", power / norm)


def mix_sources(docs: DataFrame, entropy_share: float | None = ENTROPY_SHARE,
                max_repetition: float | None = MAX_REPETITION, token_budget: int | None = None,
                block_tokens: int = BLOCK_TOKENS, seed: int = 0) -> DataFrame:
    """``docs(doc_id, text, source, ...)`` dealt out to the mixture's weights.

    A document occurs once per pass over its source (``mix_epoch``).  Sorting by
    ``mix_block`` and ``mix_slot`` gives the order of training.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")).select(
        "row", F.xxhash64(F.col("row.source").isNull(), "row.source").alias("source_key"),
        count_tokens(F.col("row.text")).alias("tokens"))
    sources = source_weights(stored(
        rows.groupBy("source_key").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n_rows")), "sources"),
        entropy_share, max_repetition)
    n_rows, least_budget = sources.agg(F.sum("n_rows"), F.max(F.when(F.col("weight") > 0, F.col("tokens") / F.col("weight")))).first()
    budget = float(token_budget or least_budget or 1)
    slices = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plan = stored(sources.select(
        "source_key", F.col("tokens").alias("source_tokens"), (F.col("weight") * budget).alias("source_budget"),
        F.ceil(F.col("n_rows") * slices / (n_rows or 1)).alias("slices"))
        .withColumn("passes", F.when(F.col("source_tokens") > 0,
                                     F.round(F.col("source_budget") / F.col("source_tokens"), 9)).otherwise(1.0)), "budgets")

    place = F.xxhash64(F.lit(seed), "mix_epoch", "row.doc_id", "row.text")
    dealt = (rows.join(plan, "source_key")
             .withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
             .withColumn("place", place).withColumn("slice", F.pmod(F.shiftright("place", 20), "slices")))
    slice_key = ["source_key", "mix_epoch", "slice"]
    earlier = Window.partitionBy("source_key", "mix_epoch").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = stored(dealt.groupBy(slice_key).agg(F.sum("tokens").alias("sum"))
                    .select(*slice_key, F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("begin")), "slices")
    within = Window.partitionBy(slice_key).orderBy("place", "tokens").rowsBetween(Window.unboundedPreceding, -1)
    position = F.col("mix_epoch") * F.col("source_tokens") + F.col("begin") + F.coalesce(F.sum("tokens").over(within), F.lit(0))
    blocks = max(1, math.ceil(budget / block_tokens))
    block = F.least(F.lit(blocks - 1), F.floor(F.col("position") * blocks / F.greatest("source_budget", F.lit(1.0))))
    kept = [c for c in docs.columns if c.lower() not in OUTPUTS]
    return (dealt.join(begins, slice_key).withColumn("position", position)
            .where((F.col("mix_epoch") < F.floor("passes")) | (F.col("position") < F.col("source_budget")))
            .select(*[F.col("row")[c].alias(c) for c in kept], "mix_epoch",
                    block.cast("long").alias("mix_block"), F.xxhash64(F.lit(seed), "place").alias("mix_slot")))


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each document goes in a mixture of all sources, once per pass over its source."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", count_tokens(F.col("text")).alias("tokens"), *OUTPUTS)
