"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, root)`` and
returns a DataFrame, which is stored as Parquet and read back as the next
step's ``docs``.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kirana.llm import mixing, packing, passages, simhash, toxicity
from kirana.llm.storage import stored


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that score as toxic by their nearest labelled examples."""
    return toxicity.drop_toxic(toxicity.fit_examples(toxicity.labelled_documents(spark, docs, root)), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one, already holds."""
    return passages.drop_repeats(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target weights, in the mixture's order.

    Packing joins documents that are stored next to each other, so the order decides what a sequence holds.
    """
    order = ["mix_block", "mix_slot"]
    return mixing.mix_sources(docs).repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of a fixed length."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("source_mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents stored under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline/{name}")
    return docs
