"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kirana.session import workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared folder and read it back.

    This cuts the lineage (a lost executor costs no earlier stage), computes
    ``df`` once for several readers, and lets Spark plan with its true size.
    """
    path = workspace(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
