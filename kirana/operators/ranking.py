"""Consecutive row numbers over a global order without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row to one
task.  :func:`global_row_number` instead range-partitions the rows on the
order, numbers them inside each partition, and adds the number of rows in all
earlier partitions.  Only one count per partition reaches the driver, so the
work grows with the data, not the task.  The range-partitioned rows are
checkpointed to the shared folder first, so both passes see the same
partitioning even if an executor is lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.session import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order: Sequence[Column], rank_col: str,
                      partitions: int | None = None) -> DataFrame:
    """``df`` with ``rank_col`` = 1..n in ``order`` (which must be a total order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(n, *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint())
    counts = sorted((r["_part"], r["_n"]) for r in
                    placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, running = [], 0
    for part, count in counts:
        offsets.append((part, running))
        running += count
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset bigint")
    within = Window.partitionBy("_part").orderBy(*order)
    numbered = placed.withColumn("_rn", F.row_number().over(within))
    return (numbered.join(offset_df, "_part")
            .withColumn(rank_col, (F.col("_offset") + F.col("_rn")).cast("int"))
            .drop("_part", "_rn", "_offset"))
