"""The table of current conversion values after every logged run.

Runs are merged one by one, in the order of their ids, and each makes a version that
stays readable.  A run that has a version is not merged again, so the job goes on where
it stopped and costs little when there is nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.plans.conversions import CONVERSION_KEY
from kirana.plans.stored import kept_table
from kirana.session import workspace
from kirana.sources.kept import MERGED_AT, KeptTable
from kirana.sources.tables import read_table


def run_values(log: DataFrame) -> DataFrame:
    """The value that each run leaves for a conversion: that of its newest row."""
    value = F.when(~F.isnan("adjusted_value"), F.col("adjusted_value"))
    newest = F.max(F.struct("adjustment_time", "logged_at", value.alias("value")))
    return log.groupBy("run_id", *CONVERSION_KEY).agg(newest.alias("newest")).select("run_id", *CONVERSION_KEY, "newest.value")


def merge_runs(table: KeptTable, log: DataFrame) -> None:
    """Merge the runs of the log that the table has no version of."""
    known = [table.describe(v)["label"] for v in table.versions()]
    new = log.where(~F.col("run_id").isin(known)) if known else log
    runs = sorted(r.run_id for r in new.select("run_id").distinct().collect())
    if not runs:
        return
    values, path = run_values(new), workspace(table.spark, "run_values")
    values.withColumn("run", F.col("run_id")).write.partitionBy("run").parquet(path)
    stored = table.spark.read.schema(values.schema.add("run", "string")).parquet(path)
    for run in runs:
        table.merge(stored.where(F.col("run") == run).select(*CONVERSION_KEY, "value"), CONVERSION_KEY, label=run)


def version_report(table: KeptTable) -> DataFrame:
    """Per version, how many conversions the table held, how many were new or changed, and their total value.

    Every stored part is read once: its rows are those that the version changed, or
    all of them where parts were folded.
    """
    by_version = Window.partitionBy(*CONVERSION_KEY).orderBy(MERGED_AT)
    rows = table.history().withColumn("before", F.lag(F.struct("value")).over(by_version))
    steps = rows.groupBy(MERGED_AT).agg(
        F.count_if(F.col("before").isNull()).alias("added"),
        F.count_if(F.col("before").isNotNull() & ~F.col("value").eqNullSafe(F.col("before.value"))).alias("changed"),
        F.sum(F.coalesce("value", F.lit(0.0)) - F.coalesce("before.value", F.lit(0.0))).alias("gain"))
    labels = table.spark.createDataFrame([(v, table.describe(v)["label"]) for v in table.versions()], f"{MERGED_AT} long, run_id string")
    # One row per version, so a single partition holds them.
    so_far = Window.orderBy(MERGED_AT)
    return labels.join(steps, MERGED_AT, "left").select(
        "run_id", F.sum(F.coalesce("added", F.lit(0))).over(so_far).alias("conversions"), F.coalesce("added", F.lit(0)).alias("added"),
        F.coalesce("changed", F.lit(0)).alias("changed"), F.sum(F.coalesce("gain", F.lit(0.0))).over(so_far).alias("total_value"))


def conversion_table_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """Bring the versions of the conversion values up to date with the log and describe each."""
    table = kept_table(spark, root, "conversion_value_versions")
    merge_runs(table, read_table(spark, root, "conversion_log"))
    return version_report(table)
