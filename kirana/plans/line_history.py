"""The status history of order lines, kept up to date from daily snapshots.

The stored table has one row per order line with the status seen on each snapshot
day.  A new snapshot adds its day to the lines it lists, a repeated one changes
nothing, and one that arrives late takes its place among the others.  Runs of equal
statuses are read off a line's own row, so no history is sorted or joined again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.expressions import as_date
from kirana.plans.stored import kept_table
from kirana.sources.kept import KeptTable
from kirana.sources.tables import read_table

LINE_KEY = ["line_id"]


def seen_statuses(snapshots: DataFrame) -> DataFrame:
    """``line_id`` and ``seen``: the days with a row of the line, in order, and its status on each.

    Spelling variants by case and surrounding spaces are one status; of several
    on one day the greatest counts, a missing one only if there is no other.
    """
    daily = snapshots.groupBy("line_id", "report_date").agg(F.max(F.lower(F.trim("line_status"))).alias("status"))
    return daily.groupBy("line_id").agg(F.array_sort(F.collect_list(F.struct(F.col("report_date").alias("day"), "status"))).alias("seen"))


def add_snapshots(table: KeptTable, snapshots: DataFrame) -> DataFrame:
    """Bring the stored table up to date with some snapshot days; returns all of it."""
    new, known = seen_statuses(snapshots), table.merged(LINE_KEY)
    if known is not None:
        days = (known.join(new.select("line_id"), "line_id", "left_semi").unionByName(new)
                .select("line_id", F.inline("seen")))
        new = seen_statuses(days.select("line_id", F.col("day").alias("report_date"), F.col("status").alias("line_status")))
    return table.merge(new, LINE_KEY)


def status_runs(lines: DataFrame) -> DataFrame:
    """One row per unbroken run of days with the same status of a line."""
    changes = F.filter(F.sequence(F.lit(0), F.size("seen") - 1),
                       lambda i: (i == 0) | ~F.get("seen", i)["status"].eqNullSafe(F.get("seen", i - 1)["status"]))
    runs = lines.withColumn("starts", changes).select("line_id", "seen", "starts", F.posexplode("starts").alias("run", "start"))
    following = F.get("starts", F.col("run") + 1)
    first = F.get("seen", F.col("start"))
    return runs.select("line_id", first["status"].alias("status"), first["day"].alias("valid_from"),
                       F.get("seen", following)["day"].alias("valid_to"),
                       (F.coalesce(following, F.size("seen")) - F.col("start")).cast("bigint").alias("days_seen"))


def line_status_history_job(spark: SparkSession, root: str, days: Iterable | None = None) -> DataFrame:
    """Status history of all order lines after loading the snapshots of ``days`` (by default all kept ones)."""
    snapshots = read_table(spark, root, "ff_history").select("line_id", "report_date", "line_status")
    if days is not None:
        snapshots = snapshots.where(F.col("report_date").isin([as_date(d) for d in days]))
    return status_runs(add_snapshots(kept_table(spark, root, "line_statuses"), snapshots))
