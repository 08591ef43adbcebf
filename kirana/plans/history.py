"""Reports over kept history: past backlogs, causes of cancellation, past predictions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.expressions import as_date, classify_mode, is_cancelled, is_marketplace, lower_in, months_back
from kirana.plans.fulfilment import resolve_as_of
from kirana.sources.tables import read_table, read_tables

MONEY_SUM = "decimal(28,2)"
OPEN_STATUSES = ("awaiting procurement", "packed", "confirmed", "allocated", "picked")
LATE_AFTER_DAYS = 11


def _marketplace_line() -> Column:
    return is_marketplace(classify_mode(F.col("utm_source"), F.col("sku_type"), F.col("allocation_mode")))


def backlog_history(history: DataFrame, vendors: DataFrame, owners: DataFrame) -> DataFrame:
    """Open marketplace lines per snapshot day and owner, and what of them is late.

    Lines are summed per day and vendor before any join, so a vendor with many
    lines is no more work to join than another.
    """
    lines = (history.where(_marketplace_line() & lower_in(F.col("line_status"), OPEN_STATUSES)
                           & (F.col("order_date") <= F.col("report_date"))).distinct())
    late = F.when(F.date_diff("report_date", "order_date") >= LATE_AFTER_DAYS, F.col("b_gmv"))
    per_vendor = lines.groupBy("report_date", "allocated_vendor_code").agg(
        F.count("*").alias("open_lines"), F.sum("b_gmv").alias("open_gmv"), F.sum(late).alias("late_gmv"))
    labels = owners.select(F.lower("ops_spoc_email").alias("address"), "spoc")
    owner = (vendors.join(labels, F.lower("ops_spoc_email") == F.col("address"))
             .groupBy(F.col("vendor_code").alias("allocated_vendor_code")).agg(F.min("spoc").alias("spoc")))
    return (per_vendor.join(owner, "allocated_vendor_code", "left").groupBy("report_date", "spoc")
            .agg(F.sum("open_lines").alias("open_lines"), F.sum("open_gmv").cast(MONEY_SUM).alias("open_gmv"),
                 F.sum("late_gmv").cast(MONEY_SUM).alias("late_gmv")))


def cancellation_causes(lines: DataFrame, causes: DataFrame, as_of) -> DataFrame:
    """Cancelled marketplace lines of this month and the three before it, by cause and by who cancelled."""
    as_of = as_date(as_of)
    cancelled = (lines.where(F.col("order_date").between(F.lit(months_back(as_of, 3)), F.lit(as_of - dt.timedelta(days=1)))
                             & is_cancelled(F.col("line_status")) & _marketplace_line()).distinct())

    def label(name: str) -> Column:
        text = F.trim(F.lower(name))
        return F.when(text != "", text).otherwise("unknown").alias(name)

    noted = causes.distinct().select("line_id", "cause", "cancelled_by")
    return (cancelled.select("line_id", "b_gmv").join(noted, "line_id", "left").select("b_gmv", label("cause"), label("cancelled_by"))
            .groupBy("cause", "cancelled_by").agg(F.count("*").alias("lines"), F.sum("b_gmv").cast(MONEY_SUM).alias("gmv")))


def prediction_drift_by_run(predictions: DataFrame, margin: DataFrame) -> DataFrame:
    """Per scoring run the error of its predictions against the margins realised since."""
    value = F.when(~F.isnan("predicted_cm"), F.col("predicted_cm"))
    last = (predictions.groupBy("run_id", "line_id").agg(F.max(F.struct("scored_at", value.alias("cm"))).alias("last"))
            .select("run_id", "line_id", F.col("last.cm").alias("predicted")))
    kept = F.when(F.col("return_flag") == 0, F.col("tax_excl_incl_ship_cod") - F.col("total_cp_actual")).otherwise(F.lit(0))
    realised = margin.select("line_id", (kept - F.col("freight_total")).cast("double").alias("realised")).distinct()
    gap = F.col("predicted") - F.col("realised")
    return (last.join(realised, "line_id", "left").groupBy("run_id")
            .agg(F.count_distinct("line_id").alias("predictions"), F.count(gap).alias("n"), F.avg(F.abs(gap)).alias("mae"),
                 F.sqrt(F.avg(gap * gap)).alias("rmse"), F.avg(gap).alias("bias")))


def backlog_history_job(spark: SparkSession, root: str) -> DataFrame:
    return backlog_history(*read_tables(spark, root, "ff_history", "dealer_master", "spoc_owners"))


def cancellation_causes_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return cancellation_causes(*read_tables(spark, root, "ff_lines", "line_cancellations"), resolve_as_of(spark, root, as_of))


def prediction_drift_by_run_job(spark: SparkSession, root: str) -> DataFrame:
    return prediction_drift_by_run(read_table(spark, root, "prediction_log"), read_table(spark, root, "margin_lines"))
