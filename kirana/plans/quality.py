"""Data-quality audits of the fulfilment snapshot and its dimension tables.

The reports trust the snapshot as it arrives: lines loaded twice inflate GMV,
vendor codes missing from the master have no owner, name spellings split or
merge vendors in the name-based league table, repeated dimension keys multiply
lines in the enrichment join, and contradictory dates distort ageing.  These
jobs make each of those visible, and :func:`load_snapshot` stores a clean,
report-date-partitioned copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.expressions import (
    as_date,
    is_cancelled,
    is_pending_ageing,
    is_pending_summary,
    is_shipped,
)
from kirana.operators.aggregates import sum_or_zero
from kirana.plans.fulfilment import LINE_COLUMNS, resolve_as_of
from kirana.session import workspace
from kirana.sources.sinks import replace_partitions
from kirana.sources.tables import FF_LINES, read_table

HLL_LG_K = 12


def approx_distinct(col) -> F.Column:
    """Distinct count from a DataSketches HLL sketch (lgK 12).

    The sketch keeps exact coupons up to a few hundred values and has about
    1.6% standard error beyond, with a fixed 4 KB buffer per group and task, so
    a group holding a large share of rows costs no more than a small one.
    """
    return F.expr(f"hll_sketch_estimate(hll_sketch_agg({col}, {HLL_LG_K}))")


def status_vocabulary(lines: DataFrame) -> DataFrame:
    """Every status spelling as stored, its volume and how each report classifies it."""
    per_status = lines.groupBy("line_status").agg(
        F.count(F.lit(1)).alias("lines"), sum_or_zero(F.col("b_gmv")).alias("booked_gmv"))
    status = F.col("line_status")
    return per_status.select(
        "line_status", "lines", "booked_gmv",
        is_pending_summary(status).alias("pending_summary"),
        is_pending_ageing(status).alias("pending_ageing"),
        is_shipped(status).alias("shipped"),
        is_cancelled(status).alias("cancelled"))


def snapshot_profile(lines: DataFrame, as_of) -> DataFrame:
    """Rows, distinct lines, booked GMV and staleness per report date."""
    as_of = as_date(as_of)
    per_date = lines.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("line_id").alias("distinct_lines"),
        sum_or_zero(F.col("b_gmv")).alias("booked_gmv"))
    return per_date.withColumn(
        "days_behind",
        F.datediff(F.lit(as_of - dt.timedelta(days=1)), F.col("report_date")).cast("int"))


def duplicate_lines_audit(lines: DataFrame) -> DataFrame:
    """Line ids stored in more than one row, with the GMV the copies add.

    First every distinct full row is counted (one shuffle on all columns, with
    map-side combining), then versions are summed per line id, which only moves
    one small row per version.
    """
    versions = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_line = versions.groupBy("line_id").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"),
        F.first("b_gmv").alias("_gmv"))
    return (per_line.where(F.col("copies") > 1)
            .select("line_id", "copies", "distinct_versions",
                    F.when(F.col("distinct_versions") == 1,
                           ((F.col("copies") - 1) * F.col("_gmv")).cast("decimal(28,2)"))
                    .alias("extra_gmv")))


def orphan_vendor_lines(lines: DataFrame, vendors: DataFrame) -> DataFrame:
    """Vendor codes on snapshot lines that the vendor master does not know.

    Lines are aggregated per code first, so the anti join compares one row per
    code with the master instead of every line.
    """
    per_code = (lines.where(F.col("allocated_vendor_code").isNotNull())
                .groupBy("allocated_vendor_code").agg(
                    F.count(F.lit(1)).alias("lines"),
                    sum_or_zero(F.col("b_gmv")).alias("booked_gmv"),
                    F.min("order_date").alias("first_order_date"),
                    F.max("order_date").alias("last_order_date")))
    known = vendors.select(F.col("vendor_code").alias("allocated_vendor_code")).distinct()
    return per_code.join(known, "allocated_vendor_code", "left_anti")


def vendor_name_variants(lines: DataFrame) -> DataFrame:
    """Vendor codes whose lines carry more than one name spelling.

    ``other_codes`` counts the other codes using any of the code's names
    (ignoring case).  Only codes with several spellings are matched against the
    name index, so the join is driven by the reported codes.
    """
    pairs = (lines.where(F.col("allocated_vendor_code").isNotNull()
                         & F.col("allocated_vendor_name").isNotNull())
             .select(F.col("allocated_vendor_code").alias("code"),
                     F.col("allocated_vendor_name").alias("name"))
             .distinct())
    variants = (pairs.groupBy("code")
                .agg(F.count(F.lit(1)).alias("spellings"),
                     F.array_sort(F.collect_list("name")).alias("names"))
                .where(F.col("spellings") > 1))
    lowered = pairs.select("code", F.lower("name").alias("lname")).distinct()
    variant_names = lowered.join(variants.select("code"), "code", "left_semi")
    users = lowered.select(F.col("lname"), F.col("code").alias("other"))
    others = (variant_names.join(users, "lname").where(F.col("other") != F.col("code"))
              .select("code", "other").distinct()
              .groupBy("code").agg(F.count(F.lit(1)).alias("other_codes")))
    return (variants.join(others, "code", "left")
            .select(F.col("code").alias("allocated_vendor_code"), "spellings", "names",
                    F.coalesce("other_codes", F.lit(0).cast("bigint")).alias("other_codes")))


def dimension_key_fanout(lines: DataFrame, vendors: DataFrame, liquidation: DataFrame,
                         as_of) -> DataFrame:
    """Repeated dimension keys and how many extra enriched rows each one creates."""
    as_of = as_date(as_of)
    dup_codes = (vendors.groupBy("vendor_code").agg(F.count(F.lit(1)).alias("copies"))
                 .where(F.col("copies") > 1))
    lines_per_code = lines.groupBy(F.col("allocated_vendor_code").alias("vendor_code")).agg(
        F.count(F.lit(1)).alias("affected_lines"))
    by_code = dup_codes.join(lines_per_code, "vendor_code", "left").select(
        F.lit("dealer_master").alias("dimension"), F.col("vendor_code").cast("string").alias("key"),
        "copies", "affected_lines")
    dup_skus = (liquidation.where(F.col("report_date") == F.lit(as_of - dt.timedelta(days=1)))
                .groupBy("sku").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))
    lines_per_sku = lines.groupBy("sku").agg(F.count(F.lit(1)).alias("affected_lines"))
    by_sku = dup_skus.join(lines_per_sku, "sku", "left").select(
        F.lit("liquidation_skus").alias("dimension"), F.col("sku").alias("key"),
        "copies", "affected_lines")
    both = by_code.unionByName(by_sku).withColumn(
        "affected_lines", F.coalesce("affected_lines", F.lit(0).cast("bigint")))
    return both.withColumn("extra_rows", F.col("affected_lines") * (F.col("copies") - 1))


def date_anomaly_lines(lines: DataFrame, as_of) -> DataFrame:
    """Lines whose dates contradict each other or the run date, with the problems found."""
    as_of = as_date(as_of)
    o, s, c, r = (F.col("order_date"), F.col("shipped_date"), F.col("cancellation_date"),
                  F.col("report_date"))
    checks = [
        ("shipped_before_order", s < o),
        ("cancelled_before_order", c < o),
        ("order_after_report", o > r),
        ("order_not_before_run", o >= F.lit(as_of)),
        ("shipped_and_cancelled", s.isNotNull() & c.isNotNull()),
    ]
    found = F.array_sort(F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()))
    return (lines.select("line_id", "order_date", "shipped_date", "cancellation_date",
                         "report_date", found.alias("problems"))
            .where(F.size("problems") > 0))


def vendor_distinct_skus_approx(lines: DataFrame) -> DataFrame:
    """Approximate distinct SKUs and orders per vendor code over the whole snapshot."""
    return lines.groupBy("allocated_vendor_code").agg(
        F.count(F.lit(1)).alias("lines"),
        approx_distinct("sku").alias("approx_skus"),
        approx_distinct("order_no").alias("approx_orders"))


def daily_distinct_orders_approx(lines: DataFrame) -> DataFrame:
    """Approximate distinct orders and SKUs per order day."""
    return lines.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        approx_distinct("order_no").alias("approx_orders"),
        approx_distinct("sku").alias("approx_skus"))


def load_snapshot(lines: DataFrame, target: str) -> None:
    """Store the snapshot partitioned by report date, each distinct row once.

    Double-loaded rows (identical in every column) are dropped; rows that
    differ in any way are kept.  Only the report dates present in ``lines``
    are replaced, so a rerun gives the same stored rows and other dates stay.
    """
    clean = lines.dropDuplicates()
    replace_partitions(clean, target, ["report_date"])


def read_snapshot(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(FF_LINES).parquet(target).select(*LINE_COLUMNS)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ff_lines")


def status_vocabulary_job(spark: SparkSession, root: str) -> DataFrame:
    return status_vocabulary(_lines(spark, root))


def snapshot_profile_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return snapshot_profile(_lines(spark, root), resolve_as_of(spark, root, as_of))


def duplicate_lines_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_lines_audit(_lines(spark, root))


def orphan_vendor_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_vendor_lines(_lines(spark, root), read_table(spark, root, "dealer_master"))


def vendor_name_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return vendor_name_variants(_lines(spark, root))


def dimension_key_fanout_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return dimension_key_fanout(_lines(spark, root), read_table(spark, root, "dealer_master"),
                                read_table(spark, root, "liquidation_skus"), as_of)


def date_anomaly_lines_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return date_anomaly_lines(_lines(spark, root), resolve_as_of(spark, root, as_of))


def vendor_distinct_skus_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return vendor_distinct_skus_approx(_lines(spark, root))


def daily_distinct_orders_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_distinct_orders_approx(_lines(spark, root))


def ff_snapshot_load_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load ``root``'s snapshot into ``target`` (default: a folder keyed by ``root``
    under the shared folder) and return the stored rows."""
    target = target or workspace(spark, "ff_snapshot", key=root)
    load_snapshot(_lines(spark, root), target)
    return read_snapshot(spark, target)
