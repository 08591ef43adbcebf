"""Margin model input and margin analytics over the last 32 days.

:func:`margin_features` builds the model input table: eligible order lines
(revenue positive, cost not above revenue) with package dimensions, default
values, cleaned ad tags and the margin measures ``gp``, ``gp_pct`` and ``cm``.
Lines whose pincode or order number cannot be read as an integer are
quarantined by :func:`margin_input_rejects` instead of failing the build.
The remaining functions aggregate the features by campaign, category, SKU and
vendor, and profile the raw input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.expressions import (
    FEATURE_DEFAULTS,
    as_date,
    read_integer,
    scrub_short_tag,
    yes_flag,
)
from kirana.operators.ranking import global_row_number
from kirana.plans.fulfilment import resolve_as_of
from kirana.sources.tables import MARGIN_LINES, read_table

WINDOW_DAYS = 32

FEATURE_COLUMNS = (
    "length", "breadth", "height", "weight", "order_date", "booked_device", "order_quantity",
    "order_tax", "coupoun_discount", "total", "sku", "sku_type", "brand", "leaf_category",
    "category", "c1_category", "payment_mode", "state", "city", "utm_source", "shipping_charge",
    "cod_charge", "bulk_discount", "utm_campaign", "utm_medium", "pincode", "order_no",
    "allocated_vendor_code", "warehouse_code", "order_check_gstin", "b_gmv",
    "tax_excl_incl_ship_cod", "total_cp_actual", "user_aon", "gp_pct", "gp", "cm",
)


def has_valid_margin() -> Column:
    """Revenue above zero that covers the cost; nulls fail."""
    return (F.col("tax_excl_incl_ship_cod") > 0) & (F.col("total_cp_actual") <= F.col("tax_excl_incl_ship_cod"))


def eligible_margin_lines(margin: DataFrame, as_of, days: int = WINDOW_DAYS) -> DataFrame:
    """Lines ordered ``days``..1 days before ``as_of`` with revenue > 0 and cost <= revenue.

    The date and value predicates are on bare columns, so they reach the
    Parquet scan as pushed filters; NULLs fail them.
    """
    as_of = as_date(as_of)
    return margin.where(
        F.col("order_date").between(F.lit(as_of - dt.timedelta(days=days)),
                                    F.lit(as_of - dt.timedelta(days=1)))
        & has_valid_margin())


def _bad_integer(col: Column) -> Column:
    return col.isNotNull() & read_integer(col).isNull()


def margin_input_rejects(margin: DataFrame, as_of) -> DataFrame:
    """Eligible lines whose pincode or order number is not an integer string."""
    lines = eligible_margin_lines(margin, as_of)
    bad_pin, bad_order = _bad_integer(F.col("pincode")), _bad_integer(F.col("order_no"))
    return (lines.where(bad_pin | bad_order)
            .select("line_id", "order_no", "pincode", bad_pin.alias("bad_pincode"),
                    bad_order.alias("bad_order_no")))


def _double(name: str) -> Column:
    return F.col(name).cast("double").alias(name)


def feature_input_lines(margin: DataFrame, as_of) -> DataFrame:
    """Eligible lines whose pincode and order number read as integers: the feature join's input."""
    return eligible_margin_lines(margin, as_of).where(
        ~_bad_integer(F.col("pincode")) & ~_bad_integer(F.col("order_no")))


def margin_features(margin: DataFrame, dims: DataFrame, as_of) -> DataFrame:
    """The 37-column model input table for run date ``as_of``.

    Repeated SKUs in ``dims`` multiply lines, as the left join always has.
    Money is computed in decimals and cast to double at the end, so ``gp`` and
    ``cm`` are the correctly rounded doubles of the exact values.
    """
    lines = feature_input_lines(margin, as_of)
    d = dims.select(F.col("sku").alias("_dim_sku"), "length", "breadth", "height", "weight")
    joined = lines.join(d, lines["sku"] == d["_dim_sku"], "left")
    revenue, cost = F.col("tax_excl_incl_ship_cod"), F.col("total_cp_actual")
    gp = revenue - cost
    cm = F.when(F.col("return_flag") == 0, gp).otherwise(F.lit(0)) - F.col("freight_total")

    def default(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(FEATURE_DEFAULTS[name])).alias(name)

    return joined.select(
        *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c)
          for c in ("length", "breadth", "height", "weight")],
        "order_date", default("booked_device"), "order_quantity",
        _double("order_tax"), _double("coupoun_discount"), _double("total"), "sku",
        default("sku_type"), default("brand"), default("leaf_category"), default("category"),
        default("c1_category"), "payment_mode", F.col("line_status").alias("state"), "city",
        scrub_short_tag(F.col("utm_source")).alias("utm_source"),
        _double("shipping_charge"), _double("cod_charge"), _double("bulk_discount"),
        scrub_short_tag(F.col("utm_campaign")).alias("utm_campaign"),
        scrub_short_tag(F.col("utm_medium")).alias("utm_medium"),
        F.col("pincode").try_cast("bigint").alias("pincode"),
        F.col("order_no").try_cast("bigint").alias("order_no"),
        F.coalesce(F.col("allocated_vendor_code"), F.lit(0).cast("bigint")).alias("allocated_vendor_code"),
        default("warehouse_code"),
        yes_flag(F.col("order_check_gstin")).alias("order_check_gstin"),
        _double("b_gmv"), _double("tax_excl_incl_ship_cod"), _double("total_cp_actual"),
        "user_aon",
        (gp.cast("double") / revenue.cast("double")).alias("gp_pct"),
        gp.cast("double").alias("gp"),
        cm.cast("double").alias("cm"),
    )


def margin_by_campaign_daily(features: DataFrame) -> DataFrame:
    """Daily revenue, gross profit and contribution margin per cleaned campaign."""
    out = features.groupBy("order_date", "utm_campaign").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("tax_excl_incl_ship_cod").alias("revenue"),
        F.sum("gp").alias("gp"), F.sum("cm").alias("cm"))
    return out.withColumn("margin_pct", F.try_divide(F.lit(100.0) * F.col("gp"), F.col("revenue")))


def margin_by_category(features: DataFrame) -> DataFrame:
    """Gross profit, margin and return-driven loss per product category."""
    return features.groupBy("c1_category", "category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("tax_excl_incl_ship_cod").alias("revenue"),
        F.sum("gp").alias("gp"), F.sum("cm").alias("cm"), F.avg("gp_pct").alias("avg_gp_pct"),
        F.count_if(F.col("cm").isNull()).alias("cm_null_lines"))


# Customer tenure bands on ``user_aon`` (days since the customer's first
# order): upper bound in days and label; older customers are "over 1 year".
TENURE_BANDS = ((30, "0-30 days"), (180, "31-180 days"), (365, "181-365 days"))


def tenure_band(days: Column) -> Column:
    """Tenure label of a customer age in days; NULL or negative ages are ``unknown``."""
    band = F.when(days.isNull() | (days < 0), F.lit("unknown"))
    for upper, label in TENURE_BANDS:
        band = band.when(days <= upper, F.lit(label))
    return band.otherwise(F.lit("over 1 year"))


def margin_by_customer_tenure(features: DataFrame) -> DataFrame:
    """Revenue, gross profit and contribution margin by customer tenure band and payment mode.

    Shows whether new customers (often bought with ad spend) earn their
    margin; a handful of bands, so the grouped result is tiny while the
    aggregation is partial per task.
    """
    return features.groupBy(tenure_band(F.col("user_aon")).alias("tenure_band"),
                            "payment_mode").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("tax_excl_incl_ship_cod").alias("revenue"),
        F.sum("gp").alias("gp"), F.sum("cm").alias("cm"), F.avg("cm").alias("avg_cm"))


def margin_by_channel(features: DataFrame) -> DataFrame:
    """Revenue, gross profit and contribution margin per marketing source and medium.

    Uses the cleaned tags of the model input (short or missing tags read
    ``unknown``), so the channels match what the model sees.
    """
    return features.groupBy("utm_source", "utm_medium").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("tax_excl_incl_ship_cod").alias("revenue"),
        F.sum("gp").alias("gp"), F.sum("cm").alias("cm"),
        F.count_if(F.col("cm") < 0).alias("loss_lines"))


def returns_by_category(margin: DataFrame, as_of) -> DataFrame:
    """Returned lines, return rate and the gross profit returns cost, per product category.

    Reads the feature build's input lines (before the dimension join, so
    repeated dimension rows do not multiply lines) with the same category
    defaults as the model input.  ``gp_lost_to_returns`` is the gross profit of
    returned lines, which the contribution margin does not count.
    """
    lines = feature_input_lines(margin, as_of)
    returned = F.col("return_flag") == 1
    gp = (F.col("tax_excl_incl_ship_cod") - F.col("total_cp_actual")).cast("double")

    def category(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(FEATURE_DEFAULTS[name])).alias(name)

    per_category = lines.groupBy(category("c1_category"), category("category")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(returned, 1)).alias("returned_lines"),
        F.sum(F.when(returned, F.col("tax_excl_incl_ship_cod").cast("double"))).alias("returned_revenue"),
        F.sum(F.when(returned, gp)).alias("gp_lost_to_returns"))
    return per_category.withColumn(
        "return_rate", F.col("returned_lines").cast("double") / F.col("lines").cast("double"))


def loss_making_skus(features: DataFrame) -> DataFrame:
    """SKUs with negative total contribution margin, worst first.

    The ranking is distributed (range partitions plus offsets), because the
    number of loss-making SKUs grows with the catalogue.  Margins are added as
    decimals, so amounts that cancel out leave no loss.
    """
    per_sku = (features.groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"), F.count("cm").alias("cm_lines"),
        F.sum(F.col("cm").cast("decimal(18,2)")).alias("cm"))
        .where(F.col("cm") < 0).withColumn("cm", F.col("cm").cast("double")))
    ranked = global_row_number(per_sku, [F.col("cm").asc(), F.col("sku").asc()], "loss_rank")
    return ranked.select("loss_rank", "sku", "lines", "cm_lines", "cm")


def vendor_margin_summary(features: DataFrame) -> DataFrame:
    """Revenue, gross profit and contribution margin per vendor code."""
    out = features.groupBy("allocated_vendor_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("b_gmv").alias("b_gmv"),
        F.sum("tax_excl_incl_ship_cod").alias("revenue"), F.sum("gp").alias("gp"),
        F.sum("cm").alias("cm"))
    return out.withColumn("gp_pct", F.try_divide(F.col("gp"), F.col("revenue")))


def sku_dimension_coverage(margin: DataFrame, dims: DataFrame, as_of) -> DataFrame:
    """Share of eligible lines and revenue whose SKU has no package dimensions.

    ``dims`` is reduced to one row per SKU first, so the join cannot multiply
    lines and the repeated-SKU count comes along for free.
    """
    per_sku = dims.groupBy("sku").agg(F.count(F.lit(1)).alias("_dims"))
    lines = eligible_margin_lines(margin, as_of).join(per_sku, "sku", "left")
    missing = F.col("_dims").isNull()
    return lines.groupBy("c1_category").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(missing).alias("missing_lines"),
        F.count_if(F.col("_dims") > 1).alias("repeated_lines"),
        F.coalesce(F.sum(F.when(missing, F.col("tax_excl_incl_ship_cod").cast("double"))),
                   F.lit(0.0)).alias("missing_revenue"))


def sku_dimension_conflicts(margin: DataFrame, dims: DataFrame, as_of) -> DataFrame:
    """SKUs listed more than once in the dimension table, and the feature rows they add.

    The feature build joins dimensions by SKU, so a SKU listed ``copies``
    times turns each of its lines into ``copies`` feature rows.
    ``measure_sets`` counts the different (length, breadth, height, weight)
    tuples listed, nulls included.  Lines are counted per SKU before the join,
    so the join only meets the few repeated SKUs.
    """
    measures = F.struct("length", "breadth", "height", "weight")
    repeated = (dims.groupBy("sku").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct(measures).alias("measure_sets"),
        F.min("weight").alias("min_weight"), F.max("weight").alias("max_weight"))
        .where(F.col("copies") > 1))
    lines_per_sku = feature_input_lines(margin, as_of).groupBy("sku").agg(
        F.count(F.lit(1)).alias("affected_lines"))
    joined = repeated.join(lines_per_sku, "sku", "left").withColumn(
        "affected_lines", F.coalesce("affected_lines", F.lit(0).cast("bigint")))
    return joined.select("sku", "copies", "measure_sets", "min_weight", "max_weight",
                         "affected_lines",
                         (F.col("affected_lines") * (F.col("copies") - 1)).alias("extra_feature_rows"))


def margin_feature_profile(margin: DataFrame, as_of) -> DataFrame:
    """Per raw margin column: eligible rows, nulls, blank strings, distinct values.

    The columns are unpivoted to (column_name, value as text) pairs, so one
    aggregation computes every profile; distinct values are counted with a
    two-level group-by, which Spark runs as partial aggregates.
    """
    lines = eligible_margin_lines(margin, as_of)
    string_cols = {f.name for f in MARGIN_LINES.fields if f.dataType.typeName() == "string"}
    pairs = lines.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"),
                 F.lit(f.name in string_cols).alias("is_text"))
        for f in MARGIN_LINES.fields])).alias("p")).select("p.*")
    per_value = pairs.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("is_text") & F.col("value").rlike(r"^\s*$")
    counted = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(blank, F.col("n"))).alias("blank"), F.count("value").alias("distinct_values"))
    # Every column keeps its row, also when no line is eligible.
    names = margin.sparkSession.createDataFrame([(f.name,) for f in MARGIN_LINES.fields], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "blank", "distinct_values")])


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def features_from(spark: SparkSession, root: str, as_of) -> DataFrame:
    return margin_features(read_table(spark, root, "margin_lines"),
                           read_table(spark, root, "sku_dims"), as_of)


def margin_features_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return features_from(spark, root, resolve_as_of(spark, root, as_of))


def margin_input_rejects_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return margin_input_rejects(read_table(spark, root, "margin_lines"),
                                resolve_as_of(spark, root, as_of))


def margin_by_campaign_daily_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return margin_by_campaign_daily(margin_features_job(spark, root, as_of))


def margin_by_category_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return margin_by_category(margin_features_job(spark, root, as_of))


def loss_making_skus_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return loss_making_skus(margin_features_job(spark, root, as_of))


def vendor_margin_summary_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return vendor_margin_summary(margin_features_job(spark, root, as_of))


def sku_dimension_coverage_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return sku_dimension_coverage(read_table(spark, root, "margin_lines"),
                                  read_table(spark, root, "sku_dims"),
                                  resolve_as_of(spark, root, as_of))


def margin_feature_profile_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return margin_feature_profile(read_table(spark, root, "margin_lines"),
                                  resolve_as_of(spark, root, as_of))


def margin_by_customer_tenure_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return margin_by_customer_tenure(margin_features_job(spark, root, as_of))


def sku_dimension_conflicts_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return sku_dimension_conflicts(read_table(spark, root, "margin_lines"),
                                   read_table(spark, root, "sku_dims"),
                                   resolve_as_of(spark, root, as_of))


def margin_by_channel_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return margin_by_channel(margin_features_job(spark, root, as_of))


def returns_by_category_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return returns_by_category(read_table(spark, root, "margin_lines"), resolve_as_of(spark, root, as_of))
