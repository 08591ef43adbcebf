"""What customers are worth, by the ad campaign that won them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.expressions import read_integer, scrub_short_tag
from kirana.plans.margin import has_valid_margin
from kirana.sources.tables import read_tables


def _least(*columns: str) -> Column:
    """The row with the least values of the columns, in their order; nulls come last."""
    return F.min(F.struct(*[f(c) for c in columns for f in (lambda c: F.isnull(c).alias(f"no_{c}"), F.col)]))


def placed_orders(clicks: DataFrame) -> DataFrame:
    """Each readable order number once, as its earliest booking has it."""
    orders = clicks.select(read_integer(F.col("order_no")).alias("number"), F.col("order_booked_date").alias("booked"), "customer_id", "utm_campaign")
    return (orders.where("number is not null and booked is not null").groupBy("number")
            .agg(_least("booked", "customer_id", "utm_campaign").alias("first"))
            .select("number", "first.booked", "first.customer_id", "first.utm_campaign"))


def order_margins(margin: DataFrame) -> DataFrame:
    """Contribution margin per order number over lines of any date, repeated lines once."""
    kept = F.when(F.col("return_flag") == 0, F.col("tax_excl_incl_ship_cod") - F.col("total_cp_actual")).otherwise(F.lit(0))
    lines = (margin.where(has_valid_margin()).select("line_id", read_integer(F.col("order_no")).alias("number"), (kept - F.col("freight_total")).alias("cm"))
             .where("number is not null").distinct())
    return lines.groupBy("number").agg(F.sum("cm").alias("cm"))


def customer_value_by_campaign(clicks: DataFrame, margin: DataFrame) -> DataFrame:
    """Customers, repeat customers, orders and margin per campaign of the customers' first orders.

    Lines are summed per order and orders per customer before anything is
    grouped by campaign, so each customer and order counts in one row only.
    """
    customers = (placed_orders(clicks).join(order_margins(margin), "number", "left").groupBy("customer_id")
                 .agg(_least("booked", "number", "utm_campaign").alias("first"), F.count("*").alias("orders"), F.sum("cm").alias("cm")))
    return customers.groupBy(scrub_short_tag(F.col("first.utm_campaign")).alias("utm_campaign")).agg(
        F.count("*").alias("customers"), F.count_if(F.col("orders") > 1).alias("repeat_customers"),
        F.sum("orders").alias("orders"), F.sum("cm").cast("double").alias("cm"))


def customer_value_by_campaign_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_value_by_campaign(*read_tables(spark, root, "order_clicks", "margin_lines"))
