"""One view per vendor: four-month fulfilment performance next to 32-day margin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.expressions import as_date, months_back
from kirana.operators.aggregates import pct
from kirana.plans import fulfilment as ff
from kirana.plans.margin import features_from, vendor_margin_summary


def vendor_scorecard(monthly: DataFrame, margin_summary: DataFrame, as_of) -> DataFrame:
    """Full outer join of per-vendor fulfilment (run month and three before) and margin.

    ``monthly`` is :func:`kirana.plans.fulfilment.vendor_monthly_fulfilment`;
    ``margin_summary`` is :func:`kirana.plans.margin.vendor_margin_summary`,
    where vendor code 0 stands for lines without a vendor.
    """
    as_of = as_date(as_of)
    fulfil = (monthly.where(F.col("month").between(F.lit(months_back(as_of, 3)), F.lit(months_back(as_of, 0))))
              .groupBy(F.col("allocated_vendor_code").alias("vendor_code"))
              .agg(F.sum("booked_gmv").cast("decimal(28,2)").alias("booked_gmv"),
                   F.sum("shipped_gmv").cast("decimal(28,2)").alias("shipped_gmv")))
    fulfil = fulfil.withColumn("ff_rate", pct(F.col("shipped_gmv"), F.col("booked_gmv")))
    margin = margin_summary.select(F.col("allocated_vendor_code").alias("vendor_code"), "gp", "cm")
    return fulfil.join(margin, "vendor_code", "full_outer").select(
        "vendor_code", "booked_gmv", "shipped_gmv", "ff_rate", "gp", "cm")


def vendor_scorecard_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = ff.resolve_as_of(spark, root, as_of)
    monthly = ff.vendor_monthly_fulfilment(ff.enriched_from(spark, root, as_of))
    return vendor_scorecard(monthly, vendor_margin_summary(features_from(spark, root, as_of)), as_of)
