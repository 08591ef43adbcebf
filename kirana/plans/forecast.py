"""Forecast of the order lines each vendor receives in the coming week.

Counts of single vendors are too sparse for a trend of their own, while the whole
market's are not.  So the market's next week is its last one times its mean weekly
growth over eight weeks, and a vendor gets its share of that: the mean of its
weekly shares, in which each older week weighs a fifth less.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.expressions import as_date
from kirana.plans.fulfilment import resolve_as_of
from kirana.sources.tables import read_table

WEEKS, OLDER_WEEK_WEIGHT = 12, 0.8


def _expected(counts: str, totals: str, last_week: int) -> Column:
    """Lines expected in the week after ``last_week`` (0: the latest), from that week and earlier ones."""
    def total(first: int, n: int) -> Column:
        return sum((F.col(totals)[last_week + i] for i in range(first, first + n)), F.lit(0.0))

    growth = F.coalesce(F.try_divide(total(0, 4), F.nullif(total(4, 4), F.lit(0.0))), F.lit(1.0))
    weights = [OLDER_WEEK_WEIGHT**i for i in range(WEEKS)]
    shares = [F.coalesce(F.try_divide(F.col(counts)[last_week + i], F.nullif(total(i, 1), F.lit(0.0))), F.lit(0.0)) * w
              for i, w in enumerate(weights)]
    used = sum((F.when(total(i, 1) > 0, w).otherwise(0.0) for i, w in enumerate(weights)), F.lit(0.0))
    share = F.coalesce(F.try_divide(sum(shares, F.lit(0.0)), F.nullif(used, F.lit(0.0))), F.lit(0.0))
    return share * total(0, 1) * F.pow(growth, F.lit(0.25))


def vendor_order_forecast(lines: DataFrame, as_of) -> DataFrame:
    """Per vendor the lines of the last two weeks and those expected in the last and the coming one.

    ``test_forecast`` is made without the week that it forecasts, so its error
    against ``actual_lines`` tells how far to trust ``next_forecast``.
    """
    as_of = as_date(as_of)
    orders = (lines.where(F.col("allocated_vendor_code").isNotNull() & (F.col("order_date") < F.lit(as_of)))
              .select("line_id", "allocated_vendor_code", "order_date").distinct())
    week = F.floor(F.date_diff(F.lit(as_of - dt.timedelta(days=1)), "order_date") / 7)
    vendors = orders.groupBy("allocated_vendor_code").agg(
        F.array(*[F.count_if(week == i) for i in range(WEEKS + 1)]).alias("counts"))
    # One row for the whole market.
    market = vendors.agg(F.array(*[F.sum(F.col("counts")[i]).cast("double") for i in range(WEEKS + 1)]).alias("totals"))
    return vendors.join(market).select(
        "allocated_vendor_code", F.col("counts")[0].alias("actual_lines"), F.col("counts")[1].alias("baseline_lines"),
        _expected("counts", "totals", 1).alias("test_forecast"), _expected("counts", "totals", 0).alias("next_forecast"))


def vendor_order_forecast_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return vendor_order_forecast(read_table(spark, root, "ff_lines"), resolve_as_of(spark, root, as_of))
