"""Status history, vendor forecast, customer value, published runs and JSON Lines exports."""

import datetime as dt

from pyspark.sql import functions as F

from kirana.plans import  customers, forecast, line_history
from kirana.plans.sql import load_sql
from kirana.sources.tables import read_table
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

AS_OF = dt.date(2023, 12, 15)


def test_status_history_equals_its_sql(spark, sql_root):
    want = rows_of_sql(duck(sql_root), load_sql("line_status_history"))
    assert_same_rows(rows_of_spark(line_history.line_status_history_job(spark, sql_root)), want)


def test_forecast_beats_last_week_and_ignores_the_tested_week(spark, sql_root):
    lines = read_table(spark, sql_root, "ff_lines")
    got = forecast.vendor_order_forecast(lines, AS_OF).collect()
    assert sum(abs(r.test_forecast - r.actual_lines) for r in got) <= sum(abs(r.baseline_lines - r.actual_lines) for r in got)
    assert all(r.test_forecast >= 0 and r.next_forecast >= 0 for r in got)
    earlier = forecast.vendor_order_forecast(lines.where(F.col("order_date") < F.lit(AS_OF - dt.timedelta(7))), AS_OF).collect()
    known = {r.allocated_vendor_code: r.test_forecast for r in earlier}
    assert all(abs(r.test_forecast - known.get(r.allocated_vendor_code, 0)) < 1e-9 for r in got)


def test_forecast_of_few_or_no_lines(spark, sf0001):
    lines = read_table(spark, sf0001, "ff_lines")
    assert forecast.vendor_order_forecast(lines.limit(0), AS_OF).count() == 0
    one = lines.where("allocated_vendor_code is not null").limit(1).withColumn("order_date", F.lit(AS_OF - dt.timedelta(1)))
    (got,) = forecast.vendor_order_forecast(one.unionByName(one), AS_OF).collect()
    assert (got.actual_lines, got.baseline_lines, got.test_forecast, got.next_forecast) == (1, 0, 0.0, 1.0)


def test_customer_value_equals_its_sql(spark, sql_root):
    want = rows_of_sql(duck(sql_root), load_sql("customer_value_by_campaign"))
    assert_same_rows(rows_of_spark(customers.customer_value_by_campaign_job(spark, sql_root)), want)
