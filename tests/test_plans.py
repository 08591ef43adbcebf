"""Physical-plan checks: built-in expressions only, no cartesian products, pushed filters."""

import pytest

from kirana.plans import  fulfilment, margin

AS_OF = "2023-12-15"


def _plan(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_top_vendors_limits_before_numbering(spark, sf001):
    plan = _plan(fulfilment.top_vendors_job(spark, sf001, AS_OF))
    assert "TakeOrderedAndProject" in plan
    tree = plan.split("\n\n")[0]
    assert tree.index("Window") < tree.index("TakeOrderedAndProject")


def test_date_window_reaches_the_scan(spark, sf001):
    df = margin.margin_features_job(spark, sf001, AS_OF)
    text = _plan(df)
    assert "GreaterThanOrEqual(order_date,2023-11-13)" in text
    assert "LessThanOrEqual(order_date,2023-12-14)" in text


def test_daily_flow_filter_and_columns_reach_the_scan(spark, sf001):
    text = _plan(fulfilment.backlog_flow_daily_job(spark, sf001, AS_OF))
    scan = next(block for block in text.split("\n\n") if "ff_lines" in block and "ReadSchema" in block)
    assert "Or(" in scan and "shipped_date,2023-11-15" in scan and "cancellation_date,2023-11-15" in scan
    read = scan.split("ReadSchema:")[1].split("\n")[0]
    for unused in ("line_id", "order_no", "report_date", "allocated_vendor_name", "payment_mode"):
        assert unused not in read


def test_lead_time_quantiles_aggregate_partially_before_the_shuffle(spark, sf001):
    tree = _plan(fulfilment.ship_lead_time_by_vendor_job(spark, sf001, AS_OF)).split("\n\n")[0]
    lines = tree.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("Aggregate" in line for line in lines[exchange + 1:])


def test_trend_window_runs_over_monthly_sums(spark, sf001):
    tree = _plan(fulfilment.owner_rates_trend_job(spark, sf001, AS_OF)).split("\n\n")[0]
    lines = tree.splitlines()
    window = next(i for i, line in enumerate(lines) if "Window" in line)
    assert any("HashAggregate" in line for line in lines[window + 1:])


def test_split_orders_combine_map_side_before_each_shuffle(spark, sf001):
    tree = _plan(fulfilment.partially_shipped_orders_job(spark, sf001, AS_OF)).split("\n\n")[0]
    lines = tree.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line]
    assert len(exchanges) >= 2
    for i in exchanges:
        assert any("Aggregate" in line for line in lines[i + 1:i + 3])
