"""Each fulfilment job against its result SQL on the sf0.01 tables."""

import pytest

from kirana.plans import fulfilment as f
from kirana.plans.sql import load_sql
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

AS_OF = "2023-12-15"

JOBS = {
    "enrich_lines": f.enrich_lines_job,
    "backlog_summary": f.backlog_summary_job,
    "backlog_ageing": f.backlog_ageing_job,
    "owner_rates": f.owner_rates_job,
    "top_vendors": f.top_vendors_job,
    "owner_rates_by_month": f.owner_rates_by_month_job,
    "vendor_monthly_fulfilment": f.vendor_monthly_fulfilment_job,
    "top_vendors_per_owner": f.top_vendors_per_owner_job,
    "backlog_by_vendor": f.backlog_by_vendor_job,
    "ageing_by_owner": f.ageing_by_owner_job,
    "sla_breach_lines": f.sla_breach_lines_job,
    "sla_breach_by_owner": f.sla_breach_by_owner_job,
    "partially_shipped_orders": f.partially_shipped_orders_job,
    "backlog_by_city": f.backlog_by_city_job,
    "backlog_summary_by_owner": f.backlog_summary_by_owner_job,
    "vendor_recency": f.vendor_recency_job,
    "liquidation_backlog": f.liquidation_backlog_job,
    "payment_mix_monthly": f.payment_mix_monthly_job,
    "payment_outcomes_monthly": f.payment_outcomes_monthly_job,
    "mode_mix_daily": f.mode_mix_daily_job,
    "owner_portfolio": f.owner_portfolio_job,
    "owner_coverage": f.owner_coverage_job,
    "owner_rates_trend": f.owner_rates_trend_job,
    "backlog_flow_daily": f.backlog_flow_daily_job,
    "liquidation_discount_exposure": f.liquidation_discount_exposure_job,
    "inactive_vendor_backlog": f.inactive_vendor_backlog_job,
    "vendor_tenure_fulfilment": f.vendor_tenure_fulfilment_job,
}


def test_freshness_matches_result_sql(spark, sql_root):
    got = rows_of_spark(f.report_freshness_job(spark, sql_root))
    want = rows_of_sql(duck(sql_root), load_sql("report_freshness"))
    assert_same_rows(got, want)


def test_currency_format_golden(spark):
    df = spark.createDataFrame([(2,), (4,), (1234566,), (-1234,), (None,)], "v bigint")
    from kirana.functions.expressions import format_currency
    assert [r[0] for r in df.select(format_currency(df.v)).collect()] == [
        "₹2", "₹4", "₹1,234,566", "₹-1,234", None]


def test_ship_lead_time_brute_force(spark, sf001):
    """Per-vendor lead-time counts and quantiles against a plain Python computation."""
    import datetime as dt
    import math
    from collections import defaultdict

    as_of = dt.date(2023, 12, 15)
    lines = f.marketplace(f.enrich_lines_job(spark, sf001, AS_OF)).select(
        "allocated_vendor_code", "order_date", "shipped_date").collect()
    leads = defaultdict(list)
    negative = defaultdict(int)
    for r in lines:
        if (r.allocated_vendor_code is None or r.shipped_date is None or r.order_date is None
                or not dt.date(2023, 9, 1) <= r.order_date <= as_of - dt.timedelta(days=1)):
            continue
        days = (r.shipped_date - r.order_date).days
        if days < 0:
            negative[r.allocated_vendor_code] += 1
        else:
            leads[r.allocated_vendor_code].append(days)

    def quantile(values, q):
        ordered = sorted(values)
        return ordered[max(math.ceil(q * len(ordered)) - 1, 0)] if ordered else None

    want = sorted((v, len(leads[v]), negative[v], quantile(leads[v], 0.5), quantile(leads[v], 0.9),
                   max(leads[v]) if leads[v] else None, sum(1 for x in leads[v] if x > 11))
                  for v in set(leads) | set(negative))
    got = sorted(tuple(r) for r in f.ship_lead_time_by_vendor_job(spark, sf001, AS_OF).collect())
    assert len(got) > 0
    assert got == want


def test_completed_years_edges(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.date(2020, 12, 15),), (dt.date(2020, 12, 16),), (dt.date(2020, 2, 29),),
                                (dt.date(2023, 12, 15),), (None,)], "d date")
    got = [r[0] for r in df.select(f.completed_years(df.d, dt.date(2023, 12, 15))).collect()]
    assert got == [3, 2, 3, 0, None]


def test_vendor_recency_flags_a_vendor_with_only_earlier_orders(spark):
    import datetime as dt
    from decimal import Decimal

    from kirana.sources.tables import FF_LINES

    def line(i, vendor, day, sku_type="MarketPlace SKU", mode="mp"):
        # Made-up snapshot lines for the test.
        return (i, f"9{i:08d}", f"SKU{i}", day, None, None, dt.date(2023, 12, 14), "Packed",
                Decimal("100.00"), "web", mode, sku_type, "cod", vendor, f"Vendor {vendor}")

    rows = [
        line(1, 1, dt.date(2023, 12, 10)),                      # recent
        line(2, 1, dt.date(2023, 10, 1)),                       # earlier
        line(3, 2, dt.date(2023, 10, 20)),                      # earlier only: dormant
        line(4, 2, dt.date(2023, 9, 1)),                        # earlier only: dormant
        line(5, 3, dt.date(2023, 6, 1)),                        # before the window
        line(6, None, dt.date(2023, 12, 1)),                    # no vendor code
        line(7, 4, dt.date(2023, 12, 1), "Planned Inventory SKU", "none"),  # not marketplace
    ]
    got = {r.allocated_vendor_code: r for r in
           f.vendor_recency(spark.createDataFrame(rows, FF_LINES), AS_OF).collect()}
    assert set(got) == {1, 2}
    assert (got[1].recent_lines, got[1].earlier_lines, got[1].dormant) == (1, 1, False)
    assert (got[2].recent_lines, got[2].earlier_lines, got[2].dormant) == (0, 2, True)
    assert got[2].days_since_last_order == 56


def test_backlog_by_owner_adds_up_to_the_summary(spark, sql_root):
    from pyspark.sql import functions as F

    cols = ["order_received_today", "shipped_today", "cancelled_today", "total_pending"]
    per_owner = f.backlog_summary_by_owner_job(spark, sql_root, AS_OF).agg(
        *[F.sum(c).alias(c) for c in cols]).first()
    summary = f.backlog_summary_job(spark, sql_root, AS_OF).first()
    assert [per_owner[c] for c in cols] == [summary[c] for c in cols]
