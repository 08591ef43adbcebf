"""Margin, scoring and conversion jobs against their result SQL on sf0.01."""

import pytest

from kirana.plans import conversions as c
from kirana.plans import margin as m
from kirana.plans import scoring as s
from kirana.plans.sql import load_sql
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

AS_OF = "2023-12-15"
RUN_TS = "2023-12-15 06:00:00"
PLAIN = {
    "conversion_log_latest": c.conversion_log_latest_job,
    "conversion_log_rerun_audit": c.conversion_log_rerun_audit_job,
    "conversion_log_run_totals": c.conversion_log_run_totals_job,
    "campaign_value_by_run": c.campaign_value_by_run_job,
    "click_order_key_quality": c.click_order_key_quality_job,
}


@pytest.mark.parametrize("name", sorted(PLAIN))
def test_log_job_matches_result_sql(spark, sql_root, name):
    got = rows_of_spark(PLAIN[name](spark, sql_root))
    want = rows_of_sql(duck(sql_root), load_sql(name))
    assert_same_rows(got, want)


def test_tenure_band_edges(spark):
    df = spark.createDataFrame([(None,), (-5,), (0,), (30,), (31,), (180,), (181,), (365,), (366,)],
                               "d bigint")
    assert [r[0] for r in df.select(m.tenure_band(df.d)).collect()] == [
        "unknown", "unknown", "0-30 days", "0-30 days", "31-180 days", "31-180 days",
        "181-365 days", "181-365 days", "over 1 year"]


def test_platform_values_add_up_to_the_restatement(spark, sf001):
    from pyspark.sql import functions as F

    by_platform = c.conversion_value_by_platform_job(spark, sf001, AS_OF)
    total = by_platform.agg(F.sum("restated_value")).first()[0]
    restated = c.conversion_adjustments_job(spark, sf001, AS_OF, RUN_TS).agg(F.sum("adjusted_value")).first()[0]
    assert total == restated and total > 0
