"""Snapshot audits against result SQL and exact counts."""

import pytest
from pyspark.sql import functions as F

from kirana.plans import quality as q
from kirana.plans.sql import load_sql
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

AS_OF = "2023-12-15"

DATED = {
    "snapshot_profile": q.snapshot_profile_job,
    "dimension_key_fanout": q.dimension_key_fanout_job,
    "date_anomaly_lines": q.date_anomaly_lines_job,
}
UNDATED = {
    "status_vocabulary": q.status_vocabulary_job,
    "duplicate_lines_audit": q.duplicate_lines_audit_job,
    "orphan_vendor_lines": q.orphan_vendor_lines_job,
    "vendor_name_variants": q.vendor_name_variants_job,
    "ff_snapshot_load": q.ff_snapshot_load_job,
}


@pytest.mark.parametrize("name", sorted(DATED))
def test_dated_audit_matches_result_sql(spark, sql_root, name):
    got = rows_of_spark(DATED[name](spark, sql_root, AS_OF))
    want = rows_of_sql(duck(sql_root), load_sql(name, as_of=AS_OF))
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", sorted(UNDATED))
def test_audit_matches_result_sql(spark, sql_root, name):
    got = rows_of_spark(UNDATED[name](spark, sql_root))
    want = rows_of_sql(duck(sql_root), load_sql(name))
    assert_same_rows(got, want)


def test_snapshot_load_is_idempotent_and_keeps_other_dates(spark, sf001, tmp_path):
    lines = q.read_table(spark, sf001, "ff_lines")
    target = str(tmp_path / "snapshot")
    q.load_snapshot(lines.where(F.col("report_date") < "2023-12-14"), target)
    q.load_snapshot(lines, target)
    first = rows_of_spark(q.read_snapshot(spark, target))
    q.load_snapshot(lines, target)
    assert rows_of_spark(q.read_snapshot(spark, target)) == first
    assert len(first) == lines.distinct().count()


@pytest.mark.parametrize("job,key,cols", [
    (q.vendor_distinct_skus_approx_job, "allocated_vendor_code", ("sku", "order_no")),
    (q.daily_distinct_orders_approx_job, "order_date", ("order_no", "sku")),
])
def test_approximate_distinct_counts_are_close(spark, sf001, job, key, cols):
    lines = q.read_table(spark, sf001, "ff_lines")
    exact = lines.groupBy(key).agg(*[F.countDistinct(c).alias(f"x_{c}") for c in cols])
    got = job(spark, sf001)
    joined = got.join(exact, got[key].eqNullSafe(exact[key])).collect()
    assert len(joined) == got.count() == exact.count()
    name = {"sku": "approx_skus", "order_no": "approx_orders"}
    for c in cols:
        within = 0
        for r in joined:
            est, true = r[name[c]], r[f"x_{c}"]
            if true <= 100:
                assert est == true
            within += abs(est - true) <= 0.05 * max(true, 1)
        assert within >= 0.95 * len(joined)
