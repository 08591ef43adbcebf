"""Connected components against a union-find, and the trained model against its baseline."""

import pytest
from pyspark.sql import functions as F

from kirana.plans import conversions, scoring
from kirana.sources.tables import read_table


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_click_components_match_union_find(spark, sf001):
    clicks = read_table(spark, sf001, "order_clicks").where(F.length("gclid") > 5)
    rows = clicks.select("customer_id", "gclid").distinct().collect()
    by_click = {}
    for r in rows:
        by_click.setdefault(r.gclid, []).append(r.customer_id)
    pairs = [(c, c) for r in rows for c in [r.customer_id]]
    for members in by_click.values():
        pairs += [(members[0], m) for m in members[1:]]
    roots = _union_find(pairs)
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    want = sorted((c, roots[c], sizes[roots[c]]) for c in roots)
    got = sorted(tuple(r) for r in conversions.click_customer_components_job(spark, sf001).collect())
    assert got == want


def test_chain_needs_several_rounds(spark):
    # Made-up chain of customers 1-2-3-4-5 linked by consecutive click ids.
    clicks = spark.createDataFrame(
        [(str(i), i, f"click-{i:04d}") for i in range(1, 6)] + [(str(i + 10), i + 1, f"click-{i:04d}") for i in range(1, 5)],
        "order_no string, customer_id bigint, gclid string").withColumn(
        "order_booked_date", F.lit(None).cast("timestamp_ntz")).withColumn(
        "utm_campaign", F.lit(None).cast("string")).withColumn("platform", F.lit("web"))
    got = {r.customer_id: (r.component_id, r.component_size)
           for r in conversions.click_customer_components(clicks).collect()}
    assert got == {i: (1, 5) for i in range(1, 6)}


def test_trained_model_beats_constant_baseline(spark, sf001, tmp_path):
    row = scoring.train_margin_model_job(spark, sf001, "2023-12-15", str(tmp_path / "model")).first()
    assert row.train_rows > 0 and row.test_rows > 0
    assert row.rmse <= row.baseline_rmse
    model = scoring.SparkMLMarginModel.load(str(tmp_path / "model"))
    features = scoring.features_from(spark, sf001, "2023-12-15")
    scored = scoring.score_margin(features, model)
    assert scored.count() == features.count()


@pytest.mark.parametrize("job,group,value,quantiles", [
    (conversions.cm_quantiles_by_category_job, "category", "cm", {"p05": 0.05, "p50": 0.5, "p95": 0.95}),
])
def test_quantiles_within_rank_tolerance(spark, sf001, job, group, value, quantiles):
    import math
    features = scoring.features_from(spark, sf001, "2023-12-15").where(F.col(value).isNotNull())
    values = {}
    for r in features.select(group, value).collect():
        values.setdefault(r[0], []).append(r[1])
    for r in job(spark, sf001, "2023-12-15").collect():
        data = sorted(values[r[group]])
        n = len(data)
        assert r.n == n
        for col, q in quantiles.items():
            target = max(1, math.ceil(q * n))
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(data) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
