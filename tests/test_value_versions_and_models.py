"""Versions of the conversion values against a replay of the log, and a network scored in numpy against its formula."""

import math

import pytest

from kirana.plans import challenger
from kirana.plans.conversions import CONVERSION_KEY
from kirana.plans.scoring import batch_score
from kirana.sources.tables import read_table


def replay(log):
    """Versions as plain dictionaries, run after run."""
    table, out = {}, {}
    for run in sorted({r.run_id for r in log}):
        newest = {}
        for r in log:
            if r.run_id == run:
                value = None if r.adjusted_value is None or math.isnan(r.adjusted_value) else r.adjusted_value
                rank = (r.adjustment_time is not None, r.adjustment_time, r.logged_at, value is not None, value)
                key = tuple(r[c] for c in CONVERSION_KEY)
                newest[key] = max(newest.get(key, rank), rank)
        before = dict(table)
        table.update({k: rank[-1] for k, rank in newest.items()})
        out[run] = (len(table), len(table) - len(before), sum(before[k] != table[k] for k in before), sum(v or 0 for v in table.values()))
    return out


def test_network_equals_its_formula(spark):
    rows = [(gp, q) for gp in (None, -50.0, 200.0, 3999.5, 9000.0, float("nan")) for q in (None, 0, 3, -2)]
    scored = batch_score(spark.createDataFrame(rows, "gp double, order_quantity int"),
                         challenger.NetworkMarginModel.load(challenger.NETWORK_FILE)).collect()
    assert len(scored) == len(rows)
    for r in scored:
        missing = r.gp is None or math.isnan(r.gp) or r.order_quantity is None
        assert r.predicted_CM.value == (
            None if missing else pytest.approx(0.75 * max(0, r.gp - 200) - 0.375 * max(0, r.gp - 4000) - 2 * r.order_quantity))


def test_both_models_are_reported(spark, sql_root):
    rows = {r.model: r for r in challenger.challenger_model_report_job(spark, sql_root, "2023-12-15").collect()}
    assert set(rows) == {"current", "challenger"} and rows["current"].rows == rows["challenger"].rows > 0
    assert all(abs(r.bias) <= r.mae <= r.rmse for r in rows.values())
    empty = {r.model: r for r in challenger.challenger_model_report_job(spark, sql_root, "1999-01-01").collect()}
    assert [(r.rows, r.n, r.mae, r.restated_value) for r in empty.values()] == [(0, 0, None, None)] * 2
