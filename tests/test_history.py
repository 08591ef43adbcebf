"""Kept tables, reports over history, and exact rates, on a few made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kirana.operators.aggregates import whole_pct
from kirana.plans import fulfilment, history, margin
from kirana.sources.tables import FF_LINES, LINE_CANCELLATIONS, MARGIN_LINES, PREDICTION_LOG

DAY = dt.date(2023, 12, 14)


def rows(spark, schema, *values):
    return spark.createDataFrame([tuple(v.get(c) for c in schema.fieldNames()) for v in values], schema)


def line(**other):
    return {"line_id": 1, "order_date": DAY, "report_date": DAY, "line_status": "Packed", "b_gmv": Decimal(100),
            "sku_type": "MarketPlace SKU", "allocation_mode": "MP", "allocated_vendor_code": 7} | other


def test_backlog_history(spark):
    lines = rows(spark, FF_LINES, line(), line(), line(line_id=2, order_date=DAY - dt.timedelta(11)), line(line_id=3, b_gmv=None, allocated_vendor_code=8),
                 line(line_id=4, line_status="packed "), line(line_id=5, sku_type="Other"))
    vendors = spark.createDataFrame([(7, "B@x"), (7, "a@x"), (7, "a@x")], "vendor_code long, ops_spoc_email string")
    owners = spark.createDataFrame([("a@x", "Zoe"), ("b@X", "Ann")], "ops_spoc_email string, spoc string")
    assert {tuple(r) for r in history.backlog_history(lines, vendors, owners).collect()} == {
        (DAY, "Ann", 2, Decimal(200), Decimal(100)), (DAY, None, 1, None, None)}


def test_cancellation_causes(spark):
    gone = {"line_status": "CANCELLED"}
    lines = rows(spark, FF_LINES, line(**gone), line(**gone), line(line_id=2, **gone), line(line_id=3, **gone, b_gmv=None), line(line_id=4))
    causes = rows(spark, LINE_CANCELLATIONS, {"line_id": 1, "cause": " Late ", "cancelled_by": "customer"},
                  {"line_id": 1, "cause": " Late ", "cancelled_by": "customer"}, {"line_id": 3, "cause": " "}, {"line_id": 4, "cause": "late"})
    assert {tuple(r) for r in history.cancellation_causes(lines, causes, "2023-12-15").collect()} == {
        ("late", "customer", 1, Decimal(100)), ("unknown", "unknown", 2, Decimal(100))}


def test_prediction_drift(spark):
    at = dt.datetime(2023, 12, 1)
    log = rows(spark, PREDICTION_LOG, {"run_id": "r", "line_id": 1, "predicted_cm": 5.0, "scored_at": at},
               {"run_id": "r", "line_id": 1, "predicted_cm": 9.0, "scored_at": at + dt.timedelta(1)},
               {"run_id": "r", "line_id": 2, "predicted_cm": 1.0, "scored_at": at}, {"run_id": "r", "line_id": 3, "predicted_cm": float("nan")})
    realised = {"tax_excl_incl_ship_cod": Decimal(20), "total_cp_actual": Decimal(8), "freight_total": Decimal(2)}
    lines = rows(spark, MARGIN_LINES, *[{"line_id": 1, "return_flag": 0} | realised] * 2, {"line_id": 2, "return_flag": 1} | realised,
                 {"line_id": 3, "return_flag": 0} | realised)
    (got,) = history.prediction_drift_by_run(log, lines).collect()
    assert (got.predictions, got.n, got.mae, got.bias) == (3, 2, 2.0, 1.0) and got.rmse == pytest.approx(5**0.5)


def test_amounts_for_the_mail(spark):
    df = spark.sql("select 'Total' status, 1234567.50BD a, 0.50BD b, -1234.00BD c, -0.40BD d, cast(null as decimal(28,2)) e")
    assert tuple(fulfilment.amounts_display(df).first()) == ("Total", "₹1,234,568", "₹0", "₹-1,234", "₹-0", None)


def test_rates_are_rounded_once(spark):
    df = spark.sql("select * from values (12.49999999996BD, 100.00BD), (12.50BD, 100.00BD), (-12.50BD, 100.00BD), (1.00BD, 0.00BD), (null, 5.00BD) as t(n, d)")
    assert [r[0] for r in df.select(whole_pct(F.col("n"), F.col("d"))).collect()] == [12, 13, -13, None, None]


def test_numbers_out_of_range_are_set_aside(spark):
    good = {"line_id": 1, "order_date": DAY, "tax_excl_incl_ship_cod": Decimal(9), "total_cp_actual": Decimal(3), "return_flag": 0,
            "freight_total": Decimal(0), "order_no": "0012", "pincode": "560001", "sku": "a"}
    lines = rows(spark, MARGIN_LINES, good, good | {"line_id": 2, "order_no": "9" * 20}, good | {"line_id": 3, "pincode": "1" * 20})
    dims = spark.createDataFrame([], "sku string, length double, breadth double, height double, weight double")
    assert {r.line_id for r in margin.margin_input_rejects(lines, "2023-12-15").collect()} == {2, 3}
    assert [r.order_no for r in margin.margin_features(lines, dims, "2023-12-15").collect()] == [12]


def test_amounts_that_cancel_out_are_no_loss(spark):
    df = spark.createDataFrame([("a", -0.1), ("a", -0.2), ("a", 0.3), ("b", -1.0)], "sku string, cm double")
    assert [(r.sku, r.cm) for r in margin.loss_making_skus(df).collect()] == [("b", -1.0)]
