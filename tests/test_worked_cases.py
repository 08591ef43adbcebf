"""Jobs on small made-up tables whose results were worked out by hand."""

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest

from kirana.plans import chat, conversions, fulfilment, margin
from kirana.sources import tables

AS_OF = "2023-12-15"
MP, OWN = "MarketPlace SKU", "Private Label SKU"


def day(text):
    return text and dt.date.fromisoformat(text)


def frame(spark, schema, rows):
    """Rows given as dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def values(df):
    """Rows with decimals as plain numbers, as a multiset."""
    return Counter(tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect())


# ordered, shipped, cancelled, status, value, source, allocation, SKU type, vendor
LINES = [
    ("2023-12-14", None, None, "Confirmed", 100, "web", "MP", MP, 1),
    ("2023-12-12", None, None, "packed", 200, "Dealer", "MP", OWN, 1),
    ("2023-12-11", None, None, "Packed", 300, None, None, MP, 2),
    ("2023-12-03", None, None, "awaiting procurement", 400, "web", "MP", "Planned Inventory SKU", 2),
    ("2023-12-15", None, None, "Confirmed", 50, "web", "NONE", MP, 1),
    ("2023-12-10", None, None, "picked", 500, "web", "MP", OWN, 1),
    ("2023-12-09", "2023-12-14", None, "Shipped", 600, "Dealer", "NONE", MP, 1),
    ("2023-12-08", None, "2023-12-14", "cancelled", 150, "web", "MP", MP, 1),
    ("2023-12-14", None, None, "Confirmed", 999, "web", "JIT", MP, 1),
    ("2023-12-14", None, None, "Confirmed", 999, "Dealer", "JIT", MP, 1),
    ("2023-11-20", "2023-11-22", None, "Delivered", 700, "web", "MP", MP, 1),
    ("2023-11-21", None, "2023-11-22", "cancelled", 100, "web", "MP", MP, 1),
    ("2023-11-25", None, None, "allocated", 200, "web", "MP", MP, 1),
    ("2023-09-01", "2023-09-03", None, "RTO", 3000, "web", "MP", MP, 2),
    ("2022-10-05", "2022-10-07", None, "Delivered", 800, "web", "MP", MP, 2),
    ("2023-12-14", None, None, "Confirmed", 999, "Dealer", None, None, 1),
]


@pytest.fixture(scope="module")
def owners(spark):
    return frame(spark, tables.SPOC_OWNERS, [{"ops_spoc_email": "a@shop.test", "spoc": "A"},
                                             {"ops_spoc_email": "b@shop.test", "spoc": "B"}])


def enriched(spark, lines):
    rows = [{"line_id": i, "order_date": day(o), "shipped_date": day(s), "cancellation_date": day(c),
             "line_status": status, "b_gmv": Decimal(gmv), "utm_source": source, "allocation_mode": mode,
             "sku_type": kind, "allocated_vendor_code": vendor, "allocated_vendor_name": f"Vendor {vendor}"}
            for i, (o, s, c, status, gmv, source, mode, kind, vendor) in enumerate(lines, 1)]
    vendors = frame(spark, tables.DEALER_MASTER, [{"vendor_code": 1, "ops_spoc_email": "A@shop.test"},
                                                  {"vendor_code": 2, "ops_spoc_email": "b@shop.test"}])
    return fulfilment.enrich_lines(frame(spark, tables.FF_LINES, rows), vendors,
                                   frame(spark, tables.LIQUIDATION_SKUS, []), AS_OF)


def test_fulfilment_modes(spark):
    modes = {r.line_id: r.mode for r in enriched(spark, LINES).collect()}
    assert {i: m for i, m in modes.items() if m != MP} == {
        2: f"{MP} -Dealer", 7: f"{MP} -Dealer", 9: "JIT/OEM", 10: "JIT/OEM -Dealer", 16: None}


def test_backlog_reports(spark):
    base = enriched(spark, LINES)
    assert values(fulfilment.backlog_summary(base, AS_OF)) == Counter([(2350, 100, 600, 150, 1700)])
    assert values(fulfilment.backlog_ageing(base, AS_OF)) == Counter([
        ("Confirmed", 100, None, None, None, None, 150), ("Packed", 200, 300, None, None, None, 500),
        ("awaiting procurement", None, None, None, None, 400, 400), ("Total", 300, 300, None, None, 400, 1050)])


def test_backlog_reports_without_lines(spark):
    base = enriched(spark, [])
    assert values(fulfilment.backlog_summary(base, AS_OF)) == Counter([(None,) * 5])
    assert values(fulfilment.backlog_ageing(base, AS_OF)) == Counter([("Total", *[None] * 6)])


def test_owner_rates_and_top_vendors(spark, owners):
    base = enriched(spark, LINES)
    assert values(fulfilment.owner_rates(base, owners, AS_OF)) == Counter([
        ("A", 69, 9, 22, None, None, None, 70, 30, 20), ("B", None, None, None, 100, 0, None, None, None, None)])
    assert values(fulfilment.top_vendors(base, AS_OF)) == Counter([
        (1, "Vendor 2", 700, 0, 0, 0, 0, 0, 0, 0, 0, 3700, 3000),
        (2, "Vendor 1", 1600, 1100, 69, 1000, 700, 70, 0, 0, 0, 2600, 1800)])


def test_age_quantiles_of_open_lines(spark):
    assert values(fulfilment.pending_age_quantiles(enriched(spark, LINES), AS_OF)) == Counter([
        (1, 3, 1, 3), (2, 2, 4, 12)])


def test_margin_measures(spark):
    # ordered, revenue, cost, returned, freight
    rows = [("2023-12-14", 200, 150, 0, 10), ("2023-11-13", 200, 150, 1, 10), ("2023-12-01", 100, 100, None, 5),
            ("2023-12-01", 100, 60, 0, None), ("2023-11-12", 200, 150, 0, 10), ("2023-12-15", 200, 150, 0, 10),
            ("2023-12-01", 100, 101, 0, 10), ("2023-12-01", 0, 0, 0, 10)]
    lines = frame(spark, tables.MARGIN_LINES, [
        {"order_date": day(d), "tax_excl_incl_ship_cod": Decimal(revenue), "total_cp_actual": Decimal(cost),
         "return_flag": returned, "freight_total": None if freight is None else Decimal(freight)}
        for d, revenue, cost, returned, freight in rows])
    features = margin.margin_features(lines, frame(spark, tables.SKU_DIMS, []), AS_OF)
    assert values(features.select("gp", "gp_pct", "cm")) == Counter([
        (50, 0.25, 40), (50, 0.25, -10), (0, 0, -5), (40, 0.4, None)])


def clicks_of(spark, rows):
    booked = dt.datetime(2023, 12, 14, 10, 20, 30, 987000)
    return frame(spark, tables.ORDER_CLICKS, [
        {"order_no": order, "gclid": click, "customer_id": customer, "utm_campaign": "spring", "order_booked_date": booked}
        for order, click, customer in rows])


def test_restated_conversion_values(spark):
    predictions = spark.createDataFrame(
        [("spring", 10.9, 1), ("spring", -4.0, 1), ("spring", 1.7, 1), ("spring", None, 2), ("spring", 5.0, 3),
         ("spring", 7.0, 4)], "utm_campaign string, predicted_cm double, order_no bigint")
    clicks = clicks_of(spark, [("001", "abcdef", 1), ("2", "ghijkl", 1), ("3", "abcde", 1), ("X4", "mnopqr", 1)])
    got = conversions.conversion_adjustments(predictions, clicks, f"{AS_OF} 06:00:00")
    booked = "2023-12-14 10:20:30+0000"
    assert values(got.select("google_click_id", "conversion_name", "conversion_time", "adjusted_value")) == Counter([
        ("abcdef", "spring", booked, 12), ("ghijkl", "spring", booked, None)])


def test_click_reach_is_exact_for_few_clicks(spark):
    clicks = clicks_of(spark, [("1", "abcdef", 7), ("2", "abcdef", 7), ("3", "ghijkl", 8), ("4", "na", 9)])
    assert values(conversions.approx_click_reach_by_campaign(clicks)) == Counter([
        ("spring", dt.date(2023, 12, 14), 3, 2, 2)])


# Made-up chats: two order numbers, one of them twice, an empty chat, and a number of ten digits.
MIDNIGHT = 1_702_512_000_000
ASKED, TOO_LONG = "123456789 or 987654321, no, 123456789", "1234567890"
CHATS = {"chatData": {
    "s1": {"createdAt": MIDNIGHT, "conversation": [
        {"msgText": "hello", "msgType": "bot", "createdAt": MIDNIGHT},
        {"msgText": ASKED, "msgType": "user", "createdAt": MIDNIGHT + 1}]},
    "s2": {"createdAt": MIDNIGHT + 86_399_999, "conversation": []},
    "s3": {"createdAt": MIDNIGHT + 86_400_000, "conversation": [
        {"msgText": TOO_LONG, "msgType": "user", "createdAt": MIDNIGHT + 86_400_000}]}}}


def test_chat_reports(spark):
    exports = frame(spark, tables.CHAT_EXPORTS, [
        {"export_id": 1, "file_name": "a.json", "exported_at": dt.datetime(2023, 12, 15), "body": json.dumps(CHATS)}])
    assert values(chat.chat_daily_volume(exports)) == Counter([
        (dt.date(2023, 12, 14), 2, 2, 1), (dt.date(2023, 12, 15), 1, 1, 0)])
    assert values(chat.chat_order_mentions(exports, clicks_of(spark, [("00123456789", "abcdef", 1)]))) == Counter([
        ("s1", 1, 123456789, True), ("s1", 1, 987654321, False)])
    assert values(chat.chat_message_length_quantiles(exports)) == Counter([
        ("bot", 1, 5, 5, 5), ("user", 2, len(ASKED), len(TOO_LONG), len(ASKED))])


def test_documents_of_a_json_lines_file_have_their_own_identity(spark, tmp_path):
    file = tmp_path / "chats.jsonl"
    file.write_text('{"chatData": {}}\n\n{"chatData": {"s1": {}}}\n', encoding="utf-8")
    first = tables.read_chat_exports(spark, str(file), whole_files=False).collect()
    assert len(first) == len({r.export_id for r in first}) == 2
    assert all(r.exported_at is not None and r.file_name.endswith("chats.jsonl") for r in first)
    with file.open("a", encoding="utf-8") as lines:
        lines.write('{"chatData": {"s2": {}}}\n')
    later = tables.read_chat_exports(spark, str(file), whole_files=False).collect()
    assert {r.export_id for r in first} < {r.export_id for r in later}
