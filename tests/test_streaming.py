"""Streaming jobs equal their batch versions after all files arrive, across a restart."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from kirana import streaming
from kirana.plans import chat, conversions, fulfilment
from kirana.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of_spark

AS_OF = "2023-12-15"
RUN_TS = "2023-12-15 06:00:00"


def _land(spark, root, name, landing, parts):
    """Split a table into ``parts`` files in a landing folder, returning their paths."""
    df = read_table(spark, root, name).withColumn("_part", F.abs(F.xxhash64(*read_table(spark, root, name).columns)) % parts)
    staged = str(landing) + "_staged"
    df.repartition(parts, "_part").write.mode("overwrite").partitionBy("_part").parquet(staged)
    files = []
    for i in range(parts):
        folder = os.path.join(staged, f"_part={i}")
        if os.path.isdir(folder):
            files += [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".parquet")]
    os.makedirs(landing, exist_ok=True)
    return files


def _deliver(files, landing, first=0):
    for i, f in enumerate(files, start=first):
        shutil.copy(f, os.path.join(landing, f"part-{i:05d}.parquet"))


@pytest.mark.parametrize("name", ["backlog", "flow", "vendor_gmv", "chat", "conversions"])
def test_stream_equals_batch_across_restart(spark, sf001, tmp_path, name):
    table = {"backlog": "ff_lines", "flow": "ff_lines", "vendor_gmv": "ff_lines", "chat": "chat_exports",
             "conversions": "order_clicks"}[name]
    landing = str(tmp_path / "landing")
    files = _land(spark, sf001, table, landing, 4)
    state = str(tmp_path / "state")
    half = len(files) // 2

    def run():
        if name == "backlog":
            return streaming.stream_backlog_summary(spark, sf001, AS_OF, source=landing, state_dir=state)
        if name == "flow":
            return streaming.stream_backlog_flow_daily(spark, sf001, AS_OF, source=landing, state_dir=state)
        if name == "vendor_gmv":
            return streaming.stream_vendor_gmv(spark, sf001, source=landing, state_dir=state)
        if name == "chat":
            return streaming.stream_chat_messages(spark, sf001, source=landing, state_dir=state)
        return streaming.stream_conversion_adjustments(spark, sf001, AS_OF, RUN_TS, source=landing,
                                                       state_dir=state)

    _deliver(files[:half], landing)
    run()
    _deliver(files[half:], landing, first=half)
    got = run()
    if name == "backlog":
        want = fulfilment.backlog_summary_job(spark, sf001, AS_OF)
    elif name == "flow":
        want = fulfilment.backlog_flow_daily_job(spark, sf001, AS_OF)
    elif name == "vendor_gmv":
        lines = read_table(spark, sf001, "ff_lines")
        want = lines.groupBy("allocated_vendor_code", "order_date").agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("b_gmv"), F.lit(0).cast("decimal(28,2)")).alias("booked_gmv"))
    elif name == "chat":
        want = chat.chat_messages_job(spark, sf001)
    else:
        want = conversions.conversion_adjustments_job(spark, sf001, AS_OF, RUN_TS)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_stream_rejects_equal_batch_rejects_with_arrival_batch(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    files = _land(spark, sf001, "chat_exports", landing, 4)
    state = str(tmp_path / "state")
    half = len(files) // 2
    _deliver(files[:half], landing)
    first = streaming.stream_chat_rejects(spark, sf001, source=landing, state_dir=state)
    first_ids = {r.export_id for r in first.collect()}
    _deliver(files[half:], landing, first=half)
    got = streaming.stream_chat_rejects(spark, sf001, source=landing, state_dir=state)
    want = chat.chat_export_rejects_job(spark, sf001)
    assert want.count() > 0
    assert_same_rows(rows_of_spark(got.drop("batch_id")), rows_of_spark(want))
    rows = got.collect()
    late = [r for r in rows if r.export_id not in first_ids]
    assert all(r.batch_id is not None for r in rows)
    if first_ids and late:
        assert max(r.batch_id for r in rows if r.export_id in first_ids) < min(r.batch_id for r in late)


@pytest.mark.parametrize("name,sql", [("vendor_gmv", "vendor_gmv_by_order_day"),
                                      ("margin_totals", "campaign_margin_totals_by_day"),
                                      ("flow", "backlog_flow_daily")])
def test_stream_matches_result_sql(spark, sf001, tmp_path, name, sql):
    from kirana.plans.sql import load_sql
    from tests.compare import duck, rows_of_sql

    state = str(tmp_path / "state")
    if name == "vendor_gmv":
        got = streaming.stream_vendor_gmv(spark, sf001, state_dir=state)
    elif name == "margin_totals":
        got = streaming.stream_margin_campaign_totals(spark, sf001, state_dir=state)
    else:
        got = streaming.stream_backlog_flow_daily(spark, sf001, AS_OF, state_dir=state)
    want = rows_of_sql(duck(sf001), load_sql(sql, as_of=AS_OF))
    assert len(want) > 0
    assert_same_rows(rows_of_spark(got), want)
