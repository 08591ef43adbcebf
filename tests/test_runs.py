"""Scheduled runs: margin run outputs agree, backfill restarts, chat ingest is rerun-safe."""

import datetime as dt

from pyspark.sql import functions as F

from kirana.plans import chat, conversions, margin, runs
from kirana.sources.tables import read_table
from tests.compare import rows_of_spark

AS_OF = "2023-12-15"
RUN_TS = "2023-12-15 06:00:00"


def _seed(spark, root, path):
    conversions.initialise_log(read_table(spark, root, "conversion_log"), path)


def test_backfill_restart_gives_the_same_log(spark, sf001, tmp_path):
    full_log, full_out = str(tmp_path / "full_log"), str(tmp_path / "full")
    _seed(spark, sf001, full_log)
    full = runs.margin_run_backfill(spark, sf001, "2023-12-13", "2023-12-15", full_out, full_log)
    part_log, part_out = str(tmp_path / "part_log"), str(tmp_path / "part")
    _seed(spark, sf001, part_log)
    runs.margin_run_backfill(spark, sf001, "2023-12-13", "2023-12-14", part_out, part_log)
    resumed = runs.margin_run_backfill(spark, sf001, "2023-12-13", "2023-12-15", part_out, part_log)
    assert rows_of_spark(resumed) == rows_of_spark(full)
    done = {r[0] for r in runs.completed_dates(spark, part_out).collect()}
    assert done == {dt.date(2023, 12, 13), dt.date(2023, 12, 14), dt.date(2023, 12, 15)}


def test_chat_ingest_in_several_runs_equals_batch(spark, sf001, tmp_path):
    exports = read_table(spark, sf001, "chat_exports")
    state = str(tmp_path / "ingest")
    first_ids = [r[0] for r in exports.select("export_id").distinct().orderBy("export_id").limit(3).collect()]
    runs.chat_incremental_ingest(spark, exports.where(F.col("export_id").isin(first_ids)), state)
    runs.chat_incremental_ingest(spark, exports, state)
    final = runs.chat_incremental_ingest(spark, exports, state)
    assert rows_of_spark(final) == rows_of_spark(chat.chat_messages(exports))


def test_margin_feature_profile_brute_force(spark, sf001):
    eligible = margin.eligible_margin_lines(read_table(spark, sf001, "margin_lines"), AS_OF).toPandas()
    got = {r.column_name: r for r in margin.margin_feature_profile_job(spark, sf001, AS_OF).collect()}
    assert set(got) == set(eligible.columns)
    for name in eligible.columns:
        col = eligible[name]
        r = got[name]
        assert r.rows == len(col)
        assert r.nulls == int(col.isna().sum())
        texts = [v for v in col if isinstance(v, str)]
        assert r.blank == sum(1 for v in texts if v.strip(" \t\n\r\f\v") == "")
        assert r.distinct_values == col.dropna().nunique()


def test_upload_file_round_trip_header_and_row_cap(spark, sf001, tmp_path):
    import csv
    import os

    upload = str(tmp_path / "upload")
    for _ in range(2):
        back = conversions.conversion_upload_file_job(spark, sf001, AS_OF, RUN_TS, upload_dir=upload,
                                                      max_rows_per_file=50)
    want = rows_of_spark(conversions.conversion_adjustments_job(spark, sf001, AS_OF, RUN_TS))
    assert back.columns == list(conversions.UPLOAD_HEADER)
    assert rows_of_spark(back) == want
    assert os.listdir(upload) == ["run_id=run-2023-12-15"]
    folder = os.path.join(upload, "run_id=run-2023-12-15")
    files = [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".csv")]
    records = 0
    for path in files:
        with open(path, newline="", encoding="utf-8") as handle:
            rows = list(csv.reader(handle))
        assert tuple(rows[0]) == conversions.UPLOAD_HEADER
        assert len(rows) - 1 <= 50
        records += len(rows) - 1
    assert records == len(want)
    assert len(files) >= len(want) // 50


def test_margin_feature_profile_without_eligible_lines(spark, sf0001):
    got = margin.margin_feature_profile_job(spark, sf0001, "2001-01-01").collect()
    assert len(got) == len(read_table(spark, sf0001, "margin_lines").columns) and all(tuple(r)[1:] == (0, 0, 0, 0) for r in got)


def test_report_run_stores_each_report_as_its_own_job_computes_it(spark, sf001, tmp_path):
    from kirana.plans import fulfilment as ff

    out = str(tmp_path / "reports")
    manifest = {r.report: (r.location, r.rows) for r in
                runs.fulfilment_report_run(spark, sf001, as_of=AS_OF, out_dir=out).collect()}
    jobs = {
        "backlog_summary": lambda: ff.backlog_summary_job(spark, sf001, AS_OF),
        "backlog_ageing": lambda: ff.backlog_ageing_job(spark, sf001, AS_OF),
        "owner_rates": lambda: ff.owner_rates_job(spark, sf001, AS_OF),
        "top_vendors": lambda: ff.top_vendors_job(spark, sf001, AS_OF),
        "report_freshness": lambda: ff.report_freshness_job(spark, sf001),
        "top_vendors_display": lambda: ff.top_vendors_display_job(spark, sf001, AS_OF),
        "owner_rates_display": lambda: ff.owner_rates_display_job(spark, sf001, AS_OF),
        "backlog_summary_display": lambda: ff.backlog_summary_display_job(spark, sf001, AS_OF),
        "backlog_ageing_display": lambda: ff.backlog_ageing_display_job(spark, sf001, AS_OF),
    }
    assert set(manifest) == set(jobs)
    for name, job in jobs.items():
        location, rows = manifest[name]
        want = job()
        stored = spark.read.parquet(location)
        assert stored.columns == want.columns
        assert rows_of_spark(stored) == rows_of_spark(want)
        assert rows == len(rows_of_spark(want))
