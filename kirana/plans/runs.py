"""Scheduled runs: the daily fulfilment reports, the daily margin run, its
backfill over a date range, and the nightly chat ingest.

Each run writes its outputs as tables under one output folder and can be
rerun: tables are replaced, the conversion log replaces the run's partition,
the backfill records finished dates, and the chat ingest records ingested
export ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.expressions import as_date
from kirana.plans import chat as chat_plans
from kirana.plans import fulfilment as ff
from kirana.plans.conversions import (
    UPLOAD_MAX_ROWS_PER_FILE,
    append_to_log,
    as_timestamp,
    conversion_adjustments,
    default_run_ts,
    read_log,
    run_id_for,
    upload_rows,
)
from kirana.plans.margin import margin_features, margin_input_rejects
from kirana.plans.scoring import STAND_IN_MODEL, score_margin
from kirana.session import workspace
from kirana.sources.sinks import replace_partitions, replace_table, replace_view, write_csv
from kirana.sources.tables import read_table

REPORT_COLUMNS_NEEDED = ("order_date", "shipped_date", "cancellation_date", "line_status", "b_gmv",
                         "allocated_vendor_name", "ops_spoc_email", "mode")


def fulfilment_report_run(spark: SparkSession, root: str, as_of=None,
                          out_dir: str | None = None) -> DataFrame:
    """Build the five fulfilment reports (and their mail renderings) for one date.

    The enriched marketplace lines are computed once, pruned to the columns
    the reports read and persisted, so the snapshot is scanned and joined one
    time for all reports.  Returns one row per published table (name, location, rows).
    """
    as_of = ff.resolve_as_of(spark, root, as_of)
    out_dir = out_dir or workspace(spark, "fulfilment_reports", key=f"{root}|{as_of}")
    lines, vendors, liquidation = ff.load_inputs(spark, root)
    base = (ff.marketplace(ff.enrich_lines(lines, vendors, liquidation, as_of))
            .select(*REPORT_COLUMNS_NEEDED).persist(StorageLevel.MEMORY_AND_DISK))
    owners = ff.owners_of(spark, root)
    reports = {
        "backlog_summary": ff.backlog_summary(base, as_of),
        "backlog_ageing": ff.backlog_ageing(base, as_of),
        "owner_rates": ff.owner_rates(base, owners, as_of),
        "top_vendors": ff.top_vendors(base, as_of),
        "report_freshness": ff.report_freshness(lines),
    }
    # Every report ends in an aggregate or a top-k, so it is a handful of rows
    # (one per status, owner or listed vendor); coalescing after that last
    # shuffle writes one small file per report without narrowing the scan.
    try:
        for name, df in reports.items():
            replace_table(df.coalesce(1), f"{out_dir}/{name}")
    finally:
        base.unpersist()
    # Stored tables are read back with the schema they were written with, so
    # no reader has to infer it from the files' footers.
    schemas = {name: df.schema for name, df in reports.items()}

    def stored(name: str) -> DataFrame:
        return spark.read.schema(schemas[name]).parquet(f"{out_dir}/{name}")

    # The mail renderings are made from the stored tables, not recomputed.
    rendered = {
        "top_vendors_display": ff.top_vendors_display(stored("top_vendors")),
        "owner_rates_display": ff.owner_rates_display(stored("owner_rates")),
        "backlog_summary_display": ff.amounts_display(stored("backlog_summary")),
        "backlog_ageing_display": ff.amounts_display(stored("backlog_ageing")),
    }
    for name, df in rendered.items():
        replace_table(df.coalesce(1), f"{out_dir}/{name}")
        schemas[name] = df.schema
    manifest = None
    for name in list(reports) + list(rendered):
        part = stored(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(f"{out_dir}/{name}").alias("location"), "rows")
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest


def margin_run(spark: SparkSession, root: str, out_dir: str, log_path: str, as_of=None,
               run_ts=None, model=STAND_IN_MODEL, view: str | None = None) -> DataFrame:
    """Features -> quarantine -> scores -> adjustments -> CSV export -> log.

    The adjustments are materialised once as a table; the CSV export (in the
    upload file's column names, files capped in rows) and the log append both
    read that table, so they hold exactly the same rows.  The log partition of
    this run id is replaced, so a rerun does not duplicate.  Returns the
    adjustments; with ``view`` they are also a view of that name in this session.
    """
    as_of = ff.resolve_as_of(spark, root, as_of)
    run_ts = as_timestamp(run_ts) if run_ts is not None else default_run_ts(as_of)
    margin, dims = read_table(spark, root, "margin_lines"), read_table(spark, root, "sku_dims")
    clicks = read_table(spark, root, "order_clicks")
    features_path, rejects_path = f"{out_dir}/features", f"{out_dir}/input_rejects"
    predictions_path, adjustments_path = f"{out_dir}/predictions", f"{out_dir}/adjustments"
    def store(df: DataFrame, path: str) -> DataFrame:
        """Write ``df`` and read it back with its known schema (no footer inference)."""
        replace_table(df, path)
        return spark.read.schema(df.schema).parquet(path)

    features = store(margin_features(margin, dims, as_of), features_path)
    replace_table(margin_input_rejects(margin, as_of), rejects_path)
    predictions = store(score_margin(features, model), predictions_path)
    adjustments = store(conversion_adjustments(predictions, clicks, run_ts), adjustments_path)
    if view:
        adjustments = replace_view(adjustments, view)
    write_csv(upload_rows(adjustments), f"{out_dir}/adjustments_csv",
              max_rows_per_file=UPLOAD_MAX_ROWS_PER_FILE)
    append_to_log(adjustments, log_path, run_id_for(as_of), run_ts)
    return adjustments


def margin_run_backfill(spark: SparkSession, root: str, first, last, out_dir: str,
                        log_path: str, model=STAND_IN_MODEL) -> DataFrame:
    """Run :func:`margin_run` for every date from ``first`` to ``last``.

    Each finished date is recorded under ``out_dir/completed``; a restarted
    backfill skips recorded dates.  A date redone after a failure replaces its
    own log partition.  Returns the log after the backfill.
    """
    first, last = as_date(first), as_date(last)
    done_path = f"{out_dir}/completed"
    done = set()
    try:
        done = {r[0] for r in spark.read.schema("run_date date").parquet(done_path).collect()}
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    day = first
    while day <= last:
        if day not in done:
            margin_run(spark, root, f"{out_dir}/runs/{day.isoformat()}", log_path, as_of=day,
                       run_ts=default_run_ts(day), model=model)
            (spark.createDataFrame([(day,)], "run_date date").write.mode("append").parquet(done_path))
        day += dt.timedelta(days=1)
    return read_log(spark, log_path)


def chat_incremental_ingest(spark: SparkSession, exports: DataFrame, state_dir: str) -> DataFrame:
    """Ingest the chat exports not ingested before and return the message table.

    Messages and sessions are stored partitioned by export id, and an export
    id is recorded only after its rows are written.  A rerun after a failure
    at any point rewrites the partitions of unrecorded exports, so no message
    is lost or stored twice.
    """
    ingested_path = f"{state_dir}/ingested"
    messages_path, sessions_path = f"{state_dir}/messages", f"{state_dir}/sessions"
    try:
        ingested = spark.read.schema("export_id bigint").parquet(ingested_path)
        new = exports.join(ingested, "export_id", "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        new = exports
    new = chat_plans.distinct_exports(new).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sessions = chat_plans.session_rows(new, deduplicate=False)
        messages = chat_plans.messages_of(sessions).select(
            "export_id", "session_id", "msg_index", *chat_plans.MESSAGE_FIELDS)
        replace_partitions(messages, messages_path, ["export_id"])
        replace_partitions(sessions.drop("conversation"), sessions_path, ["export_id"])
        new.select("export_id").distinct().write.mode("append").parquet(ingested_path)
    finally:
        new.unpersist()
    schema = "session_id string, msg_index int, msgText string, msgType string, createdAt string, export_id bigint"
    return (spark.read.schema(schema).parquet(messages_path)
            .select("export_id", "session_id", "msg_index", *chat_plans.MESSAGE_FIELDS))


def chat_incremental_ingest_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or workspace(spark, "chat_ingest", key=f"{root}|v1")
    return chat_incremental_ingest(spark, read_table(spark, root, "chat_exports"), state)


def fulfilment_report_run_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return fulfilment_report_run(spark, root, as_of)


def completed_dates(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("run_date date").parquet(f"{out_dir}/completed").select(
        F.col("run_date")).distinct()
