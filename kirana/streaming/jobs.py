"""Streaming jobs: backlog summary, vendor GMV, margin totals, conversions, chat messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators.aggregates import sum_or_zero
from kirana.plans import chat as chat_plans
from kirana.plans.conversions import (
    CONVERSION_KEY,
    as_timestamp,
    conversion_adjustments,
    default_run_ts,
)
from kirana.plans.fulfilment import backlog_flow_daily, backlog_summary, enrich_lines, resolve_as_of
from kirana.plans.margin import features_from
from kirana.plans.scoring import STAND_IN_MODEL, score_margin
from kirana.session import workspace
from kirana.sources.sinks import latest_rows, write_batch_partition
from kirana.sources.tables import SCHEMAS, read_table

STATE_LAYOUT = "v1"


def table_stream(spark: SparkSession, root: str, name: str, source: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` (or of the ``source`` landing folder).

    The default source is a glob on the table's location, which accepts the
    table both as one file and as a folder of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = source or f"{root.rstrip('/')}/{name}.parque[t]"
    return reader.parquet(path)


def _state(spark: SparkSession, job: str, root: str, state_dir: str | None, *params) -> str:
    """The job's state folder: one per input location and per run parameter (such as the run date)."""
    key = "|".join([root, STATE_LAYOUT, *[str(p) for p in params]])
    return state_dir or workspace(spark, job, key=key)


def _run(query_df: DataFrame, mode: str, checkpoint: str, handler, available_now: bool) -> None:
    writer = (query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()


def _versioned_writer(target: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id:012d}")
    return handle


def _read_versions(spark: SparkSession, target: str, keys: Sequence[str], schema) -> DataFrame:
    full = schema.add("batch_id", "string") if "batch_id" not in schema.fieldNames() else schema
    return latest_rows(spark.read.schema(full).parquet(target), keys, "batch_id")


def stream_backlog_summary(spark: SparkSession, root: str, as_of=None, *, source: str | None = None,
                           state_dir: str | None = None, available_now: bool = True) -> DataFrame:
    """Keep yesterday's backlog movement current while snapshot files arrive.

    The vendor master and liquidation list are static sides of stream-static
    left joins; the summary is a global streaming aggregate in complete mode,
    rewritten as the one-row result table after every batch.
    """
    as_of = resolve_as_of(spark, root, as_of)
    state = _state(spark, "stream_backlog_summary", root, state_dir, as_of)
    lines = table_stream(spark, root, "ff_lines", source)
    enriched = enrich_lines(lines, read_table(spark, root, "dealer_master"),
                            read_table(spark, root, "liquidation_skus"), as_of)
    summary = backlog_summary(enriched, as_of)
    result = f"{state}/result"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    _run(summary, "complete", f"{state}/checkpoint", handle, available_now)
    return spark.read.schema(summary.schema).parquet(result)


def stream_vendor_gmv(spark: SparkSession, root: str, *, source: str | None = None,
                      state_dir: str | None = None, available_now: bool = True) -> DataFrame:
    """Running lines and booked GMV per vendor code and order day.

    No watermark: late rows for old order days still update their totals.
    """
    state = _state(spark, "stream_vendor_gmv", root, state_dir)
    lines = table_stream(spark, root, "ff_lines", source)
    totals = lines.groupBy("allocated_vendor_code", "order_date").agg(
        F.count(F.lit(1)).alias("lines"), sum_or_zero(F.col("b_gmv")).alias("booked_gmv"))
    target = f"{state}/result"
    _run(totals, "update", f"{state}/checkpoint", _versioned_writer(target), available_now)
    return _read_versions(spark, target, ["allocated_vendor_code", "order_date"], totals.schema)


def stream_backlog_flow_daily(spark: SparkSession, root: str, as_of=None, *, source: str | None = None,
                              state_dir: str | None = None, available_now: bool = True) -> DataFrame:
    """Keep the thirty-day flow of received, shipped and cancelled GMV current as lines arrive.

    The batch view's plan over a file stream: stream-static joins to the
    vendor master and liquidation list, one generator for the dated events and
    a streaming aggregate per day in update mode, upserted by day.
    """
    as_of = resolve_as_of(spark, root, as_of)
    state = _state(spark, "stream_backlog_flow_daily", root, state_dir, as_of)
    lines = table_stream(spark, root, "ff_lines", source)
    enriched = enrich_lines(lines, read_table(spark, root, "dealer_master"),
                            read_table(spark, root, "liquidation_skus"), as_of)
    flow = backlog_flow_daily(enriched, as_of)
    target = f"{state}/result"
    _run(flow, "update", f"{state}/checkpoint", _versioned_writer(target), available_now)
    return _read_versions(spark, target, ["day"], flow.schema)


def stream_margin_campaign_totals(spark: SparkSession, root: str, *, source: str | None = None,
                                  state_dir: str | None = None, available_now: bool = True) -> DataFrame:
    """Running revenue, cost and gross profit per order day and campaign as stored."""
    state = _state(spark, "stream_margin_campaign_totals", root, state_dir)
    lines = table_stream(spark, root, "margin_lines", source)
    revenue, cost = F.col("tax_excl_incl_ship_cod"), F.col("total_cp_actual")
    totals = lines.groupBy("order_date", "utm_campaign").agg(
        F.count(F.lit(1)).alias("lines"), sum_or_zero(revenue).alias("revenue"),
        sum_or_zero(cost).alias("cost"), sum_or_zero(revenue - cost).alias("gp"))
    target = f"{state}/result"
    _run(totals, "update", f"{state}/checkpoint", _versioned_writer(target), available_now)
    return _read_versions(spark, target, ["order_date", "utm_campaign"], totals.schema)


def stream_conversion_adjustments(spark: SparkSession, root: str, as_of=None, run_ts=None, *,
                                  model=STAND_IN_MODEL, source: str | None = None,
                                  state_dir: str | None = None,
                                  available_now: bool = True) -> DataFrame:
    """Restated conversion values as click rows arrive, against the day's predictions.

    Predictions are the static side of a stream-static join; the value per
    click, campaign and conversion time is a running streaming sum, upserted
    by key.
    """
    as_of = resolve_as_of(spark, root, as_of)
    run_ts = as_timestamp(run_ts) if run_ts is not None else default_run_ts(as_of)
    state = _state(spark, "stream_conversion_adjustments", root, state_dir, as_of, run_ts)
    predictions = score_margin(features_from(spark, root, as_of), model)
    clicks = table_stream(spark, root, "order_clicks", source)
    adjustments = conversion_adjustments(predictions, clicks, run_ts)
    target = f"{state}/result"
    _run(adjustments, "update", f"{state}/checkpoint", _versioned_writer(target), available_now)
    return _read_versions(spark, target, list(CONVERSION_KEY), adjustments.schema)


def _chat_stream(spark: SparkSession, root: str, source: str | None, state_dir: str | None,
                 available_now: bool) -> str:
    """Run the chat export stream; returns its state folder.

    Redelivered exports are dropped by a streaming de-duplication on the
    export id (its state holds one small row per export file).  Each batch's
    messages and rejects are written under the batch id, so the messages and
    rejects queries share one stream and one checkpoint.
    """
    state = _state(spark, "stream_chat", root, state_dir)
    exports = table_stream(spark, root, "chat_exports", source).dropDuplicates(["export_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch_partition(chat_plans.chat_messages(batch), f"{state}/messages", batch_id)
        write_batch_partition(chat_plans.chat_export_rejects(batch), f"{state}/rejects", batch_id)
        batch.unpersist()

    _run(exports, "append", f"{state}/checkpoint", handle, available_now)
    return state


def stream_chat_messages(spark: SparkSession, root: str, *, source: str | None = None,
                         state_dir: str | None = None, available_now: bool = True) -> DataFrame:
    """Flatten chat exports as they land; each message once across restarts."""
    state = _chat_stream(spark, root, source, state_dir, available_now)
    schema = ("export_id bigint, session_id string, msg_index int, msgText string, "
              "msgType string, createdAt string, batch_id bigint")
    return spark.read.schema(schema).parquet(f"{state}/messages").drop("batch_id")


def stream_chat_rejects(spark: SparkSession, root: str, *, source: str | None = None,
                        state_dir: str | None = None, available_now: bool = True) -> DataFrame:
    """Export files the chat stream quarantined, with the reason and the batch they arrived in.

    Shares the stream of :func:`stream_chat_messages`: after all files have
    arrived the rejected exports are those of the batch rejects report, each
    once, tagged with the micro-batch id that processed it.
    """
    state = _chat_stream(spark, root, source, state_dir, available_now)
    schema = "export_id bigint, file_name string, reason string, batch_id bigint"
    return spark.read.schema(schema).parquet(f"{state}/rejects")
