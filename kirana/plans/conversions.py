"""Ad-conversion value restatements and the conversion log.

Predicted contribution margin of each scored order is paired with the ad
click that produced the order (order numbers matched as integers) and summed
per click, campaign and conversion time into a restated conversion value.  The
restatements are appended to a log partitioned by run id, where a rerun of the
same run replaces its rows.  The remaining jobs read the log (latest value per
conversion, rerun audit, current-value merge) and check click data quality.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.expressions import (
    as_date,
    clamp_value,
    is_integer_text,
    null_safe_join_condition,
    read_integer,
    utc_stamp,
    utc_stamp_literal,
)
from kirana.operators.graph import connected_components
from kirana.plans.fulfilment import resolve_as_of
from kirana.plans.margin import features_from
from kirana.plans.quality import approx_distinct
from kirana.plans.scoring import STAND_IN_MODEL, batch_score, score_margin
from kirana.session import workspace
from kirana.sources.sinks import read_csv_export, replace_partition, replace_partitions, write_csv
from kirana.sources.tables import CONVERSION_LOG, read_table

CONVERSION_KEY = ("google_click_id", "conversion_name", "conversion_time")
ADJUSTMENT_COLUMNS = ("google_click_id", "conversion_name", "conversion_time", "adjustment_time",
                      "adjustmenttype", "adjusted_value", "adjusted_value_currency")
LOG_COLUMNS = tuple(CONVERSION_LOG.fieldNames())
MIN_CLICK_ID_LENGTH = 6
# Header of the conversion-adjustment upload file, in file order; each name is
# the upload's name for the adjustment column at the same place.
UPLOAD_HEADER = ("Google_Click_ID", "Conversion_Name", "Conversion_Time", "Adjustment_Time",
                 "AdjustmentType", "Adjusted_Value", "Adjusted_Value_Currency")
UPLOAD_SCHEMA = ("Google_Click_ID string, Conversion_Name string, Conversion_Time string, "
                 "Adjustment_Time string, AdjustmentType string, Adjusted_Value bigint, "
                 "Adjusted_Value_Currency string")
UPLOAD_MAX_ROWS_PER_FILE = 100_000
SCHEDULED_HOUR = 6


def default_run_ts(as_of: dt.date) -> dt.datetime:
    """The daily run's timestamp: 06:00 on the run date."""
    return dt.datetime.combine(as_of, dt.time(SCHEDULED_HOUR))


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def run_id_for(as_of) -> str:
    return f"run-{as_date(as_of).isoformat()}"


def valid_clicks(clicks: DataFrame) -> DataFrame:
    """Click rows with a real click id (placeholders and empty ids are shorter)."""
    return clicks.where(F.length("gclid") >= MIN_CLICK_ID_LENGTH)


def click_order_pairs(predictions: DataFrame, clicks: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every (scored line, valid click row) pair of the same integer order number.

    The pairs the restated values are summed from; ``extra`` click columns
    are carried along.  Order numbers that do not read as integers pair with
    nothing, and repeated click rows pair once each.
    """
    c = (valid_clicks(clicks)
         .select(F.col("gclid").alias("google_click_id"),
                 read_integer(F.col("order_no")).alias("_order"),
                 utc_stamp(F.col("order_booked_date")).alias("conversion_time"), *extra)
         .where(F.col("_order").isNotNull()))
    p = (predictions.select(F.col("utm_campaign").alias("conversion_name"), "predicted_cm",
                            F.col("order_no").cast("bigint").alias("_order"))
         .where(F.col("_order").isNotNull()))
    return p.join(c, "_order")


def conversion_adjustments(predictions: DataFrame, clicks: DataFrame, run_ts) -> DataFrame:
    """Restated value per click, campaign and conversion time.

    Each line's predicted margin is clamped first (at least 1, else its floor)
    and then summed, so a loss-making line still adds 1.  Order numbers that do
    not read as integers pair with nothing.
    """
    run_ts = as_timestamp(run_ts)
    pairs = click_order_pairs(predictions, clicks)
    sums = pairs.groupBy(*CONVERSION_KEY).agg(
        F.sum(clamp_value(F.col("predicted_cm"))).alias("adjusted_value"))
    return sums.select(
        "google_click_id", "conversion_name", "conversion_time",
        utc_stamp_literal(run_ts).alias("adjustment_time"),
        F.lit("RESTATE").alias("adjustmenttype"), F.col("adjusted_value").cast("bigint"),
        F.lit("INR").alias("adjusted_value_currency"))


def conversion_value_by_platform(predictions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Restated value per booking platform and campaign, from the same pairs as the restatement.

    Splits what :func:`conversion_adjustments` uploads by the platform each
    clicked order was booked on, so the values over all platforms add up to
    the run's total restated value.
    """
    pairs = click_order_pairs(predictions, clicks, ("platform",))
    return pairs.groupBy("platform", "conversion_name").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.countDistinct("google_click_id").alias("clicks"),
        F.countDistinct("_order").alias("orders"),
        F.sum("predicted_cm").alias("predicted_cm"),
        F.sum(clamp_value(F.col("predicted_cm"))).cast("bigint").alias("restated_value"))


# ---------------------------------------------------------------------------
# The upload file
# ---------------------------------------------------------------------------

def upload_rows(adjustments: DataFrame) -> DataFrame:
    """The restated values under the upload file's column names and order."""
    return adjustments.select(*[F.col(c).alias(h) for c, h in zip(ADJUSTMENT_COLUMNS, UPLOAD_HEADER)])


def write_upload_file(adjustments: DataFrame, upload_dir: str, run_id: str,
                      max_rows_per_file: int | None = UPLOAD_MAX_ROWS_PER_FILE) -> str:
    """Write one run's upload file set under ``<upload_dir>/run_id=<run_id>``.

    Every task writes its own CSV part files with the header, and no file
    holds more than ``max_rows_per_file`` rows, so each file can be uploaded
    on its own and the write never funnels through one task.  A rerun of the
    same run replaces its folder.  Returns the run's folder.
    """
    path = f"{upload_dir.rstrip('/')}/run_id={run_id}"
    write_csv(upload_rows(adjustments), path, max_rows_per_file=max_rows_per_file)
    return path


def read_upload_file(spark: SparkSession, path: str) -> DataFrame:
    """Read back one run's upload file set."""
    return read_csv_export(spark, path, UPLOAD_SCHEMA)


# ---------------------------------------------------------------------------
# The conversion log
# ---------------------------------------------------------------------------

def log_rows(adjustments: DataFrame, run_id: str, logged_at) -> DataFrame:
    """This run's adjustments in the log layout."""
    return adjustments.select(
        F.lit(run_id).alias("run_id"), "google_click_id", "conversion_name", "conversion_time",
        "adjustment_time", "adjustmenttype", F.col("adjusted_value").cast("double"),
        "adjusted_value_currency",
        F.lit(as_timestamp(logged_at)).cast("timestamp_ntz").alias("logged_at"))


def initialise_log(history: DataFrame, log_path: str) -> None:
    """Store existing log rows as a run-id-partitioned log table."""
    replace_partitions(history.select(*LOG_COLUMNS), log_path, ["run_id"])


def append_to_log(adjustments: DataFrame, log_path: str, run_id: str, logged_at) -> None:
    """Write this run's adjustments as partition ``run_id``; a rerun replaces them."""
    replace_partition(log_rows(adjustments, run_id, logged_at), log_path, "run_id", run_id)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(CONVERSION_LOG).parquet(log_path).select(*LOG_COLUMNS)


def conversion_log_latest(log: DataFrame) -> DataFrame:
    """Latest logged value per conversion: greatest adjustment time, then logged time,
    then run id, then value.  One partial-aggregated pass over the log."""
    best = F.max(F.struct("adjustment_time", "logged_at", "run_id", "adjusted_value")).alias("_best")
    per_key = log.groupBy(*CONVERSION_KEY).agg(best, F.count(F.lit(1)).alias("uploads"))
    return per_key.select(*CONVERSION_KEY, "_best.run_id", "_best.adjustment_time",
                          "_best.adjusted_value", "uploads")


def conversion_log_rerun_audit(log: DataFrame) -> DataFrame:
    """Per run: rows, conversions, conversions uploaded more than once, logged times."""
    per_key = log.groupBy("run_id", *CONVERSION_KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.min("logged_at").alias("_first"),
        F.max("logged_at").alias("_last"))
    return per_key.groupBy("run_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("conversions"),
        F.count_if(F.col("_n") > 1).alias("duplicated"),
        F.min("_first").alias("first_logged"), F.max("_last").alias("last_logged"))


def conversion_log_run_totals(log: DataFrame) -> DataFrame:
    """Per logged run: conversions, campaigns and the value it uploaded, rerun copies removed.

    Within a run each conversion counts once, with its latest logged copy
    (greatest adjustment time, then logged time, then value); ``rerun_copies``
    is the number of rows dropped that way.  Two partial-aggregated passes.
    """
    best = F.max(F.struct("adjustment_time", "logged_at", "adjusted_value")).alias("_best")
    per_key = log.groupBy("run_id", *CONVERSION_KEY).agg(best, F.count(F.lit(1)).alias("_n"))
    value = F.col("_best.adjusted_value")
    return per_key.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.countDistinct("conversion_name").alias("campaigns"),
        F.sum(value).alias("total_value"), F.avg(value).alias("avg_value"),
        F.max(value).alias("max_value"),
        (F.sum("_n") - F.count(F.lit(1))).alias("rerun_copies"))


def campaign_value_by_run(log: DataFrame) -> DataFrame:
    """Conversions and uploaded value per logged run and campaign, rerun copies counted once.

    The per-campaign trend of what each daily run restated; within a run a
    conversion's latest logged copy counts (as in :func:`conversion_log_run_totals`).
    """
    best = F.max(F.struct("adjustment_time", "logged_at", "adjusted_value")).alias("_best")
    per_key = log.groupBy("run_id", *CONVERSION_KEY).agg(best)
    value = F.col("_best.adjusted_value")
    return per_key.groupBy("run_id", "conversion_name").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.countDistinct("google_click_id").alias("clicks"),
        F.sum(value).alias("total_value"))


def conversion_value_upsert(latest: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Current value of every conversion after merging this run by key.

    Keys compare null-safely.  Merging the same run again yields the same rows.
    """
    current = latest.select(*CONVERSION_KEY, "adjustment_time", "adjusted_value",
                            F.lit("log").alias("source"))
    new = adjustments.select(*CONVERSION_KEY, "adjustment_time",
                             F.col("adjusted_value").cast("double"), F.lit("run").alias("source"))
    keys = new.select(*CONVERSION_KEY)
    kept = current.join(keys, null_safe_join_condition(current, keys, CONVERSION_KEY), "left_anti")
    return kept.unionByName(new)


def adjustment_delta_vs_log(adjustments: DataFrame, latest: DataFrame) -> DataFrame:
    """This run's values next to the latest logged value of the same conversion."""
    new = adjustments.select(*CONVERSION_KEY, F.col("adjusted_value").cast("double").alias("new_value"))
    old = latest.select(*[F.col(k).alias(f"_l_{k}") for k in CONVERSION_KEY],
                        F.col("adjusted_value").alias("logged_value"), F.lit(True).alias("_found"))
    cond = None
    for k in CONVERSION_KEY:
        part = new[k].eqNullSafe(old[f"_l_{k}"])
        cond = part if cond is None else cond & part
    joined = new.join(old, cond, "left")
    status = (F.when(F.col("_found").isNull(), F.lit("new"))
              .when(F.col("new_value").eqNullSafe(F.col("logged_value")), F.lit("unchanged"))
              .otherwise(F.lit("changed")))
    return joined.select(*CONVERSION_KEY, "new_value", "logged_value", status.alias("status"))


# ---------------------------------------------------------------------------
# Click and campaign views
# ---------------------------------------------------------------------------

def campaign_value_report(features: DataFrame, adjustments: DataFrame, model=STAND_IN_MODEL) -> DataFrame:
    """Per campaign: actual and predicted margin, clicks restated and restated value."""
    scored = batch_score(features, model)
    per_campaign = scored.groupBy("utm_campaign").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("cm").alias("actual_cm"),
        F.sum("predicted_CM.value").alias("predicted_cm"))
    restated = adjustments.groupBy(F.col("conversion_name").alias("utm_campaign")).agg(
        F.countDistinct("google_click_id").alias("clicks"),
        F.sum("adjusted_value").alias("restated_value"))
    return per_campaign.join(restated, "utm_campaign", "left").select(
        "utm_campaign", "lines", "actual_cm", "predicted_cm",
        F.coalesce("clicks", F.lit(0).cast("bigint")).alias("clicks"),
        F.col("restated_value").cast("bigint"))


def click_match_audit(features: DataFrame, clicks: DataFrame) -> DataFrame:
    """One row: scored orders, orders that found a click, valid clicks, clicks with
    several orders, and click rows whose order number cannot be read.

    The five figures come from separate aggregates tagged by name and folded
    into one row by a final aggregate (no joins between single-row results).
    """
    valid = valid_clicks(clicks).select("gclid", read_integer(F.col("order_no")).alias("_order"))
    scored = features.select(F.col("order_no").alias("_order")).where(F.col("_order").isNotNull()).distinct()
    click_orders = valid.where(F.col("_order").isNotNull()).select("_order").distinct()
    matched = scored.join(click_orders, "_order", "left_semi")
    multi = (valid.where(F.col("_order").isNotNull()).groupBy("gclid")
             .agg(F.countDistinct("_order").alias("_n")).where(F.col("_n") > 1))

    def tagged(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("v")).select(F.lit(name).alias("k"), "v")

    parts = (tagged(scored, "scored_orders")
             .unionByName(tagged(matched, "matched_orders"))
             .unionByName(tagged(valid.select("gclid").distinct(), "valid_clicks"))
             .unionByName(tagged(multi, "multi_order_clicks"))
             .unionByName(tagged(clicks.where(~is_integer_text(F.col("order_no"))),
                                 "unreadable_click_orders")))
    names = ("scored_orders", "matched_orders", "valid_clicks", "multi_order_clicks",
             "unreadable_click_orders")
    return parts.agg(*[F.max(F.when(F.col("k") == n, F.col("v"))).alias(n) for n in names])


def click_order_key_quality(clicks: DataFrame) -> DataFrame:
    """Click order numbers that cannot be read, or read as the same integer as another."""
    per_text = clicks.groupBy("order_no").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "order_value", read_integer(F.col("order_no")))
    readable = per_text.where(F.col("order_value").isNotNull())
    shared = (readable.groupBy("order_value").agg(F.count(F.lit(1)).alias("_texts"))
              .where(F.col("_texts") > 1).select("order_value"))
    collisions = readable.join(shared, "order_value", "left_semi").withColumn("problem", F.lit("collision"))
    unreadable = per_text.where(F.col("order_value").isNull()).withColumn("problem", F.lit("unreadable"))
    cols = ("order_no", "order_value", "problem", "rows")
    return collisions.select(*cols).unionByName(unreadable.select(*cols))


def approx_click_reach_by_campaign(clicks: DataFrame) -> DataFrame:
    """Approximate distinct clicks and customers per campaign and booking day."""
    rows = valid_clicks(clicks).where(F.col("order_booked_date").isNotNull())
    return rows.groupBy("utm_campaign", F.to_date("order_booked_date").alias("booked_on")).agg(
        F.count(F.lit(1)).alias("orders"), approx_distinct("gclid").alias("approx_clicks"),
        approx_distinct("customer_id").alias("approx_customers"))


def click_customer_components(clicks: DataFrame) -> DataFrame:
    """Customers linked through shared click ids, grouped into connected components."""
    edges = (valid_clicks(clicks).select(F.col("customer_id").alias("node"),
                                         F.col("gclid").alias("link"))
             .where(F.col("node").isNotNull()).distinct())
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("component_id"),
        "component_size")


def cm_quantiles_by_category(features: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles of contribution margin per category."""
    qs = (0.05, 0.25, 0.5, 0.75, 0.95)
    rows = features.where(F.col("cm").isNotNull())
    per_cat = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("cm", list(qs), accuracy).alias("_q"))
    names = ("p05", "p25", "p50", "p75", "p95")
    return per_cat.select("category", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def run_parameters(spark: SparkSession, root: str, as_of, run_ts) -> tuple[dt.date, dt.datetime]:
    """Run date and time, by default those after the snapshot's newest report date."""
    as_of = resolve_as_of(spark, root, as_of)
    return as_of, as_timestamp(run_ts) if run_ts is not None else default_run_ts(as_of)


def adjustments_from(spark: SparkSession, root: str, as_of, run_ts, model=STAND_IN_MODEL) -> DataFrame:
    predictions = score_margin(features_from(spark, root, as_of), model)
    return conversion_adjustments(predictions, read_table(spark, root, "order_clicks"), run_ts)


def conversion_adjustments_job(spark: SparkSession, root: str, as_of=None, run_ts=None,
                               model=STAND_IN_MODEL) -> DataFrame:
    as_of, run_ts = run_parameters(spark, root, as_of, run_ts)
    return adjustments_from(spark, root, as_of, run_ts, model)


def conversion_log_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return conversion_log_latest(read_table(spark, root, "conversion_log"))


def conversion_log_rerun_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return conversion_log_rerun_audit(read_table(spark, root, "conversion_log"))


def conversion_log_run_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return conversion_log_run_totals(read_table(spark, root, "conversion_log"))


def campaign_value_by_run_job(spark: SparkSession, root: str) -> DataFrame:
    return campaign_value_by_run(read_table(spark, root, "conversion_log"))


def conversion_value_upsert_job(spark: SparkSession, root: str, as_of=None, run_ts=None) -> DataFrame:
    as_of, run_ts = run_parameters(spark, root, as_of, run_ts)
    latest = conversion_log_latest(read_table(spark, root, "conversion_log"))
    return conversion_value_upsert(latest, adjustments_from(spark, root, as_of, run_ts))


def adjustment_delta_vs_log_job(spark: SparkSession, root: str, as_of=None, run_ts=None) -> DataFrame:
    as_of, run_ts = run_parameters(spark, root, as_of, run_ts)
    latest = conversion_log_latest(read_table(spark, root, "conversion_log"))
    return adjustment_delta_vs_log(adjustments_from(spark, root, as_of, run_ts), latest)


def campaign_value_report_job(spark: SparkSession, root: str, as_of=None, run_ts=None) -> DataFrame:
    as_of, run_ts = run_parameters(spark, root, as_of, run_ts)
    return campaign_value_report(features_from(spark, root, as_of),
                                 adjustments_from(spark, root, as_of, run_ts))


def click_match_audit_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return click_match_audit(features_from(spark, root, as_of), read_table(spark, root, "order_clicks"))


def click_order_key_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return click_order_key_quality(read_table(spark, root, "order_clicks"))


def approx_click_reach_by_campaign_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_click_reach_by_campaign(read_table(spark, root, "order_clicks"))


def click_customer_components_job(spark: SparkSession, root: str) -> DataFrame:
    return click_customer_components(read_table(spark, root, "order_clicks"))


def cm_quantiles_by_category_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return cm_quantiles_by_category(features_from(spark, root, resolve_as_of(spark, root, as_of)))


def conversion_upload_file_job(spark: SparkSession, root: str, as_of=None, run_ts=None,
                               upload_dir: str | None = None,
                               max_rows_per_file: int | None = UPLOAD_MAX_ROWS_PER_FILE) -> DataFrame:
    """Write this run's restated values as upload files and return the rows read back.

    By default the files go to a folder keyed by ``root`` under the shared
    folder, one sub-folder per run id.
    """
    as_of, run_ts = run_parameters(spark, root, as_of, run_ts)
    target = upload_dir or workspace(spark, "conversion_upload", key=root)
    path = write_upload_file(adjustments_from(spark, root, as_of, run_ts), target,
                             run_id_for(as_of), max_rows_per_file)
    return read_upload_file(spark, path)


def conversion_value_by_platform_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, root, as_of)
    return conversion_value_by_platform(score_margin(features_from(spark, root, as_of)),
                                        read_table(spark, root, "order_clicks"))
