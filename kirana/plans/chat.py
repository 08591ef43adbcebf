"""Flattening chat-widget exports into session and message tables.

An export body is one JSON document ``{"chatData": {session_id: {createdAt,
sessionStartTime, sessionEndTime, conversation: [{msgText, msgType,
createdAt}, ...]}}}``.  Documents, sessions and messages are parsed one inside
the other with ``from_json``, so an entry that is no object costs only itself:
it gives a row whose fields are NULL.  Leaves are strings, so numbers keep their
JSON text.  A session key repeated inside one document keeps its last entry;
this is resolved inside the row (sort the entries by key and position, keep the
last of each key), so no shuffle is needed.  Identical export rows are delivered
sometimes twice and count once; only rows of repeated ids are shuffled for that.

Per-session statistics and reply delays are computed from the conversation
array inside the session row, again without exploding and regrouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions.expressions import epoch_ms, read_integer, utc_day_of_epoch_ms
from kirana.sources.sinks import write_csv
from kirana.sources.tables import read_table

MESSAGE = T.StructType([T.StructField(n, T.StringType()) for n in ("msgText", "msgType", "createdAt")])
SESSION = T.StructType([
    T.StructField("createdAt", T.StringType()),
    T.StructField("sessionStartTime", T.StringType()),
    T.StructField("sessionEndTime", T.StringType()),
    T.StructField("conversation", T.ArrayType(T.StringType())),
])
DOCUMENT = T.StructType([T.StructField("chatData", T.MapType(T.StringType(), T.StringType()))])
# Strict JSON: no single quotes and no NaN / Infinity literals.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

SESSION_FIELDS = ("createdAt", "sessionStartTime", "sessionEndTime", "conversation")
MESSAGE_FIELDS = ("msgText", "msgType", "createdAt")
TIME_FIELDS = ("createdAt", "sessionStartTime", "sessionEndTime")


def distinct_exports(exports: DataFrame) -> DataFrame:
    """Each export row once (redelivered files are identical rows)."""
    repeated = exports.groupBy("export_id").count().where("count > 1").select(F.col("export_id").alias("_again"))
    same = exports["export_id"].eqNullSafe(repeated["_again"])
    again = exports.join(repeated, same, "left_semi")
    return exports.join(repeated, same, "left_anti").unionByName(
        again.dropDuplicates(["export_id", "file_name", "exported_at", "body"]))


def _validity(body: Column) -> tuple[Column, Column]:
    # As the only item of an array, a body cannot hide text after the document.
    items = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(T.StringType()), JSON_OPTIONS)
    valid_json = F.coalesce(F.size(items) == 1, F.lit(False))
    chat_object = F.json_object_keys(F.get_json_object(body, "$.chatData")).isNotNull()
    return valid_json, chat_object


def classify_exports(exports: DataFrame) -> DataFrame:
    """Export rows with ``reason``: NULL for flattenable documents, else why not."""
    valid_json, chat_object = _validity(F.col("body"))
    reason = (F.when(~valid_json, F.lit("malformed_json"))
              .when(~chat_object, F.lit("no_chat_data")))
    return exports.withColumn("reason", reason)


def chat_export_rejects(exports: DataFrame) -> DataFrame:
    """Distinct export rows that cannot be flattened, with the reason."""
    return (classify_exports(distinct_exports(exports)).where(F.col("reason").isNotNull())
            .select("export_id", "file_name", "reason"))


def session_rows(exports: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One row per (export, session key) with its fields and conversation array.

    ``session_pos`` is the position of the kept entry in the document.  Rows
    keep the export's ``exported_at`` for version selection.
    """
    docs = distinct_exports(exports) if deduplicate else exports
    docs = classify_exports(docs).where(F.col("reason").isNull())
    parsed = docs.select("export_id", "exported_at",
                         F.from_json("body", DOCUMENT, JSON_OPTIONS)["chatData"].alias("chat"))
    entries = F.transform(F.map_entries("chat"), lambda e, i: F.struct(
        e["key"].alias("k"), i.alias("i"), e["value"].alias("v")))
    # Each step is a column of its own, so that the list is built once per document.
    ordered = parsed.select("export_id", "exported_at", F.array_sort(entries).alias("ordered"))
    last_of_key = F.filter("ordered", lambda x, j: (j == F.size("ordered") - 1)
                           | (F.col("ordered")[j + 1]["k"] != x["k"]))
    kept = ordered.select("export_id", "exported_at", F.transform(last_of_key, lambda x: F.struct(
        x["i"].alias("i"), x["k"].alias("k"), x["v"].alias("v"))).alias("kept"))
    session = kept.select("export_id", "exported_at", F.explode(F.array_sort("kept")).alias("e")).select(
        "export_id", "exported_at", F.col("e.k").alias("session_id"), F.col("e.i").alias("session_pos"),
        F.from_json("e.v", SESSION, JSON_OPTIONS).alias("s"))
    messages = F.transform("s.conversation", lambda m: F.coalesce(
        F.from_json(m, MESSAGE, JSON_OPTIONS), F.lit(None).cast(MESSAGE)))
    return session.select("export_id", "exported_at", "session_id", "session_pos",
                          *[F.col(f"s.{c}").alias(c) for c in TIME_FIELDS], messages.alias("conversation"))


def chat_sessions(exports: DataFrame) -> DataFrame:
    """One row per export and session key, also sessions without messages."""
    return session_rows(exports).select("export_id", "session_id", "createdAt",
                                        "sessionStartTime", "sessionEndTime")


def messages_of(sessions: DataFrame) -> DataFrame:
    """Explode conversations into message rows in conversation order."""
    return sessions.select(
        "export_id", "session_id", "session_pos",
        F.posexplode("conversation").alias("msg_index", "m")).select(
        "export_id", "session_id", "session_pos", F.col("msg_index").cast("int"),
        *[F.col(f"m.{c}").alias(c) for c in MESSAGE_FIELDS])


def chat_messages(exports: DataFrame) -> DataFrame:
    """One row per message with export, session and 0-based position."""
    return messages_of(session_rows(exports)).select(
        "export_id", "session_id", "msg_index", *MESSAGE_FIELDS)


def chat_to_csv(exports: DataFrame, path: str | None = None) -> DataFrame:
    """Message rows of every session (session id, text, sender, time).

    With ``path`` the rows are also written there as CSV with a header, quotes
    doubled inside quoted fields, nulls as empty fields and no trimming.
    Messages stay in document and conversation order within each part file,
    because nothing shuffles them after the conversations are exploded.
    """
    rows = messages_of(session_rows(exports)).select("session_id", *MESSAGE_FIELDS)
    if path:
        write_csv(rows, path)
    return rows


# ---------------------------------------------------------------------------
# Current versions
# ---------------------------------------------------------------------------

def latest_session_rows(sessions: DataFrame) -> DataFrame:
    """Each session's current version, with ``versions`` = exports holding the session.

    The current version comes from the latest export (``exported_at``, then the
    greater ``export_id``).  One window over the session rows: a single shuffle
    by session id, and the export bodies are parsed once.  A session's rows are
    its redeliveries, so the window partitions stay small.
    """
    by_session = Window.partitionBy("session_id")
    newest_first = by_session.orderBy(F.col("exported_at").desc_nulls_last(),
                                      F.col("export_id").desc())
    ranked = (sessions.withColumn("_rank", F.row_number().over(newest_first))
              .withColumn("versions", F.count(F.lit(1)).over(by_session)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def chat_session_upsert(exports: DataFrame) -> DataFrame:
    """One row per session id: its current version, message count and version count."""
    latest = latest_session_rows(session_rows(exports))
    return latest.select("session_id", "export_id", "createdAt", "sessionStartTime",
                         "sessionEndTime",
                         F.when(F.col("conversation").isNull(), F.lit(0))
                         .otherwise(F.size("conversation")).cast("bigint").alias("messages"),
                         F.col("versions").cast("bigint"))


def session_versions(exports: DataFrame) -> DataFrame:
    """Per session its newest version in these exports, and the ids of all exports that hold it."""
    sessions = session_rows(exports)
    messages = F.greatest(F.coalesce(F.size("conversation"), F.lit(0)), F.lit(0)).cast("bigint")
    newest = F.max(F.struct("exported_at", "export_id", *TIME_FIELDS, messages.alias("messages"))).alias("newest")
    return sessions.groupBy("session_id").agg(newest, F.array_sort(F.collect_set("export_id")).alias("exports"))


def merge_sessions(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """The sessions of ``incoming`` brought up to date with what ``current`` holds of them.

    Both come from :func:`session_versions`; merging the same exports again changes nothing.
    """
    if current is None:
        return incoming
    known = current.join(incoming.select("session_id"), "session_id", "left_semi")
    return incoming.unionByName(known).groupBy("session_id").agg(
        F.max("newest").alias("newest"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("exports")))).alias("exports"))


def current_sessions(versions: DataFrame) -> DataFrame:
    """One row per session: its current version, message count and number of exports."""
    return versions.select("session_id", "newest.export_id", *[f"newest.{c}" for c in TIME_FIELDS], "newest.messages",
                           F.size("exports").cast("bigint").alias("versions"))


def chat_messages_latest(exports: DataFrame) -> DataFrame:
    """Messages of each session's current version only."""
    latest = latest_session_rows(session_rows(exports))
    return messages_of(latest).select("session_id", "msg_index", *MESSAGE_FIELDS)


def chat_agent_handoff(exports: DataFrame) -> DataFrame:
    """Sessions that an agent took over from the bot, and how long the user waited.

    The wait runs from the last bot message before the first agent message that
    has any bot message before it.
    """
    marked = latest_session_rows(session_rows(exports)).select("session_id", F.transform("conversation", lambda m, i: F.struct(
        i.alias("i"), m["msgType"].alias("by"), epoch_ms(m["createdAt"]).alias("at"))).alias("m"))
    bots = F.filter("m", lambda m: m["by"] == "bot")
    taken = (marked.withColumn("bots", bots).where(F.size("bots") > 0)
             .withColumn("agent", F.try_element_at(F.filter("m", lambda m: (m["by"] == "agent") & (m["i"] > F.col("bots")[0]["i"])), F.lit(1)))
             .where(F.col("agent").isNotNull())
             .withColumn("bot", F.element_at(F.filter("bots", lambda m: m["i"] < F.col("agent.i")), -1)))
    waiting = F.filter("m", lambda m: (m["by"] == "user") & (m["i"] > F.col("bot.i")) & (m["i"] < F.col("agent.i")))
    return taken.select("session_id", F.col("agent.i").alias("handoff_index"), F.size(waiting).cast("bigint").alias("waiting_messages"),
                        (F.col("agent.at") - F.col("bot.at")).alias("wait_ms"))


def _times(conversation: Column) -> Column:
    return F.filter(F.transform(conversation, lambda m: epoch_ms(m["createdAt"])),
                    lambda t: t.isNotNull())


def chat_session_stats(exports: DataFrame) -> DataFrame:
    """Per session: message counts by sender, first and last message time, duration."""
    latest = latest_session_rows(session_rows(exports))
    conv = F.coalesce(F.col("conversation"), F.array().cast(T.ArrayType(MESSAGE)))
    times = _times(conv)
    first, last = F.array_min(times), F.array_max(times)
    return latest.select(
        "session_id", F.size(conv).cast("bigint").alias("messages"),
        F.size(F.filter(conv, lambda m: m["msgType"] == "user")).cast("bigint").alias("user_messages"),
        F.size(F.filter(conv, lambda m: m["msgType"] == "bot")).cast("bigint").alias("bot_messages"),
        first.alias("first_msg_ms"), last.alias("last_msg_ms"),
        ((last - first) / F.lit(1000.0)).alias("duration_s"))


def chat_daily_volume(exports: DataFrame) -> DataFrame:
    """Sessions, messages and empty sessions per UTC day of session creation."""
    stats = chat_session_upsert(exports)
    day = utc_day_of_epoch_ms(epoch_ms(F.col("createdAt")))
    return stats.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("messages").alias("messages"),
        F.count_if(F.col("messages") == 0).alias("empty_sessions"))


def chat_response_time(exports: DataFrame) -> DataFrame:
    """Reply delays from a user message to the bot message right after it."""
    latest = latest_session_rows(session_rows(exports))
    conv = F.coalesce(F.col("conversation"), F.array().cast(T.ArrayType(MESSAGE)))
    n = F.size(conv)
    idx = F.when(n >= 2, F.sequence(F.lit(0), n - 2)).otherwise(F.array().cast("array<int>"))

    def delay(i: Column) -> Column:
        a, b = conv[i], conv[i + 1]
        return F.when((a["msgType"] == "user") & (b["msgType"] == "bot"),
                      epoch_ms(b["createdAt"]) - epoch_ms(a["createdAt"]))

    delays = F.filter(F.transform(idx, delay), lambda d: d.isNotNull())
    per_session = latest.select("session_id", delays.alias("d")).where(F.size("d") > 0)
    total = F.aggregate("d", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return per_session.select(
        "session_id", F.size("d").cast("bigint").alias("replies"),
        (total / F.size("d")).alias("avg_delay_ms"), F.array_max("d").alias("max_delay_ms"))


def chat_hourly_load(exports: DataFrame, time_zone: str = "Asia/Kolkata") -> DataFrame:
    """Messages and active sessions per local weekday and hour, for staffing the support desk.

    Counts the messages of each session's current version whose time reads as
    epoch milliseconds.  Local wall time comes from ``convert_timezone``, so the
    result does not depend on the session time zone.  ``iso_weekday`` is
    1 (Monday) to 7 (Sunday).
    """
    msgs = chat_messages_latest(exports)
    ms = epoch_ms(F.col("createdAt"))
    local = F.convert_timezone(None, F.lit(time_zone), F.timestamp_millis(ms))
    slots = msgs.where(ms.isNotNull()).select(
        (F.weekday(local) + 1).alias("iso_weekday"), F.hour(local).alias("hour"),
        "session_id", "msgType")
    return slots.groupBy("iso_weekday", "hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("msgType") == "user", 1)).alias("user_messages"),
        F.count(F.when(F.col("msgType") != "user", 1)).alias("reply_messages"),
        F.countDistinct("session_id").alias("active_sessions"))


def chat_unanswered_sessions(exports: DataFrame) -> DataFrame:
    """Sessions whose current version ends with user messages that got no reply.

    ``trailing_user_messages`` counts the user messages after the last
    message of any other sender (a message without a sender type counts as
    other); ``last_msg_ms`` is the time of the final message.  Worked out on
    each session's conversation array, so the only shuffle is the one that
    picks current versions.
    """
    latest = latest_session_rows(session_rows(exports))
    conv = F.coalesce(F.col("conversation"), F.array().cast(T.ArrayType(MESSAGE)))
    n = F.size(conv)
    other_positions = F.filter(
        F.transform(conv, lambda m, i: F.when(F.coalesce(m["msgType"] != "user", F.lit(True)), i)),
        lambda i: i.isNotNull())
    last_other = F.coalesce(F.array_max(other_positions), F.lit(-1))
    return (latest.select("session_id", n.cast("bigint").alias("messages"),
                          (n - 1 - last_other).cast("bigint").alias("trailing_user_messages"),
                          F.when(n > 0, epoch_ms(F.element_at(conv, -1)["createdAt"])).alias("last_msg_ms"))
            .where(F.col("trailing_user_messages") > 0))


def chat_sender_vocabulary(exports: DataFrame) -> DataFrame:
    """Every sender type spelling in the flattened messages and how the chat reports read it.

    The session statistics and reply delays match ``user`` and ``bot``
    exactly, so a new spelling (``Bot``, ``agent``) shows up here as
    ``other`` before it silently drops out of those counts.
    """
    msgs = chat_messages(exports)
    kind = (F.when(F.col("msgType") == "user", F.lit("user"))
            .when(F.col("msgType") == "bot", F.lit("bot")).otherwise(F.lit("other")))
    return msgs.groupBy("msgType").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("session_id").alias("sessions"),
        F.countDistinct("export_id").alias("exports")).withColumn(
        "read_as", kind)


def chat_order_mentions(exports: DataFrame, clicks: DataFrame) -> DataFrame:
    """Nine-digit order numbers customers mention, and whether each is a known order."""
    msgs = chat_messages_latest(exports).where(F.col("msgType") == "user")
    found = F.array_distinct(F.regexp_extract_all(
        F.col("msgText"), F.lit(r"(?<![0-9])([0-9]{9})(?![0-9])"), 1))
    mentions = msgs.select("session_id", "msg_index", F.explode(found).alias("_n")).select(
        "session_id", "msg_index", F.col("_n").cast("bigint").alias("order_no"))
    known = (clicks.select(read_integer(F.col("order_no")).alias("order_no"))
             .where(F.col("order_no").isNotNull()).distinct().withColumn("known", F.lit(True)))
    return mentions.join(known, "order_no", "left").select(
        "session_id", "msg_index", "order_no", F.coalesce("known", F.lit(False)).alias("known"))


def chat_message_length_quantiles(exports: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 99th percentile message length per sender type."""
    msgs = chat_messages_latest(exports).where(F.col("msgText").isNotNull()).withColumn(
        "_len", F.length("msgText"))
    return msgs.groupBy("msgType").agg(
        F.count(F.lit(1)).alias("n"), F.max("_len").cast("int").alias("max_len"),
        F.percentile_approx("_len", 0.5, accuracy).cast("int").alias("p50_len"),
        F.percentile_approx("_len", 0.99, accuracy).cast("int").alias("p99_len"))


def chat_schema_drift(exports: DataFrame) -> DataFrame:
    """Per export: entries and items missing expected fields, carrying extra ones,
    giving times as JSON strings, and repeated session keys.

    Every session entry in the text counts, repeated keys included: the
    document is read as a map from key to the entry's raw JSON text (a parsed
    map keeps repeated keys), and each entry's member names come from
    ``json_object_keys``.  A time member holds a JSON string when it has a
    value as text but none as a number or truth value.  A document without
    sessions has a row of zeros.
    """
    docs = classify_exports(distinct_exports(exports)).where(F.col("reason").isNull())
    raw = docs.select("export_id", F.explode_outer(F.from_json(
        F.get_json_object("body", "$.chatData"), T.MapType(T.StringType(), T.StringType()),
        JSON_OPTIONS)).alias("key", "entry"))

    def missing(names: Column, expected) -> Column:
        cond = F.lit(False)
        for field in expected:
            cond = cond | ~F.array_contains(names, field)
        return cond

    def extra(names: Column, expected) -> Column:
        return F.size(F.array_except(names, F.array(*[F.lit(x) for x in expected]))) > 0

    def is_string_time(text: Column, field: str) -> Column:
        as_text = F.get_json_object(text, f"$.{field}")
        other = [F.from_json(text, T.StructType([T.StructField(field, kind)]), JSON_OPTIONS)[field]
                 for kind in (T.DoubleType(), T.BooleanType())]
        return as_text.isNotNull() & other[0].isNull() & other[1].isNull()

    names = F.coalesce(F.json_object_keys("entry"), F.array().cast("array<string>"))
    items = F.coalesce(F.from_json("entry", T.StructType([T.StructField(
        "conversation", T.ArrayType(T.StringType()))]), JSON_OPTIONS)["conversation"],
        F.array().cast("array<string>"))
    per_entry = raw.select(
        "export_id", "key",
        F.size(items).alias("_messages"),
        (F.col("key").isNotNull() & missing(names, SESSION_FIELDS)).cast("int").alias("_missing_s"),
        F.size(F.filter(items, lambda m: missing(
            F.coalesce(F.json_object_keys(m), F.array().cast("array<string>")), MESSAGE_FIELDS))).alias("_missing_m"),
        (extra(names, SESSION_FIELDS).cast("int")
         + F.size(F.filter(items, lambda m: extra(
             F.coalesce(F.json_object_keys(m), F.array().cast("array<string>")), MESSAGE_FIELDS)))).alias("_extra"),
        (sum(is_string_time(F.col("entry"), f).cast("int") for f in TIME_FIELDS)
         + F.size(F.filter(items, lambda m: is_string_time(m, "createdAt")))).alias("_strings"))
    per_key = per_entry.groupBy("export_id", "key").agg(
        F.count("key").alias("_n"), F.sum("_messages").alias("_messages"),
        F.sum("_missing_s").alias("_missing_s"), F.sum("_missing_m").alias("_missing_m"),
        F.sum("_extra").alias("_extra"), F.sum("_strings").alias("_strings"))
    return per_key.groupBy("export_id").agg(
        F.sum("_n").cast("bigint").alias("sessions"),
        F.sum("_messages").cast("bigint").alias("messages"),
        F.sum("_missing_s").cast("bigint").alias("missing_session_fields"),
        F.sum("_missing_m").cast("bigint").alias("missing_message_fields"),
        F.sum("_extra").cast("bigint").alias("extra_fields"),
        F.sum("_strings").cast("bigint").alias("string_times"),
        F.count_if(F.col("_n") > 1).alias("repeated_keys"))


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def _exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_exports")


def chat_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return chat_sessions(_exports(spark, root))


def chat_messages_job(spark: SparkSession, root: str) -> DataFrame:
    return chat_messages(_exports(spark, root))


def chat_export_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return chat_export_rejects(_exports(spark, root))


def chat_to_csv_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Flatten the exports under ``root`` and write the message CSV.

    By default the CSV goes to a folder keyed by ``root`` under the shared
    folder; the returned rows are the ones written.
    """
    from kirana.session import workspace

    target = path or workspace(spark, "chat_csv", key=root) + "/messages_csv"
    return chat_to_csv(_exports(spark, root), target)


def chat_session_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    return chat_session_upsert(_exports(spark, root))


def chat_messages_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return chat_messages_latest(_exports(spark, root))


def chat_session_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return chat_session_stats(_exports(spark, root))


def chat_daily_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return chat_daily_volume(_exports(spark, root))


def chat_response_time_job(spark: SparkSession, root: str) -> DataFrame:
    return chat_response_time(_exports(spark, root))


def chat_order_mentions_job(spark: SparkSession, root: str) -> DataFrame:
    return chat_order_mentions(_exports(spark, root), read_table(spark, root, "order_clicks"))


def chat_message_length_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return chat_message_length_quantiles(_exports(spark, root))


def chat_schema_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return chat_schema_drift(_exports(spark, root))


def chat_hourly_load_job(spark: SparkSession, root: str) -> DataFrame:
    return chat_hourly_load(_exports(spark, root))


def chat_unanswered_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return chat_unanswered_sessions(_exports(spark, root))


def chat_sender_vocabulary_job(spark: SparkSession, root: str) -> DataFrame:
    return chat_sender_vocabulary(_exports(spark, root))


def chat_agent_handoff_job(spark: SparkSession, root: str) -> DataFrame:
    return chat_agent_handoff(read_table(spark, root, "desk_exports"))
