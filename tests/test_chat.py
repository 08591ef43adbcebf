"""Chat flattening jobs against a brute-force Python flattening, plus a golden case."""

import datetime as dt
import json
import os

import pytest

from kirana.plans import chat
from kirana.sources.tables import read_table
from tests import chat_bruteforce as ref
from tests.compare import assert_same_rows, normalise, rows_of_spark
from tests.conftest import data_dir

ROOTS = ["sf0.01", "odd"]


def _sorted(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


def _export_rows(spark, root):
    return [tuple(r) for r in read_table(spark, root, "chat_exports").collect()]


@pytest.fixture(scope="module", params=ROOTS)
def root(request):
    return os.path.join(data_dir(), request.param)


def test_sessions_and_messages(spark, root):
    exports = _export_rows(spark, root)
    sessions, messages = ref.sessions_and_messages(exports)
    assert_same_rows(rows_of_spark(chat.chat_sessions_job(spark, root)),
                     _sorted([(s[0], s[2], s[3], s[4], s[5]) for s in sessions]))
    assert_same_rows(rows_of_spark(chat.chat_messages_job(spark, root)), _sorted(messages))
    assert_same_rows(rows_of_spark(chat.chat_to_csv(read_table(spark, root, "chat_exports"))),
                     _sorted([(m[1], m[3], m[4], m[5]) for m in messages]))


def test_rejects(spark, root):
    want = _sorted(ref.rejects(_export_rows(spark, root)))
    assert_same_rows(rows_of_spark(chat.chat_export_rejects_job(spark, root)), want)


def test_current_versions_and_stats(spark, root):
    sessions, messages = ref.sessions_and_messages(_export_rows(spark, root))
    best, versions = ref.current(sessions)
    upsert = [(k, s[0], s[3], s[4], s[5], s[6], versions[k]) for k, s in best.items()]
    assert_same_rows(rows_of_spark(chat.chat_session_upsert_job(spark, root)), _sorted(upsert))
    latest = [m for m in messages if best[m[1]][0] == m[0]]
    assert_same_rows(rows_of_spark(chat.chat_messages_latest_job(spark, root)),
                     _sorted([m[1:] for m in latest]))
    stats = []
    for key in best:
        ms = sorted((m for m in latest if m[1] == key), key=lambda m: m[2])
        times = [t for t in (ref.epoch(m[5]) for m in ms) if t is not None]
        first, last = (min(times), max(times)) if times else (None, None)
        stats.append((key, len(ms), sum(m[4] == "user" for m in ms), sum(m[4] == "bot" for m in ms),
                      first, last, None if first is None else (last - first) / 1000.0))
    assert_same_rows(rows_of_spark(chat.chat_session_stats_job(spark, root)), _sorted(stats))
    replies = []
    for key in best:
        ms = sorted((m for m in latest if m[1] == key), key=lambda m: m[2])
        d = [ref.epoch(b[5]) - ref.epoch(a[5]) for a, b in zip(ms, ms[1:])
             if a[4] == "user" and b[4] == "bot" and ref.epoch(a[5]) is not None
             and ref.epoch(b[5]) is not None]
        if d:
            replies.append((key, len(d), sum(d) / len(d), max(d)))
    assert_same_rows(rows_of_spark(chat.chat_response_time_job(spark, root)), _sorted(replies))


def test_schema_drift(spark, root):
    want = _sorted(ref.drift(_export_rows(spark, root)))
    assert_same_rows(rows_of_spark(chat.chat_schema_drift_job(spark, root)), want)


# Made-up export for the test: quotes, padding spaces, a null text, an extra
# field, a repeated session key and an empty conversation.
GOLDEN = (
    '{"chatData": {'
    '"s0": {"createdAt": 0, "conversation": [{"msgText": "old", "msgType": "user", "createdAt": 0}]},'
    '"s2": {"createdAt": 1, "sessionStartTime": 1, "sessionEndTime": 9, "conversation": ['
    '{"msgText": "say \\"hi\\", ok", "msgType": "user", "createdAt": 2},'
    '{"msgText": " pad ", "msgType": "bot", "createdAt": 3, "extra": true},'
    '{"msgText": null, "msgType": "bot", "createdAt": 4}]},'
    '"s1": {"createdAt": 5, "sessionStartTime": 5, "sessionEndTime": null, "conversation": []},'
    '"s0": {"createdAt": "7", "conversation": []}}}'
)


def test_read_raw_export_files(spark, tmp_path):
    from kirana.sources.tables import read_chat_exports
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a.json").write_text(GOLDEN, encoding="utf-8")
    (folder / "b.json").write_text('{"chatData": {"s9": {"conv', encoding="utf-8")
    exports = read_chat_exports(spark, str(folder))
    assert exports.count() == 2
    assert sorted(r.session_id for r in chat.chat_sessions(exports).collect()) == ["s0", "s1", "s2"]
    assert [r.reason for r in chat.chat_export_rejects(exports).collect()] == ["malformed_json"]


def test_hourly_load_brute_force(spark, root):
    import datetime as dt
    from collections import defaultdict
    from zoneinfo import ZoneInfo

    sessions, messages = ref.sessions_and_messages(_export_rows(spark, root))
    best, _ = ref.current(sessions)
    zone = ZoneInfo("Asia/Kolkata")
    slots = defaultdict(lambda: [0, 0, 0, set()])
    for m in messages:
        if best[m[1]][0] != m[0] or ref.epoch(m[5]) is None:
            continue
        local = dt.datetime.fromtimestamp(ref.epoch(m[5]) / 1000, tz=dt.timezone.utc).astimezone(zone)
        slot = slots[(local.isoweekday(), local.hour)]
        slot[0] += 1
        slot[1] += m[4] == "user"
        slot[2] += m[4] is not None and m[4] != "user"
        slot[3].add(m[1])
    want = _sorted([(d, h, a, b, c, len(s)) for (d, h), (a, b, c, s) in slots.items()])
    got = rows_of_spark(chat.chat_hourly_load_job(spark, root))
    assert len(got) > 0
    assert_same_rows(got, want)


def test_unanswered_sessions_brute_force(spark, root):
    sessions, messages = ref.sessions_and_messages(_export_rows(spark, root))
    best, _ = ref.current(sessions)
    by_session = {}
    for m in messages:
        if best[m[1]][0] == m[0]:
            by_session.setdefault(m[1], []).append(m)
    want = []
    for key, ms in by_session.items():
        ms.sort(key=lambda m: m[2])
        trailing = 0
        for m in reversed(ms):
            if m[4] != "user":
                break
            trailing += 1
        if trailing:
            want.append((key, len(ms), trailing, ref.epoch(ms[-1][5])))
    got = rows_of_spark(chat.chat_unanswered_sessions_job(spark, root))
    assert len(got) > 0
    assert_same_rows(got, _sorted(want))


def test_sender_vocabulary_brute_force(spark, root):
    _, messages = ref.sessions_and_messages(_export_rows(spark, root))
    groups = {}
    for m in messages:
        g = groups.setdefault(m[4], [0, set(), set()])
        g[0] += 1
        g[1].add(m[1])
        g[2].add(m[0])
    want = [(t, n, len(s), len(e), t if t in ("user", "bot") else "other")
            for t, (n, s, e) in groups.items()]
    got = rows_of_spark(chat.chat_sender_vocabulary_job(spark, root))
    assert len(got) > 0
    assert_same_rows(got, _sorted(want))


def test_bad_entries_cost_only_themselves(spark):
    """Documents made up for the test, with sessions and messages that are no objects."""
    bodies = ['{"chatData": {"a": 5, "b": {"createdAt": 1, "conversation": [7, {"msgText": "hi"}, "x"]}, "c": {"conversation": {}}}}',
              '{"chatData": {"a": {"createdAt": "line\nbreak"}}}', '{"chatData": {}} trailing', '{"chatData": {}} {}', '{"chatData": {}}', "[1]"]
    exports = spark.createDataFrame([(i, f"{i}.json", dt.datetime(2023, 12, 1), b) for i, b in enumerate(bodies)],
                                    "export_id long, file_name string, exported_at timestamp_ntz, body string")
    assert sorted((r.session_id, r.createdAt) for r in chat.chat_sessions(exports).collect()) == [("a", None), ("b", "1"), ("c", None)]
    assert [(r.msg_index, r.msgText) for r in chat.chat_messages(exports).collect()] == [(0, None), (1, "hi"), (2, None)]
    assert sorted((r.export_id, r.reason) for r in chat.chat_export_rejects(exports).collect()) == [
        (1, "malformed_json"), (2, "malformed_json"), (3, "malformed_json"), (5, "no_chat_data")]
    drift = {r.export_id: r for r in chat.chat_schema_drift(exports).collect()}
    assert sorted(drift) == [0, 4] and drift[4].sessions == drift[4].messages == 0


def test_agent_handoff(spark):
    """Conversations made up for the test."""
    def body(*messages):
        return json.dumps({"chatData": {"s": {"conversation": [{"msgType": t, "createdAt": c} for t, c in messages]}}})
    talks = [body(("agent", 1), ("bot", 10), ("user", 20), ("bot", "30"), ("user", 35), ("user", 36), ("agent", 90), ("agent", 99)),
             body(("agent", 1), ("user", 2)), body(("bot", "soon"), ("agent", 5))]
    rows = []
    for i, talk in enumerate(talks):
        exports = spark.createDataFrame([(i, "d", dt.datetime(2023, 12, 1), talk)],
                                        "export_id long, file_name string, exported_at timestamp_ntz, body string")
        rows += [tuple(r) for r in chat.chat_agent_handoff(exports).collect()]
    assert rows == [("s", 6, 2, 60), ("s", 1, 0, None)]
