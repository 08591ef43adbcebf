"""Brute-force flattening of chat export bodies with Python's json module.

The Spark chat jobs are compared with it.  Keeps every
member of every object (``object_pairs_hook``) so repeated keys can be
resolved the same way the jobs must: the last entry of a key wins.
"""

from __future__ import annotations

import json

EXPECTED_SESSION = ("createdAt", "sessionStartTime", "sessionEndTime", "conversation")
EXPECTED_MESSAGE = ("msgText", "msgType", "createdAt")


def _pairs(text):
    return json.loads(text, object_pairs_hook=lambda p: ("obj", p))


def _leaf(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return json.dumps(value)
    return json.dumps(_plain(value), separators=(",", ":"), ensure_ascii=False)


def _plain(value):
    if isinstance(value, tuple) and value and value[0] == "obj":
        return {k: _plain(v) for k, v in value[1]}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return value


def parse(body):
    """('ok', entries) / ('malformed_json', None) / ('no_chat_data', None)."""
    try:
        doc = _pairs(body)
    except ValueError:
        return "malformed_json", None
    if not (isinstance(doc, tuple) and doc[0] == "obj"):
        return "no_chat_data", None
    chat = dict(doc[1]).get("chatData")
    if not (isinstance(chat, tuple) and chat[0] == "obj"):
        return "no_chat_data", None
    return "ok", chat[1]


def distinct_rows(rows):
    return sorted(set(rows), key=lambda r: (r[0], r[1]))


def sessions_and_messages(export_rows):
    """export_rows: (export_id, file_name, exported_at, body)."""
    sessions, messages = [], []
    for export_id, _name, exported_at, body in distinct_rows(export_rows):
        status, entries = parse(body)
        if status != "ok":
            continue
        last = {}
        for key, value in entries:
            last[key] = value
        for key, value in last.items():
            info = dict(value[1])
            conv = info.get("conversation")
            conv = conv if isinstance(conv, list) else []
            sessions.append((export_id, exported_at, key, _leaf(info.get("createdAt")),
                             _leaf(info.get("sessionStartTime")), _leaf(info.get("sessionEndTime")),
                             len(conv)))
            for i, m in enumerate(conv):
                md = dict(m[1])
                messages.append((export_id, key, i, _leaf(md.get("msgText")),
                                 _leaf(md.get("msgType")), _leaf(md.get("createdAt"))))
    return sessions, messages


def rejects(export_rows):
    out = []
    for export_id, name, _at, body in distinct_rows(export_rows):
        status, _ = parse(body)
        if status != "ok":
            out.append((export_id, name, status))
    return out


def current(sessions):
    best = {}
    versions = {}
    for s in sessions:
        export_id, exported_at, key = s[0], s[1], s[2]
        versions.setdefault(key, set()).add(export_id)
        if key not in best or (exported_at, export_id) > (best[key][1], best[key][0]):
            best[key] = s
    return best, {k: len(v) for k, v in versions.items()}


def epoch(text):
    return int(text) if text is not None and text.isdigit() and text.isascii() else None


def drift(export_rows):
    out = []
    for export_id, _name, _at, body in distinct_rows(export_rows):
        status, entries = parse(body)
        if status != "ok":
            continue
        sessions = messages = miss_s = miss_m = extra = strings = 0
        counts = {}
        for key, value in entries:
            counts[key] = counts.get(key, 0) + 1
            sessions += 1
            names = [k for k, _ in value[1]]
            info = dict(value[1])
            miss_s += any(f not in names for f in EXPECTED_SESSION)
            extra += any(n not in EXPECTED_SESSION for n in names)
            strings += sum(isinstance(info.get(f), str) for f in EXPECTED_SESSION[:3])
            conv = info.get("conversation")
            for m in conv if isinstance(conv, list) else []:
                messages += 1
                mnames = [k for k, _ in m[1]]
                miss_m += any(f not in mnames for f in EXPECTED_MESSAGE)
                extra += any(n not in EXPECTED_MESSAGE for n in mnames)
                strings += isinstance(dict(m[1]).get("createdAt"), str)
        out.append((export_id, sessions, messages, miss_s, miss_m, extra, strings,
                    sum(1 for v in counts.values() if v > 1)))
    return out
