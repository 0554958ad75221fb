"""The decoder's verdicts and fields equal a plain Python reading of the rules, on
randomly generated envelopes. The envelopes are made up for the test: valid ones,
wrapped ones, and ones broken in each way a record can be broken."""

from __future__ import annotations

import datetime as dt
import json
import random

from millrace.operators import changes as ch
from millrace.schemas import TOPIC_RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 1)
INT64 = (-(2**63), 2**63 - 1)


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1]


def py_decode(value: bytes | None):
    """The rules, read directly: (verdict, event_id, machine_id, event_type, cdc_op, lsn)."""
    if value is None:
        return ("tombstone", None, None, None, None, None)
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return ("malformed", None, None, None, None, None)
    if not isinstance(obj, dict):
        return ("malformed", None, None, None, None, None)
    env = obj["payload"] if "schema" in obj and "payload" in obj else obj
    env = env if isinstance(env, dict) else {}
    op = env.get("op") if isinstance(env.get("op"), str) else None
    if op not in ("c", "r", "u", "d"):
        return ("unknown_op", None, None, None, None, None)
    img = env.get("before") if op == "d" else env.get("after")
    img = img if isinstance(img, dict) else {}
    eid = img.get("event_id")
    if not is_int(eid):
        return ("missing_key", None, None, None, None, None)
    mid = img.get("machine_id") if op != "d" and is_int(img.get("machine_id")) else None
    et = img.get("event_type") if op != "d" and isinstance(img.get("event_type"), str) else None
    src = env.get("source") if isinstance(env.get("source"), dict) else {}
    lsn = src.get("lsn") if is_int(src.get("lsn")) else None
    return ("keep", eid, mid, et, op, lsn)


def random_value(rnd: random.Random) -> bytes | None:
    kind = rnd.random()
    if kind < 0.05:
        return None
    image = {
        "event_id": rnd.choice([rnd.randint(1, 10**6), "abc", 1.5, None, True, 2**64, rnd.randint(1, 9)]),
        "machine_id": rnd.choice([rnd.randint(1, 50), 3000000000, "7", None, 2.0]),
        "event_type": rnd.choice(["START", "STOP", "error ", 5, None]),
        "event_time": "2026-03-02T01:02:03.5Z",
        "payload": rnd.choice(['{"speed": 7}', None, "{}"]),
    }
    if rnd.random() < 0.1:
        del image["event_id"]
    op = rnd.choice(["c", "r", "u", "d", "d", "t", None, 3])
    env = {"before": image if op == "d" else None, "after": None if op == "d" else image,
           "source": {"lsn": rnd.choice([rnd.randint(1, 10**9), "x", None])}, "op": op}
    if rnd.random() < 0.05:
        env = {}
    if rnd.random() < 0.4:
        env = {"schema": {"type": "struct"}, "payload": env if rnd.random() < 0.95 else None}
    text = json.dumps(env)
    if kind > 0.97:
        return text[: rnd.randint(0, len(text) - 1)].encode()
    if kind > 0.95:
        return b"\xff\xfe" + text.encode()
    if kind > 0.93:
        return json.dumps([env]).encode()
    return text.encode()


def test_decoder_matches_python_reading(spark):
    rnd = random.Random(11)
    values = [random_value(rnd) for _ in range(400)]
    rows = [(None, v, "t", 0, i, T0, 0) for i, v in enumerate(values)]
    got = {
        r.offset: (r.verdict, r.event_id, r.machine_id, r.event_type, r.cdc_op, r.lsn)
        for r in ch.decode_changes(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)).collect()
    }
    for i, v in enumerate(values):
        assert got[i] == py_decode(v), (v, got[i])
    assert len({g[0] for g in got.values()}) == 5
