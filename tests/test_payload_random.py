"""Typed readings equal a plain Python reading of the payload rules on random payloads.
The payloads are made up for the test, including malformed and mistyped ones."""

from __future__ import annotations

import json
import math
import random

from millrace.functions.events import READING_COLUMNS, with_readings

FIELDS = {"START": [("speed", "int")], "STOP": [("reason", "str")], "ERROR": [("temp", "num"), ("severity", "str")],
          "HEARTBEAT": [("vibration", "num"), ("amp", "num")]}


def py_readings(event_type: str, payload: str | None) -> dict:
    out = dict.fromkeys(READING_COLUMNS)
    t = event_type.strip().upper()
    try:
        obj = json.loads(payload) if payload is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return out
    for name, kind in FIELDS.get(t, []):
        v = obj.get(name)
        if isinstance(v, bool) or v is None:
            continue
        if kind == "int" and isinstance(v, int) and -(2**31) <= v < 2**31:
            out[name] = v
        elif kind == "num" and isinstance(v, (int, float)) and abs(v) < 1e300:
            out[name] = float(v)
        elif kind == "str" and isinstance(v, str):
            out[name] = v
    return out


def random_payload(rnd: random.Random) -> str | None:
    r = rnd.random()
    if r < 0.05:
        return None
    if r < 0.1:
        return rnd.choice(["", "{", "[1]", '"x"', "not json", "{'a': 1}"])
    values = [rnd.randint(-5, 500), 3000000000, rnd.random() * 100, 7.0, "7", "HIGH", "changeover", True, None,
              [1], {"x": 1}, -0.0, 1e5]
    obj = {k: rnd.choice(values) for k in rnd.sample(["speed", "reason", "temp", "severity", "vibration", "amp",
                                                         "note", "extra"], rnd.randint(0, 5))}
    return json.dumps(obj, ensure_ascii=rnd.random() < 0.5)


def test_readings_match_python(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice(["START", "stop ", "Error", "HEARTBEAT", "IDLE", " heartbeat"]), random_payload(rnd))
            for i in range(500)]
    df = spark.createDataFrame(rows, "event_id long, event_type string, payload string")
    got = {r.event_id: r for r in with_readings(df).collect()}
    for i, t, p in rows:
        want = py_readings(t, p)
        for c in READING_COLUMNS:
            a, b = getattr(got[i], c), want[c]
            if isinstance(b, float):
                assert a is not None and math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12), (t, p, c, a, b)
            else:
                assert a == b, (t, p, c, a, b)
