"""Decoding raw change records: verdicts, fields, parity mode and current state.

All records below are made up for the tests; they imitate change envelopes of the
event table, including deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from millrace.functions.json import parse_object, present
from millrace.operators import changes as ch
from millrace.schemas import TOPIC_RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 1, 6, 0, 0)


def after(event_id=1, machine_id=7, event_type="ERROR", error_code="E101", payload='{"temp": 101.5}'):
    return {"event_id": event_id, "machine_id": machine_id, "event_type": event_type,
            "event_time": "2026-03-01T05:00:00.25Z", "error_code": error_code, "payload": payload}


def env(op="c", before=None, aft=None, lsn=10, wrapped=False):
    e = {"before": before, "after": aft, "source": {"schema": "public", "table": "machine_events",
                                                      "lsn": lsn, "ts_ms": 1772344800000}, "op": op}
    if wrapped:
        e = {"schema": {"type": "struct"}, "payload": e}
    return json.dumps(e).encode()


CASES = [
    # (value bytes, expected verdict)
    (env(aft=after()), "keep"),
    (env(aft=after(error_code=None)), "keep"),
    (env(op="u", aft=after()), "keep"),
    (env(op="d", before={"event_id": 5}), "keep"),
    (env(aft=after(), wrapped=True), "keep"),
    (None, "tombstone"),
    (b"not json at all", "malformed"),
    (b"", "malformed"),
    (b'{"after": {"event_id": 1}, "op": "c"', "malformed"),
    (b"\xc3\x28\xff", "malformed"),
    (b"[1, 2]", "malformed"),
    (b"{}", "unknown_op"),
    (env(op="t", aft=after()), "unknown_op"),
    (env(aft=after(event_id="abc")), "missing_key"),
    (env(aft=after(event_id=1.5)), "missing_key"),
    (env(op="d", before=None), "missing_key"),
    (env(aft=after(machine_id=3000000000)), "keep"),
]


def records(spark, values):
    rows = [(b'{"event_id":1}', v, "mfg.public.machine_events", 0, i, T0 + dt.timedelta(seconds=i), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_verdicts_first_reason_wins(spark):
    got = {r["offset"]: r["verdict"] for r in ch.verdicts(records(spark, [v for v, _ in CASES])).collect()}
    assert got == {i: want for i, (_, want) in enumerate(CASES)}


def test_fields_of_kept_records(spark):
    d = ch.decode_changes(records(spark, [v for v, _ in CASES])).orderBy("offset").collect()
    ins = d[0]
    assert (ins.event_id, ins.machine_id, ins.event_type, ins.error_code, ins.cdc_op, ins.lsn) == (
        1, 7, "ERROR", "E101", "c", 10)
    assert ins.event_time == "2026-03-01T05:00:00.25Z" and ins.payload == '{"temp": 101.5}'
    assert d[1].error_code is None
    delete = d[3]
    assert (delete.event_id, delete.cdc_op, delete.machine_id, delete.event_type) == (5, "d", None, None)
    assert d[4].event_id == 1 and d[4].cdc_op == "c"
    assert d[16].machine_id == 3000000000
    assert all(r.event_id is None for r in d if r.verdict != "keep")


def test_clean_message_omits_nulls_and_keys_by_machine(spark):
    rows = ch.clean_rows(records(spark, [env(aft=after(error_code=None)), env(op="d", before={"event_id": 5})]))
    msgs = {r.key: json.loads(r.value) for r in ch.clean_messages(rows).collect()}
    assert set(msgs) == {"7", None}
    assert "error_code" not in msgs["7"] and msgs["7"]["lsn"] == 10
    assert msgs[None] == {"event_id": 5, "cdc_op": "d", "lsn": 10}


def test_event_decode_types_the_lake_row(spark):
    rows = ch.clean_rows(records(spark, [env(aft=after(machine_id=3000000000)), env(aft=after())]))
    lake = ch.event_decode(ch.clean_messages(rows)).orderBy(F.col("machine_id").asc_nulls_first()).collect()
    assert lake[0].machine_id is None
    assert lake[1].machine_id == 7
    assert lake[1].event_time == dt.datetime(2026, 3, 1, 5, 0, 0, 250000)
    assert lake[1].event_date == dt.date(2026, 3, 1)


def test_parity_reads_only_the_wrapped_form(spark):
    vals = [env(aft=after(), wrapped=True), env(aft=after()), None, b"junk", env(op="d", before={"event_id": 5}, wrapped=True)]
    p = ch.parity_rows(records(spark, vals)).collect()
    assert p[0].event_id == 1 and p[0].cdc_op == "c" and p[0].payload == '{"temp": 101.5}'
    assert all(v is None for v in p[1]) and all(v is None for v in p[2]) and all(v is None for v in p[3])
    assert p[4].cdc_op == "d" and p[4].event_id is None
    msgs = [r.value for r in ch.parity_messages(ch.parity_rows(records(spark, vals))).collect()]
    assert msgs[1] == "{}" and json.loads(msgs[4]) == {"cdc_op": "d"}


def test_current_state_highest_lsn_wins_and_deletes_hide(spark):
    vals = [
        env(aft=after(event_id=1), lsn=10),
        env(op="d", before={"event_id": 1}, lsn=30),
        env(op="u", aft=after(event_id=1, error_code="E999"), lsn=20),  # older update arriving late
        env(aft=after(event_id=2), lsn=11),
        env(op="u", aft=after(event_id=2, error_code="E203"), lsn=12),
        env(op="u", aft=after(event_id=2, error_code="E203"), lsn=12),  # redelivered copy
    ]
    valid, _ = ch.cdc_drop_invalid(records(spark, vals))
    state = ch.current_state(ch.dedup_changes(ch.typed_changes(valid))).collect()
    assert [(r.event_id, r.error_code) for r in state] == [(2, "E203")]


def test_dedup_keeps_earliest_arrival(spark):
    v = env(aft=after(event_id=3), lsn=40)
    valid, _ = ch.cdc_drop_invalid(records(spark, [v, v, v]))
    rows = ch.dedup_changes(ch.typed_changes(valid)).collect()
    assert len(rows) == 1 and rows[0].arrival == T0


def test_golden_manual_error_event(spark):
    """An ERROR with an unlisted code and a note-only payload passes through unchanged,
    payload spacing kept, while the contract check reports its missing fields."""
    from millrace.operators import events as ev

    aft = {"event_id": 42, "machine_id": 1, "event_type": "ERROR", "event_time": "2026-01-28T20:30:00Z",
           "error_code": "E999", "payload": '{"note": "TEST_EVENT"}'}
    rows = ch.clean_rows(records(spark, [env(aft=aft, wrapped=True)]))
    msg = json.loads(ch.clean_messages(rows).first().value)
    assert msg == {**aft, "cdc_op": "c", "lsn": 10}
    table = spark.createDataFrame(
        [(42, 1, "ERROR", dt.datetime(2026, 1, 28, 20, 30), "E999", '{"note": "TEST_EVENT"}')],
        "event_id long, machine_id long, event_type string, event_time timestamp, error_code string, payload string")
    got = sorted(r.violation for r in ev.contract_violations(table).collect())
    assert got == ["missing:severity", "missing:temp"]


def test_repeated_json_keys_keep_the_last_value(spark):
    from millrace.session import prepare_session

    prepare_session(spark)
    value = b'{"after": {"event_id": 1, "event_id": 2, "machine_id": 7}, "op": "c", "source": {"lsn": 3}}'
    row = ch.decode_changes(records(spark, [value])).first()
    assert (row.verdict, row.event_id) == ("keep", 2)


def test_unwanted_source_fields_are_not_parsed(spark):
    rows = records(spark, [v for v, _ in CASES])
    whole, slim = ch.decode_changes(rows), ch.decode_changes(rows, with_source=False)
    assert [c for c in whole.columns if c not in slim.columns] == ["source_ts_ms", "source_schema", "source_table"]
    assert slim.orderBy("offset").collect() == whole.select(*slim.columns).orderBy("offset").collect()
    plan = slim._jdf.queryExecution().executedPlan().toString()
    assert "$.source.lsn" in plan and "$.source.ts_ms" not in plan


def test_a_key_is_present_whatever_it_holds(spark):
    texts = ['{"k":{}}', '{"k":{"a":{"b":1}}}', '{"k":null}', '{"k":[]}', '{"k":"x"}', '{"k":0}', '{"j":{"k":1}}', "{}", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in rows.select(present(parse_object(F.col("t")), "$.k")).collect()]
    assert found == [True] * 6 + [False] * 3
