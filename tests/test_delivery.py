"""Repeated, late, malformed and missing input, with answers written by hand."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from millrace.functions.events import iso_timestamp
from millrace.functions.json import parse_object
from millrace.operators import changes as ch
from millrace.operators import events as ev
from millrace.operators import orders as od
from millrace.plans import orders, streams
from millrace.sources import lake, topics
from millrace.sources.tables import read_table
from millrace.sources.topics import Topic
from millrace.streaming import dedup, submit
from millrace.streaming.dedup import append_new_keys, read_deduplicated


def test_order_ids_are_consecutive_over_many_requests(spark, tmp_path):
    start = F.lit("2026-03-31 00:00:00").cast("timestamp")
    requests = spark.range(50_000, numPartitions=7).select(
        (start + F.make_dt_interval(secs=F.pmod(F.xxhash64("id"), F.lit(40_000)))).alias("action_time"),
        F.col("id").alias("action_id"), F.repeat(F.lit("x"), 50).alias("note"))
    existing = spark.createDataFrame([(41,)], "order_id long")
    od.assign_ids(requests, existing, ["action_time", "action_id"]).write.parquet(f"{tmp_path}/ids")
    rows = spark.read.parquet(f"{tmp_path}/ids").orderBy("order_id").select("order_id", "action_time", "action_id").collect()
    assert [r[0] for r in rows] == list(range(42, 50_042))
    assert [r[1:] for r in rows] == sorted(r[1:] for r in rows)


def test_only_a_single_object_is_parsed(spark):
    good = ['{"a":1}', ' {"a": {"b": [1, 2]}}\n', "{}"]
    bad = ['{"a":1} xx', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1},"end"', "[1]", '{"a":', "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    parsed = [r[0] for r in rows.select(F.to_json(parse_object(F.col("t")))).collect()]
    assert parsed == ['{"a":1}', '{"a":{"b":[1,2]}}', "{}"] + [None] * len(bad)


def test_a_bare_time_is_no_timestamp(spark):
    rows = spark.createDataFrame([("05:37:43",), ("T05:37",), ("2026-03-16T05:37:43.5Z",), ("2026",), ("x",)], "t string")
    found = [r[0] for r in rows.select(iso_timestamp(F.col("t")).cast("string")).collect()]
    assert found == [None, None, "2026-03-16 05:37:43.5", None, None]


def test_a_repeated_payload_key_counts_once(spark, sf001):
    events = read_table(spark, sf001, "machine_events").limit(1).withColumn("payload", F.lit('{"speed":1,"speed":2}'))
    assert [r["n_events"] for r in ev.payload_key_profile(events).collect()] == [1]


def changes(spark, rows):
    return spark.createDataFrame(rows, "event_id long, lsn long, arrival timestamp, event_date string").withColumn("event_date", F.col("event_date").cast("date"))


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_copies_in_later_batches_are_dropped_and_the_earliest_arrival_wins(spark, tmp_path, zone, monkeypatch):
    monkeypatch.setenv("TZ", zone)
    at = lambda minute: dt.datetime(2026, 3, 10, 0, minute, tzinfo=dt.timezone.utc)
    batches = [
        [(1, 10, at(30), "2026-03-09"), (2, None, at(31), "2026-03-09"), (3, 5, at(32), None)],
        [(1, 10, at(20), "2026-03-09"), (2, None, at(40), "2026-03-09"), (4, 1, at(33), "+12026-01-01")],
        [(1, 10, at(25), "2026-03-09"), (3, 5, at(32), None), (4, 1, at(33), "+12026-01-01")],
    ]
    for i, batch in enumerate(batches):
        append_new_keys(changes(spark, batch), f"{tmp_path}/t", ["event_id", "lsn"], partition_by=["event_date"])
    schema = changes(spark, []).schema
    found = read_deduplicated(spark, f"{tmp_path}/t", ["event_id", "lsn"], schema)
    minutes = found.select("event_id", F.minute("arrival")).orderBy("event_id").collect()
    assert [tuple(r) for r in minutes] == [(1, 20), (2, 31), (3, 32), (4, 33)]


def test_only_rows_that_are_looked_up_are_cached(spark, tmp_path, monkeypatch):
    """A new table has no keys to look up, so its first rows go straight to it."""
    cached = []
    write = dedup.grouped_for
    monkeypatch.setattr(dedup, "grouped_for", lambda rows, by: cached.append(
        "InMemoryTableScan" in rows._jdf.queryExecution().executedPlan().toString()) or write(rows, by))
    batch = changes(spark, [(1, 10, dt.datetime(2026, 3, 10), "2026-03-09")] * 2)
    for _ in range(2):
        append_new_keys(batch, f"{tmp_path}/t", ["event_id", "lsn"], partition_by=["event_date"])
    assert cached == [False, True] and spark.read.parquet(f"{tmp_path}/t").count() == 1


def test_streams_read_a_table_of_part_files(spark, sf001, tmp_path):
    for name in ("raw_changes", "machine_events"):
        read_table(spark, sf001, name).repartition(4).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streams.stream_cdc_to_clean, streams.event_window_counts):
        whole, parts = job(spark, sf001), job(spark, str(tmp_path))
        assert whole.count() > 0 and whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()


def test_nothing_late_gives_no_rows(spark, sf001):
    assert streams.stream_late_quarantine(spark, sf001, late_seconds=10**9).count() == 0


def test_a_lost_checkpoint_is_refused(spark, tmp_path):
    topic = Topic("t", folder=f"{tmp_path}/topic")
    messages = spark.readStream.format("rate").load().select(F.lit("k").alias("key"), F.lit("v").alias("value"))
    topics.append_batch(spark.createDataFrame([("k", "v")], "key string, value string"), topic)
    with pytest.raises(RuntimeError, match="refusing"):
        topics.write_stream(messages, topic, f"{tmp_path}/new-checkpoint")


def test_a_tombstone_follows_its_delete(spark, sf001, tmp_path):
    feed = orders.orders_change_feed(spark, sf001).withColumn("file", F.input_file_name()).withColumn("n", F.monotonically_increasing_id())
    rows = feed.orderBy("file", "n").collect()
    tombstones = [i for i, r in enumerate(rows) if r["value"] is None]
    assert tombstones
    for i in tombstones:
        assert rows[i - 1]["key"] == rows[i]["key"] and '"op":"d"' in rows[i - 1]["value"]


def test_few_files_for_each_day(spark, tmp_path):
    rows = spark.range(5000, numPartitions=16).select("id", F.date_add(F.lit("2026-03-01").cast("date"), (F.col("id") % 10).cast("int")).alias("day"))
    lake.replace_table(rows, f"{tmp_path}/{uuid.uuid4().hex}", ["day"])
    files = list(tmp_path.rglob("*.parquet"))
    assert len(files) == 10


# Made-up change records: an insert, a delete, its tombstone and text that is no JSON.
RECORDS = [
    '{"op":"c","after":{"event_id":1,"machine_id":7,"event_type":"STOP","event_time":"2026-03-10T01:02:03Z"},"source":{"lsn":5}}',
    '{"op":"d","before":{"event_id":1},"source":{"lsn":6}}', None, "no change",
]


@pytest.fixture
def raw_folder(spark, tmp_path):
    messages = spark.createDataFrame([("k", v) for v in RECORDS], "key string, value string")
    topics.append_batch(messages, Topic("raw", folder=f"{tmp_path}/raw"))
    return f"{tmp_path}/raw"


def test_both_jobs_can_be_submitted(spark, raw_folder, tmp_path):
    out = str(tmp_path)
    jobs = [
        ["clean", raw_folder, f"{out}/clean", "--quarantine", f"{out}/rejected", "--checkpoint", f"{out}/progress-1", "--drain"],
        ["lake", f"{out}/clean", f"{out}/lake", "--checkpoint", f"{out}/progress-2", "--drain"],
    ]
    for job in jobs:
        submit.run(spark, submit.arguments(job))
    landed = spark.read.parquet(f"{out}/lake").where("event_type = 'STOP'").select("event_id", "machine_id", F.col("event_date").cast("string"))
    assert [tuple(r) for r in landed.collect()] == [(1, 7, "2026-03-10")]
    reasons = [r[0] for r in spark.read.parquet(f"{out}/rejected").select("reason").collect()]
    assert sorted(reasons) == ["malformed", "tombstone"]


def test_values_are_read_as_text_from_a_topic(spark, raw_folder):
    records = topics.read_batch(spark, Topic("raw", folder=raw_folder))
    key = lambda value: (value is None, value or "")
    assert sorted((r[0] for r in ch.value_decode(records).collect()), key=key) == sorted(RECORDS, key=key)
    assert {bytes(r["key"]) for r in records.collect()} == {b"k"} and {r["topic"] for r in records.collect()} == {"raw"}


def test_errors_count_from_an_orders_start_until_before_its_end(spark):
    at = lambda minute: None if minute is None else dt.datetime(2026, 3, 10, 0, minute, tzinfo=dt.timezone.utc)
    # Order id, machine, start, end, errors expected; machine 1 has errors at 10, 20, 20 and 30.
    wanted = [(1, 1, 10, 20, 1), (2, 1, 11, None, 3), (3, 1, 20, 31, 3), (4, 1, 30, 10, 0), (5, 2, 0, None, 0), (6, None, 0, None, 0), (7, 1, None, 40, 0)]
    found = od.errors_per_order(
        spark.createDataFrame([(i, 1, m, at(s), at(e), 100, None, "RUNNING") for i, m, s, e, _ in wanted],
                              "order_id long, product_id long, machine_id long, order_start_time timestamp, order_end_time timestamp, planned_qty int, actual_qty int, order_status string"),
        spark.createDataFrame([(i, m, "ERROR", at(t)) for i, (m, t) in enumerate([(1, 10), (1, 20), (1, 20), (1, 30), (1, None), (None, 5)])],
                              "event_id long, machine_id long, event_type string, event_time timestamp"))
    assert sorted((r["order_id"], r["n_errors"]) for r in found.collect()) == [(w[0], w[4]) for w in wanted]


def test_a_crash_after_publishing_changes_sends_nothing_twice(spark, sf001, tmp_path):
    """The folder that records what was published is lost before the retry."""
    topic = Topic("orders", folder=f"{tmp_path}/topic")
    prior, current = (read_table(spark, sf001, t) for t in ("production_orders_prior", "production_orders"))
    assert orders.publish_order_changes(spark, prior, current, topic, 2, f"{tmp_path}/state")
    n = topics.read_batch(spark, topic).count()
    assert not orders.publish_order_changes(spark, prior, current, topic, 2, f"{tmp_path}/lost")
    assert topics.read_batch(spark, topic).count() == n > 0
