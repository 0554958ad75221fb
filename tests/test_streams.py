"""Streaming jobs equal their batch definitions, and survive a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from millrace.operators import changes as ch
from millrace.plans import changes, streams
from millrace.schemas import CHANGE_LAKE_COLUMNS, LAKE_COLUMNS, TOPIC_RECORD_SCHEMA
from millrace.sources import topics
from millrace.sources.tables import read_table
from millrace.sources.topics import Topic
from millrace.streaming import jobs


def same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_ingest_equals_batch_backfill(spark, sf001):
    s = streams.ingest_raw_to_lake(spark, sf001)
    b = changes.backfill_lake_batch(spark, sf001)
    assert s.count() == b.count()
    assert same_multiset(s.select(*CHANGE_LAKE_COLUMNS), b.select(*CHANGE_LAKE_COLUMNS))
    assert s.groupBy(*ch.CHANGE_KEY).count().where("count > 1").count() == 0


def test_clean_topic_equals_batch_clean_rows(spark, sf001):
    s = streams.stream_cdc_to_clean(spark, sf001)
    b = ch.clean_rows(changes.raw_records(spark, sf001)).select(*s.columns)
    assert same_multiset(s, b)


def test_stream_apply_equals_batch_apply(spark, sf001):
    assert same_multiset(streams.stream_cdc_apply(spark, sf001), changes.cdc_apply(spark, sf001))


def test_stream_dedup_keeps_every_change_once(spark, sf001):
    d = streams.stream_dedup(spark, sf001)
    valid, _ = ch.cdc_drop_invalid(changes.raw_records(spark, sf001))
    want = valid.groupBy(*ch.CHANGE_KEY).agg(F.min("arrival").alias("arrival"))
    assert same_multiset(d.select(*ch.CHANGE_KEY, "arrival"), want)


def test_restart_resumes_from_checkpoints(spark, sf001):
    """Feed the raw topic in two portions, stopping both jobs in between."""
    out = tempfile.mkdtemp(prefix="resume-")
    feed = os.path.join(out, "raw")
    raw = read_table(spark, sf001, "raw_changes").select(*TOPIC_RECORD_SCHEMA.fieldNames())
    cut = F.lit(dt.datetime(2026, 3, 15))
    raw_t = Topic("mfg.public.machine_events", folder=feed)
    clean = streams.clean_topic(os.path.join(out, "clean"))
    lake = os.path.join(out, "lake")
    for part in (raw.where(F.col("timestamp") < cut), raw.where(F.col("timestamp") >= cut)):
        part.write.mode("append").parquet(feed)
        jobs.await_all(jobs.start_cdc_to_clean(spark, raw_t, clean, f"{out}/ck1", f"{out}/q", available_now=True))
        jobs.await_all([jobs.start_clean_to_lake(spark, clean, lake, f"{out}/ck2", available_now=True)])
    resumed = spark.read.parquet(lake).select(*LAKE_COLUMNS)
    once = streams.stream_clean_to_lake(spark, sf001)
    assert same_multiset(resumed, once)


def test_lake_sink_refuses_output_without_checkpoint(spark, sf001):
    out = tempfile.mkdtemp(prefix="guard-")
    clean = streams.run_clean_job(spark, changes.raw_topic(sf001), out)
    streams.run_lake_job(spark, clean, out)
    try:
        jobs.start_clean_to_lake(spark, clean, f"{out}/lake", f"{out}/other-checkpoint", available_now=True)
    except RuntimeError as e:
        assert "refusing" in str(e)
    else:
        raise AssertionError("a lake without its checkpoint must not be written to")


def test_equal_keys_share_a_topic_partition(spark, sf001):
    out = tempfile.mkdtemp(prefix="keys-")
    clean = streams.run_clean_job(spark, changes.raw_topic(sf001), out)
    recs = spark.read.parquet(clean.folder).where("key IS NOT NULL")
    spread = recs.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1")
    assert recs.count() > 0 and spread.count() == 0


def test_stream_quarantine_equals_batch_rejects(spark, sf001):
    out = tempfile.mkdtemp(prefix="quarantine-")
    streams.run_ingest(spark, sf001, out)
    got = spark.read.parquet(f"{out}/quarantine").select("partition", "offset", "arrival", "reason")
    _, want = ch.cdc_drop_invalid(changes.raw_records(spark, sf001))
    assert same_multiset(got, want.select("partition", "offset", "arrival", "reason"))


def test_replayed_ingest_batch_adds_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="replay-")
    records = changes.raw_records(spark, sf001)
    jobs.ingest_batch(records, 0, f"{out}/lake", f"{out}/q")
    first = (spark.read.parquet(f"{out}/lake").count(), spark.read.parquet(f"{out}/q").count())
    jobs.ingest_batch(records, 0, f"{out}/lake", f"{out}/q")
    again = (spark.read.parquet(f"{out}/lake").count(), spark.read.parquet(f"{out}/q").count())
    assert first == again
    assert first[0] == changes.backfill_lake_batch(spark, sf001).count()


def test_rejected_records_without_offsets_are_all_kept(spark):
    """Records that this library wrote to a folder topic have no offset."""
    out = tempfile.mkdtemp(prefix="rejects-")
    topic = Topic("t", folder=f"{out}/topic")
    bad = spark.range(100).select(F.lit(None).cast("string").alias("key"), F.lit("no json").alias("value"))
    topics.append_batch(bad, topic)
    records = topics.read_batch(spark, topic)
    for _ in range(2):
        jobs.ingest_batch(records, 3, f"{out}/lake", f"{out}/q1")
        jobs.clean_batch(records, 3, Topic("c", folder=f"{out}/clean"), f"{out}/q2", f"{out}/counts")
    assert [spark.read.parquet(f"{out}/{q}").count() for q in ("q1", "q2")] == [100, 100]
    assert spark.read.parquet(f"{out}/counts").where("verdict = 'malformed'").first()["n_records"] == 100


def test_both_jobs_account_for_every_record(spark, sf001):
    first, second = streams.run_streaming_jobs(spark, sf001, every="1 second").orderBy("job").collect()
    reasons = {r["reason"]: r["n"] for r in changes.cdc_drop_invalid(spark, sf001).groupBy(F.col("verdict").alias("reason")).agg(F.count("*").alias("n")).collect()}
    kept = reasons.pop("keep")
    assert tuple(first)[1:] == (kept + sum(reasons.values()), sum(reasons.values()), kept)
    assert tuple(second)[1:] == (kept, 0, kept)


def test_lake_sink_writes_few_files_for_each_day(spark, sf001):
    out = tempfile.mkdtemp(prefix="files-")
    path = streams.run_lake_job(spark, streams.run_clean_job(spark, changes.raw_topic(sf001), out), out)
    files = spark.read.parquet(path).select("event_date", F.input_file_name().alias("f")).distinct().groupBy("event_date").count()
    assert files.agg(F.max("count")).first()[0] <= 4


def test_late_split_keeps_every_change(spark, sf001):
    out = tempfile.mkdtemp(prefix="late-")
    lake_rows = changes.backfill_lake_batch(spark, sf001)
    streams.split_late(lake_rows, f"{out}/late", f"{out}/ontime")
    late = spark.read.parquet(f"{out}/late")
    ontime = spark.read.parquet(f"{out}/ontime")
    assert late.count() + ontime.count() == lake_rows.count()
    assert late.where("lateness_seconds <= 3600").count() == 0


def test_latest_wins_across_many_micro_batches(spark, sf001):
    out = tempfile.mkdtemp(prefix="upsert-")
    events = read_table(spark, sf001, "machine_events")
    for day in (5, 12, 19, 26, 40):
        part = events.where(F.dayofmonth("event_time") < day) if day < 40 else events
        part = part.where(F.col("event_id") % 5 == day % 5)
        part.write.mode("append").parquet(f"{out}/feed")
    stream = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).parquet(f"{out}/feed")
    counts = stream.groupBy("machine_id").agg(F.count(F.lit(1)).alias("n"))
    q = jobs.start_snapshot_upsert(counts, f"{out}/counts", ["machine_id"], f"{out}/ck", available_now=True)
    jobs.await_all([q])
    got = jobs.read_latest(spark, f"{out}/counts", ["machine_id"], counts.schema)
    want = spark.read.parquet(f"{out}/feed").groupBy("machine_id").agg(F.count(F.lit(1)).alias("n"))
    assert spark.read.parquet(f"{out}/counts").select("batch").distinct().count() > 1
    assert same_multiset(got, want)


def test_folded_monitor_reads_the_same(spark, sf001):
    out = tempfile.mkdtemp(prefix="fold-")
    events = read_table(spark, sf001, "machine_events")
    events.write.parquet(f"{out}/feed")
    stream = spark.readStream.schema(events.schema).parquet(f"{out}/feed")
    counts = stream.groupBy("machine_id").agg(F.count(F.lit(1)).alias("n"))
    jobs.await_all([jobs.start_snapshot_upsert(counts, f"{out}/counts", ["machine_id"], f"{out}/ck",
                                               available_now=True)])
    jobs.fold_latest(spark, f"{out}/counts", ["machine_id"], counts.schema, f"{out}/folded")
    a = jobs.read_latest(spark, f"{out}/counts", ["machine_id"], counts.schema)
    b = jobs.read_latest(spark, f"{out}/folded", ["machine_id"], counts.schema)
    assert same_multiset(a, b)


def test_arrival_partitioned_dedup_finds_copies_across_midnight(spark):
    from millrace.streaming.dedup import append_new_keys

    out = tempfile.mkdtemp(prefix="midnight-")
    schema = "event_id long, lsn long, cdc_op string, arrival timestamp, arrival_date date"
    first = spark.createDataFrame([(1, 5, "c", dt.datetime(2026, 3, 1, 23, 58), dt.date(2026, 3, 1))], schema)
    copy = spark.createDataFrame([(1, 5, "c", dt.datetime(2026, 3, 2, 0, 3), dt.date(2026, 3, 2)),
                                  (2, 6, "c", dt.datetime(2026, 3, 2, 0, 4), dt.date(2026, 3, 2))], schema)
    for b in (first, copy):
        append_new_keys(b, out, ["event_id", "lsn", "cdc_op"], "arrival", 600, ["arrival_date"], True)
    got = sorted((r.event_id, r.arrival) for r in spark.read.parquet(out).collect())
    assert got == [(1, dt.datetime(2026, 3, 1, 23, 58)), (2, dt.datetime(2026, 3, 2, 0, 4))]
