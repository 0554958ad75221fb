"""Streaming jobs run to completion over the retained topic and tables.

Each job runs with ``availableNow`` (process everything there is, then stop) from a new
run folder, and returns what it wrote, read back as a table. In production the same
``start_*`` functions run continuously against Kafka.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.events import normal_type, with_readings
from millrace.operators import changes as ch
from millrace.operators import events as ev
from millrace.plans.changes import raw_topic
from millrace.schemas import CHANGE_LAKE_COLUMNS, CHANGE_LAKE_SCHEMA, CLEAN_MESSAGE_SCHEMA, LAKE_COLUMNS, ORDER_COLUMNS, table_schema
from millrace.session import prepare_session, run_folder, stream_path
from millrace.sources import lake, topics
from millrace.sources.tables import read_table, table_path
from millrace.sources.topics import Topic
from millrace.streaming import jobs
from millrace.streaming.dedup import append_new_keys, read_deduplicated
from millrace.streaming.orphans import orphans_after_wait

CLEAN_TOPIC = "mfg.clean.machine_events"
ORDERS_TOPIC = "mfg.public.production_orders"
PARITY_FIELDS = "event_id BIGINT, machine_id BIGINT, event_type STRING, event_time STRING, " \
                "error_code STRING, payload STRING, cdc_op STRING"


def clean_topic(folder: str) -> Topic:
    """The clean event topic kept as records in ``folder``."""
    return Topic(CLEAN_TOPIC, folder=folder)


def run_clean_job(spark: SparkSession, raw: Topic, out: str, mode: str = "contract") -> Topic:
    """Job 1 to completion; returns the clean topic it wrote (quarantine beside it)."""
    clean = clean_topic(f"{out}/clean_topic")
    qs = jobs.start_cdc_to_clean(spark, raw, clean, f"{out}/checkpoints/job1", f"{out}/quarantine",
                                 mode=mode, available_now=True)
    jobs.await_all(qs)
    return clean


def run_lake_job(spark: SparkSession, clean: Topic, out: str) -> str:
    """Job 2 to completion; returns the lake path."""
    path = f"{out}/lake"
    jobs.await_all([jobs.start_clean_to_lake(spark, clean, path, f"{out}/checkpoints/job2", available_now=True)])
    return path


def read_clean_topic(spark: SparkSession, clean: Topic, fields: str | None = None) -> DataFrame:
    """A clean topic's messages decoded into columns, with the key as text."""
    recs = spark.read.parquet(clean.folder)
    schema = fields or CLEAN_MESSAGE_SCHEMA
    return recs.select(F.col("key").cast("string").alias("key"),
                       F.from_json(F.col("value").cast("string"), schema).alias("m")).select("key", "m.*")


def stream_cdc_to_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job 1 in contract mode; the clean topic's messages decoded into columns."""
    out = run_folder(spark, "job1")
    clean = run_clean_job(spark, raw_topic(base_dir), out)
    return read_clean_topic(spark, clean)


def stream_cdc_to_clean_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job 1 as originally written: one unkeyed message per raw record."""
    out = run_folder(spark, "job1-parity")
    clean = run_clean_job(spark, raw_topic(base_dir), out, mode="parity")
    return read_clean_topic(spark, clean, PARITY_FIELDS).drop("key")


def stream_clean_to_lake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job 1 then Job 2; the lake's rows."""
    out = run_folder(spark, "jobs")
    path = run_lake_job(spark, run_clean_job(spark, raw_topic(base_dir), out), out)
    return spark.read.parquet(path).select(*LAKE_COLUMNS)


def run_streaming_jobs(spark: SparkSession, base_dir: str, every: str = "5 seconds") -> DataFrame:
    """Run both jobs side by side, as when submitted, until all raw records have passed; then
    start them once more from their checkpoints, which must write nothing more. One row per
    job: records read, rejected and written."""
    out = run_folder(spark, "submitted")
    clean, path, progress = clean_topic(f"{out}/clean_topic"), f"{out}/lake", f"{out}/checkpoints"
    landed = 0
    for _ in range(2):
        first = jobs.start_cdc_to_clean(spark, raw_topic(base_dir), clean, f"{progress}/job1", f"{out}/quarantine", every=every)
        running = [*first, jobs.start_clean_to_lake(spark, clean, path, f"{progress}/job2", every=every)]
        try:
            for query in running:
                query.processAllAvailable()
            landed += sum(p.numInputRows for p in running[-1].recentProgress)
        finally:
            for query in running:
                query.stop()
    verdicts = dict(jobs.read_counts(spark, f"{progress}/job1").collect())
    n_read = sum(verdicts.values())
    sent, stored = (spark.read.parquet(p).count() for p in (clean.folder, path))
    rows = [("stream_cdc_to_clean", n_read, n_read - verdicts.get(ch.KEEP, 0), sent), ("stream_clean_to_lake", landed, 0, stored)]
    return spark.createDataFrame(rows, "job string, n_read long, n_rejected long, n_written long")


def stream_dedup(spark: SparkSession, base_dir: str, retention_seconds: int = 600) -> DataFrame:
    """Clean rows of the raw stream without redeliveries, with their earliest arrival."""
    out = run_folder(spark, "dedup")
    records = topics.read_stream(spark, raw_topic(base_dir))
    valid, _ = ch.cdc_drop_invalid(records)
    rows = valid.select(*ch.CLEAN_MESSAGE_FIELDS, "arrival", F.to_date("arrival").alias("arrival_date"))
    q = jobs.start_dedup_sink(rows, f"{out}/deduplicated", f"{out}/checkpoints/dedup", ch.CHANGE_KEY,
                              retention_seconds, ["arrival_date"], available_now=True, arrival_partition=True)
    jobs.await_all([q])
    found = read_deduplicated(spark, f"{out}/deduplicated", ch.CHANGE_KEY, rows.schema)
    return found.select(*ch.CLEAN_MESSAGE_FIELDS, "arrival")


def run_ingest(spark: SparkSession, base_dir: str, out: str) -> str:
    """Contract-mode ingestion to completion; returns the change lake path."""
    path = f"{out}/lake"
    jobs.await_all(jobs.start_ingest(spark, raw_topic(base_dir), path, f"{out}/quarantine",
                                     f"{out}/checkpoints/ingest", available_now=True))
    return path


def ingest_raw_to_lake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract-mode ingestion to a deduplicated lake with a quarantine."""
    out = run_folder(spark, "ingest")
    return read_deduplicated(spark, run_ingest(spark, base_dir, out), ch.CHANGE_KEY, CHANGE_LAKE_SCHEMA)


def ingest_captured_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the changes of events and orders, each in a lake table of its own; returns those of orders."""
    out = run_folder(spark, "captured")
    orders = Topic(ORDERS_TOPIC, folder=table_path(base_dir, "raw_order_changes"))
    jobs.await_all(jobs.start_captured_tables(
        spark, {"machine_events": raw_topic(base_dir), "production_orders": orders}, out, available_now=True))
    return spark.read.parquet(f"{out}/production_orders").select(*ORDER_COLUMNS, "cdc_op", "lsn")


STATE_COLUMNS = ["event_id", "machine_id", "event_type", "event_time", "error_code", "payload", "cdc_op", "lsn"]


def merge_changes(batch: DataFrame, table: str, batch_id: int) -> None:
    """Merge a micro-batch of typed changes into the current-state table.

    The table keeps, per event_id, the change with the highest lsn, deletes as markers.
    "Highest lsn wins" is idempotent and order-free, so each batch appends only its own
    winners (work proportional to the batch, not to the table) and ``current_state_table``
    resolves the table on read; ``compact_state`` folds the batches into one. A change
    whose lsn is not above the stored one loses on read; a replayed batch changes nothing.
    """
    winners = ch.current_state(batch.select(*STATE_COLUMNS), with_markers=True).select(*STATE_COLUMNS)
    lake.append_batch(winners, table, batch_id)


def current_state_table(spark: SparkSession, table: str, with_markers: bool = False) -> DataFrame:
    """The current-state table as of its last committed batch."""
    stored = spark.read.parquet(table).select(*STATE_COLUMNS)
    return ch.current_state(stored, with_markers=with_markers)


def compact_state(spark: SparkSession, table: str, out: str) -> None:
    """Fold a current-state table's batches into one, markers kept, at a new path."""
    lake.replace_table(current_state_table(spark, table, with_markers=True).select(*STATE_COLUMNS), out)


def stream_cdc_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the change stream into a current-state table; return its visible rows."""
    out = run_folder(spark, "current-state")
    table, ck = f"{out}/state", f"{out}/checkpoints/apply"
    lake.guard_checkpoint(spark, table, ck)
    typed = jobs.typed_valid_changes(topics.read_stream(spark, raw_topic(base_dir)))
    q = typed.writeStream.option("checkpointLocation", ck).foreachBatch(
        lambda b, i: merge_changes(b, table, i)).trigger(availableNow=True).start()
    jobs.await_all([q])
    return current_state_table(spark, table)


def _lake_stream(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    return jobs.read_change_lake_stream(spark, run_ingest(spark, base_dir, out))


def machine_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each machine's latest event, maintained in update mode from the change lake stream."""
    out = run_folder(spark, "latest-state")
    rows = _lake_stream(spark, base_dir, out).where(
        F.col("cdc_op").isin("c", "r", "u") & F.col("machine_id").isNotNull() & F.col("event_time").isNotNull()
    )
    agg = rows.groupBy("machine_id").agg(F.max(F.struct("event_time", "event_id", "lsn", "event_type")).alias("s"))
    latest = agg.select("machine_id", "s.event_id", "s.event_type", "s.event_time", "s.lsn")
    q = jobs.start_snapshot_upsert(latest, f"{out}/latest", ["machine_id"], f"{out}/checkpoints/latest",
                                   available_now=True)
    jobs.await_all([q])
    return jobs.read_latest(spark, f"{out}/latest", ["machine_id"], latest.schema)


LATE_SCHEMA = StructType(
    [f for f in CHANGE_LAKE_SCHEMA if f.name in ("event_id", "lsn", "machine_id", "event_time", "arrival")]
).add("lateness_seconds", "double")


def split_late(batch: DataFrame, late_path: str, ontime_path: str, late_seconds: int = 3600) -> None:
    """Write a micro-batch's late inserts to the late table and the rest to the lake.

    Both writes append only keys their table lacks, so a replayed batch adds nothing.
    """
    lateness = (F.unix_micros("arrival") - F.unix_micros("event_time")) / F.lit(1e6)
    tagged = batch.withColumn("lateness_seconds", lateness).persist()
    try:
        is_late = (F.col("cdc_op") == "c") & F.col("event_time").isNotNull() & (F.col("lateness_seconds") > late_seconds)
        late = tagged.where(is_late).select("event_id", "lsn", "machine_id", "event_time", "arrival",
                                            "lateness_seconds", "event_date")
        ontime = tagged.where(~is_late | is_late.isNull()).select(*CHANGE_LAKE_COLUMNS)
        append_new_keys(late, late_path, ["event_id", "lsn"], "arrival", 0, ["event_date"])
        append_new_keys(ontime, ontime_path, ch.CHANGE_KEY, "arrival", 0, ["event_date"])
    finally:
        tagged.unpersist()


def stream_late_quarantine(spark: SparkSession, base_dir: str, late_seconds: int = 3600) -> DataFrame:
    """Divert inserts arriving over an hour after their event time; the rest go on."""
    out = run_folder(spark, "late")
    rows = _lake_stream(spark, base_dir, out)
    q = rows.writeStream.option("checkpointLocation", f"{out}/checkpoints/late").foreachBatch(
        lambda b, i: split_late(b, f"{out}/late", f"{out}/ontime", late_seconds)
    ).trigger(availableNow=True).start()
    jobs.await_all([q])
    return lake.read_or_empty(spark, f"{out}/late", LATE_SCHEMA)


def stream_orphan_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes of events whose machine is not registered within an hour of their arrival.

    The change lake and the machine table are both read as streams; a machine counts from its
    installation. Changes of the last hour and ten minutes are still waiting, not reported.
    """
    out = run_folder(spark, "orphans")
    path = stream_path(spark, table_path(base_dir, "machines"))
    machines = spark.readStream.schema(table_schema("machines")).parquet(path).select(
        "machine_id", F.col("install_date").cast("timestamp").alias("arrival"))
    orphans = orphans_after_wait(_lake_stream(spark, base_dir, out), machines, "machine_id", "machine_id").select(
        "event_id", "lsn", "cdc_op", "machine_id", "arrival")
    q = lake.parquet_stream_sink(orphans, f"{out}/orphans", f"{out}/checkpoints/orphans")
    jobs.await_all([q.trigger(availableNow=True).start()])
    return lake.read_or_empty(spark, f"{out}/orphans", orphans.schema)


def alerting_errors(changes: DataFrame) -> DataFrame:
    """Inserted errors that are severe or hot. Only errors have their payload parsed."""
    is_error = normal_type(F.col("event_type")) == "ERROR"
    errors = changes.where(F.col("cdc_op").isin("c", "r") & is_error).select(
        "event_id", "machine_id", "event_type", "event_time", "payload")
    return with_readings(errors, fields=["temp", "severity"]).where(
        (F.col("severity") == "HIGH") | (F.col("temp") >= 100.0))


def stream_error_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Severe or hot errors per machine and event-time hour, updated as windows change."""
    out = run_folder(spark, "alerts")
    hot = alerting_errors(_lake_stream(spark, base_dir, out))
    agg = hot.groupBy("machine_id", F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.max("temp").alias("max_temp"),
        F.min(F.struct("event_time", "event_id")).alias("first"),
    ).select("machine_id", F.col("w.start").alias("window_start"), "n_alerts", "max_temp",
             F.col("first.event_id").alias("first_event_id"))
    q = jobs.start_snapshot_upsert(agg, f"{out}/alerts", ["machine_id", "window_start"],
                                   f"{out}/checkpoints/alerts", available_now=True)
    jobs.await_all([q])
    return jobs.read_latest(spark, f"{out}/alerts", ["machine_id", "window_start"], agg.schema)


def event_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """machine_events read as a stream of its files."""
    prepare_session(spark)
    return spark.readStream.schema(table_schema("machine_events")).parquet(
        stream_path(spark, table_path(base_dir, "machine_events")))


def land_events(spark: SparkSession, base_dir: str, out: str) -> str:
    """Land the event stream once per event, however late a copy comes; returns the path.

    Copies of an event share its date, so the landed events are partitioned by it and each
    micro-batch's lookup reads only its own dates."""
    landed = f"{out}/events"
    stream = event_stream(spark, base_dir).withColumn("event_date", F.to_date("event_time"))
    q = jobs.start_dedup_sink(stream, landed, f"{out}/checkpoints/land", ["event_id"], 0, ["event_date"],
                              available_now=True, time_col="event_time")
    jobs.await_all([q])
    return landed


def event_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per machine and UTC day: events and errors, updated as rows arrive."""
    out = run_folder(spark, "window-counts")
    landed = jobs.read_table_stream(spark, land_events(spark, base_dir, out), table_schema("machine_events"))
    d = landed.withColumn("event_type", F.upper(F.trim("event_type")))
    agg = d.groupBy("machine_id", F.window("event_time", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("event_type") == "ERROR").alias("n_errors")
    ).select("machine_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "n_events", "n_errors")
    q = jobs.start_snapshot_upsert(agg, f"{out}/counts", ["machine_id", "window_start"],
                                   f"{out}/checkpoints/counts", available_now=True)
    jobs.await_all([q])
    return jobs.read_latest(spark, f"{out}/counts", ["machine_id", "window_start"], agg.schema)


def silent_machines(spark: SparkSession, base_dir: str, at: str = "2026-03-31 00:00:00",
                    hours: float = 6.0) -> DataFrame:
    """Last heartbeat per machine kept from the event stream; silent machines reported."""
    out = run_folder(spark, "silent")
    ref = F.lit(at).cast("timestamp")
    hb = event_stream(spark, base_dir).where(
        (F.upper(F.trim("event_type")) == "HEARTBEAT") & (F.col("event_time") <= ref))
    last = hb.groupBy("machine_id").agg(F.max("event_time").alias("last_heartbeat"))
    q = jobs.start_snapshot_upsert(last, f"{out}/last", ["machine_id"], f"{out}/checkpoints/last",
                                   available_now=True)
    jobs.await_all([q])
    stored = jobs.read_latest(spark, f"{out}/last", ["machine_id"], last.schema)
    return ev.last_heartbeat_report(read_table(spark, base_dir, "machines"), stored, at, hours)


def machine_activity_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the event stream once per event, then cut each machine's events into
    sessions at silences over thirty minutes (no event is dropped as late)."""
    out = run_folder(spark, "sessions")
    landed = land_events(spark, base_dir, out)
    return ev.activity_sessions(lake.read_or_empty(spark, landed, table_schema("machine_events")))


def topic_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribe to the raw topic and drain it into a table of its records."""
    out = run_folder(spark, "source")
    records = topics.read_stream(spark, raw_topic(base_dir))
    q = lake.parquet_stream_sink(records, f"{out}/records", f"{out}/checkpoints/records")
    jobs.await_all([q.trigger(availableNow=True).start()])
    return spark.read.parquet(f"{out}/records")


def topic_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream clean messages onto a topic folder; the topic's records."""
    out = run_folder(spark, "sink")
    rows = ch.clean_rows(topics.read_stream(spark, raw_topic(base_dir)))
    msgs = rows.select("key", ch.event_encode(rows).alias("value"), "arrival")
    topic = clean_topic(f"{out}/topic")
    w = topics.write_stream(msgs, topic, f"{out}/checkpoints/sink", timestamp="arrival")
    jobs.await_all([w.trigger(availableNow=True).start()])
    return spark.read.parquet(topic.folder)


def parquet_stream_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream typed clean rows into Parquet partitioned by event date; the rows written."""
    out = run_folder(spark, "parquet-sink")
    rows = ch.event_decode(ch.clean_messages(ch.clean_rows(topics.read_stream(spark, raw_topic(base_dir)))))
    q = lake.parquet_stream_sink(rows, f"{out}/rows", f"{out}/checkpoints/rows", ["event_date"])
    jobs.await_all([q.trigger(availableNow=True).start()])
    return spark.read.parquet(f"{out}/rows").select(*LAKE_COLUMNS)
