"""Jobs over the raw change topic: verdicts, the change lake and what it rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.events import normal_type, utc_date, with_readings
from millrace.operators import changes as ch
from millrace.operators import checks
from millrace.schemas import CHANGE_LAKE_COLUMNS, EVENT_COLUMNS
from millrace.session import run_folder, shared_out
from millrace.sources import lake
from millrace.sources.tables import read_table, scan_time_range, table_path
from millrace.sources.topics import Topic

EVENTS_TOPIC = "mfg.public.machine_events"


def raw_topic(base_dir: str) -> Topic:
    """The raw change topic kept as records in ``raw_changes.parquet``, a file or a folder."""
    return Topic(EVENTS_TOPIC, folder=table_path(base_dir, "raw_changes"))


def raw_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The retained raw change records."""
    return shared_out(read_table(spark, base_dir, "raw_changes"))


def cdc_drop_invalid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict per raw record: keep, or the first reason to reject it."""
    return ch.verdicts(raw_records(spark, base_dir))


def key_by_machine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean messages keyed by machine id text (null key for deletes)."""
    return ch.clean_messages(ch.clean_rows(raw_records(spark, base_dir)))


def typed_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed valid changes with all their copies."""
    valid, _ = ch.cdc_drop_invalid(raw_records(spark, base_dir))
    return ch.typed_changes(valid)


def deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed valid changes, one per (event_id, lsn, cdc_op), with source.ts_ms."""
    return ch.dedup_changes(typed_valid(spark, base_dir), extra=["source_ts_ms"])


def cdc_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of the event table rebuilt from the change log.

    Copies of a change are not removed first: they cannot alter which is the latest."""
    return ch.current_state(typed_valid(spark, base_dir))


def events_as_of(spark: SparkSession, base_dir: str, as_of: str = "2026-03-15 00:00:00") -> DataFrame:
    """The event table as it stood at ``as_of`` (UTC), from changes committed by then."""
    cutoff_ms = F.unix_millis(F.lit(as_of).cast("timestamp"))
    counted = typed_valid(spark, base_dir).where(F.col("source_ts_ms") <= cutoff_ms)
    return ch.current_state(counted)


def change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event: number of changes and updates, first and last lsn, last op, deleted."""
    d = deduplicated(spark, base_dir)
    g = d.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_if(F.col("cdc_op") == "u").alias("n_updates"),
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
        F.max(F.struct("lsn", "cdc_op")).alias("_last"),
    )
    return g.select(
        "event_id", "n_changes", "n_updates", "first_lsn", "last_lsn",
        F.col("_last.cdc_op").alias("last_op"), (F.col("_last.cdc_op") == "d").alias("deleted"),
    )


def capture_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Milliseconds from commit (source.ts_ms) to arrival, per UTC hour of commit."""
    d = deduplicated(spark, base_dir).where(
        F.col("cdc_op").isin("c", "u", "d") & F.col("source_ts_ms").isNotNull()
    )
    latency = F.unix_micros("arrival") / F.lit(1000.0) - F.col("source_ts_ms")
    hour = F.date_trunc("hour", F.timestamp_millis("source_ts_ms"))
    return d.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.avg(latency).alias("avg_latency_ms"),
        F.max(latency).alias("max_latency_ms"),
    )


def change_op_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct valid changes and all their copies per day of first arrival and op."""
    valid, _ = ch.cdc_drop_invalid(raw_records(spark, base_dir))
    per = valid.groupBy(*ch.CHANGE_KEY).agg(F.min("arrival").alias("first"), F.count(F.lit(1)).alias("n"))
    return per.groupBy(utc_date(F.col("first")).alias("arrival_date"), "cdc_op").agg(
        F.count(F.lit(1)).alias("n_changes"), F.sum("n").alias("n_copies")
    )


def event_lateness(spark: SparkSession, base_dir: str, late_seconds: float = 3600.0) -> DataFrame:
    """How late inserted events arrive relative to their event time, per event day."""
    d = deduplicated(spark, base_dir).where((F.col("cdc_op") == "c") & F.col("event_time").isNotNull())
    late = (F.unix_micros("arrival") - F.unix_micros("event_time")) / F.lit(1e6)
    return d.select("event_date", late.alias("s")).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("s") > late_seconds).alias("n_late"),
        F.max("s").alias("max_lateness_seconds"),
    )


def out_of_order_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept records arriving after a record of the same event with a higher lsn.

    The window is partitioned by event_id; one event's records are its few changes and
    their redeliveries, so partitions stay small.
    """
    valid, _ = ch.cdc_drop_invalid(raw_records(spark, base_dir))
    w = Window.partitionBy("event_id").orderBy("arrival", "partition", "offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    m = valid.select("partition", "offset", "event_id", "lsn", F.max("lsn").over(w).alias("max_earlier_lsn"))
    return m.where(F.col("max_earlier_lsn") > F.col("lsn"))


def rejected_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected raw records per reason and UTC arrival day."""
    _, rejected = ch.cdc_drop_invalid(raw_records(spark, base_dir))
    return rejected.groupBy("reason", utc_date(F.col("arrival")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("n_records")
    )


def backfill(spark: SparkSession, records: DataFrame, lake_path: str, quarantine_path: str) -> None:
    """Rebuild the change lake and its quarantine from all retained records, replacing both."""
    valid, rejected = ch.cdc_drop_invalid(records)
    rows = ch.dedup_changes(ch.typed_changes(valid)).select(*CHANGE_LAKE_COLUMNS)
    lake.replace_table(rows, lake_path, ["event_date"])
    lake.replace_table(rejected, quarantine_path)


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """The change lake's rows in lake column order."""
    return spark.read.parquet(lake_path).select(*CHANGE_LAKE_COLUMNS)


def backfill_lake_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch rebuild of the whole lake from the raw topic; returns the lake's rows."""
    out = run_folder(spark, "backfill")
    backfill(spark, raw_records(spark, base_dir), f"{out}/lake", f"{out}/quarantine")
    return read_lake(spark, f"{out}/lake")


def compact(spark: SparkSession, lake_path: str, out_path: str) -> None:
    """Rewrite a change lake by event_date, rows sorted by machine_id then event_time.

    Tasks take whole days, and several share a big one, each writing sorted files of the
    advisory partition size; timestamps are written as INT64 microseconds so row-group
    statistics can skip by time. The input is left intact.
    """
    lake.replace_table(spark.read.parquet(lake_path), out_path, ["event_date"], ["machine_id", "event_time"])


def lake_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill the lake, compact it to a new path and return the compacted rows."""
    out = run_folder(spark, "compact")
    backfill(spark, raw_records(spark, base_dir), f"{out}/lake", f"{out}/quarantine")
    compact(spark, f"{out}/lake", f"{out}/compacted")
    return read_lake(spark, f"{out}/compacted")


def staging_events(current: DataFrame) -> DataFrame:
    """Current events with normalised type, event date and typed readings."""
    t = normal_type(F.col("event_type"))
    d = current.withColumn("event_type", t)
    r = with_readings(d, normalise=False)
    return r.select(
        "event_id", "machine_id", "event_type", "event_time",
        utc_date(F.col("event_time")).alias("event_date"), "error_code",
        "speed", "reason", "temp", "severity", "vibration", "amp",
    )


def stg_machine_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging model from the change log, replaced as a table partitioned by event_date."""
    out = run_folder(spark, "staging")
    lake.replace_table(staging_events(cdc_apply(spark, base_dir)), out, ["event_date"])
    return spark.read.parquet(out).select(
        "event_id", "machine_id", "event_type", "event_time", "event_date", "error_code",
        "speed", "reason", "temp", "severity", "vibration", "amp",
    )


def reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows differing between the event table and its replica rebuilt from the topic."""
    source = read_table(spark, base_dir, "machine_events").select(*EVENT_COLUMNS)
    return checks.reconcile_by_key(source, cdc_apply(spark, base_dir).select(*EVENT_COLUMNS), "event_id")


def value_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw record values as text (null stays null)."""
    return ch.value_decode(raw_records(spark, base_dir))


def cdc_unwrap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw record unwrapped to the six event fields and its op (contract reading:
    bare and wrapped envelopes, deletes keyed from ``before``); rejected records give
    nulls, one row out per record in."""
    d = ch.decode_changes(raw_records(spark, base_dir))
    return d.select("event_id", "machine_id", "event_type", "event_time", "error_code", "payload", "cdc_op")


def event_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid changes serialised as clean JSON messages (null fields left out)."""
    rows = ch.clean_rows(raw_records(spark, base_dir))
    return rows.select(ch.event_encode(rows).alias("value"))


def event_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean JSON messages parsed with the fixed message schema into typed lake rows."""
    return ch.event_decode(ch.clean_messages(ch.clean_rows(raw_records(spark, base_dir))))


def lake_time_range_scan(spark: SparkSession, base_dir: str, start: str = "2026-03-10 00:00:00",
                         end: str = "2026-03-11 00:00:00") -> DataFrame:
    """Changes with start <= event_time < end, read from the compacted lake.

    The range adds its event_date predicate, so whole day folders are pruned and, inside
    a day, row groups sorted by machine and time are skipped by their statistics.
    """
    out = run_folder(spark, "lake-scan")
    backfill(spark, raw_records(spark, base_dir), f"{out}/lake", f"{out}/quarantine")
    compact(spark, f"{out}/lake", f"{out}/compacted")
    return scan_time_range(read_lake(spark, f"{out}/compacted"), start, end)
