"""The streaming jobs. Each ``start_*`` returns started StreamingQuery objects.

Job 1 (``start_cdc_to_clean``) turns raw change records into clean event messages on the
clean topic and sends rejected records to a quarantine table. Job 2
(``start_clean_to_lake``) lands clean messages as typed Parquet, partitioned by event
date. ``start_ingest`` is the contract-mode path from raw records straight to a
deduplicated change lake. Every query keeps its checkpoint; a restart resumes from the
saved offsets, never from "latest".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from millrace.operators import changes as ch
from millrace.operators.captured import change_key, decode_table
from millrace.schemas import CHANGE_LAKE_COLUMNS, CHANGE_LAKE_SCHEMA, PRIMARY_KEYS, TABLE_COLUMNS
from millrace.sources import lake, topics
from millrace.session import make_folder, path_exists, shared_out
from millrace.sources.topics import Topic
from millrace.streaming.dedup import append_new_keys


COUNTS = StructType([StructField("verdict", StringType()), StructField("n_records", LongType())])


def _trigger(writer, available_now: bool, every: str | None = None):
    """Drain and stop, or run a micro-batch ``every`` so often (as soon as possible if None)."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=every) if every else writer


def start_cdc_to_clean(
    spark: SparkSession,
    raw: Topic,
    clean: Topic,
    checkpoint: str,
    quarantine: str | None = None,
    mode: str = "contract",
    available_now: bool = False,
    max_per_trigger: int | None = None,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Job 1. ``contract`` mode keeps valid changes keyed by machine and quarantines the
    rest; ``parity`` mode reproduces the original unfiltered, unkeyed extraction.

    Each record is parsed once for both outputs. ``read_counts`` tells how many records the
    job has read and rejected."""
    records = topics.read_stream(spark, raw, max_per_trigger=max_per_trigger)
    if mode == "parity":
        msgs = ch.parity_messages(ch.parity_rows(records))
        w = topics.write_stream(msgs, clean, f"{checkpoint}/clean")
        return [_trigger(w, available_now, every).start()]
    for output in (clean.folder, quarantine):
        if output:
            lake.guard_checkpoint(spark, output, f"{checkpoint}/clean")
    w = records.writeStream.option("checkpointLocation", f"{checkpoint}/clean").foreachBatch(
        lambda batch, number: clean_batch(batch, number, clean, quarantine, f"{checkpoint}/counts"))
    return [_trigger(w, available_now, every).start()]


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Where each rejected record stood in its topic, and why it was rejected."""
    return decoded.where(F.col("verdict") != ch.KEEP).select("partition", "offset", "arrival", F.col("verdict").alias("reason"))


def clean_batch(records: DataFrame, number: int, clean: Topic, quarantine: str | None, counts: str) -> None:
    """One micro-batch of Job 1. Its number names what it writes, so a batch replayed after a
    crash writes only what is still missing.

    The verdicts are counted while the records pass, without another pass over them."""
    seen = Observation()
    each = [F.count_if(F.col("verdict") == reason).alias(reason) for reason in ch.VERDICTS]
    decoded = ch.decode_changes(shared_out(records), with_source=False).observe(seen, *each).persist()
    try:
        valid = ch.key_by_machine_id(decoded.where(F.col("verdict") == ch.KEEP))
        messages = valid.select("key", ch.event_encode(valid).alias("value"), "arrival")
        decoded.count()
        topics.publish_once(messages, clean, f"batch={number}", timestamp="arrival")
        if quarantine:
            lake.publish_once(rejected_records(decoded), quarantine, f"batch={number}")
        totals = records.sparkSession.createDataFrame([(reason, n) for reason, n in seen.get.items()], COUNTS)
        lake.publish_once(totals.coalesce(1), counts, f"batch={number}")
    finally:
        decoded.unpersist()


def read_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """How many records Job 1 has given each verdict so far."""
    found = lake.read_or_empty(spark, f"{checkpoint}/counts", COUNTS)
    return found.groupBy("verdict").agg(F.sum("n_records").alias("n_records"))


def start_clean_to_lake(
    spark: SparkSession,
    clean: Topic,
    lake_path: str,
    checkpoint: str,
    available_now: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Job 2: clean messages -> typed lake rows, appended as Parquet by event_date."""
    if clean.folder:
        make_folder(spark, clean.folder)  # Job 1 may not have written yet
    records = topics.read_stream(spark, clean)
    rows = ch.event_decode(records)
    w = lake.parquet_stream_sink(rows, lake_path, f"{checkpoint}/lake", partition_by=["event_date"])
    return _trigger(w, available_now, every).start()


def typed_valid_changes(records: DataFrame) -> DataFrame:
    """Valid changes typed for the change lake (lake columns, copies not yet removed)."""
    valid, _ = ch.cdc_drop_invalid(records)
    return ch.typed_changes(valid).select(*CHANGE_LAKE_COLUMNS)


def start_dedup_sink(rows: DataFrame, table: str, checkpoint: str, keys: list[str],
                     retention_seconds: int = 3600, partition_by: list[str] | tuple[str, ...] = (),
                     available_now: bool = False, time_col: str = "arrival",
                     arrival_partition: bool = False) -> StreamingQuery:
    """Append each micro-batch's first copies of new keys to ``table`` (see dedup)."""
    lake.guard_checkpoint(rows.sparkSession, table, checkpoint)

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_new_keys(batch, table, keys, time_col, retention_seconds, partition_by, arrival_partition)

    w = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(w, available_now).start()


def ingest_batch(records: DataFrame, number: int, lake_path: str, quarantine: str, retention_seconds: int = 3600) -> None:
    """One micro-batch of records into the change lake and the quarantine.

    The lake takes only changes that it does not hold yet, and the quarantine each batch
    once, so a batch replayed after a restart adds nothing to either. Rejected records are
    never compared with each other: records of a folder topic have no offset to tell them
    apart.
    """
    batch = ch.decode_changes(shared_out(records), with_source=False).persist()
    try:
        valid = ch.typed_changes(batch.where(F.col("verdict") == ch.KEEP)).select(*CHANGE_LAKE_COLUMNS)
        append_new_keys(valid, lake_path, ch.CHANGE_KEY, "arrival", retention_seconds, ["event_date"])
        lake.publish_once(rejected_records(batch), quarantine, f"batch={number}")
    finally:
        batch.unpersist()


def start_ingest(
    spark: SparkSession,
    raw: Topic,
    lake_path: str,
    quarantine: str,
    checkpoint: str,
    retention_seconds: int = 3600,
    available_now: bool = False,
    max_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Contract-mode ingestion: raw records -> deduplicated, typed, date-partitioned lake,
    with rejected records (partition, offset, arrival, reason) in a quarantine table.

    One query reads and decodes each record once and writes both tables per micro-batch.
    """
    records = topics.read_stream(spark, raw, max_per_trigger=max_per_trigger)
    lake.guard_checkpoint(spark, lake_path, checkpoint)
    w = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda b, i: ingest_batch(b, i, lake_path, quarantine, retention_seconds)
    )
    return [_trigger(w, available_now).start()]


# Copies of a change may be read any time after it, so all that is stored is searched for them.
ANY_TIME = 10**9
# Keys that share a folder of a captured table.
KEYS_PER_FOLDER = 10_000_000


def captured_batch(records: DataFrame, number: int, table: str, path: str, quarantine: str) -> None:
    """One micro-batch of a table's records: new changes to its lake table, the others to the
    quarantine. A batch replayed after a restart adds nothing to either."""
    batch = decode_table(shared_out(records), table).persist()
    try:
        key = F.col(PRIMARY_KEYS[table])
        names = [n for n, _, _ in TABLE_COLUMNS[table]] + ["cdc_op", "lsn", "arrival"]
        valid = batch.where(F.col("verdict") == ch.KEEP).select(*names, F.floor(key / KEYS_PER_FOLDER).cast("bigint").alias("key_range"))
        append_new_keys(valid, path, change_key(table), "arrival", ANY_TIME, ["key_range"])
        lake.publish_once(rejected_records(batch), quarantine, f"batch={number}")
    finally:
        batch.unpersist()


def start_captured_tables(spark: SparkSession, captured: dict[str, Topic], out: str, available_now: bool = False) -> list[StreamingQuery]:
    """Land the change topics of several tables, each in its own table under ``out``.

    Rejected records go to ``out/quarantine``, by topic. Each table has a query and checkpoint of its own,
    so a further table can join later without touching the others.
    """
    queries = []
    for table, topic in captured.items():
        path, checkpoint, quarantine = f"{out}/{table}", f"{out}/checkpoints/{table}", f"{out}/quarantine/topic={topic.name}"
        if table == "machine_events":
            queries += start_ingest(spark, topic, path, quarantine, checkpoint, available_now=available_now)
            continue
        lake.guard_checkpoint(spark, path, checkpoint)
        land = lambda b, i, args=(table, path, quarantine): captured_batch(b, i, *args)
        w = topics.read_stream(spark, topic).writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
        queries.append(_trigger(w, available_now).start())
    return queries


def read_change_lake_stream(spark: SparkSession, lake_path: str) -> DataFrame:
    """The change lake as a stream of its appended files."""
    return read_table_stream(spark, lake_path, CHANGE_LAKE_SCHEMA)


def read_table_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table's appended files as a stream; it may not have any yet."""
    make_folder(spark, path)
    return spark.readStream.schema(schema).parquet(path)


def start_snapshot_upsert(rows: DataFrame, table: str, keys: list[str], checkpoint: str,
                          output_mode: str = "update", available_now: bool = False) -> StreamingQuery:
    """Keep the latest row per ``keys`` of an aggregated stream in ``table``.

    In update mode a micro-batch holds the full current row of every key it changed, so
    the latest batch wins per key. Each batch appends just its rows under ``batch=<id>``
    (work proportional to the batch, not to the table); ``read_latest`` resolves the
    table. A replayed batch is written again, which changes nothing on read.
    """
    lake.guard_checkpoint(rows.sparkSession, table, checkpoint)

    def merge(batch: DataFrame, batch_id: int) -> None:
        lake.append_batch(batch, table, batch_id)

    w = rows.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(w, available_now).start()


def read_latest(spark: SparkSession, table: str, keys: list[str], schema) -> DataFrame:
    """The latest row per key of a table written by ``start_snapshot_upsert``."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    others = [f.name for f in schema.fields if f.name not in keys]
    stored = spark.read.parquet(table)
    latest = stored.groupBy(*keys).agg(F.max(F.struct("batch", *others)).alias("_l"))
    return latest.select(*[F.col(f"_l.{c}").alias(c) if c in others else F.col(c) for c in schema.fieldNames()])


def fold_latest(spark: SparkSession, table: str, keys: list[str], schema, out: str) -> None:
    """Fold a table written by ``start_snapshot_upsert`` into one batch at a new path:
    the latest row per key, so later reads need not resolve every batch again."""
    lake.append_batch(read_latest(spark, table, keys, schema), out, 0)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query (availableNow queries stop once drained) and surface errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
