"""Jobs over production orders: running orders, snapshots, order changes and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from millrace.operators import captured
from millrace.operators import changes as ch
from millrace.operators import orders as od
from millrace.plans.changes import raw_records
from millrace.schemas import ORDER_COLUMNS
from millrace.session import path_exists, run_folder, shared_out, write_text
from millrace.sources import lake, topics
from millrace.sources.tables import read_table
from millrace.sources.topics import Topic

PRIOR_AT = "2026-03-24 00:00:00"
CURRENT_AT = "2026-03-31 00:00:00"
ORDERS_TABLE = ("public", "production_orders")
TOPIC_PREFIX = "mfg"


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "production_orders")


def _prior(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "production_orders_prior")


def latest_running_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each machine's latest RUNNING order."""
    return od.latest_running_order(_orders(spark, base_dir))


def machines_without_running_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Machines with no RUNNING order."""
    return od.machines_without_running_order(read_table(spark, base_dir, "machines"), _orders(spark, base_dir))


def multiple_running_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Machines with more than one RUNNING order."""
    return od.multiple_running_orders(_orders(spark, base_dir))


def order_state_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose status, times and quantities contradict."""
    return od.order_state_violations(_orders(spark, base_dir))


def assign_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """New order ids for the distinct OPEN requests, above the current maximum."""
    req = od.open_requests(read_table(spark, base_dir, "order_actions"))
    return od.assign_ids(req, _orders(spark, base_dir), ["action_time", "action_id"]).select(
        "action_id", "order_id"
    )


def _snapshot(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    out = run_folder(spark, name)
    lake.replace_table(rows, out)
    return spark.read.parquet(out).select(*ORDER_COLUMNS)


def open_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next orders snapshot with a RUNNING order per valid OPEN request, at a new path."""
    req = od.open_requests(read_table(spark, base_dir, "order_actions"), read_table(spark, base_dir, "products"))
    return _snapshot(spark, od.open_orders(_orders(spark, base_dir), req), "orders-opened")


def close_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next orders snapshot with each closing machine's latest RUNNING order completed."""
    closings = od.first_closings(read_table(spark, base_dir, "order_actions"))
    return _snapshot(spark, od.close_orders(_orders(spark, base_dir), closings), "orders-closed")


def cdc_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change rows between two order extracts."""
    return od.cdc_capture(*od.in_changed_ranges(_prior(spark, base_dir), _orders(spark, base_dir)), "order_id", 2)


# Envelope timestamps: ISO-8601 with six fraction digits; XXX writes "Z" for UTC.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def envelopes(changes: DataFrame, schema: str, table: str, key: str = "order_id",
              tombstones: bool = True, wrapped: bool = False) -> DataFrame:
    """JSON change envelopes with JSON keys, and a tombstone after each delete.

    Null columns are written as JSON null; timestamps as UTC text with six fraction
    digits. ``wrapped`` puts key and value inside ``{"schema": ..., "payload": ...}``,
    the form a converter with schemas enabled writes. ``_seq`` orders a key's records
    (the tombstone right after its delete).
    """
    opts = {"ignoreNullFields": "false", "timestampFormat": ISO_MICROS}
    envelope = F.struct(
        "before", "after",
        F.struct(F.lit(schema).alias("schema"), F.lit(table).alias("table"), F.col("lsn").alias("lsn")).alias("source"),
        "op",
    )
    key_obj = F.struct(F.col(key).alias(key))
    if wrapped:
        name = f"{schema}.{table}"
        envelope = F.struct(
            F.struct(F.lit("struct").alias("type"), F.lit(f"{name}.Envelope").alias("name")).alias("schema"),
            envelope.alias("payload"),
        )
        key_obj = F.struct(
            F.struct(F.lit("struct").alias("type"), F.lit(f"{name}.Key").alias("name")).alias("schema"),
            key_obj.alias("payload"),
        )
    value = F.to_json(envelope, opts)
    k = F.to_json(key_obj)
    values = F.array(value)
    if tombstones:
        values = F.when(F.col("op") == "d", F.array(value, F.lit(None).cast("string"))).otherwise(values)
    return changes.select(k.alias("key"), "lsn", F.posexplode(values).alias("_seq", "value")).select("key", "value", "lsn", "_seq")


def cdc_envelope_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order changes as JSON envelopes with tombstones."""
    return envelopes(cdc_capture(spark, base_dir), *ORDERS_TABLE).select("key", "value")


def route_tables(changes: DataFrame, include: list[str], prefix: str) -> DataFrame:
    """Keep changes of the listed "schema.table" names and name their topics."""
    qualified = F.concat_ws(".", F.col("schema"), F.col("table"))
    return changes.where(qualified.isin(include)).select(
        F.concat_ws(".", F.lit(prefix), F.col("schema"), F.col("table")).alias("topic"),
        "record_id", "op", "lsn",
    )


def cdc_route_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order changes and event changes routed by table; only listed tables pass."""
    orders = cdc_capture(spark, base_dir).select(
        F.lit(ORDERS_TABLE[0]).alias("schema"), F.lit(ORDERS_TABLE[1]).alias("table"),
        F.col("order_id").alias("record_id"), "op", "lsn",
    )
    valid, _ = ch.cdc_drop_invalid(raw_records(spark, base_dir))
    events = valid.select(
        F.col("source_schema").alias("schema"), F.col("source_table").alias("table"),
        F.col("event_id").alias("record_id"), F.col("cdc_op").alias("op"), "lsn",
    )
    return route_tables(orders.unionByName(events), [".".join(ORDERS_TABLE)], TOPIC_PREFIX)


def publish_order_changes(spark: SparkSession, prior: DataFrame, current: DataFrame, topic: Topic,
                          version: int, state_dir: str) -> bool:
    """Capture order changes between two extracts and append them to ``topic`` once.

    A rerun for a version that was already published writes nothing and returns False, also
    after a crash at any point. On Kafka, which can't tell, the published version is recorded
    under ``state_dir``; a crash just before that sends the version again, and consumers drop
    copies by key and lsn.
    """
    marker = f"{state_dir}/published-v{version}"
    if path_exists(spark, marker):
        return False
    changes = od.cdc_capture(*od.in_changed_ranges(prior, current), "order_id", version)
    recs = envelopes(changes, *ORDERS_TABLE)
    # A key's records stay in order in one file or topic partition, deletes before tombstones.
    recs = recs.repartition("key").sortWithinPartitions("key", "lsn", "_seq")
    published = topics.publish_once(recs.select("key", "value"), topic, f"version={version}")
    write_text(spark, marker, str(version))
    return published


def orders_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nightly capture of order changes published to the orders change topic (run twice:
    the second run for the same version adds nothing)."""
    out = run_folder(spark, "orders-feed")
    topic = Topic(f"{TOPIC_PREFIX}.{'.'.join(ORDERS_TABLE)}", folder=f"{out}/topic")
    for _ in range(2):
        publish_order_changes(spark, _prior(spark, base_dir), _orders(spark, base_dir), topic, 2, f"{out}/state")
    recs = topics.read_batch(spark, topic)
    return recs.select("topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def order_replica_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge captured changes into a replica of the earlier extract, twice (idempotent)."""
    out = run_folder(spark, "replica")
    prior = _prior(spark, base_dir).select(*ORDER_COLUMNS)
    changes = od.cdc_capture(prior, _orders(spark, base_dir), "order_id", 2)
    lake.commit_snapshot(prior, out, 0)
    for v in (1, 2):
        replica = lake.read_snapshot(spark, out, prior.schema)
        lake.commit_snapshot(od.order_replica_merge(replica, changes), out, v)
    return lake.read_snapshot(spark, out, prior.schema)


def order_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each order with its validity interval."""
    return od.order_history_scd2(_prior(spark, base_dir), _orders(spark, base_dir), PRIOR_AT, CURRENT_AT)


def changeover_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long machines stand between orders, by product category before and after."""
    return od.changeover_times(_orders(spark, base_dir), read_table(spark, base_dir, "products"))


def order_attainment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Produced over planned quantity and cost, rolled up."""
    return od.order_attainment(
        _orders(spark, base_dir), read_table(spark, base_dir, "machines"), read_table(spark, base_dir, "products")
    )


def errors_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors on an order's machine while it was open."""
    return od.errors_per_order(_orders(spark, base_dir), read_table(spark, base_dir, "machine_events"))


def order_plan_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders replanned or cancelled after release, and the quantity this moved."""
    records = shared_out(read_table(spark, base_dir, "raw_order_changes"))
    changes = captured.distinct_changes(records, "production_orders")
    return captured.plan_stability(changes, read_table(spark, base_dir, "products"))


def order_downtime(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stoppages cost each order: its machine's running and stopped time and the main reason."""
    return od.order_downtime(_orders(spark, base_dir), read_table(spark, base_dir, "machine_events"))


def order_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed order durations per category."""
    return od.order_duration_stats(_orders(spark, base_dir), read_table(spark, base_dir, "products"))


def product_output_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and cost per product and completion day."""
    return od.product_output_daily(_orders(spark, base_dir), read_table(spark, base_dir, "products"))


def order_envelope_schema(image: StructType) -> StructType:
    """Schema of a bare order change envelope with ``image`` as the row image."""
    source = StructType().add("schema", StringType()).add("table", StringType()).add("lsn", LongType())
    return StructType().add("before", image).add("after", image).add("source", source).add("op", StringType())


def changes_from_topic(records: DataFrame, image: StructType) -> DataFrame:
    """Order change rows read back from topic records (tombstones skipped).

    Accepts bare envelopes and envelopes wrapped as ``{"schema": ..., "payload": ...}``.
    """
    env = order_envelope_schema(image)
    wrapped = StructType().add("schema", StringType()).add("payload", env)
    text = F.col("value").cast("string")
    opts = {"timestampFormat": ISO_MICROS}
    parsed = records.where(F.col("value").isNotNull()).select(
        F.from_json(text, wrapped, opts).alias("w"), F.from_json(text, env, opts).alias("b")
    )
    e = F.when(F.col("w.payload").isNotNull(), F.col("w.payload")).otherwise(F.col("b"))
    rows = parsed.select(e.alias("e")).select(
        F.coalesce(F.col("e.after.order_id"), F.col("e.before.order_id")).alias("order_id"),
        F.col("e.op").alias("op"), F.col("e.before").alias("before"), F.col("e.after").alias("after"),
        F.col("e.source.lsn").alias("lsn"),
    )
    latest = rows.groupBy("order_id").agg(F.max(F.struct("lsn", "op", "before", "after")).alias("c"))
    return latest.select("order_id", "c.op", "c.before", "c.after", "c.lsn")


def orders_replica_from_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish order changes to the orders topic, consume them back and merge them into a
    replica of the earlier extract: the consumer side of the nightly order feed."""
    out = run_folder(spark, "orders-consumer")
    topic = Topic(f"{TOPIC_PREFIX}.{'.'.join(ORDERS_TABLE)}", folder=f"{out}/topic")
    prior = _prior(spark, base_dir).select(*ORDER_COLUMNS)
    publish_order_changes(spark, prior, _orders(spark, base_dir), topic, 2, f"{out}/state")
    changes = changes_from_topic(topics.read_batch(spark, topic), prior.schema)
    lake.commit_snapshot(prior, f"{out}/replica", 0)
    replica = lake.read_snapshot(spark, f"{out}/replica", prior.schema)
    lake.commit_snapshot(od.order_replica_merge(replica, changes), f"{out}/replica", 1)
    return lake.read_snapshot(spark, f"{out}/replica", prior.schema)
