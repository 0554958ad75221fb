"""Jobs on the operational tables themselves: scans, creation, loads, counts, samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.schemas import EVENT_COLUMNS, TABLE_COLUMNS
from millrace.session import run_folder
from millrace.sources import tables as tb
from millrace.sources.tables import read_table

SCANNED = ["machines", "products", "production_orders", "production_orders_prior", "order_actions",
           "machine_events", "raw_changes"]


def table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """machine_events' key, machine, type and time, read in one scan by the files' own splits."""
    return tb.table_scan(spark, tb.table_path(base_dir, "machine_events"),
                         ["event_id", "machine_id", "event_type", "event_time"], "event_id", 8)


def table_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append four columns of every event row to a new empty events table, by name."""
    target = run_folder(spark, "append") + "/machine_events"
    tb.table_create(spark, "machine_events", target)
    rows = read_table(spark, base_dir, "machine_events").select("event_id", "event_type", "machine_id", "event_time")
    tb.table_append(rows, "machine_events", target)
    return spark.read.parquet(target).select(*EVENT_COLUMNS)


def load_if_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load machines and products into new empty tables twice; the second load adds nothing."""
    out = run_folder(spark, "dimensions")
    for name in ("machines", "products"):
        tb.table_create(spark, name, f"{out}/{name}")
        for _ in range(2):
            tb.load_if_empty(read_table(spark, base_dir, name), name, f"{out}/{name}")
    return spark.read.parquet(f"{out}/machines")


def orders_already_loaded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of the newest extract that the table loaded from the earlier one has already:
    they must be merged, as appending them would repeat their keys."""
    table = run_folder(spark, "orders") + "/production_orders"
    tb.append_with_key_filter(read_table(spark, base_dir, "production_orders_prior"), table, "order_id")
    return tb.stored_keys(read_table(spark, base_dir, "production_orders"), table, "order_id")


def scan_time_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events in a half-open time range."""
    events = read_table(spark, base_dir, "machine_events")
    return tb.scan_time_range(events, "2026-03-10 00:00:00", "2026-03-11 00:00:00")


def scan_machine_time_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Given machines' events in a time range."""
    events = read_table(spark, base_dir, "machine_events")
    return tb.scan_machine_time_range(events, [7, 12, 13], "2026-03-10 00:00:00", "2026-03-12 00:00:00")


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows of each table, copies and rows with nulls included."""
    parts = [
        read_table(spark, base_dir, t).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(t).alias("table_name"), "n_rows")
        for t in SCANNED
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def first_n_machines(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The n machines with the lowest ids and their position (a top-n, n rows at most)."""
    top = read_table(spark, base_dir, "machines").orderBy("machine_id").limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy("machine_id")))


def sample_rows(spark: SparkSession, base_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """k machines ranked by md5("seed:machine_id"), reproducible in any engine."""
    m = read_table(spark, base_dir, "machines")
    rank = F.md5(F.concat(F.lit(f"{seed}:"), F.col("machine_id").cast("string")))
    return m.orderBy(rank, F.col("machine_id")).limit(k)


def table_create(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the four typed operational tables at a new location (each only if absent)
    and load each from its extract by column name, types enforced; one row per table
    with its row and column count."""
    out = run_folder(spark, "typed-tables")
    parts = []
    for name in TABLE_COLUMNS:
        target = f"{out}/{name}"
        tb.table_create(spark, name, target)
        tb.table_append(read_table(spark, base_dir, name), name, target)
        loaded = spark.read.parquet(target)
        parts.append(loaded.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(loaded.columns)).alias("n_columns")))
    return reduce(lambda a, b: a.unionByName(b), parts)
