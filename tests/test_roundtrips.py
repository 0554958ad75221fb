"""Laws: unpacking undoes packing; merging the captured changes gives the later extract;
writes by name, loads-if-empty, range scans and compaction keep every row."""

from __future__ import annotations

import glob
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from millrace.functions.events import READING_COLUMNS, with_readings
from millrace.operators import events as ev
from millrace.operators import orders as od
from millrace.operators.numbering import number_rows
from millrace.plans import changes, orders, tables
from millrace.plans import events as pe
from millrace.session import run_folder
from millrace.schemas import ORDER_COLUMNS
from millrace.sources.tables import read_table


def same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_unpack_of_pack_returns_the_readings(spark, odd):
    events = ev.distinct_events(read_table(spark, odd, "machine_events"))
    readings = with_readings(events).select("event_id", F.upper(F.trim("event_type")).alias("event_type"),
                                            "error_code", *READING_COLUMNS)
    packed = ev.payload_pack(readings).join(readings.select("event_id", "event_type"), "event_id")
    again = with_readings(packed, normalise=False).select("event_id", *READING_COLUMNS)
    assert same_multiset(again, readings.select("event_id", *READING_COLUMNS))


def test_pack_keeps_error_code_only_on_errors(spark, odd):
    packed = pe.payload_pack(spark, odd).join(
        read_table(spark, odd, "machine_events").dropDuplicates(["event_id"]).select(
            "event_id", F.upper(F.trim("event_type")).alias("t")), "event_id")
    assert packed.where("t <> 'ERROR' AND error_code IS NOT NULL").count() == 0
    assert packed.where("t NOT IN ('START','STOP','ERROR','HEARTBEAT') AND payload IS NOT NULL").count() == 0
    for r in packed.where("t = 'START'").limit(20).collect():
        assert set(json.loads(r.payload)) <= {"speed"}


def test_replica_merge_equals_later_extract(spark, sf001):
    merged = orders.order_replica_merge(spark, sf001)
    assert same_multiset(merged, read_table(spark, sf001, "production_orders").select(*ORDER_COLUMNS).distinct())


def test_capture_is_empty_between_equal_extracts(spark, sf001):
    o = read_table(spark, sf001, "production_orders").select(*ORDER_COLUMNS)
    assert od.cdc_capture(o, o).count() == 0


def test_assign_ids_are_consecutive_above_max(spark, sf001):
    ids = orders.assign_ids(spark, sf001).toPandas().sort_values("order_id")
    top = read_table(spark, sf001, "production_orders").agg(F.max("order_id")).first()[0]
    assert list(ids["order_id"]) == list(range(top + 1, top + 1 + len(ids)))


def test_numbering_does_not_depend_on_partition_count(spark, sf001):
    req = od.open_requests(read_table(spark, sf001, "order_actions"))
    a = number_rows(req.repartition(1), ["action_time", "action_id"], "i").select("action_id", "i")
    b = number_rows(req.repartition(13), ["action_time", "action_id"], "i").select("action_id", "i")
    assert same_multiset(a, b)


def test_table_append_by_name_fills_nullable_columns(spark, sf001):
    t = tables.table_append(spark, sf001)
    src = read_table(spark, sf001, "machine_events")
    assert t.count() == src.count()
    assert t.where("error_code IS NOT NULL OR payload IS NOT NULL").count() == 0
    assert same_multiset(t.select("event_id", "machine_id", "event_type", "event_time"),
                         src.select("event_id", "machine_id", "event_type", "event_time"))


def test_load_if_empty_loads_once(spark, sf001):
    assert same_multiset(tables.load_if_empty(spark, sf001), read_table(spark, sf001, "machines"))


def test_table_scan_reads_every_row(spark, odd):
    scan = tables.table_scan(spark, odd)
    src = read_table(spark, odd, "machine_events").select(*scan.columns)
    assert same_multiset(scan, src)


def test_lake_compact_keeps_rows_and_sorts_files(spark, sf001):
    out = run_folder(spark, "compact-test")
    changes.backfill(spark, changes.raw_records(spark, sf001), f"{out}/lake", f"{out}/q")
    changes.compact(spark, f"{out}/lake", f"{out}/compacted")
    assert same_multiset(spark.read.parquet(f"{out}/compacted"), spark.read.parquet(f"{out}/lake"))
    files = glob.glob(f"{out.replace('file:', '')}/compacted/event_date=*/*.parquet")
    assert files
    for f in files[:5]:
        t = pq.read_table(f).to_pandas()
        keys = list(zip(t["machine_id"].fillna(-1), t["event_time"]))
        assert keys == sorted(keys)
        col = pq.ParquetFile(f).schema_arrow.field("event_time")
        assert str(col.type).startswith("timestamp[us")


def test_envelopes_decode_back_to_the_changes(spark, sf001):
    changes_df = orders.cdc_capture(spark, sf001)
    image = changes_df.schema["before"].dataType
    source = StructType().add("schema", StringType()).add("table", StringType()).add("lsn", LongType())
    env_schema = StructType().add("before", image).add("after", image).add("source", source).add("op", StringType())
    for wrapped in (False, True):
        enc = orders.envelopes(changes_df, "public", "production_orders", wrapped=wrapped)
        assert enc.where("value IS NULL").count() == changes_df.where("op = 'd'").count()
        schema = StructType().add("payload", env_schema) if wrapped else env_schema
        parsed = enc.where("value IS NOT NULL").select(
            F.from_json("value", schema, {"timestampFormat": orders.ISO_MICROS}).alias("e"))
        if wrapped:
            parsed = parsed.select(F.col("e.payload").alias("e"))
        back = parsed.select("e.op", "e.before", "e.after", F.col("e.source.lsn").alias("lsn"))
        assert same_multiset(back, changes_df.select("op", "before", "after", "lsn"))
        assert parsed.where("e.source.table <> 'production_orders'").count() == 0


def test_topic_consumer_reads_bare_and_wrapped_envelopes(spark, sf001):
    captured = orders.cdc_capture(spark, sf001)
    image = captured.schema["before"].dataType
    for wrapped in (False, True):
        recs = orders.envelopes(captured, "public", "production_orders", wrapped=wrapped).select(
            F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        back = orders.changes_from_topic(recs, image)
        assert same_multiset(back, captured.select("order_id", "op", "before", "after", "lsn"))


def test_keyed_reconcile_equals_set_differences(spark):
    from millrace.operators import checks

    schema = "event_id long, machine_id long, error_code string"
    source = spark.createDataFrame([(1, 7, None), (2, 7, "E1"), (2, 7, "E1"), (3, None, "E2"), (4, 8, None)], schema)
    replica = spark.createDataFrame([(1, 7, None), (2, 7, "E9"), (3, None, "E2"), (5, 9, None)], schema)
    keyed = checks.reconcile_by_key(source, replica, "event_id")
    sets = checks.reconcile(source, replica)
    assert keyed.count() == 4 and same_multiset(keyed, sets)


def test_created_tables_carry_the_declared_types(spark, odd):
    from millrace.schemas import TABLE_COLUMNS, table_schema
    from millrace.sources import tables as tb

    out = run_folder(spark, "typed-test")
    for name in TABLE_COLUMNS:
        tb.table_create(spark, name, f"{out}/{name}")
        assert not tb.table_create(spark, name, f"{out}/{name}")
        tb.table_append(read_table(spark, odd, name), name, f"{out}/{name}")
        loaded = spark.read.parquet(f"{out}/{name}")
        assert [(f.name, f.dataType) for f in loaded.schema] == [(f.name, f.dataType) for f in table_schema(name)]
        assert loaded.count() == read_table(spark, odd, name).count()


def test_capture_on_a_compound_key(spark):
    schema = "site long, item long, qty int, note string"
    old = spark.createDataFrame([(1, 1, 5, None), (1, 2, 6, "a"), (2, 1, 7, None), (2, 1, 7, None)], schema)
    new = spark.createDataFrame([(1, 1, 5, None), (1, 2, 9, "a"), (3, 3, 1, "b")], schema)
    got = sorted((r.site, r.item, r.op) for r in od.cdc_capture(old, new, ["site", "item"], 4).collect())
    assert got == [(1, 2, "u"), (2, 1, "d"), (3, 3, "c")]


def test_only_changed_key_ranges_are_compared(spark):
    """One changed, one missing, one new and one repeated row leave four ranges of ten, and
    capture finds the same changes there as in the whole tables."""
    old = spark.range(100_000).select(F.col("id").alias("order_id"), (F.col("id") % 7).alias("qty"))
    edited = F.when(F.col("order_id") == 15_000, 99).otherwise(F.col("qty"))
    new = old.withColumn("qty", edited).where("order_id <> 25001")
    new = new.unionByName(spark.createDataFrame([(100_500, 1), (33_333, 33_333 % 7), (None, 5)], "order_id long, qty long"))
    few = od.in_changed_ranges(old, new)
    assert [rows.count() for rows in few] == [30_000, 29_999 + 1 + 2]
    changed = lambda pair: sorted(map(str, od.cdc_capture(*pair).collect()))
    assert changed(few) == changed((old, new)) and len(changed(few)) == 4
