"""Keys that repeat across appends, and parents that arrive after their children."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace.plans import streams
from millrace.sources import lake, tables
from millrace.sources.tables import read_table
from millrace.streaming.orphans import orphans_after_wait


def rows_scanned(df) -> int:
    """Rows that the table scans of a collected query gave."""
    def scans(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return scans(node.executedPlan())
        if name == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if name.endswith("QueryStageExec"):
            return scans(node.plan())
        return sum(scans(node.children().apply(i)) for i in range(node.children().size()))
    return scans(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def appended(spark, tmp_path):
    """Four appends whose keys lie between one another: the part holds the keys n * 4 + part."""
    path = f"{tmp_path}/orders"
    for part in range(4):
        ids = spark.range(5_000).select((F.col("id") * 4 + part).alias("order_id"), F.lit(part).alias("part"))
        tables.append_with_key_filter(ids.coalesce(1), path, "order_id", 5_000)
    return path


def test_files_without_the_keys_are_skipped(spark, appended):
    batch = spark.createDataFrame([(4_002,), (8_002,), (8_002,), (90_000,), (None,)], "order_id long")
    found = tables.stored_keys(batch, appended, "order_id")
    assert sorted(map(tuple, found.collect())) == [(4_002, 1), (8_002, 1)]
    assert rows_scanned(found) == 5_000


def test_large_batches_find_the_same_keys(spark, appended, monkeypatch):
    tables.append_with_key_filter(spark.range(5).select(F.col("id").alias("order_id"), F.lit(9).alias("part")), appended, "order_id")
    batch = spark.range(3, 40_000, 97).select(F.col("id").alias("order_id"))
    small = sorted(map(tuple, tables.stored_keys(batch, appended, "order_id").collect()))
    monkeypatch.setattr(tables, "MAX_LOOKUP", 10)
    assert sorted(map(tuple, tables.stored_keys(batch, appended, "order_id").collect())) == small
    assert small == [(k, 2 if k < 5 else 1) for k in range(3, 20_000, 97)]


def test_an_orphan_is_reported_after_its_wait_unless_the_parent_comes(spark, tmp_path):
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    folders = {name: f"{tmp_path}/{name}" for name in ("events", "machines")}

    def arrive(name, rows, columns):
        rows = [(*r[:-1], start + dt.timedelta(minutes=r[-1])) for r in rows]
        spark.createDataFrame(rows, f"{columns}, arrival timestamp").write.mode("append").parquet(folders[name])

    def reported():
        read = lambda name, columns: spark.readStream.schema(f"{columns}, arrival timestamp").parquet(folders[name])
        found = orphans_after_wait(read("events", "event_id long, machine_id long"), read("machines", "machine_id long"),
                                   "machine_id", "machine_id")
        lake.parquet_stream_sink(found, f"{tmp_path}/out", f"{tmp_path}/checkpoint").trigger(availableNow=True).start().awaitTermination()
        return sorted(r.event_id for r in lake.read_or_empty(spark, f"{tmp_path}/out", found.schema).collect())

    arrive("machines", [(1, -900_000)], "machine_id long")
    arrive("events", [(10, 1, 0), (11, 2, 0), (12, 3, 0), (13, None, 0)], "event_id long, machine_id long")
    assert reported() == []
    arrive("machines", [(2, 30)], "machine_id long")
    arrive("events", [(14, 1, 35)], "event_id long, machine_id long")
    assert reported() == []
    arrive("events", [(15, 4, 200)], "event_id long, machine_id long")
    assert reported() == [12]
    arrive("events", [(16, 1, 400)], "event_id long, machine_id long")
    assert reported() == [12, 15]


def test_orphan_changes_are_those_without_a_machine(spark, sf001):
    got = streams.stream_orphan_events(spark, sf001)
    landed = streams.ingest_raw_to_lake(spark, sf001)
    end = landed.agg(F.max("arrival")).first()[0] - dt.timedelta(minutes=70)
    known = read_table(spark, sf001, "machines").select("machine_id")
    want = landed.where(F.col("machine_id").isNotNull() & (F.col("arrival") < F.lit(end))).join(known, "machine_id", "left_anti")
    keys = lambda df: sorted(map(tuple, df.select("event_id", "lsn", "cdc_op").collect()))
    assert keys(got) == keys(want) and keys(got)
