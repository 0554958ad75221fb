"""Captured tables landed from their topics: restarts, copies in later reads and rejected records."""

from __future__ import annotations

from pyspark.sql import functions as F

from millrace.operators.captured import distinct_changes, plan_stability
from millrace.schemas import ORDER_COLUMNS
from millrace.sources.tables import read_table
from millrace.sources.topics import Topic
from millrace.streaming import jobs


def rows(df):
    return sorted(map(str, df.collect()))


def test_copies_read_after_a_restart_add_nothing(spark, sf001, tmp_path):
    records = read_table(spark, sf001, "raw_order_changes")
    topic = Topic("orders", folder=f"{tmp_path}/topic")
    late = F.pmod(F.col("offset"), F.lit(3)) == 0
    for part in (records.where(~late), records.where(late), records.limit(500)):
        part.write.mode("append").parquet(topic.folder)
        jobs.await_all(jobs.start_captured_tables(spark, {"production_orders": topic}, f"{tmp_path}/lake", available_now=True))
    columns = [*ORDER_COLUMNS, "cdc_op", "lsn"]
    landed = spark.read.parquet(f"{tmp_path}/lake/production_orders").select(*columns)
    assert rows(landed) == rows(distinct_changes(records, "production_orders").select(*columns))
    rejected = spark.read.parquet(f"{tmp_path}/lake/quarantine").groupBy("topic").count().collect()
    all_read = records.unionByName(records.limit(500))
    assert [r.topic for r in rejected] == ["orders"]
    assert rejected[0]["count"] >= all_read.where("value IS NULL").count() > 0


def test_the_last_changes_are_the_extracted_orders(spark, sf001):
    changes = distinct_changes(read_table(spark, sf001, "raw_order_changes"), "production_orders")
    last = changes.groupBy("order_id").agg(F.max_by(F.struct("*"), "lsn").alias("o")).where("o.cdc_op <> 'd'").select("o.*")
    assert rows(last.select(*ORDER_COLUMNS)) == rows(read_table(spark, sf001, "production_orders").select(*ORDER_COLUMNS).distinct())


def test_a_plan_set_back_was_still_replanned(spark):
    day = "timestamp'2026-03-02 08:00:00'"
    plans = [(1, "c", 1, 100), (1, "u", 2, 150), (1, "u", 3, 100),  # changed and set back
             (2, "c", 1, 80), (2, "u", 2, 80),                      # completed, not replanned
             (3, "c", 1, 60), (3, "d", 2, None),                    # cancelled
             (4, "d", 5, None)]                                     # no version
    changes = spark.createDataFrame(plans, "order_id long, cdc_op string, lsn long, planned_qty int").select(
        "*", F.when(F.col("cdc_op") != "d", F.lit(7)).cast("long").alias("product_id"), F.expr(day).alias("order_start_time"))
    products = spark.createDataFrame([(7, "FOOD")], "product_id long, category string")
    assert [tuple(r)[2:] for r in plan_stability(changes, products).collect()] == [(3, 1, 1, 240, 180)]
