"""Table checks over the operational tables and the lake, and the quality scorecard."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import changes as ch
from millrace.operators import checks
from millrace.operators import events as ev
from millrace.operators import orders as od
from millrace.plans.changes import backfill, raw_records, read_lake
from millrace.schemas import EVENT_COLUMNS, PRIMARY_KEYS, required_columns
from millrace.session import run_folder
from millrace.sources import lake
from millrace.sources.tables import read_table

OPERATIONAL = ["machines", "products", "production_orders", "machine_events"]
LAKE_REQUIRED = ["event_id", "machine_id", "event_type", "event_time"]


def check_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null or repeated keys."""
    return checks.union_all(
        [checks.check_primary_key(read_table(spark, base_dir, t), PRIMARY_KEYS[t], t) for t in OPERATIONAL]
    )


def lake_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change lake as the batch backfill writes it (computed, not stored)."""
    return ch.change_lake_rows(raw_records(spark, base_dir))


def not_null_report(spark: SparkSession, base_dir: str, lake: DataFrame) -> DataFrame:
    """Null counts of required columns per operational table, and of ``lake`` without deletes."""
    parts = [checks.check_not_null(read_table(spark, base_dir, t), required_columns(t), t) for t in OPERATIONAL]
    parts.append(checks.check_not_null(lake.where(F.col("cdc_op") != "d"), LAKE_REQUIRED, "lake"))
    return checks.union_all(parts)


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts of required columns per table, and of the lake without deletes."""
    return not_null_report(spark, base_dir, lake_rows(spark, base_dir))


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and events whose parent is missing."""
    orders = read_table(spark, base_dir, "production_orders")
    machines = read_table(spark, base_dir, "machines")
    return checks.union_all([
        checks.check_foreign_key(orders, "order_id", "product_id", read_table(spark, base_dir, "products"),
                                 "product_id", "production_orders.product_id"),
        checks.check_foreign_key(orders, "order_id", "machine_id", machines, "machine_id",
                                 "production_orders.machine_id"),
        checks.check_foreign_key(read_table(spark, base_dir, "machine_events"), "event_id", "machine_id",
                                 machines, "machine_id", "machine_events.machine_id"),
    ])


def scorecard_details(spark: SparkSession, base_dir: str, lake: DataFrame) -> dict[str, DataFrame]:
    """Each check's detail rows; the lake checks read the already written ``lake``."""
    events = read_table(spark, base_dir, "machine_events")
    replica = ch.current_state(lake).select(*EVENT_COLUMNS)
    return {
        "primary_key": check_primary_key(spark, base_dir),
        "not_null": not_null_report(spark, base_dir, lake),
        "foreign_key": check_foreign_keys(spark, base_dir),
        "event_contract": ev.contract_violations(events),
        "order_state": od.order_state_violations(read_table(spark, base_dir, "production_orders")),
        "reconcile": checks.reconcile_by_key(events.select(*EVENT_COLUMNS), replica, "event_id"),
    }


def scorecard(spark: SparkSession, details: dict[str, DataFrame]) -> DataFrame:
    """One violation count per check and table, zeros included."""
    pk = details["primary_key"].groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
    nn = details["not_null"].groupBy("table_name").agg(F.sum("n_null").alias("n"))
    fk = details["foreign_key"].select(F.split("relation", r"\.")[0].alias("table_name")).groupBy(
        "table_name").agg(F.count(F.lit(1)).alias("n"))
    ec = details["event_contract"].agg(F.countDistinct("event_id").alias("n")).select(
        F.lit("machine_events").alias("table_name"), "n")
    os_ = details["order_state"].agg(F.countDistinct("order_id").alias("n")).select(
        F.lit("production_orders").alias("table_name"), "n")
    rc = details["reconcile"].agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("machine_events").alias("table_name"), "n")
    grid = spark.createDataFrame(
        [("primary_key", t) for t in OPERATIONAL]
        + [("not_null", t) for t in OPERATIONAL + ["lake"]]
        + [("foreign_key", "production_orders"), ("foreign_key", "machine_events"),
           ("event_contract", "machine_events"), ("order_state", "production_orders"),
           ("reconcile", "machine_events")],
        "check_name string, table_name string",
    )
    counts = checks.union_all([
        c.select(F.lit(name).alias("check_name"), "table_name", "n")
        for name, c in [("primary_key", pk), ("not_null", nn), ("foreign_key", fk),
                        ("event_contract", ec), ("order_state", os_), ("reconcile", rc)]
    ])
    return grid.join(counts, ["check_name", "table_name"], "left").select(
        "check_name", "table_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_violations")
    )


def data_quality_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all checks, write each check's detail rows beside the scorecard, return it."""
    out = run_folder(spark, "quality")
    backfill(spark, raw_records(spark, base_dir), f"{out}/lake", f"{out}/quarantine")
    details = scorecard_details(spark, base_dir, read_lake(spark, f"{out}/lake"))
    # The checks are independent jobs; submitting them together lets their stages share
    # the cluster instead of running one after another.
    with ThreadPoolExecutor(max_workers=len(details)) as pool:
        list(pool.map(lambda item: lake.replace_table(item[1], f"{out}/details/{item[0]}"), details.items()))
    written = {name: spark.read.parquet(f"{out}/details/{name}") for name in details}
    lake.replace_table(scorecard(spark, written), f"{out}/scorecard")
    return spark.read.parquet(f"{out}/scorecard")
