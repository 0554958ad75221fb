"""Physical plans: no Python evaluation in batch jobs, filters reach the Parquet scan,
and ordered windows never run over a single partition."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millrace.operators.numbering import in_parts
from millrace.plans import changes, events, orders, quality, streams, tables
from millrace.sources.tables import read_table

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]

BATCH_JOBS = [
    changes.cdc_drop_invalid, changes.cdc_apply, changes.change_audit, changes.capture_latency,
    changes.out_of_order_changes, changes.reconcile, events.plant_event_summary, events.payload_unpack,
    events.check_event_contract, events.payload_key_profile, events.sensor_anomalies, events.heartbeat_gaps,
    events.machine_uptime, events.mtbf_mttr, events.machine_activity_sessions_batch, orders.errors_per_order,
    orders.cdc_capture, orders.order_history_scd2, orders.assign_ids, quality.check_not_null,
    quality.check_foreign_keys, tables.scan_machine_time_range,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(n in text for n in PYTHON_NODES)


@pytest.mark.parametrize("job", [events.sensor_anomalies, events.heartbeat_gaps, events.machine_uptime,
                                 events.mtbf_mttr, events.machine_activity_sessions_batch],
                         ids=lambda j: j.__name__)
def test_no_single_partition_window_over_rows(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "SinglePartition" not in text


def test_numbering_has_no_window_over_rows(spark, sf001):
    """assign_ids numbers rows inside range partitions; its only unpartitioned steps
    run over one row per partition (the counts) and one row (the current maximum)."""
    assert "rangepartitioning" in plan_text(in_parts(read_table(spark, sf001, "order_actions"), ["action_time"])).lower()
    text = plan_text(orders.assign_ids(spark, sf001))
    assert text.count("Window [") == 1 and "_pid" in text.split("Window [", 1)[1].split("\n", 1)[0]


def test_time_range_filter_reaches_the_scan(spark, sf001):
    text = plan_text(tables.scan_machine_time_range(spark, sf001))
    assert "PushedFilters" in text
    pushed = text.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "event_time" in pushed and "machine_id" in pushed


def test_projection_prunes_scan_columns(spark, sf001):
    text = plan_text(changes.out_of_order_changes(spark, sf001))
    schema = text.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert "key:" not in schema and "topic:" not in schema


def test_envelope_is_parsed_once_per_record(spark, sf001):
    text = plan_text(changes.cdc_apply(spark, sf001))
    assert text.count("parseJson") == 1


def test_lake_range_scan_prunes_days_and_row_groups(spark, sf001):
    text = plan_text(changes.lake_time_range_scan(spark, sf001))
    assert "PartitionFilters: [" in text and "event_date" in text.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "event_time" in text.split("PushedFilters: [", 1)[1].split("]", 1)[0]


def test_stored_payloads_are_read_by_field_and_not_parsed(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        text = plan_text(events.parsed_lake_kpis(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "parseJson" not in text and "parse_json" not in text
    assert "payload:struct<" in text.split("ReadSchema: ", 1)[1]


def test_only_errors_have_their_payload_parsed(spark):
    """Made-up changes; the filter on the type must run before the payload is parsed."""
    hot, severe, mild = '{"temp":100.0}', '{"temp":1,"severity":"HIGH"}', '{"temp":99.9,"severity":"high"}'
    rows = [(1, "c", " error ", hot), (2, "r", "ERROR", severe), (3, "c", "ERROR", mild), (4, "u", "ERROR", hot),
            (5, "c", "STOP", severe), (6, "c", None, hot), (7, None, "ERROR", hot), (8, "c", "ERROR", None), (1, "c", " error ", hot)]
    changed = spark.createDataFrame(rows, "event_id long, cdc_op string, event_type string, payload string").select(
        "*", F.lit(None).cast("bigint").alias("machine_id"), F.lit(None).cast("timestamp").alias("event_time")).repartition(2)
    found = streams.alerting_errors(changed)
    assert sorted(r["event_id"] for r in found.collect()) == [1, 1, 2]
    first = plan_text(streams.alerting_errors(changed)).rsplit("Generate", 1)[1]
    assert "= ERROR" in first.split("Filter", 1)[1]
