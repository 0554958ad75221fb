"""Jobs over the machine event table: payloads, contract checks, monitors and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.events import READING_COLUMNS, normal_type, with_readings
from millrace.operators import events as ev
from millrace.operators import orders as od
from millrace.session import run_folder
from millrace.sources import lake
from millrace.sources.tables import read_table


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "machine_events")


def _machines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "machines")


def payload_unpack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings chosen by event type."""
    return ev.payload_unpack(_events(spark, base_dir))


def payload_pack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of every event packed back into payloads (the inverse of unpacking)."""
    events = ev.distinct_events(_events(spark, base_dir))
    readings = with_readings(events).select(
        "event_id", normal_type(F.col("event_type")).alias("event_type"), "error_code", *READING_COLUMNS
    )
    return ev.payload_pack(readings)


def payload_key_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payload keys per event type and whether the contract names them."""
    return ev.payload_key_profile(_events(spark, base_dir))


def daily_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per day and type."""
    return ev.daily_event_counts(_events(spark, base_dir))


def check_event_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events breaking the event contract, with the violation."""
    return ev.contract_violations(_events(spark, base_dir))


def plant_event_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, errors and hottest error per factory and machine type."""
    return ev.plant_event_summary(_events(spark, base_dir), _machines(spark, base_dir))


def event_fact_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event fact table, written partitioned by event date and read back."""
    fact = od.event_fact(
        _events(spark, base_dir), _machines(spark, base_dir),
        read_table(spark, base_dir, "production_orders"), read_table(spark, base_dir, "products"),
    )
    out = run_folder(spark, "event-fact")
    lake.replace_table(fact.withColumn("event_date", F.to_date("event_time")), out, ["event_date"])
    return spark.read.parquet(out).select(*fact.columns)


def error_rate_by_machine_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors per 1000 events by machine type and age."""
    return ev.error_rate_by_machine_age(_events(spark, base_dir), _machines(spark, base_dir))


def daily_production_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per factory and day: completed production, errors and stops."""
    return od.daily_production_mart(
        read_table(spark, base_dir, "production_orders"), _machines(spark, base_dir), _events(spark, base_dir)
    )


def vibration_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per machine least-squares trend of vibration over the month."""
    return ev.vibration_trend(_events(spark, base_dir))


def approx_distinct_machines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate active machines per day."""
    return ev.approx_distinct_machines(_events(spark, base_dir))


def approx_sensor_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles of vibration and current per type."""
    return ev.approx_sensor_quantiles(_events(spark, base_dir), _machines(spark, base_dir))


def sensor_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vibration far from the mean of the previous 20 readings."""
    return ev.sensor_anomalies(_events(spark, base_dir))


def heartbeat_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps over 12 hours between a machine's heartbeats."""
    return ev.heartbeat_gaps(_events(spark, base_dir))


def machine_uptime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time running and stopped by reason."""
    return ev.machine_uptime(_events(spark, base_dir))


def machine_daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per machine and day: counts by type and key readings."""
    return ev.machine_daily_kpis(_events(spark, base_dir))


def build_parsed_lake(spark: SparkSession, base_dir: str) -> str:
    """Store all events by day with their payloads parsed; returns the lake's path."""
    path = f"{run_folder(spark, 'parsed-events')}/lake"
    lake.shredded_variants(spark)
    lake.replace_table(ev.parsed_events(_events(spark, base_dir)), path, ["event_date"], ["machine_id", "event_time"])
    return path


def parsed_lake_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The machine-day readings from a lake that keeps payloads parsed: marts read the fields
    that they need as columns, without parsing JSON again."""
    return ev.daily_kpis(spark.read.parquet(build_parsed_lake(spark, base_dir)))


def error_code_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors per factory, code and day."""
    return ev.error_code_frequency(_events(spark, base_dir), _machines(spark, base_dir))


def stop_reason_pareto(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop reasons per factory ranked with shares."""
    return ev.stop_reason_pareto(_events(spark, base_dir), _machines(spark, base_dir))


def mtbf_mttr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean time between errors and from an error to the next start."""
    return ev.mtbf_mttr(_events(spark, base_dir))


def top_machines_by_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten machines with the most errors."""
    return ev.top_machines_by_errors(_events(spark, base_dir), 10)


def error_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-minute windows with three or more errors."""
    return ev.error_bursts(_events(spark, base_dir))


def machine_activity_sessions_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity sessions computed in batch over the stored events."""
    return ev.activity_sessions(_events(spark, base_dir))


def oee_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily overall equipment effectiveness per machine (availability x performance x quality)."""
    return ev.oee_daily(_events(spark, base_dir), read_table(spark, base_dir, "production_orders"))
