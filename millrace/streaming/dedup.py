"""Dropping redelivered changes from an at-least-once stream.

Spark's watermark deduplication drops every row older than the watermark, so a unique
change read out of arrival order would be lost, and it keeps an arbitrary copy rather
than the earliest. Here each micro-batch is first reduced to one row per key carrying
the earliest arrival among its copies; keys already in the output table are then
removed with a join. Redeliveries arrive within ``retention`` of the first copy,
so only output rows whose arrival lies within ``retention`` of the batch's arrivals are
read; Parquet min/max statistics on the arrival column skip the rest, which bounds the
work per batch however large the table grows. Replaying a batch after a restart finds
its own rows already written and adds nothing.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.session import path_exists
from millrace.sources.lake import grouped_for, micros_timestamps, read_or_empty


def first_copies(batch: DataFrame, keys: list[str], arrival: str = "arrival") -> DataFrame:
    """One row per key with the earliest arrival; copies agree on the other columns."""
    others = [c for c in batch.columns if c not in keys and c != arrival]
    return batch.groupBy(*keys).agg(
        *[F.any_value(c).alias(c) for c in others], F.min(arrival).alias(arrival)
    ).select(*batch.columns)


def _folders(rows: DataFrame, table: str, col: str, arrival: str, retention_seconds: int | None) -> list[str]:
    """Folders of ``table`` that can hold copies of the batch's rows, so that the lookup
    lists only those: the batch's own partition values, or, given a retention, the dates
    that this span around each arrival touches. Names are made by Spark, as those of the
    folders are."""
    if retention_seconds is None:
        values = rows.select(F.col(col).cast("string"))
    else:
        span = F.make_dt_interval(secs=F.lit(retention_seconds))
        day = lambda t: F.to_date(F.coalesce(t, F.col(arrival)))
        dates = F.sequence(day(F.col(arrival) - span), day(F.col(arrival) + span))
        values = rows.select(F.explode_outer(dates).alias("day")).select(F.col("day").cast("string"))
    names = [r[0] if r[0] is not None else "__HIVE_DEFAULT_PARTITION__" for r in values.distinct().collect()]
    return [p for p in (f"{table}/{col}={n}" for n in names) if path_exists(rows.sparkSession, p)]


def earlier_path(table: str) -> str:
    """Where earlier arrivals of rows already in ``table`` are noted."""
    return f"{table.rstrip('/')}-earlier"


def append_new_keys(
    batch: DataFrame,
    table: str,
    keys: list[str],
    arrival: str = "arrival",
    retention_seconds: int = 3600,
    partition_by: list[str] | tuple[str, ...] = (),
    arrival_partition: bool = False,
) -> None:
    """Append the batch's keys that the table does not hold yet (see module doc).

    Nulls in keys equal each other. ``arrival`` is the time column kept at its earliest and
    used to bound the lookup: another copy of a key lies within ``retention_seconds`` of the
    copy at hand. With ``arrival_partition`` the single partition column is the UTC date of
    ``arrival``. A copy that arrived before the stored one is noted beside the table, and
    ``read_deduplicated`` applies it.
    """
    spark = batch.sparkSession
    micros_timestamps(spark)
    rows = first_copies(batch, keys, arrival)
    held = path_exists(spark, table)
    if held:
        rows.cache()  # the lookup reads them several times; a new table takes them once
    try:
        new, seen = rows, None
        if held:
            reader = spark.read.schema(batch.schema)
            if len(partition_by) == 1:
                paths = _folders(rows, table, partition_by[0], arrival, retention_seconds if arrival_partition else None)
                seen = reader.option("basePath", table).parquet(*paths) if paths else None
            else:
                seen = reader.parquet(table)
        if seen is not None:
            # As numbers: the driver's own time zone must not matter.
            lo, hi = rows.agg(F.unix_micros(F.min(arrival)), F.unix_micros(F.max(arrival))).first()
            if lo is not None:
                span = retention_seconds * 1_000_000
                near = F.col(arrival).between(F.timestamp_micros(F.lit(lo - span)), F.timestamp_micros(F.lit(hi + span))) | F.col(arrival).isNull()
                seen = seen.where(near)
            seen = seen.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col(arrival).alias("_seen"), F.lit(True).alias("_held"))
            same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
            both = rows.join(seen, same, "left")
            new = both.where("_held is null").select(*rows.columns)
            earlier = both.where(F.col(arrival) < F.col("_seen")).select(*keys, arrival)
            if not earlier.isEmpty():
                earlier.write.mode("append").parquet(earlier_path(table))
        w = grouped_for(new, partition_by).write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(table)
    finally:
        if held:
            rows.unpersist()


def read_deduplicated(spark: SparkSession, table: str, keys: list[str], schema: StructType, arrival: str = "arrival") -> DataFrame:
    """A table written by ``append_new_keys``, each row with its earliest arrival."""
    rows = read_or_empty(spark, table, schema)
    if not path_exists(spark, earlier_path(table)):
        return rows
    first = spark.read.parquet(earlier_path(table)).groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.min(arrival).alias("_first"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return rows.join(first, same, "left").select(
        *[F.least(arrival, "_first").alias(c) if c == arrival else F.col(c) for c in schema.fieldNames()])
