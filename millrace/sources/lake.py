"""Lake tables on any Hadoop file system: appends, replacements and merged snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from millrace.session import path_exists, read_text, rename, write_text


def micros_timestamps(spark: SparkSession) -> None:
    """Write timestamps as INT64 microseconds, which carry row-group min/max statistics."""
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def shredded_variants(spark: SparkSession) -> None:
    """Write the fields that most values of a VARIANT column share as columns of their own, so
    that a reader of one field doesn't read the others."""
    for setting in ("inferShreddingSchema", "writeShredding.enabled", "allowReadingShredded"):
        spark.conf.set(f"spark.sql.variant.{setting}", "true")


def guard_checkpoint(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Refuse to start a file sink whose output exists without its checkpoint.

    A fresh checkpoint would restart batch ids, and the file sink would skip ids it has
    already committed, silently losing rows.
    """
    if path_exists(spark, output) and not path_exists(spark, checkpoint):
        raise RuntimeError(
            f"output {output} exists but checkpoint {checkpoint} does not; refusing to start"
        )


def parquet_stream_sink(rows: DataFrame, path: str, checkpoint: str,
                        partition_by: list[str] | tuple[str, ...] = (), files_each: int = 4) -> DataStreamWriter:
    """Append stream rows as Parquet, each input row once (file sink with a checkpoint). A
    micro-batch writes at most ``files_each`` files to each partition folder."""
    spark = rows.sparkSession
    micros_timestamps(spark)
    guard_checkpoint(spark, path, checkpoint)
    if partition_by:
        rows = rows.repartition(*partition_by, F.pmod(F.xxhash64(*rows.columns), F.lit(files_each)))
    w = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.outputMode("append")


def grouped_for(rows: DataFrame, partition_by: list[str] | tuple[str, ...]) -> DataFrame:
    """Bring the rows of each partition folder together before a write, so that not every
    task writes a file for every folder. Big folders are shared out by size."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def publish_once(rows: DataFrame, table: str, part: str) -> bool:
    """Add rows to a table as the folder ``part`` ("version=2"), all of them or none; false if
    the table has that part already.

    The rows are written under a hidden name, which the part gets at the end. A crash leaves
    the part out, so a retry writes it again; a retry after success writes nothing. This
    needs a file system that renames folders in one step.
    """
    spark = rows.sparkSession
    if path_exists(spark, f"{table}/{part}"):
        return False
    micros_timestamps(spark)
    draft = f"{table}/_draft-{uuid.uuid4().hex}"
    rows.write.parquet(draft)
    rename(spark, draft, f"{table}/{part}")
    return True


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table's rows, or none when nothing has been written to it yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def replace_table(rows: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = (),
                  sort_by: list[str] | tuple[str, ...] = ()) -> None:
    """Replace a table as a whole (a rerun never adds to it), its files sorted by ``sort_by``."""
    micros_timestamps(rows.sparkSession)
    rows = grouped_for(rows, partition_by)
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    w = rows.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


# A snapshot table is a folder of versions "v=<n>-<id>" plus a "_current" file naming the
# committed one. A version is written in full, to a folder no earlier attempt used, before
# "_current" moves to it: a reader never sees a half-written table, and a retried batch
# never overwrites or deletes files.


def _current(spark: SparkSession, path: str) -> str | None:
    text = read_text(spark, f"{path}/_current")
    return text.strip() if text else None


def read_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """The committed version of a snapshot table (empty with ``schema`` before the first)."""
    name = _current(spark, path)
    if name is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{name}")


def commit_snapshot(rows: DataFrame, path: str, version: int) -> None:
    micros_timestamps(rows.sparkSession)
    name = f"v={version}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(f"{path}/{name}")
    write_text(rows.sparkSession, f"{path}/_current", name)


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch's rows under ``batch=<id>``.

    A batch replayed after a crash is always consumed and written again: a stateful query
    must read its input to restore its state. The tables written this way are read through
    an idempotent merge, so repeated rows do not change the result.
    """
    micros_timestamps(rows.sparkSession)
    rows.write.mode("append").parquet(f"{path}/batch={batch_id}")
