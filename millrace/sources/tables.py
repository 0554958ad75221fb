"""Plant tables stored as Parquet, one folder or file per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.schemas import TABLE_COLUMNS, table_schema
from millrace.session import path_exists, prepare_session

# Most keys that are looked up as values in a scan. Parquet nests one condition for each, and
# thousands overflow the stack.
MAX_LOOKUP = 500


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; the session is pinned to UTC first."""
    prepare_session(spark)
    return spark.read.parquet(table_path(base_dir, name))


def table_create(spark: SparkSession, name: str, location: str) -> bool:
    """Create an empty typed table at ``location`` unless one exists; True if created."""
    if path_exists(spark, location):
        return False
    spark.createDataFrame([], table_schema(name)).write.parquet(location)
    return True


def table_append(rows: DataFrame, name: str, location: str) -> None:
    """Append rows by column name; omitted nullable columns become null.

    A required column that ``rows`` lacks is an error, like a NOT NULL violation.
    """
    cols = []
    for col, typ, required in TABLE_COLUMNS[name]:
        if col in rows.columns:
            cols.append(F.col(col).cast(typ).alias(col))
        elif required:
            raise ValueError(f"{name}.{col} is required but missing from the rows")
        else:
            cols.append(F.lit(None).cast(typ).alias(col))
    rows.select(*cols).write.mode("append").parquet(location)


def load_if_empty(rows: DataFrame, name: str, location: str) -> bool:
    """Append ``rows`` only when the target table holds no rows; True if loaded."""
    spark = rows.sparkSession
    if not spark.read.parquet(location).isEmpty():
        return False
    table_append(rows, name, location)
    return True


def table_scan(spark: SparkSession, source: str, columns: list[str], split_on: str,
               num_partitions: int = 8, table: str | None = None,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read chosen columns in parallel.

    A JDBC URL is read in ``num_partitions`` ranges of ``split_on``, the first of which also
    takes null keys. A Parquet path is read once, by Spark's own splits.
    """
    prepare_session(spark)
    if source.startswith("jdbc:"):
        props = dict(properties or {})
        bounds = (
            spark.read.jdbc(source, f"(SELECT MIN({split_on}) lo, MAX({split_on}) hi FROM {table}) b",
                            properties=props).first()
        )
        lo, hi = int(bounds[0] or 0), int(bounds[1] or 0)
        df = spark.read.jdbc(source, table, column=split_on, lowerBound=lo, upperBound=hi + 1,
                             numPartitions=num_partitions, properties=props)
        return df.select(*columns)
    return spark.read.parquet(source).select(*columns)


def scan_time_range(events: DataFrame, start: str, end: str) -> DataFrame:
    """Events with ``start <= event_time < end``; on a date-partitioned lake the
    matching ``event_date`` predicate is added so partitions are pruned too."""
    s, e = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    cond = (F.col("event_time") >= s) & (F.col("event_time") < e)
    if "event_date" in events.columns:
        cond = cond & (F.col("event_date") >= F.to_date(s)) & (F.col("event_date") <= F.to_date(e))
    return events.where(cond)


def scan_machine_time_range(events: DataFrame, machine_ids: list[int], start: str, end: str) -> DataFrame:
    """Events of the given machines in ``[start, end)``."""
    return scan_time_range(events, start, end).where(F.col("machine_id").isin(machine_ids))


def append_with_key_filter(rows: DataFrame, location: str, key: str, keys_per_group: int = 1_000_000) -> None:
    """Append rows to a table whose row groups carry a Bloom filter on ``key``, so that
    ``stored_keys`` can skip those without a given key even where their key ranges overlap.

    ``keys_per_group`` sizes the filters (about 1.2 bytes a key); with more keys than that in a
    row group, its filter skips less, but never wrongly.
    """
    rows.write.mode("append").option(f"parquet.bloom.filter.enabled#{key}", "true").option(
        f"parquet.bloom.filter.expected.ndv#{key}", str(keys_per_group)).parquet(location)


def stored_keys(batch: DataFrame, location: str, key: str) -> DataFrame:
    """Keys of ``batch`` that the table at ``location`` holds already, and the rows it has of each.

    Appending these rows would repeat the key. Up to ``MAX_LOOKUP`` keys go into the scan as
    values, which Parquet looks up in each row group's statistics and Bloom filter. A larger
    batch is joined by key instead, reading the key column alone and only where the key ranges
    overlap. Null keys match nothing.
    """
    spark = batch.sparkSession
    keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    stored = spark.read.parquet(location).select(key)
    few = [r[0] for r in keys.limit(MAX_LOOKUP + 1).collect()]
    if len(few) <= MAX_LOOKUP:
        spark.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", str(MAX_LOOKUP))
        found = stored.where(F.col(key).isin(few))
    else:
        low, high = keys.agg(F.min(key), F.max(key)).first()
        found = stored.where(F.col(key).between(low, high)).join(keys, key, "left_semi")
    return found.groupBy(key).agg(F.count(F.lit(1)).alias("n_stored"))
