"""Number the rows of a table in a total order, without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import written

ROWS_PER_PART = (1 << 33) - 1


def in_parts(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """Rows dealt over ranges of ``order`` and sorted, each with its range ``_pid`` and its
    place ``_at`` in that range. Rows that share a first column are split by the others."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order).withColumns({
        "_pid": F.spark_partition_id(),
        "_at": F.monotonically_increasing_id().bitwiseAND(ROWS_PER_PART),
    })


def number_rows(df: DataFrame, order: list[Column | str], name: str, within: tuple[str, ...] = (), total: str | None = None) -> DataFrame:
    """Add a 1-based position ``name`` over the whole DataFrame, or over each combination of
    the ``within`` columns, which must then lead ``order``. ``total`` names a column for the
    number of rows that are numbered together.

    The ranges are written once and read back: a range that is computed again may get other
    limits, and then two rows could share a position. A row's position is its place in its
    range plus the rows of earlier ranges, of which one task sees one row for each range.
    """
    rows = written(in_parts(df, order), "numbered")
    earlier = Window.partitionBy(*within).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_pid", *within).agg(F.count("*").alias("_n"), F.min("_at").alias("_from"))
    shifts = sizes.select(
        F.col("_pid").alias("_part"), *(F.col(c).alias(f"_in_{c}") for c in within),
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_from")).alias("_shift"),
        *([F.sum("_n").over(Window.partitionBy(*within)).alias(total)] if total else []),
    )
    same = F.col("_pid") == F.col("_part")
    for c in within:
        same &= F.col(c).eqNullSafe(F.col(f"_in_{c}"))
    return rows.join(shifts, same).select(*df.columns, (F.col("_at") + F.col("_shift") + 1).cast("bigint").alias(name), *([total] if total else []))
