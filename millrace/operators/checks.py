"""Table checks: what database constraints would reject, reported instead of enforced."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by more than one row, and the null key if any row lacks one."""
    g = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    return g.where((F.col("n_rows") > 1) | F.col("key_value").isNull()).select(
        F.lit(table_name).alias("table_name"), F.col("key_value").cast("bigint").alias("key_value"), "n_rows"
    )


def check_not_null(df: DataFrame, required: list[str], table_name: str) -> DataFrame:
    """Null counts of every required column in one pass, as (table, column, n_null) rows."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    long = wide.unpivot([], required, "column_name", "n_null")
    return long.select(F.lit(table_name).alias("table_name"), "column_name", F.col("n_null").cast("bigint"))


def check_foreign_key(child: DataFrame, child_id: str, ref: str, parent: DataFrame, parent_key: str,
                      relation: str) -> DataFrame:
    """Distinct child rows whose non-null reference has no parent row."""
    refs = child.select(F.col(child_id).alias("child_id"), F.col(ref).alias("missing_id")).where(
        F.col("missing_id").isNotNull()
    ).distinct()
    parents = parent.select(F.col(parent_key).alias("missing_id"))
    orphans = refs.join(parents, "missing_id", "left_anti")
    return orphans.select(F.lit(relation).alias("relation"), "child_id", "missing_id")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def reconcile(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Rows on one side only, comparing all columns with nulls equal to nulls."""
    s = source.distinct()
    r = replica.select(*source.columns).distinct()
    only_s = s.subtract(r).select(F.lit("source_only").alias("side"), "*")
    only_r = r.subtract(s).select(F.lit("replica_only").alias("side"), "*")
    return only_s.unionByName(only_r)


def reconcile_by_key(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """``reconcile`` for tables holding at most one distinct row per ``key``.

    One full outer join on the key, comparing rows null-safely: a changed row shows on
    both sides, a missing one on one side. Each input is shuffled once, by the key,
    instead of twice by every column as the two set differences would.
    """
    cols = source.columns
    s = source.dropDuplicates([key]).select(F.col(key).alias("_k"), F.struct(*cols).alias("s"))
    r = replica.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in cols]).alias("r"))
    j = s.join(r, "_k", "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")) for c in cols])
    differs = F.col("s").isNull() | F.col("r").isNull() | ~same
    sides = F.filter(
        F.array(
            F.when(F.col("s").isNotNull(), F.struct(F.lit("source_only").alias("side"), F.col("s").alias("row"))),
            F.when(F.col("r").isNotNull(), F.struct(F.lit("replica_only").alias("side"), F.col("r").alias("row"))),
        ),
        lambda x: x.isNotNull(),
    )
    out = j.where(differs).select(F.explode(sides).alias("o"))
    return out.select("o.side", *[F.col(f"o.row.{c}").alias(c) for c in cols])
