"""Positions in a total order, numbered in ranges of it."""

from __future__ import annotations

from pyspark.sql import functions as F

from millrace.operators.numbering import in_parts, number_rows


def test_rows_of_one_minute_are_spread_over_ranges(spark):
    """A bulk load stamps all its requests alike, or leaves the time out."""
    minute = F.when(F.col("id") % 2 == 0, F.lit("2026-03-31 00:00:00").cast("timestamp"))
    rows = spark.range(40_000, numPartitions=5).select(minute.alias("at"), "id", F.repeat(F.lit("x"), 20).alias("note"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in in_parts(rows, ["at", "id"]).groupBy("_pid").count().collect()]
        numbered = number_rows(rows, ["at", "id"], "n").orderBy("n").select("n", "at", "id").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) == 8 and max(sizes) < 10_000
    assert [r["n"] for r in numbered] == list(range(1, 40_001))
    assert [r["id"] for r in numbered] == [*range(1, 40_000, 2), *range(0, 40_000, 2)]


def test_positions_within_groups(spark):
    """Groups larger than a range, groups of one row and the group of null each count from 1."""
    kind = F.when(F.col("id") < 9_000, F.lit("a")).when(F.col("id") < 9_500, F.lit("b")).when(F.col("id") == 9_500, F.lit("c"))
    rows = spark.range(10_000, numPartitions=5).select(kind.alias("kind"), (-F.col("id")).alias("id"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = number_rows(rows, ["kind", "id"], "n", within=("kind",)).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found["expected"] = found.groupby("kind", dropna=False)["id"].rank().astype(int)
    assert len(found) == 10_000 and (found["n"] == found["expected"]).all()


def test_no_rows(spark):
    assert number_rows(spark.range(0), ["id"], "n").count() == 0
