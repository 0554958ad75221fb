"""Ordered per-key operations that stay balanced when one key is hot.

A window partitioned only by machine would put all of a hot machine's rows in one
task. Here every ordered window is partitioned by (key, time bucket), and what crosses
a bucket edge (the previous row, the next row, a running value) is carried over from a
small per-(key, bucket) summary whose own window holds one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def bucket_of(ts: Column, bucket_micros: int = HOUR_MICROS) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_micros)).cast("bigint")


def with_neighbour(
    df: DataFrame,
    key: str,
    order: list[str],
    cols: list[str],
    direction: str = "prev",
    prefix: str | None = None,
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Add the previous (``direction="prev"``) or next row's ``cols`` within ``key``.

    Rows are ordered by ``order``, whose first column is the timestamp that buckets
    them. The new columns are named ``prefix + col`` (default ``prev_`` / ``next_``)
    and are null at the key's first (last) row. Exact: the result equals
    ``lag``/``lead`` over a window partitioned by ``key`` alone.
    """
    prefix = prefix if prefix is not None else ("prev_" if direction == "prev" else "next_")
    ts = order[0]
    d = df.withColumn("_b", bucket_of(F.col(ts), bucket_micros))
    w = Window.partitionBy(key, "_b").orderBy(*order)
    fn = F.lag if direction == "prev" else F.lead
    local = d.select(
        "*",
        *[fn(F.col(c)).over(w).alias(f"_l_{c}") for c in cols],
        (fn(F.lit(1)).over(w).isNull()).alias("_edge"),
    )
    edge_row = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *cols)
    agg = F.max(edge_row) if direction == "prev" else F.min(edge_row)
    summary = d.groupBy(key, "_b").agg(agg.alias("_row"))
    sw = Window.partitionBy(key).orderBy("_b")
    carry = summary.select(
        key, "_b", (F.lag if direction == "prev" else F.lead)(F.col("_row")).over(sw).alias("_c")
    )
    joined = local.join(carry, [key, "_b"], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(F.col("_edge"), F.col(f"_c.{c}")).otherwise(F.col(f"_l_{c}")).alias(prefix + c)
            for c in cols
        ],
    )


def with_sequence_number(
    df: DataFrame, key: str, order: list[str], name: str = "seq", bucket_micros: int = HOUR_MICROS
) -> DataFrame:
    """Add the 1-based position of each row within its key, in ``order``.

    Equal to ``row_number()`` over a window partitioned by ``key`` alone, computed as a
    position within the (key, bucket) plus the row counts of the key's earlier buckets.
    """
    ts = order[0]
    d = df.withColumn("_b", bucket_of(F.col(ts), bucket_micros))
    w = Window.partitionBy(key, "_b").orderBy(*order)
    local = d.withColumn("_rn", F.row_number().over(w))
    counts = d.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_n"))
    sw = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_b", F.coalesce(F.sum("_n").over(sw), F.lit(0)).alias("_off"))
    return (
        local.join(offsets, [key, "_b"], "left")
        .withColumn(name, (F.col("_off") + F.col("_rn")).cast("bigint"))
        .drop("_b", "_rn", "_off")
    )


def rolling_previous_stats(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str,
    n: int,
    chunk_rows: int = 100_000,
) -> DataFrame:
    """Mean, sample standard deviation and count of the ``n`` values just before each row.

    Rows are numbered within their key (see ``with_sequence_number``) and cut into
    chunks of ``chunk_rows`` consecutive rows; the last ``n`` rows of a chunk are also
    copied into the next one, so each row's window lies inside its own chunk. Chunks
    bound the work per task however many rows one key holds.
    """
    numbered = with_sequence_number(df, key, order, "_g")
    chunk = F.floor((F.col("_g") - 1) / chunk_rows).cast("bigint")
    own = numbered.withColumn("_chunk", chunk).withColumn("_own", F.lit(True))
    halo = (
        numbered.where(((F.col("_g") - 1) % chunk_rows) >= chunk_rows - n)
        .withColumn("_chunk", chunk + 1)
        .withColumn("_own", F.lit(False))
    )
    both = own.unionByName(halo)
    w = Window.partitionBy(key, "_chunk").orderBy("_g").rowsBetween(-n, -1)
    stats = both.select(
        "*",
        F.avg(value).over(w).alias("prev_mean"),
        F.stddev_samp(value).over(w).alias("prev_std"),
        F.count(value).over(w).alias("prev_n"),
    )
    return stats.where("_own").drop("_chunk", "_own", "_g")


def with_forward_fill(
    df: DataFrame,
    key: str,
    order: list[str],
    value: Column,
    name: str,
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Add the last non-null ``value`` at or before each row within ``key``.

    ``value`` must never decrease along ``order`` where it is set (a time, a counter),
    so the running maximum is the last value; across buckets the maximum of earlier
    buckets is carried over.
    """
    ts = order[0]
    d = df.withColumn("_b", bucket_of(F.col(ts), bucket_micros)).withColumn("_fv", value)
    w = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = d.withColumn("_lf", F.max("_fv").over(w))
    summary = d.groupBy(key, "_b").agg(F.max("_fv").alias("_bm"))
    sw = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, "_b", F.max("_bm").over(sw).alias("_carry"))
    return (
        local.join(carry, [key, "_b"], "left")
        .withColumn(name, F.coalesce(F.col("_lf"), F.col("_carry")))
        .drop("_b", "_fv", "_lf", "_carry")
    )


def with_next_time_after(
    df: DataFrame,
    key: str,
    ts: str,
    candidate: Column,
    name: str,
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Add the earliest candidate time strictly later than each row's ``ts``.

    ``candidate`` is a timestamp on the rows that may be found (null elsewhere). Within
    a bucket a range frame finds it; otherwise the earliest candidate of the key's later
    buckets is carried back from the per-bucket summary.
    """
    d = (
        df.withColumn("_b", bucket_of(F.col(ts), bucket_micros))
        .withColumn("_cand", candidate)
        .withColumn("_us", F.unix_micros(F.col(ts)))
    )
    w = Window.partitionBy(key, "_b").orderBy("_us").rangeBetween(1, Window.unboundedFollowing)
    local = d.withColumn("_ln", F.min("_cand").over(w))
    summary = d.groupBy(key, "_b").agg(F.min("_cand").alias("_bm"))
    sw = Window.partitionBy(key).orderBy("_b").rowsBetween(1, Window.unboundedFollowing)
    carry = summary.select(key, "_b", F.min("_bm").over(sw).alias("_carry"))
    return (
        local.join(carry, [key, "_b"], "left")
        .withColumn(name, F.coalesce(F.col("_ln"), F.col("_carry")))
        .drop("_b", "_cand", "_us", "_ln", "_carry")
    )


def with_count_before(
    df: DataFrame,
    key: str,
    ts: str,
    counted: Column,
    name: str,
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Add how many rows of the key for which ``counted`` holds are strictly earlier.

    ``ts`` must not be null. The count within the row's bucket is added to that of the
    key's earlier buckets.
    """
    d = (
        df.withColumn("_b", bucket_of(F.col(ts), bucket_micros))
        .withColumn("_hit", F.coalesce(counted.cast("bigint"), F.lit(0)))
        .withColumn("_us", F.unix_micros(F.col(ts)))
    )
    w = Window.partitionBy(key, "_b").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    local = d.withColumn("_ln", F.sum("_hit").over(w))
    summary = d.groupBy(key, "_b").agg(F.sum("_hit").alias("_bn"))
    sw = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, "_b", F.sum("_bn").over(sw).alias("_carry"))
    return (
        local.join(carry, [key, "_b"], "left")
        .withColumn(name, F.coalesce("_ln", F.lit(0)) + F.coalesce("_carry", F.lit(0)))
        .drop("_b", "_hit", "_us", "_ln", "_carry")
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    point_ts: str,
    start: str,
    end: str,
    bucket_micros: int = 24 * HOUR_MICROS,
) -> DataFrame:
    """Pair each point with every interval of its key that holds it.

    An interval holds a point when ``start <= point_ts`` and either ``end`` is null or
    ``point_ts < end``. Intervals are spread over the time buckets they overlap (an open
    one up to the key's latest point) and joined to points on (key, bucket), so only
    intervals sharing a point's bucket are tested: no key-wide pairing.
    """
    horizon = points.groupBy(key).agg(F.min(point_ts).alias("_f"), F.max(point_ts).alias("_h"))
    iv = intervals.join(horizon, key, "inner")
    # Buckets are clamped to the key's first and last point: no point lies outside them,
    # so a bogus far-future end or a years-old start spreads over the data's span only.
    last_us = F.least(
        F.coalesce(F.unix_micros(F.col(end)) - 1, F.unix_micros(F.col("_h"))), F.unix_micros(F.col("_h"))
    )
    first_us = F.greatest(F.unix_micros(F.col(start)), F.unix_micros(F.col("_f")))
    first_b = F.floor(first_us / F.lit(bucket_micros)).cast("bigint")
    last_b = F.floor(last_us / F.lit(bucket_micros)).cast("bigint")
    spread = iv.where(last_b >= first_b).select(
        *[F.col(c) for c in intervals.columns],
        F.explode(F.sequence(first_b, last_b)).alias("_b"),
    )
    pts = points.withColumn("_b", bucket_of(F.col(point_ts), bucket_micros))
    cond = (F.col(start) <= F.col(point_ts)) & (F.col(end).isNull() | (F.col(point_ts) < F.col(end)))
    return pts.join(spread, [key, "_b"], "inner").where(cond).drop("_b")
