"""The bucketed ordered operations equal their key-wide definitions.

Buckets are made tiny (minutes, a few rows per chunk) so that rows' neighbours, running
values and windows cross bucket edges; one key holds a third of the rows.
"""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from millrace.operators import orders as od
from millrace.operators import sequences as seq

MINUTE = 60_000_000


def sample(spark, n=600, seed=7):
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(n):
        key = 1 if i % 3 == 0 else rnd.randint(2, 9)
        ts = t0 + dt.timedelta(minutes=rnd.randint(0, 3000), seconds=rnd.choice([0, 0, 30]))
        kind = rnd.choice(["A", "B", "B"])
        rows.append((key, i, ts, kind, rnd.random() * (20 if rnd.random() < 0.05 else 1)))
    return spark.createDataFrame(rows, "k long, id long, ts timestamp, kind string, v double")


def brute(df):
    return df.toPandas().sort_values(["k", "ts", "id"]).reset_index(drop=True)


def test_with_neighbour_prev_and_next(spark):
    df = sample(spark)
    p = brute(df)
    p["prev_id"] = p.groupby("k")["id"].shift(1)
    p["next_id"] = p.groupby("k")["id"].shift(-1)
    got_p = seq.with_neighbour(df, "k", ["ts", "id"], ["id"], "prev", bucket_micros=17 * MINUTE).toPandas()
    got_n = seq.with_neighbour(df, "k", ["ts", "id"], ["id"], "next", bucket_micros=17 * MINUTE).toPandas()
    want_p = dict(zip(p["id"], p["prev_id"]))
    want_n = dict(zip(p["id"], p["next_id"]))
    for r in got_p.itertuples():
        assert (pd.isna(r.prev_id) and pd.isna(want_p[r.id])) or r.prev_id == want_p[r.id]
    for r in got_n.itertuples():
        assert (pd.isna(r.next_id) and pd.isna(want_n[r.id])) or r.next_id == want_n[r.id]


def test_sequence_number(spark):
    df = sample(spark)
    p = brute(df)
    p["seq"] = p.groupby("k").cumcount() + 1
    got = seq.with_sequence_number(df, "k", ["ts", "id"], bucket_micros=13 * MINUTE).toPandas()
    assert dict(zip(got["id"], got["seq"])) == dict(zip(p["id"], p["seq"]))


def test_rolling_previous_stats(spark):
    df = sample(spark)
    p = brute(df)
    g = p.groupby("k")["v"]
    p["m"] = g.transform(lambda s: s.shift(1).rolling(5, min_periods=5).mean())
    p["s"] = g.transform(lambda s: s.shift(1).rolling(5, min_periods=5).std())
    got = seq.rolling_previous_stats(df, "k", ["ts", "id"], "v", 5, chunk_rows=7).toPandas()
    got = got[got["prev_n"] == 5].set_index("id")
    want = p.dropna(subset=["m"]).set_index("id")
    assert set(got.index) == set(want.index)
    for i in want.index:
        assert abs(got.loc[i, "prev_mean"] - want.loc[i, "m"]) < 1e-9
        assert abs(got.loc[i, "prev_std"] - want.loc[i, "s"]) < 1e-9


def test_forward_fill(spark):
    df = sample(spark)
    p = brute(df)
    p["mark"] = p["ts"].where(p["kind"] == "A")
    p["ff"] = p.groupby("k")["mark"].transform(lambda s: s.ffill())
    got = seq.with_forward_fill(df, "k", ["ts", "id"], F.when(F.col("kind") == "A", F.col("ts")), "ff",
                                bucket_micros=11 * MINUTE).toPandas()
    want = dict(zip(p["id"], p["ff"]))
    for r in got.itertuples():
        w = want[r.id]
        assert (pd.isna(r.ff) and pd.isna(w)) or pd.Timestamp(r.ff) == pd.Timestamp(w)


def test_next_time_after(spark):
    df = sample(spark)
    p = brute(df)
    got = seq.with_next_time_after(df, "k", "ts", F.when(F.col("kind") == "A", F.col("ts")), "nx",
                                   bucket_micros=19 * MINUTE).toPandas()
    a = p[p["kind"] == "A"]
    for r in got.itertuples():
        later = a[(a["k"] == r.k) & (a["ts"] > pd.Timestamp(r.ts))]["ts"]
        w = later.min() if len(later) else None
        assert (w is None and pd.isna(r.nx)) or pd.Timestamp(r.nx) == pd.Timestamp(w)


def test_count_before_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.7 else rng.choice("ab"), rng.randint(0, 90), rng.random() < 0.5) for _ in range(400)]
    at = F.timestamp_seconds(F.col("t") * 60)
    df = spark.createDataFrame(rows, "k string, t long, hit boolean").withColumn("ts", at)
    got = seq.with_count_before(df, "k", "ts", F.col("hit"), "n", 7 * MINUTE).select("k", "t", "hit", "n").collect()
    want = [(k, t, h, sum(k2 == k and t2 < t and h2 for k2, t2, h2 in rows)) for k, t, h in rows]
    assert sorted(map(tuple, got)) == sorted(want)


def test_interval_join_matches_brute_force(spark):
    pts = sample(spark).select("k", "id", "ts")
    t0 = dt.datetime(2026, 3, 1)
    rnd = random.Random(3)
    ivs = []
    for j in range(60):
        s = t0 + dt.timedelta(minutes=rnd.randint(0, 3000))
        e = None if j % 7 == 0 else s + dt.timedelta(minutes=rnd.randint(-5, 400))
        ivs.append((rnd.randint(1, 9), 1000 + j, s, e))
    ivs.append((1, 2000, dt.datetime(2000, 1, 1), dt.datetime(9000, 1, 1)))
    ivs.append((2, 2001, dt.datetime(1990, 1, 1), None))
    iv = spark.createDataFrame(ivs, "k long, iv long, s timestamp, e timestamp")
    got = sorted(tuple(r) for r in seq.interval_join(pts, iv, "k", "ts", "s", "e", 37 * MINUTE)
                 .select("id", "iv").collect())
    pp = pts.collect()
    want = sorted((p.id, i[1]) for p in pp for i in ivs
                  if i[0] == p.k and i[2] <= p.ts and (i[3] is None or p.ts < i[3]))
    assert got == want


def test_jobs_do_not_depend_on_partition_count(spark, sf001):
    from millrace.plans import changes, events, orders

    jobs = [events.heartbeat_gaps, events.machine_uptime, events.mtbf_mttr, events.sensor_anomalies,
            events.machine_activity_sessions_batch, orders.errors_per_order, orders.assign_ids, changes.cdc_apply]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = {}
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results[n] = [job(spark, sf001).collect() for job in jobs]
        for job, a, b in zip(jobs, results["3"], results["11"]):
            assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr), job.__name__
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_an_order_never_follows_itself(spark):
    """Orders that end when they start, alone or beside others, and one that nothing follows."""
    at = lambda minute: dt.datetime(2026, 3, 1, 0, minute)
    rows = [(1, 1, 1, at(5), at(5)), (2, 2, 1, at(9), at(20)), (3, 1, 2, at(5), at(5)), (4, 2, 2, at(5), at(6)), (5, 1, 2, at(5), None)]
    orders = spark.createDataFrame(rows, "order_id long, product_id long, machine_id long, order_start_time timestamp, order_end_time timestamp")
    orders = orders.withColumns({"planned_qty": F.lit(1), "actual_qty": F.lit(1), "order_status": F.lit("COMPLETED")})
    products = spark.createDataFrame([(1, "A"), (2, "B")], "product_id long, category string")
    found = {(r[0], r[1]): tuple(r)[2:] for r in od.changeover_times(orders, products).collect()}
    assert found == {("A", "B"): (2, 2.0, 4.0)}
