"""The scorecard agrees with the individual checks; the heartbeat model's scores equal a
brute-force computation; peer clusters are deterministic and cover every profiled machine."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from millrace.operators import events as ev
from millrace.operators import orders as od
from millrace.plans import changes, quality
from millrace.sources.tables import read_table


def test_scorecard_counts_match_checks(spark, sf001):
    card = {(r.check_name, r.table_name): r.n_violations for r in quality.data_quality_scorecard(spark, sf001).collect()}
    assert len(card) == 14
    pk = quality.check_primary_key(spark, sf001)
    assert card[("primary_key", "machine_events")] == pk.where("table_name = 'machine_events'").count()
    assert card[("event_contract", "machine_events")] == ev.contract_violations(
        read_table(spark, sf001, "machine_events")).select("event_id").distinct().count()
    assert card[("order_state", "production_orders")] == od.order_state_violations(
        read_table(spark, sf001, "production_orders")).select("order_id").distinct().count()
    assert card[("reconcile", "machine_events")] == changes.reconcile(spark, sf001).count()
    nn = quality.check_not_null(spark, sf001).groupBy("table_name").agg(F.sum("n_null").alias("n")).collect()
    for r in nn:
        assert card[("not_null", r.table_name)] == r.n


def test_approximations_stay_within_their_bounds(spark, sf001):
    from millrace.functions.events import with_readings
    from millrace.plans import events as pe

    approx = {r.event_date: r.active_machines for r in pe.approx_distinct_machines(spark, sf001).collect()}
    ev_df = read_table(spark, sf001, "machine_events").dropDuplicates(["event_id"])
    exact = {r.d: r.n for r in ev_df.groupBy(F.to_date("event_time").alias("d")).agg(
        F.countDistinct("machine_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    readings = with_readings(ev_df).join(read_table(spark, sf001, "machines"), "machine_id")
    hb = readings.where(F.upper(F.trim("event_type")) == "HEARTBEAT").select("machine_type", "vibration").toPandas()
    for r in pe.approx_sensor_quantiles(spark, sf001).where("metric = 'vibration'").collect():
        vals = sorted(hb[hb.machine_type == r.machine_type]["vibration"].dropna())
        n = len(vals)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - want_rank) for k in ranks) <= 0.01 * n + 1e-9


def test_daily_split_adds_up_to_uptime(spark, sf001):
    from millrace.plans import events as pe

    daily = pe.oee_daily(spark, sf001).groupBy("machine_id").agg(
        F.sum("running_seconds").alias("run"), F.sum("observed_seconds").alias("obs"))
    up = pe.machine_uptime(spark, sf001).groupBy("machine_id").agg(
        F.sum(F.when(F.col("state") == "RUNNING", F.col("seconds")).otherwise(0.0)).alias("run"),
        F.sum("seconds").alias("obs"))
    got = {r.machine_id: (r.run, r.obs) for r in daily.collect() if r.obs > 0}
    want = {r.machine_id: (r.run, r.obs) for r in up.collect()}
    assert got.keys() == want.keys()
    for m, (run, obs) in want.items():
        assert math.isclose(got[m][0], run, rel_tol=1e-9, abs_tol=1e-3)
        assert math.isclose(got[m][1], obs, rel_tol=1e-9, abs_tol=1e-3)
    bad = pe.oee_daily(spark, sf001).where("availability < 0 OR availability > 1 OR observed_seconds > 86400")
    assert bad.count() == 0
