"""Operators over the machine event table: payloads, the event contract and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.events import READING_COLUMNS, normal_type, utc_date, with_readings
from millrace.functions.json import json_kind, parse_object, present
from millrace.operators import sequences as seq
from millrace.schemas import EVENT_CONTRACT, EVENT_TYPES


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id. Rows sharing an event_id are stored copies of one event."""
    return events.dropDuplicates(["event_id"])


def normalised_events(events: DataFrame) -> DataFrame:
    """Distinct events with the event type trimmed and upper-cased."""
    return distinct_events(events).withColumn("event_type", normal_type(F.col("event_type")))


def payload_unpack(events: DataFrame) -> DataFrame:
    """Typed readings per event: event_id and the six reading columns."""
    return with_readings(distinct_events(events)).select("event_id", *READING_COLUMNS)


def payload_pack(readings: DataFrame) -> DataFrame:
    """Build each event's payload back from typed readings.

    ``readings`` holds event_id, event_type (normalised), error_code and the six
    reading columns. The payload holds the type's non-null fields ("{}" if none) and is
    null for types outside the contract; error_code is kept only on ERROR.
    """
    t = F.col("event_type")
    obj = (
        F.when(t == "START", F.to_json(F.struct("speed")))
        .when(t == "STOP", F.to_json(F.struct("reason")))
        .when(t == "ERROR", F.to_json(F.struct("temp", "severity")))
        .when(t == "HEARTBEAT", F.to_json(F.struct("vibration", "amp")))
    )
    return readings.select(
        "event_id",
        F.when(t == "ERROR", F.col("error_code")).alias("error_code"),
        obj.alias("payload"),
    )


def contract_violations(events: DataFrame) -> DataFrame:
    """One row per event and violation of the event contract; nothing is dropped.

    Types must be exactly START, STOP, ERROR or HEARTBEAT; other values give only
    ``unknown_event_type``. Known types report ``null_payload``, ``unparsable_payload``,
    or per required field ``missing:NAME`` (absent or JSON null) and ``mistyped:NAME``.
    """
    d = distinct_events(events).select(
        "event_id", "event_type", "payload", parse_object(F.col("payload")).alias("_v")
    )
    t, v = F.col("event_type"), F.col("_v")
    checks = [
        F.when(~t.isin(EVENT_TYPES) | t.isNull(), F.lit("unknown_event_type")),
        F.when(t.isin(EVENT_TYPES) & F.col("payload").isNull(), F.lit("null_payload")),
        F.when(
            t.isin(EVENT_TYPES) & F.col("payload").isNotNull() & v.isNull(),
            F.lit("unparsable_payload"),
        ),
    ]
    for etype, fields in EVENT_CONTRACT.items():
        for name, kind in fields:
            path = f"$.{name}"
            value = F.try_variant_get(v, path, "variant")
            missing = value.isNull() | F.is_variant_null(value)
            applies = (t == etype) & v.isNotNull()
            checks.append(F.when(applies & missing, F.lit(f"missing:{name}")))
            checks.append(
                F.when(applies & ~missing & ~json_kind(v, path, kind), F.lit(f"mistyped:{name}"))
            )
    return d.select(
        "event_id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("violation")
    )


def payload_key_profile(events: DataFrame) -> DataFrame:
    """Top-level payload keys per event type, their event counts and contract standing."""
    d = distinct_events(events).select(
        normal_type(F.col("event_type")).alias("event_type"), "payload"
    ).where(parse_object(F.col("payload")).isNotNull())
    keys = d.select("event_type", F.explode(F.array_distinct(F.json_object_keys("payload"))).alias("payload_key"))
    counts = keys.groupBy("event_type", "payload_key").agg(F.count(F.lit(1)).alias("n_events"))
    named = F.lit(False)
    for etype, fields in EVENT_CONTRACT.items():
        named = named | ((F.col("event_type") == etype) & F.col("payload_key").isin([f for f, _ in fields]))
    return counts.select("event_type", "payload_key", "n_events", named.alias("in_contract"))


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Events per UTC day and normalised type."""
    d = normalised_events(events)
    return d.groupBy(utc_date(F.col("event_time")).alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("n_events")
    )


def plant_event_summary(events: DataFrame, machines: DataFrame) -> DataFrame:
    """Per factory and machine type: events, errors and the highest error temperature."""
    d = with_readings(normalised_events(events), normalise=False, fields=["temp"])
    per_machine = d.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event_type") == "ERROR").alias("n_errors"),
        F.max("temp").alias("max_error_temp"),
    )
    joined = per_machine.join(machines.select("machine_id", "factory_id", "machine_type"), "machine_id")
    return joined.groupBy("factory_id", "machine_type").agg(
        F.sum("n_events").alias("n_events"),
        F.sum("n_errors").alias("n_errors"),
        F.max("max_error_temp").alias("max_error_temp"),
    )


def machine_daily_kpis(events: DataFrame) -> DataFrame:
    """Per machine and UTC day: counts by type and key sensor readings."""
    return daily_kpis(normalised_events(events))


def parsed_events(events: DataFrame) -> DataFrame:
    """Distinct events with normalised types, their payload parsed into a VARIANT (null if it
    is no JSON object), and their UTC date."""
    return normalised_events(events).withColumns({
        "payload": parse_object(F.col("payload")), "event_date": utc_date(F.col("event_time"))})


def daily_kpis(events: DataFrame) -> DataFrame:
    """``machine_daily_kpis`` of distinct events with normalised types."""
    d = with_readings(events, normalise=False, fields=["vibration", "amp", "temp"])
    t = F.col("event_type")
    return d.groupBy("machine_id", utc_date(F.col("event_time")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(t == "START").alias("n_starts"),
        F.count_if(t == "STOP").alias("n_stops"),
        F.count_if(t == "ERROR").alias("n_errors"),
        F.count_if(t == "HEARTBEAT").alias("n_heartbeats"),
        F.avg("vibration").alias("avg_vibration"),
        F.max("amp").alias("max_amp"),
        F.max("temp").alias("max_temp"),
    )


def error_code_frequency(events: DataFrame, machines: DataFrame) -> DataFrame:
    """ERROR events of known machines per factory, error code and UTC day."""
    d = normalised_events(events).where(F.col("event_type") == "ERROR")
    per = d.groupBy("machine_id", "error_code", utc_date(F.col("event_time")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    joined = per.join(machines.select("machine_id", "factory_id"), "machine_id")
    return joined.groupBy("factory_id", "error_code", "event_date").agg(F.sum("n").alias("n_errors"))


def stop_reason_pareto(events: DataFrame, machines: DataFrame) -> DataFrame:
    """Stop reasons per factory ranked by frequency with share and cumulative share."""
    d = with_readings(normalised_events(events).where(F.col("event_type") == "STOP"), normalise=False,
                      fields=["reason"])
    per = d.groupBy("machine_id", F.upper("reason").alias("reason")).agg(F.count(F.lit(1)).alias("n"))
    joined = per.join(machines.select("machine_id", "factory_id"), "machine_id")
    counts = joined.groupBy("factory_id", "reason").agg(F.sum("n").alias("n_stops"))
    fw = Window.partitionBy("factory_id")
    rw = Window.partitionBy("factory_id").orderBy(F.desc("n_stops"), F.asc_nulls_last("reason"))
    ranked = counts.select(
        "factory_id",
        "reason",
        "n_stops",
        (F.col("n_stops") / F.sum("n_stops").over(fw)).alias("share"),
        F.row_number().over(rw).alias("rank"),
    )
    cw = rw.rowsBetween(Window.unboundedPreceding, 0)
    return ranked.withColumn("cumulative_share", F.sum("share").over(cw))


def top_machines_by_errors(events: DataFrame, k: int = 10) -> DataFrame:
    """The k machines with the most ERROR events, ties by machine_id; rank 1 to k."""
    d = normalised_events(events)
    counts = d.groupBy("machine_id").agg(F.count_if(F.col("event_type") == "ERROR").alias("n_errors"))
    top = counts.orderBy(F.desc("n_errors"), F.asc("machine_id")).limit(k)
    w = Window.orderBy(F.desc("n_errors"), F.asc("machine_id"))
    return top.select(F.row_number().over(w).alias("rank"), "machine_id", "n_errors")


def error_bursts(events: DataFrame, minutes: int = 10, threshold: int = 3) -> DataFrame:
    """Tumbling windows, aligned to midnight UTC, with at least ``threshold`` errors."""
    d = normalised_events(events).where(F.col("event_type") == "ERROR")
    g = d.groupBy("machine_id", F.window("event_time", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("n_errors")
    )
    return g.where(F.col("n_errors") >= threshold).select(
        "machine_id", F.col("w.start").alias("window_start"), "n_errors"
    )


def event_window_counts(events: DataFrame, days: int = 1) -> DataFrame:
    """Events and errors per machine in tumbling UTC-day windows."""
    d = normalised_events(events)
    g = d.groupBy("machine_id", F.window("event_time", f"{days} days").alias("w")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event_type") == "ERROR").alias("n_errors"),
    )
    return g.select(
        "machine_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "n_events",
        "n_errors",
    )


def approx_distinct_machines(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active machines per UTC day."""
    d = normalised_events(events)
    return d.groupBy(utc_date(F.col("event_time")).alias("event_date")).agg(
        F.approx_count_distinct("machine_id", rsd).alias("active_machines")
    )


def approx_sensor_quantiles(events: DataFrame, machines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of heartbeat vibration and amp per machine type."""
    d = with_readings(
        normalised_events(events).where(F.col("event_type") == "HEARTBEAT"), normalise=False,
        fields=["vibration", "amp"],
    ).join(machines.select("machine_id", "machine_type"), "machine_id")
    long = d.select(
        "machine_type",
        F.explode(
            F.array(
                F.struct(F.lit("vibration").alias("metric"), F.col("vibration").alias("value")),
                F.struct(F.lit("amp").alias("metric"), F.col("amp").alias("value")),
            )
        ).alias("m"),
    ).select("machine_type", "m.metric", "m.value").where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return long.groupBy("machine_type", "metric").agg(q.alias("q")).select(
        "machine_type", "metric", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99")
    )


def vibration_trend(events: DataFrame, origin: str = "2026-03-01 00:00:00", min_readings: int = 10) -> DataFrame:
    """Least-squares line of heartbeat vibration against days since ``origin``."""
    d = with_readings(
        normalised_events(events).where(F.col("event_type") == "HEARTBEAT"), normalise=False, fields=["vibration"]
    ).where(F.col("vibration").isNotNull())
    t = (F.unix_micros("event_time") - F.unix_micros(F.lit(origin).cast("timestamp"))) / F.lit(86_400e6)
    g = d.select("machine_id", "vibration", t.alias("t")).groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.regr_slope("vibration", "t").alias("slope_per_day"),
        F.regr_intercept("vibration", "t").alias("intercept"),
    )
    return g.where(F.col("n_readings") >= min_readings)


def error_rate_by_machine_age(events: DataFrame, machines: DataFrame, as_of: str = "2026-03-31") -> DataFrame:
    """Errors per 1000 events by machine type and whole years of age at ``as_of``."""
    d = normalised_events(events)
    per = d.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("event_type") == "ERROR").alias("n_errors")
    )
    age = F.floor(F.datediff(F.lit(as_of).cast("date"), F.col("install_date")) / 365).cast("int")
    m = machines.select("machine_id", "machine_type", age.alias("age_years"))
    g = m.join(per, "machine_id", "left").groupBy("machine_type", "age_years").agg(
        F.count(F.lit(1)).alias("n_machines"),
        F.coalesce(F.sum("n_events"), F.lit(0)).cast("bigint").alias("n_events"),
        F.coalesce(F.sum("n_errors"), F.lit(0)).cast("bigint").alias("n_errors"),
    )
    return g.withColumn(
        "errors_per_1000",
        F.when(F.col("n_events") > 0, F.lit(1000.0) * F.col("n_errors") / F.col("n_events")),
    )


def heartbeat_gaps(events: DataFrame, hours: float = 12.0) -> DataFrame:
    """Consecutive heartbeats of a machine more than ``hours`` apart."""
    hb = normalised_events(events).where(F.col("event_type") == "HEARTBEAT").select(
        "machine_id", "event_id", "event_time"
    )
    n = seq.with_neighbour(hb, "machine_id", ["event_time", "event_id"], ["event_time"], "prev")
    gap = (F.unix_micros("event_time") - F.unix_micros("prev_event_time")) / F.lit(3_600e6)
    return n.select(
        "machine_id",
        F.col("prev_event_time").alias("gap_start"),
        F.col("event_time").alias("gap_end"),
        gap.alias("gap_hours"),
    ).where(F.col("gap_hours") > hours)


def sensor_anomalies(events: DataFrame, window: int = 20, k: float = 3.0) -> DataFrame:
    """Heartbeat vibration more than k sample deviations from the previous readings' mean."""
    hb = with_readings(
        normalised_events(events).where(F.col("event_type") == "HEARTBEAT"), normalise=False, fields=["vibration"]
    ).where(F.col("vibration").isNotNull()).select("event_id", "machine_id", "event_time", "vibration")
    s = seq.rolling_previous_stats(hb, "machine_id", ["event_time", "event_id"], "vibration", window)
    cond = (
        (F.col("prev_n") == window)
        & (F.col("prev_std") > 0)
        & (F.abs(F.col("vibration") - F.col("prev_mean")) > k * F.col("prev_std"))
    )
    return s.where(cond).select("event_id", "machine_id", "event_time", "vibration", "prev_mean", "prev_std")


def state_intervals(events: DataFrame, until: str = "2026-03-31 00:00:00") -> DataFrame:
    """RUNNING and STOPPED intervals per machine from its START and STOP events.

    START and STOP events before ``until`` are ordered by event_time, then event_id;
    repeats collapse (an event of the previous event's type is dropped); each remaining
    event's state lasts until the next remaining event or ``until``. Output: machine_id,
    state, reason (the STOP's reason, null for RUNNING), start, end.
    """
    end = F.lit(until).cast("timestamp")
    ss = with_readings(
        normalised_events(events).where(F.col("event_type").isin("START", "STOP") & (F.col("event_time") < end)),
        normalise=False, fields=["reason"],
    ).select("machine_id", "event_id", "event_time", "event_type", "reason")
    order = ["event_time", "event_id"]
    prev = seq.with_neighbour(ss, "machine_id", order, ["event_type"], "prev")
    kept = prev.where(F.col("prev_event_type").isNull() | (F.col("prev_event_type") != F.col("event_type"))).drop(
        "prev_event_type"
    )
    nxt = seq.with_neighbour(kept, "machine_id", order, ["event_time"], "next")
    return nxt.select(
        "machine_id",
        F.when(F.col("event_type") == "START", "RUNNING").otherwise("STOPPED").alias("state"),
        F.when(F.col("event_type") == "STOP", F.col("reason")).alias("reason"),
        F.col("event_time").alias("start"),
        F.coalesce(F.col("next_event_time"), end).alias("end"),
    )


def machine_uptime(events: DataFrame, until: str = "2026-03-31 00:00:00") -> DataFrame:
    """Seconds per machine RUNNING, and STOPPED by reason, from START and STOP events."""
    micros = F.unix_micros("end") - F.unix_micros("start")
    return state_intervals(events, until).groupBy("machine_id", "state", "reason").agg(
        (F.sum(micros) / F.lit(1e6)).alias("seconds")
    )


def daily_state_seconds(intervals: DataFrame) -> DataFrame:
    """Intervals split at UTC midnights: seconds per machine, day and state.

    Each interval is spread over the days it overlaps (one row per day), so the work is
    proportional to the intervals and the days they span.
    """
    day = F.explode(F.sequence(F.to_date("start"), F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"))))
    spread = intervals.where(F.col("end") > F.col("start")).select("machine_id", "state", "start", "end", day.alias("day"))
    day_start = F.col("day").cast("timestamp")
    lo = F.greatest(F.col("start"), day_start)
    hi = F.least(F.col("end"), day_start + F.expr("INTERVAL 1 DAY"))
    micros = F.unix_micros(hi) - F.unix_micros(lo)
    return spread.groupBy("machine_id", "day").agg(
        (F.sum(F.when(F.col("state") == "RUNNING", micros).otherwise(0)) / F.lit(1e6)).alias("running_seconds"),
        (F.sum(micros) / F.lit(1e6)).alias("observed_seconds"),
    )


def oee_daily(events: DataFrame, orders: DataFrame, rated_speed: float = 180.0,
              until: str = "2026-03-31 00:00:00") -> DataFrame:
    """Overall equipment effectiveness per machine and UTC day.

    availability: running over observed seconds of the day (observed: covered by a
    START/STOP state); performance: mean START speed over ``rated_speed``; quality:
    actual over planned quantity of the machine's orders completed that day; oee: their
    product when all three are known. Rows: machine-days with a state, a START speed or
    a completed order.
    """
    states = daily_state_seconds(state_intervals(events, until))
    starts = with_readings(normalised_events(events).where(F.col("event_type") == "START"), normalise=False,
                           fields=["speed"])
    speed = starts.where(F.col("speed").isNotNull()).groupBy(
        "machine_id", utc_date(F.col("event_time")).alias("day")).agg(F.avg("speed").alias("avg_speed"))
    done = orders.select(
        "order_id", "machine_id", "order_end_time", "planned_qty", "actual_qty", "order_status").distinct().where(
        (F.col("order_status") == "COMPLETED") & F.col("order_end_time").isNotNull() & F.col("actual_qty").isNotNull())
    quality = done.groupBy("machine_id", utc_date(F.col("order_end_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("orders_completed"),
        (F.sum(F.col("actual_qty").cast("bigint")) / F.sum(F.col("planned_qty").cast("bigint"))).alias("quality"),
    )
    j = states.join(speed, ["machine_id", "day"], "full_outer").join(quality, ["machine_id", "day"], "full_outer")
    availability = F.when(F.col("observed_seconds") > 0, F.col("running_seconds") / F.col("observed_seconds"))
    performance = F.col("avg_speed") / F.lit(rated_speed)
    out = j.select(
        "machine_id", "day",
        F.coalesce("running_seconds", F.lit(0.0)).alias("running_seconds"),
        F.coalesce("observed_seconds", F.lit(0.0)).alias("observed_seconds"),
        availability.alias("availability"), "avg_speed", performance.alias("performance"),
        F.coalesce("orders_completed", F.lit(0)).cast("bigint").alias("orders_completed"), "quality",
    )
    return out.withColumn("oee", F.col("availability") * F.col("performance") * F.col("quality"))


def mtbf_mttr(events: DataFrame) -> DataFrame:
    """Mean hours between consecutive ERRORs and mean minutes from an ERROR to the next START.

    The mean gap between consecutive errors telescopes to (last - first) / (n - 1).
    """
    d = normalised_events(events).where(F.col("event_type").isin("ERROR", "START")).select(
        "machine_id", "event_id", "event_time", "event_type"
    )
    start_t = F.when(F.col("event_type") == "START", F.col("event_time"))
    nx = seq.with_next_time_after(d, "machine_id", "event_time", start_t, "next_start")
    errs = nx.where(F.col("event_type") == "ERROR")
    to_start = (F.unix_micros("next_start") - F.unix_micros("event_time")) / F.lit(60e6)
    g = errs.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n_errors"),
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
        F.avg(to_start).alias("mttr_minutes"),
    )
    span_h = (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(3_600e6)
    return g.select(
        "machine_id",
        "n_errors",
        F.when(F.col("n_errors") > 1, span_h / (F.col("n_errors") - 1)).alias("mtbf_hours"),
        "mttr_minutes",
    )


def activity_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of a machine's events separated by more than ``gap_minutes`` of silence."""
    d = normalised_events(events).select("machine_id", "event_id", "event_time", "event_type")
    order = ["event_time", "event_id"]
    p = seq.with_neighbour(d, "machine_id", order, ["event_time"], "prev")
    gap_us = F.unix_micros("event_time") - F.unix_micros("prev_event_time")
    starts = p.withColumn(
        "_new", F.col("prev_event_time").isNull() | (gap_us > F.lit(gap_minutes * 60_000_000))
    )
    ff = seq.with_forward_fill(
        starts, "machine_id", order, F.when(F.col("_new"), F.col("event_time")), "session_start"
    )
    return ff.groupBy("machine_id", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event_type") == "ERROR").alias("n_errors"),
    )


def silent_machines(events: DataFrame, machines: DataFrame, at: str = "2026-03-31 00:00:00",
                    hours: float = 6.0) -> DataFrame:
    """Machines with no heartbeat in the ``hours`` before ``at``, or none at all."""
    ref = F.lit(at).cast("timestamp")
    hb = events.where((normal_type(F.col("event_type")) == "HEARTBEAT") & (F.col("event_time") <= ref))
    last = hb.groupBy("machine_id").agg(F.max("event_time").alias("last_heartbeat"))
    return last_heartbeat_report(machines, last, at, hours)


def last_heartbeat_report(machines: DataFrame, last: DataFrame, at: str, hours: float) -> DataFrame:
    """Join each machine with its last heartbeat and keep the silent ones."""
    ref = F.lit(at).cast("timestamp")
    silent_h = (F.unix_micros(ref) - F.unix_micros("last_heartbeat")) / F.lit(3_600e6)
    j = machines.select("machine_id").join(last, "machine_id", "left")
    return j.select("machine_id", "last_heartbeat", silent_h.alias("silent_hours")).where(
        F.col("last_heartbeat").isNull() | (F.col("silent_hours") > hours)
    )
