"""Production orders: running orders, new and closed orders, captures and marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.events import normal_type, utc_date
from millrace.operators import sequences as seq
from millrace.operators.events import state_intervals
from millrace.operators.numbering import number_rows
from millrace.schemas import ORDER_COLUMNS

RUNNING = "RUNNING"
COMPLETED = "COMPLETED"


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Distinct rows of an orders extract (stored copies collapse)."""
    return orders.select(*ORDER_COLUMNS).distinct()


def running_orders(orders: DataFrame) -> DataFrame:
    return distinct_orders(orders).where(F.col("order_status") == RUNNING)


def latest_running_order(orders: DataFrame) -> DataFrame:
    """Each machine's most recently started RUNNING order; ties to the highest order_id.

    A partial aggregation of the maximum (start, order_id, planned_qty), so a machine
    with many orders never needs a window of its own.
    """
    best = running_orders(orders).groupBy("machine_id").agg(
        F.max(F.struct("order_start_time", "order_id", "planned_qty")).alias("b")
    )
    return best.select("machine_id", F.col("b.order_id").alias("order_id"), F.col("b.planned_qty").alias("planned_qty"))


def machines_without_running_order(machines: DataFrame, orders: DataFrame) -> DataFrame:
    """Machines with no RUNNING order (left anti-join on machine_id)."""
    running = orders.where(F.col("order_status") == RUNNING).select("machine_id")
    return machines.join(running, "machine_id", "left_anti")


def multiple_running_orders(orders: DataFrame) -> DataFrame:
    """Machines with two or more RUNNING orders, with their order ids ascending."""
    g = running_orders(orders).groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n_running"), F.sort_array(F.collect_list("order_id")).alias("order_ids")
    )
    return g.where(F.col("n_running") >= 2)


def order_state_violations(orders: DataFrame) -> DataFrame:
    """One row per order and contradiction among its status, times and quantities."""
    d = distinct_orders(orders)
    s, end, act, plan = (F.col(c) for c in ["order_status", "order_end_time", "actual_qty", "planned_qty"])
    checks = [
        F.when(s.isNull() | ~s.isin(RUNNING, COMPLETED), F.lit("unknown_status")),
        F.when((s == RUNNING) & (end.isNotNull() | act.isNotNull()), F.lit("running_with_end")),
        F.when((s == COMPLETED) & end.isNull(), F.lit("completed_without_end")),
        F.when((s == COMPLETED) & act.isNull(), F.lit("completed_without_actual")),
        F.when(end < F.col("order_start_time"), F.lit("end_before_start")),
        F.when((plan < 50) | (plan > 500), F.lit("planned_out_of_range")),
        F.when((act < 0) | (act > F.floor(plan * F.lit(1.05))), F.lit("actual_out_of_range")),
    ]
    return d.select(
        "order_id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("violation")
    ).distinct()


def max_order_id(orders: DataFrame) -> DataFrame:
    return orders.agg(F.coalesce(F.max("order_id"), F.lit(0)).alias("_m"))


def assign_ids(requests: DataFrame, orders: DataFrame, order: list[str]) -> DataFrame:
    """Give requests consecutive order ids above the current maximum, following ``order``."""
    numbered = number_rows(requests, order, "_i")
    top = max_order_id(orders).scalar()
    return numbered.withColumn("order_id", top + F.col("_i")).drop("_i")


def open_requests(actions: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Distinct OPEN requests, optionally only those naming a known product."""
    req = actions.where(F.col("action") == "OPEN").distinct()
    if products is not None:
        req = req.join(products.select("product_id"), "product_id", "left_semi")
    return req


def open_orders(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Next snapshot: every distinct order plus one new RUNNING order per request."""
    ids = assign_ids(requests, orders, ["action_time", "action_id"])
    new = ids.select(
        "order_id",
        "product_id",
        "machine_id",
        F.col("action_time").alias("order_start_time"),
        F.lit(None).cast("timestamp").alias("order_end_time"),
        F.col("planned_qty").cast("int").alias("planned_qty"),
        F.lit(None).cast("int").alias("actual_qty"),
        F.lit(RUNNING).alias("order_status"),
    )
    return distinct_orders(orders).unionByName(new)


def first_closings(actions: DataFrame) -> DataFrame:
    """Per machine the earliest CLOSE request that carries a yield ratio."""
    c = actions.where((F.col("action") == "CLOSE") & F.col("yield_ratio").isNotNull()).distinct()
    first = c.groupBy("machine_id").agg(F.min(F.struct("action_time", "action_id", "yield_ratio")).alias("f"))
    return first.select(
        "machine_id",
        F.col("f.action_time").alias("action_time"),
        F.col("f.yield_ratio").alias("yield_ratio"),
    )


def close_orders(orders: DataFrame, closings: DataFrame) -> DataFrame:
    """Next snapshot: each closing machine's latest RUNNING order becomes COMPLETED.

    actual_qty = max(0, floor(planned_qty * yield_ratio)); a machine without a RUNNING
    order changes nothing.
    """
    targets = latest_running_order(orders).join(closings, "machine_id").select(
        "order_id", "action_time", "yield_ratio"
    )
    d = distinct_orders(orders).join(targets, "order_id", "left")
    hit = F.col("action_time").isNotNull()
    actual = F.greatest(F.lit(0), F.floor(F.col("planned_qty").cast("double") * F.col("yield_ratio"))).cast("int")
    return d.select(
        "order_id",
        "product_id",
        "machine_id",
        "order_start_time",
        F.when(hit, F.col("action_time")).otherwise(F.col("order_end_time")).alias("order_end_time"),
        "planned_qty",
        F.when(hit, actual).otherwise(F.col("actual_qty")).alias("actual_qty"),
        F.when(hit, F.lit(COMPLETED)).otherwise(F.col("order_status")).alias("order_status"),
    )


def rows_equal(left: str, right: str, cols: list[str]) -> Column:
    """Null-safe equality of two row images, column by column."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def cdc_capture(old: DataFrame, new: DataFrame, keys: str | list[str] = "order_id", version: int = 2) -> DataFrame:
    """Change rows turning ``old`` into ``new``: op c, u or d with before/after images.

    A full outer join on the key column(s); unchanged rows (null-safe equal on every
    column) give no row. ``lsn`` is the version of the later snapshot. Rows sharing a key
    are stored copies of one row: dropping them by key shuffles by the key once, and the
    join reuses that partitioning.
    """
    key_cols = [keys] if isinstance(keys, str) else list(keys)
    cols = old.columns
    alias = {k: f"_k{i}" for i, k in enumerate(key_cols)}
    o = old.dropDuplicates(key_cols).select(*[F.col(k).alias(a) for k, a in alias.items()],
                                            F.struct(*cols).alias("before"))
    n = new.dropDuplicates(key_cols).select(*[F.col(k).alias(a) for k, a in alias.items()],
                                            F.struct(*cols).alias("after"))
    j = o.join(n, list(alias.values()), "full_outer")
    same = reduce(
        lambda a, b: a & b, [F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")) for c in cols]
    )
    op = (
        F.when(F.col("before").isNull(), "c")
        .when(F.col("after").isNull(), "d")
        .when(~same, "u")
    )
    return j.select(
        *[F.col(a).alias(k) for k, a in alias.items()], op.alias("op"), "before", "after",
        F.lit(version).cast("bigint").alias("lsn"),
    ).where(F.col("op").isNotNull())


RANGE_KEYS = 10_000


def range_digests(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """For each range of ``RANGE_KEYS`` keys: its number of rows and sums over their hashes."""
    h = F.xxhash64(*columns)
    return rows.groupBy(F.floor(F.col(key) / RANGE_KEYS).alias("_range")).agg(
        F.count("*").alias("n"), F.sum(h.bitwiseAND(0xFFFFFFFF)).alias("low"), F.sum(F.shiftrightunsigned(h, 32)).alias("high"))


def in_changed_ranges(old: DataFrame, new: DataFrame, key: str = "order_id") -> tuple[DataFrame, DataFrame]:
    """Both snapshots without the ranges of an integer key in which they are equal.

    Only one digest for each range is compared, so most rows of a large table that changes
    little are read but never shuffled. A null key is a range of its own."""
    a, b = (range_digests(rows, key, old.columns) for rows in (old, new))
    same = [a[c].eqNullSafe(b[c]) for c in ("_range", "n", "low", "high")]
    changed = a.join(b, reduce(lambda x, y: x & y, same), "left_anti").unionByName(b.join(a, reduce(lambda x, y: x & y, same), "left_anti"))
    changed = changed.select(F.col("_range").alias("_changed")).distinct()
    keep = lambda rows: rows.join(changed, F.floor(F.col(key) / RANGE_KEYS).eqNullSafe(F.col("_changed")), "left_semi")
    return keep(old), keep(new)


def with_following_order(orders: DataFrame, after: str) -> DataFrame:
    """Add ``next_start`` and ``next_orders`` to distinct orders: when the next order of the
    machine started, strictly later than ``after``, and the two lowest ids that did, with
    their products."""
    starts = orders.select("machine_id", F.col("order_start_time").alias("at"), F.col("order_start_time").alias("start"))
    points = orders.select("machine_id", F.col(after).alias("at"), F.struct(*orders.columns).alias("o"))
    found = seq.with_next_time_after(points.unionByName(starts, allowMissingColumns=True), "machine_id", "at", F.col("start"), "next_start")
    ids = F.sort_array(F.collect_set(F.struct("order_id", "product_id")))
    begun = orders.groupBy("machine_id", F.col("order_start_time").alias("next_start")).agg(F.slice(ids, 1, 2).alias("next_orders"))
    found = found.where("o is not null").select("machine_id", "o", "next_start").join(begun, ["machine_id", "next_start"], "left")
    return found.select("o.*", "next_start", "next_orders")


def changeover_times(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Minutes that machines stand between an order's end and the next order's start, by the
    product categories they change from and to."""
    ended = distinct_orders(orders).withColumn("just_before", F.col("order_end_time") - F.expr("INTERVAL 1 MICROSECOND"))
    found = with_following_order(ended, "just_before").where("order_end_time is not null and next_start is not null")
    other = F.get(F.filter("next_orders", lambda o: o["order_id"] != F.col("order_id")), F.lit(0))
    # An order that started no earlier than it ended may have found only itself.
    alone = F.size("next_orders") == F.when(F.get("next_orders", F.lit(0))["order_id"] == F.col("order_id"), 1).otherwise(0)
    later = with_following_order(ended, "order_start_time").select(F.col("order_id").alias("_id"), F.col("next_start").alias("_start"), F.get("next_orders", F.lit(0)).alias("_next"))
    again = found.where(alone).join(later, F.col("order_id") == F.col("_id")).where("_next is not null")
    columns = lambda start, product: ["product_id", "order_end_time", F.col(start).alias("next_start"), product.alias("next_product")]
    pairs = found.where(~alone).select(*columns("next_start", other["product_id"])).unionByName(
        again.select(*columns("_start", F.col("_next.product_id"))))
    category = lambda key, name: products.select(F.col("product_id").alias(key), F.col("category").alias(name))
    named = pairs.join(category("product_id", "from_category"), "product_id").join(category("next_product", "to_category"), "next_product")
    minutes = (F.unix_micros("next_start") - F.unix_micros("order_end_time")) / F.lit(60e6)
    return named.groupBy("from_category", "to_category").agg(
        F.count("*").alias("n_changeovers"), F.avg(minutes).alias("avg_minutes"), F.max(minutes).alias("max_minutes"))


def order_replica_merge(replica: DataFrame, changes: DataFrame, key: str = "order_id") -> DataFrame:
    """Apply c/u/d changes to a replica: rows of changed keys are replaced or removed.

    Idempotent: applying the same changes again gives the same table.
    """
    cols = replica.columns
    untouched = replica.join(changes.select(key), key, "left_anti")
    upserts = changes.where(F.col("op").isin("c", "u")).select("after.*").select(*cols)
    return untouched.unionByName(upserts)


def order_history_scd2(prior: DataFrame, current: DataFrame, prior_at: str, current_at: str,
                       key: str = "order_id") -> DataFrame:
    """Versions of each order across two extracts, with validity intervals."""
    cols = prior.columns
    t1 = F.lit(prior_at).cast("timestamp")
    t2 = F.lit(current_at).cast("timestamp")
    p = prior.dropDuplicates([key]).select(F.col(key).alias("_k"), F.struct(*cols).alias("p"))
    c = current.dropDuplicates([key]).select(F.col(key).alias("_k"), F.struct(*cols).alias("c"))
    j = p.join(c, "_k", "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"p.{x}").eqNullSafe(F.col(f"c.{x}")) for x in cols])
    null_ts = F.lit(None).cast("timestamp")
    v_prior = F.when(
        F.col("p").isNotNull(),
        F.struct(
            F.col("p").alias("row"),
            t1.alias("valid_from"),
            F.when(F.col("c").isNotNull() & same, null_ts).otherwise(t2).alias("valid_to"),
            (F.col("c").isNotNull() & same).alias("is_current"),
        ),
    )
    v_new = F.when(
        F.col("c").isNotNull() & (F.col("p").isNull() | ~same),
        F.struct(F.col("c").alias("row"), t2.alias("valid_from"), null_ts.alias("valid_to"),
                 F.lit(True).alias("is_current")),
    )
    versions = j.select(F.explode(F.filter(F.array(v_prior, v_new), lambda x: x.isNotNull())).alias("v"))
    return versions.select(
        *[F.col(f"v.row.{x}").alias(x) for x in cols], "v.valid_from", "v.valid_to", "v.is_current"
    )


def completed_orders(orders: DataFrame) -> DataFrame:
    return distinct_orders(orders).where(
        (F.col("order_status") == COMPLETED) & F.col("order_end_time").isNotNull()
    )


def order_attainment(orders: DataFrame, machines: DataFrame, products: DataFrame) -> DataFrame:
    """Produced over planned quantity and produced cost by factory and category, rolled up."""
    d = (
        distinct_orders(orders)
        .where((F.col("order_status") == COMPLETED) & F.col("actual_qty").isNotNull())
        .join(machines.select("machine_id", "factory_id"), "machine_id")
        .join(products.select("product_id", "category", "unit_cost"), "product_id")
    )
    cost = (F.col("actual_qty").cast("decimal(20,0)") * F.col("unit_cost")).cast("decimal(38,2)")
    g = d.rollup("factory_id", "category").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.col("planned_qty").cast("bigint")).alias("planned_qty"),
        F.sum(F.col("actual_qty").cast("bigint")).alias("actual_qty"),
        F.sum(cost).cast("decimal(38,2)").alias("actual_cost"),
    )
    return g.select(
        "factory_id", "category", "n_orders", "planned_qty", "actual_qty",
        (F.col("actual_qty") / F.col("planned_qty")).alias("attainment"), "actual_cost",
    )


def order_duration_stats(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Hours from start to end of completed orders per product category."""
    hours = (F.unix_micros("order_end_time") - F.unix_micros("order_start_time")) / F.lit(3_600e6)
    d = completed_orders(orders).join(products.select("product_id", "category"), "product_id")
    return d.select("category", hours.alias("h")).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg("h").alias("avg_hours"),
        F.min("h").alias("min_hours"),
        F.max("h").alias("max_hours"),
    )


def product_output_daily(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units and cost produced per product and UTC day of completion."""
    d = completed_orders(orders).where(F.col("actual_qty").isNotNull())
    per = d.groupBy("product_id", utc_date(F.col("order_end_time")).alias("end_date")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum(F.col("actual_qty").cast("bigint")).alias("actual_qty")
    )
    j = per.join(products.select("product_id", "unit_cost"), "product_id", "left")
    cost = (F.col("actual_qty").cast("decimal(20,0)") * F.col("unit_cost")).cast("decimal(38,2)")
    return j.select("product_id", "end_date", "n_orders", "actual_qty", cost.alias("output_cost"))


def errors_per_order(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Errors on each order's machine while it was open; 0 for orders without any.

    The machine's errors before the order's end less those before its start, so the work
    grows with the errors and the orders, not with how many orders an error falls into.
    """
    errs = events.dropDuplicates(["event_id"]).where(
        (normal_type(F.col("event_type")) == "ERROR") & F.col("event_time").isNotNull()
    ).select("machine_id", F.col("event_time").alias("at"))
    start, end = F.col("order_start_time"), F.coalesce("order_end_time", F.timestamp_micros(F.lit(2**63 - 1)))
    sign = F.when(F.col("machine_id").isNotNull() & (start < end), 1).otherwise(0)
    edges = F.array(
        F.struct(F.coalesce(start, end).alias("at"), (-sign).alias("sign")), F.struct(end.alias("at"), sign.alias("sign"))
    )
    bounds = distinct_orders(orders).select(F.struct(*ORDER_COLUMNS).alias("o"), "machine_id", F.explode(edges).alias("e"))
    both = bounds.select("machine_id", "e.at", "o", "e.sign").unionByName(errs, allowMissingColumns=True)
    counted = seq.with_count_before(both, "machine_id", "at", F.col("o").isNull(), "before").where("o is not null")
    return counted.groupBy("o").agg(F.sum(F.col("sign") * F.col("before")).alias("n_errors")).select(
        "o.order_id", "o.machine_id", "n_errors"
    )


def order_downtime(orders: DataFrame, events: DataFrame, until: str = "2026-03-31 00:00:00") -> DataFrame:
    """Seconds each order's machine was running and stopped while the order was open, and the
    stop reason that took most of it (ties: the first by name; null without any).

    Orders and machine states are both cut into hours and meet by machine and hour, so a busy
    machine's month is never paired as a whole.
    """
    hour = F.expr("INTERVAL 1 HOUR")

    def by_hour(rows: DataFrame, start: Column, end: Column) -> DataFrame:
        """The rows once for each hour they touch, ``lo`` and ``hi`` being their part of it."""
        hours = F.sequence(F.date_trunc("hour", start), end - F.expr("INTERVAL 1 MICROSECOND"), hour)
        cut = rows.where(start < end).withColumn("hour", F.explode(hours))
        return cut.withColumn("lo", F.greatest(start, "hour")).withColumn("hi", F.least(end, F.col("hour") + hour))

    held = distinct_orders(orders).select(F.struct(*ORDER_COLUMNS).alias("o"), "machine_id")
    limit = F.lit(until).cast("timestamp")
    open_hours = by_hour(held, F.col("o.order_start_time"), F.least(F.coalesce("o.order_end_time", limit), limit))
    states = by_hour(state_intervals(events, until), F.col("start"), F.col("end")).select(
        "machine_id", "hour", "state", F.upper("reason").alias("reason"), F.col("lo").alias("from"), F.col("hi").alias("to"))
    micros = F.unix_micros(F.least("hi", "to")) - F.unix_micros(F.greatest("lo", "from"))
    spent = open_hours.join(states, ["machine_id", "hour"]).select("o", "state", "reason", micros.alias("micros")).where("micros > 0")
    by_reason = spent.unionByName(held.select("o"), allowMissingColumns=True).groupBy("o", "state", "reason").agg(
        F.sum("micros").alias("micros"))
    seconds = lambda state: F.coalesce(F.sum(F.when(F.col("state") == state, F.col("micros"))), F.lit(0)) / F.lit(1e6)
    rank = F.when(F.col("reason").isNotNull(), F.struct((-F.col("micros")).alias("less"), "reason"))
    return by_reason.groupBy("o").agg(
        seconds("RUNNING").alias("running_seconds"), seconds("STOPPED").alias("stopped_seconds"), F.min(rank).alias("main")
    ).select("o.order_id", "o.machine_id", "running_seconds", "stopped_seconds", F.col("main.reason").alias("main_reason"))


def event_fact(events: DataFrame, machines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each event with its machine's factory and type and the order running at that moment."""
    ev = events.dropDuplicates(["event_id"]).select(
        "event_id", "machine_id", normal_type(F.col("event_type")).alias("event_type"), "event_time"
    )
    d = distinct_orders(orders).select(
        "order_id", "product_id", "machine_id", "order_start_time", "order_end_time"
    )
    pairs = seq.interval_join(
        ev.select("event_id", "machine_id", "event_time"), d, "machine_id", "event_time",
        "order_start_time", "order_end_time",
    )
    best = pairs.groupBy("event_id").agg(
        F.max(F.struct("order_start_time", "order_id", "product_id")).alias("o")
    ).select("event_id", F.col("o.order_id").alias("order_id"), F.col("o.product_id").alias("product_id"))
    out = (
        ev.join(machines.select("machine_id", "factory_id", "machine_type"), "machine_id", "left")
        .join(best, "event_id", "left")
        .join(products.select("product_id", "category"), "product_id", "left")
    )
    return out.select(
        "event_id", "machine_id", "event_type", "event_time", "factory_id", "machine_type",
        "order_id", "product_id", "category",
    )


def daily_production_mart(orders: DataFrame, machines: DataFrame, events: DataFrame) -> DataFrame:
    """Per factory and UTC day: completed orders and units, errors and stops."""
    m = machines.select("machine_id", "factory_id")
    done = completed_orders(orders).join(m, "machine_id")
    prod = done.groupBy("factory_id", utc_date(F.col("order_end_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("orders_completed"),
        F.coalesce(F.sum(F.col("actual_qty").cast("bigint")), F.lit(0)).alias("actual_qty"),
    )
    ev = events.dropDuplicates(["event_id"]).withColumn("t", normal_type(F.col("event_type"))).where(
        F.col("t").isin("ERROR", "STOP")
    )
    per = ev.groupBy("machine_id", utc_date(F.col("event_time")).alias("day")).agg(
        F.count_if(F.col("t") == "ERROR").alias("e"), F.count_if(F.col("t") == "STOP").alias("s")
    )
    evd = per.join(m, "machine_id").groupBy("factory_id", "day").agg(
        F.sum("e").alias("n_errors"), F.sum("s").alias("n_stops")
    )
    j = prod.join(evd, ["factory_id", "day"], "full_outer")
    return j.select(
        "factory_id", "day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["orders_completed", "actual_qty", "n_errors", "n_stops"]],
    )
