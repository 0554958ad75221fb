"""Change envelopes of any captured table, read by the table's declared columns and key.

A further table is captured by adding it to ``TABLE_COLUMNS`` and ``PRIMARY_KEYS``. Envelopes
and verdicts are those of ``millrace.operators.changes``, with the table's own key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.events import iso_timestamp, utc_date
from millrace.functions.json import field, json_int, json_string, parse_object, present
from millrace.operators.changes import KEEP
from millrace.operators.fence import fence
from millrace.schemas import CDC_OPS, PRIMARY_KEYS, TABLE_COLUMNS


def typed_field(image: Column, name: str, kind: str) -> Column:
    """A row image's field as the column's type; null if it is absent, of another JSON type,
    out of range or no time."""
    if kind in ("int", "bigint"):
        return json_int(image, f"$.{name}", kind)
    text = json_string(image, f"$.{name}")
    return {"string": lambda: text, "timestamp": lambda: iso_timestamp(text)}[kind]()


def decode_table(records: DataFrame, table: str) -> DataFrame:
    """Each topic record with its verdict and, if kept, the change it holds.

    Output: partition, offset, arrival, verdict, the table's columns, cdc_op and lsn. Deletes
    have only the key, cdc_op and lsn.
    """
    key, text = PRIMARY_KEYS[table], F.col("value").cast("string")
    parsed = records.select("partition", "offset", F.col("timestamp").alias("arrival"), F.col("value").isNull().alias("_empty"),
                            F.when(F.is_valid_utf8(text), parse_object(text)).alias("_v"))
    v = F.col("_v")
    opened = parsed.withColumn("_e", F.when(present(v, "$.schema") & present(v, "$.payload"), field(v, "$.payload")).otherwise(v))
    opened = opened.withColumn("cdc_op", json_string(F.col("_e"), "$.op")).withColumn("lsn", json_int(F.col("_e"), "$.source.lsn"))
    deleted = F.col("cdc_op") == "d"
    imaged = opened.withColumn("_i", F.when(deleted, field(F.col("_e"), "$.before")).otherwise(field(F.col("_e"), "$.after")))
    values = [F.when(F.lit(name == key) | ~deleted, typed_field(F.col("_i"), name, kind)).alias(name)
              for name, kind, _ in TABLE_COLUMNS[table]]
    verdict = (
        F.when(F.col("_empty"), "tombstone").when(v.isNull(), "malformed")
        .when(F.col("cdc_op").isNull() | ~F.col("cdc_op").isin(CDC_OPS), "unknown_op")
        .when(typed_field(F.col("_i"), key, dict((n, k) for n, k, _ in TABLE_COLUMNS[table])[key]).isNull(), "missing_key")
        .otherwise(KEEP)
    )
    return fence(imaged.select("partition", "offset", "arrival", verdict.alias("verdict"), *values, "cdc_op", "lsn"))


def change_key(table: str) -> list[str]:
    """What tells a table's changes apart; copies of one change agree in it."""
    return [PRIMARY_KEYS[table], "lsn", "cdc_op"]


def distinct_changes(records: DataFrame, table: str) -> DataFrame:
    """The kept changes of a table's records, each once."""
    key, kept = change_key(table), decode_table(records, table).where(F.col("verdict") == KEEP)
    names = [n for n, _, _ in TABLE_COLUMNS[table]] + ["cdc_op", "lsn"]
    return kept.groupBy(*key).agg(*[F.any_value(c).alias(c) for c in names if c not in key]).select(*names)


def plan_stability(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and start date: orders, those replanned or cancelled, and the quantities
    first released and finally planned (cancelled orders: none).

    ``changes`` holds each change of an order once. Category and date are those of the
    order's last version; null quantities count as 0.
    """
    by_lsn = Window.partitionBy("order_id").orderBy("lsn", "cdc_op")
    # Deletes come between versions, and a version is compared with the one before them.
    version = F.when(F.col("cdc_op") != "d", F.coalesce("planned_qty", F.lit(0)))
    before = F.last(version, ignorenulls=True).over(by_lsn.rowsBetween(Window.unboundedPreceding, -1))
    at = F.struct("lsn", "cdc_op")
    of_version = F.when(version.isNotNull(), F.struct(at, version.alias("qty"), "product_id", "order_start_time"))
    orders = changes.select("order_id", at.alias("at"), of_version.alias("v"), (version != before).alias("replanned")).groupBy("order_id").agg(
        F.min("v").alias("first"), F.max("v").alias("last"), F.max_by("at.cdc_op", "at").alias("op"),
        F.coalesce(F.bool_or("replanned"), F.lit(False)).alias("replanned")).where("last IS NOT NULL")
    rows = orders.select("replanned", (F.col("op") == "d").alias("cancelled"), F.col("first.qty").alias("released"),
                         F.col("last.qty").alias("planned"), F.col("last.product_id").alias("product_id"),
                         utc_date(F.col("last.order_start_time")).alias("start_date"))
    return rows.join(products.select("product_id", "category"), "product_id", "left").groupBy("category", "start_date").agg(
        F.count("*").alias("n_orders"), F.count_if("replanned").alias("n_replanned"), F.count_if("cancelled").alias("n_cancelled"),
        F.sum("released").cast("bigint").alias("released_qty"),
        F.sum(F.when(F.col("cancelled"), 0).otherwise(F.col("planned"))).cast("bigint").alias("final_qty"))
