"""Change envelopes from the raw topic: verdicts, clean messages and the change lake.

Every function here is a stateless projection or filter unless it says otherwise, so
it runs unchanged on a batch DataFrame or on a streaming one.

An envelope is the record value, or its ``payload`` object when the value carries the
top-level ``schema`` and ``payload`` wrapper. Fields come from ``after``, or from
``before`` for a delete. A record's verdict is ``keep`` or, first match wins:
``tombstone`` (null value), ``malformed`` (not UTF-8 text of one JSON object, empty
bytes included), ``unknown_op`` (op not c, r, u or d) or ``missing_key`` (no JSON
integer event_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.events import iso_timestamp, utc_date
from millrace.functions.json import field, json_int, json_string, parse_object, present
from millrace.operators.fence import fence
from millrace.schemas import CDC_OPS, CHANGE_LAKE_COLUMNS, CLEAN_MESSAGE_FIELDS, CLEAN_MESSAGE_SCHEMA

KEEP = "keep"
VERDICTS = [KEEP, "tombstone", "malformed", "unknown_op", "missing_key"]
CHANGE_KEY = ["event_id", "lsn", "cdc_op"]


def value_decode(records: DataFrame) -> DataFrame:
    """Keep only the message value, as text; a null value stays null."""
    return records.select(F.col("value").cast("string").alias("value"))


def decode_changes(records: DataFrame, with_source: bool = True) -> DataFrame:
    """Give each topic record its verdict and the fields of its change.

    Output: partition, offset, arrival (the record timestamp), verdict, event_id,
    machine_id, event_type, event_time (ISO text), error_code, payload (JSON text),
    cdc_op, lsn, source_ts_ms, source_schema, source_table. Fields are null unless the
    verdict is ``keep``. Deletes carry only event_id, cdc_op and lsn. The columns source_*
    are left out unless ``with_source``: selecting others later wouldn't spare their parsing.
    """
    text = F.col("value").cast("string")
    parsed = records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("arrival"),
        F.col("value").isNull().alias("_tomb"),
        F.when(F.is_valid_utf8(text), parse_object(text)).alias("_v"),
    )
    v = F.col("_v")
    wrapped = present(v, "$.schema") & present(v, "$.payload")
    env = parsed.select("*", F.when(wrapped, field(v, "$.payload")).otherwise(v).alias("_e"))
    e = F.col("_e")
    op = json_string(e, "$.op")
    with_op = env.select(
        "*",
        op.alias("cdc_op_raw"),
        F.when(op == "d", field(e, "$.before")).otherwise(field(e, "$.after")).alias("_i"),
    )
    i = F.col("_i")
    is_delete = F.col("cdc_op_raw") == "d"
    event_id = json_int(i, "$.event_id")

    def img(c: Column) -> Column:
        return F.when(~is_delete, c)

    source = {
        "source_ts_ms": json_int(e, "$.source.ts_ms"),
        "source_schema": json_string(e, "$.source.schema"),
        "source_table": json_string(e, "$.source.table"),
    } if with_source else {}
    fields = with_op.select(
        "partition",
        "offset",
        "arrival",
        "_tomb",
        "_v",
        "cdc_op_raw",
        event_id.alias("event_id"),
        img(json_int(i, "$.machine_id")).alias("machine_id"),
        img(json_string(i, "$.event_type")).alias("event_type"),
        img(json_string(i, "$.event_time")).alias("event_time"),
        img(json_string(i, "$.error_code")).alias("error_code"),
        img(json_string(i, "$.payload")).alias("payload"),
        json_int(e, "$.source.lsn").alias("lsn"),
        *[c.alias(name) for name, c in source.items()],
    )
    verdict = (
        F.when(F.col("_tomb"), "tombstone")
        .when(F.col("_v").isNull(), "malformed")
        .when(F.col("cdc_op_raw").isNull() | ~F.col("cdc_op_raw").isin(CDC_OPS), "unknown_op")
        .when(F.col("event_id").isNull(), "missing_key")
        .otherwise(KEEP)
    )
    keep = verdict == KEEP
    cols = ["event_id", "machine_id", "event_type", "event_time", "error_code", "payload"]
    return fence(fields.select(
        "partition",
        "offset",
        "arrival",
        verdict.alias("verdict"),
        *[F.when(keep, F.col(c)).alias(c) for c in cols],
        F.when(keep, F.col("cdc_op_raw")).alias("cdc_op"),
        *[F.when(keep, F.col(c)).alias(c) for c in ["lsn", *source]],
    ))


def cdc_drop_invalid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded records into valid changes and rejected records with a reason."""
    decoded = decode_changes(records)
    valid = decoded.where(F.col("verdict") == KEEP)
    rejected = decoded.where(F.col("verdict") != KEEP).select(
        "partition", "offset", "arrival", F.col("verdict").alias("reason")
    )
    return valid, rejected


def verdicts(records: DataFrame) -> DataFrame:
    """One row per record: partition, offset and its verdict."""
    return decode_changes(records).select("partition", "offset", "verdict")


def clean_rows(records: DataFrame) -> DataFrame:
    """Valid changes as flat clean rows keyed by machine (Job 1's output rows)."""
    valid, _ = cdc_drop_invalid(records)
    return key_by_machine_id(valid)


def key_by_machine_id(rows: DataFrame) -> DataFrame:
    """Add the message key: machine_id as decimal text, null for a null machine_id."""
    return rows.withColumn("key", F.col("machine_id").cast("string"))


def event_encode(rows: DataFrame, fields: list[str] | None = None) -> Column:
    """One JSON object of the given fields in order, null fields left out."""
    names = fields or CLEAN_MESSAGE_FIELDS
    return F.to_json(F.struct(*[F.col(n) for n in names]))


def clean_messages(rows: DataFrame) -> DataFrame:
    """Clean rows as topic messages: key (machine id text) and the JSON value."""
    return rows.select(F.col("key"), event_encode(rows).alias("value"))


def parity_rows(records: DataFrame) -> DataFrame:
    """The original unfiltered path extraction of the wrapped envelope.

    Every record gives one row. Values are the JSON values at ``$.payload.after.NAME``
    and the op at ``$.payload.op``: strings unquoted, other values as JSON text, ids
    read as 64-bit integers. Bare envelopes, tombstones and text that is not JSON give
    all nulls.
    """
    text = F.col("value").cast("string")
    ok = F.is_valid_utf8(text) & F.try_parse_json(text).isNotNull()
    src = records.select(F.when(ok, text).alias("_t"))

    def path(p: str) -> Column:
        return F.get_json_object(F.col("_t"), p)

    return src.select(
        path("$.payload.after.event_id").try_cast("bigint").alias("event_id"),
        path("$.payload.after.machine_id").try_cast("bigint").alias("machine_id"),
        path("$.payload.after.event_type").alias("event_type"),
        path("$.payload.after.event_time").alias("event_time"),
        path("$.payload.after.error_code").alias("error_code"),
        path("$.payload.after.payload").alias("payload"),
        path("$.payload.op").alias("cdc_op"),
    )


def parity_messages(rows: DataFrame) -> DataFrame:
    """Parity rows as unkeyed clean messages ({} when every field is null)."""
    names = ["event_id", "machine_id", "event_type", "event_time", "error_code", "payload", "cdc_op"]
    return rows.select(F.lit(None).cast("string").alias("key"), event_encode(rows, names).alias("value"))


def event_decode(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse clean JSON messages with the fixed message schema and type them for the lake.

    Unknown fields are ignored and missing ones are null. machine_id is narrowed to a
    32-bit int (null outside its range); event_time is parsed as a UTC instant with
    microseconds (null when unparsable); event_date is its UTC date.
    """
    keep = keep or []
    parsed = fence(messages.select(
        *keep, F.from_json(F.col("value").cast("string"), CLEAN_MESSAGE_SCHEMA).alias("m")
    )).select(*keep, "m.*")
    mid = F.col("machine_id")
    in_int = mid.between(-(2**31), 2**31 - 1)
    ts = iso_timestamp(F.col("event_time"))
    return parsed.select(
        *keep,
        "event_id",
        F.when(in_int, mid.cast("int")).alias("machine_id"),
        "event_type",
        ts.alias("event_time"),
        "error_code",
        "payload",
        "cdc_op",
        "lsn",
        utc_date(ts).alias("event_date"),
    )


def typed_changes(valid: DataFrame) -> DataFrame:
    """Valid changes typed for the change lake: event_time parsed, machine_id bigint."""
    ts = iso_timestamp(F.col("event_time"))
    return valid.select(
        "event_id",
        "machine_id",
        "event_type",
        ts.alias("event_time"),
        "error_code",
        "payload",
        "cdc_op",
        "lsn",
        utc_date(ts).alias("event_date"),
        "arrival",
        *[c for c in ["source_ts_ms", "partition", "offset"] if c in valid.columns],
    )


def dedup_changes(typed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per distinct (event_id, lsn, cdc_op), carrying the earliest arrival.

    Copies agree on every field but their position and arrival, so the fields are taken
    from any copy. The aggregation is partial on the map side; groups are only as big
    as the number of redeliveries of one change.
    """
    others = [c for c in CHANGE_LAKE_COLUMNS if c not in CHANGE_KEY and c != "arrival"]
    others += [c for c in (extra or []) if c not in others]
    return typed.groupBy(*CHANGE_KEY).agg(
        *[F.any_value(c).alias(c) for c in others], F.min("arrival").alias("arrival")
    )


def change_lake_rows(records: DataFrame) -> DataFrame:
    """Batch: raw records -> one typed row per distinct valid change (lake columns)."""
    valid, _ = cdc_drop_invalid(records)
    return dedup_changes(typed_changes(valid)).select(*CHANGE_LAKE_COLUMNS)


def current_state(changes: DataFrame, with_markers: bool = False) -> DataFrame:
    """Per event_id the change with the highest lsn wins; a winning delete hides the key.

    ``changes`` holds typed changes (any duplicates are harmless: the maximum is
    idempotent). With ``with_markers`` the delete markers are kept, with ``cdc_op``.
    Ties on lsn are broken by op, then by the row's values, so the result is
    deterministic. This is one partial aggregation; arrival order plays no part.
    """
    cols = ["machine_id", "event_type", "event_time", "error_code", "payload"]
    best = changes.groupBy("event_id").agg(
        F.max(F.struct("lsn", "cdc_op", *cols)).alias("w")
    )
    out = best.select("event_id", *[F.col(f"w.{c}").alias(c) for c in cols],
                      F.col("w.cdc_op").alias("cdc_op"), F.col("w.lsn").alias("lsn"))
    if with_markers:
        return out
    return out.where(F.col("cdc_op") != "d").select("event_id", *cols)
