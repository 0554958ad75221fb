"""Event-level column expressions: type normalisation and typed payload readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from millrace.functions.json import json_int, json_number, json_string, parse_object
from millrace.operators.fence import fence

READING_COLUMNS = ["speed", "reason", "temp", "severity", "vibration", "amp"]


def normal_type(event_type: Column) -> Column:
    """Event type with blanks trimmed and upper-cased ("error " -> "ERROR")."""
    return F.upper(F.trim(event_type))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session is pinned to UTC)."""
    return F.to_date(ts)


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text ("2026-03-16T05:37:43.089219Z") as a timestamp; null if unparsable.

    The text must start with a full date: a bare time would be read as one of today."""
    return F.when(text.rlike(r"^\s*[+-]?\d{4,6}-\d{1,2}-\d{1,2}"), text.try_cast("timestamp"))


def with_readings(df: DataFrame, type_col: str = "event_type", payload_col: str = "payload",
                  normalise: bool = True, fields: list[str] | None = None) -> DataFrame:
    """Add typed readings chosen by event type (all six, or just ``fields``).

    START fills speed (JSON integer within int range); STOP reason (string); ERROR temp
    (number) and severity (string); HEARTBEAT vibration and amp (numbers). Fields of
    other types, absent fields and fields of the wrong JSON type are null. The payload
    is parsed once into a hidden variant column, or read as it is if stored parsed.
    """
    t = normal_type(F.col(type_col)) if normalise else F.col(type_col)
    stored = isinstance(df.schema[payload_col].dataType, VariantType)
    parsed = df.withColumn("_pv", F.col(payload_col) if stored else parse_object(F.col(payload_col))).withColumn("_pt", t)
    v, typ = F.col("_pv"), F.col("_pt")
    readings = {
        "speed": F.when(typ == "START", json_int(v, "$.speed", "int")),
        "reason": F.when(typ == "STOP", json_string(v, "$.reason")),
        "temp": F.when(typ == "ERROR", json_number(v, "$.temp")),
        "severity": F.when(typ == "ERROR", json_string(v, "$.severity")),
        "vibration": F.when(typ == "HEARTBEAT", json_number(v, "$.vibration")),
        "amp": F.when(typ == "HEARTBEAT", json_number(v, "$.amp")),
    }
    wanted = fields or READING_COLUMNS
    out = parsed.select("*", *[readings[f].alias(f) for f in wanted])
    return fence(out.drop("_pv", "_pt"))
