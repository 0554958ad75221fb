"""Strict JSON reading with Spark's variant type.

``try_parse_json`` turns JSON text into a VARIANT once; fields are then read by path and
their JSON type is checked with ``schema_of_variant``, so a number written as a string
("7") is told apart from a number (7), and 7.0 from 7. Everything stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that schema_of_variant gives a JSON integer.
_INT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse_object(text: Column) -> Column:
    """The text parsed as a VARIANT when it is one JSON object, else null.

    The parser stops after the first value and accepts whatever follows. So the text must
    also be the only element of an array around it. It could close that array itself, but
    then an element put behind it isn't counted. Counting elements builds no values, which
    is much cheaper than parsing.
    """
    elements = lambda after: F.json_array_length(F.concat(F.lit("["), text, F.lit(after)))
    alone = text.rlike(r"^[ \t\r\n]*\{") & (elements("]") == 1) & (elements(",0]") == 2)
    return F.when(alone, F.try_parse_json(text))


def field(v: Column, path: str) -> Column:
    """The variant at ``path`` (SQL null when the path is absent)."""
    return F.try_variant_get(v, path, "variant")


def present(v: Column, path: str) -> Column:
    """True when the key exists, even with a JSON null value. An object is recognised by its
    kind alone, as ``field`` would copy all that it holds."""
    return F.try_variant_get(v, path, "struct<>").isNotNull() | field(v, path).isNotNull()


def json_type(v: Column, path: str) -> Column:
    """Type name of the JSON value at ``path``: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>; null when absent."""
    return F.schema_of_variant(field(v, path))


def is_integer(t: Column) -> Column:
    return t.isin(_INT_TYPES)


def is_number(t: Column) -> Column:
    return t.isin(_INT_TYPES + ["DOUBLE", "FLOAT"]) | t.startswith("DECIMAL")


def is_string(t: Column) -> Column:
    return t == F.lit("STRING")


def json_int(v: Column, path: str, target: str = "bigint") -> Column:
    """A JSON integer that fits ``target``; null for any other value or type."""
    return F.when(is_integer(json_type(v, path)), F.try_variant_get(v, path, target))


def json_number(v: Column, path: str) -> Column:
    """A JSON number as double; null for strings, booleans and anything else."""
    return F.when(is_number(json_type(v, path)), F.try_variant_get(v, path, "double"))


def json_string(v: Column, path: str) -> Column:
    """A JSON string's text, unescaped; null for numbers and anything else."""
    return F.when(is_string(json_type(v, path)), F.try_variant_get(v, path, "string"))


def json_kind(v: Column, path: str, kind: str) -> Column:
    """Whether the value at ``path`` has the contract kind int, number or string."""
    t = json_type(v, path)
    return {"int": is_integer, "number": is_number, "string": is_string}[kind](t)
