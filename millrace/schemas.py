"""Schemas of the plant tables, the change topic, the clean topic and the lake.

``TABLE_COLUMNS`` lists each operational table's columns with their Spark type and
whether the column is required (never null in a valid row). ``table_create`` builds
tables from it and ``check_not_null`` reads the required flags from it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "decimal(10,2)": DecimalType(10, 2),
    "binary": BinaryType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}


def struct(fields: list[tuple[str, str]]) -> StructType:
    """A nullable StructType from (name, type name) pairs; no session needed."""
    return StructType([StructField(n, _TYPES[t], True) for n, t in fields])

# (column, Spark type, required) per operational table, in table order.
TABLE_COLUMNS: dict[str, list[tuple[str, str, bool]]] = {
    "machines": [
        ("machine_id", "bigint", True),
        ("machine_type", "string", True),
        ("factory_id", "int", True),
        ("install_date", "date", True),
        ("status", "string", True),
    ],
    "products": [
        ("product_id", "bigint", True),
        ("product_name", "string", True),
        ("category", "string", True),
        ("unit_cost", "decimal(10,2)", True),
    ],
    "production_orders": [
        ("order_id", "bigint", True),
        ("product_id", "bigint", True),
        ("machine_id", "bigint", True),
        ("order_start_time", "timestamp", True),
        ("order_end_time", "timestamp", False),
        ("planned_qty", "int", True),
        ("actual_qty", "int", False),
        ("order_status", "string", True),
    ],
    "machine_events": [
        ("event_id", "bigint", True),
        ("machine_id", "bigint", True),
        ("event_type", "string", True),
        ("event_time", "timestamp", True),
        ("error_code", "string", False),
        ("payload", "string", False),
    ],
}

PRIMARY_KEYS = {
    "machines": "machine_id",
    "products": "product_id",
    "production_orders": "order_id",
    "machine_events": "event_id",
}

ORDER_COLUMNS = [c for c, _, _ in TABLE_COLUMNS["production_orders"]]
EVENT_COLUMNS = [c for c, _, _ in TABLE_COLUMNS["machine_events"]]


def table_schema(name: str, all_nullable: bool = True) -> StructType:
    """Spark schema of an operational table.

    ``all_nullable`` defaults to True: Parquet cannot enforce NOT NULL, and
    ``DataFrame.to`` rejects a nullable input column for a non-nullable field.
    """
    return StructType(
        [
            StructField(c, _TYPES[t], all_nullable or not req)
            for c, t, req in TABLE_COLUMNS[name]
        ]
    )


def required_columns(name: str) -> list[str]:
    return [c for c, _, req in TABLE_COLUMNS[name] if req]


# A record of a topic, as Spark's Kafka source yields it. A topic kept as a Parquet
# folder stores the same columns.
TOPIC_RECORD_SCHEMA = struct([
    ("key", "binary"), ("value", "binary"), ("topic", "string"), ("partition", "int"),
    ("offset", "bigint"), ("timestamp", "timestamp"), ("timestampType", "int"),
])

# Fields of a clean event message on the clean topic, in message order.
CLEAN_MESSAGE_FIELDS = [
    "event_id",
    "machine_id",
    "event_type",
    "event_time",
    "error_code",
    "payload",
    "cdc_op",
    "lsn",
]
CLEAN_MESSAGE_SCHEMA = struct([
    ("event_id", "bigint"), ("machine_id", "bigint"), ("event_type", "string"),
    ("event_time", "string"), ("error_code", "string"), ("payload", "string"),
    ("cdc_op", "string"), ("lsn", "bigint"),
])

# The lake written by the clean-to-lake job: machine_id narrowed to int as in the
# original landing job, event_time parsed, partitioned by event_date.
LAKE_COLUMNS = [
    "event_id",
    "machine_id",
    "event_type",
    "event_time",
    "error_code",
    "payload",
    "cdc_op",
    "lsn",
    "event_date",
]

# The deduplicated change lake of contract-mode ingestion (machine_id kept as bigint).
CHANGE_LAKE_SCHEMA = struct([
    ("event_id", "bigint"), ("machine_id", "bigint"), ("event_type", "string"),
    ("event_time", "timestamp"), ("error_code", "string"), ("payload", "string"),
    ("cdc_op", "string"), ("lsn", "bigint"), ("event_date", "date"), ("arrival", "timestamp"),
])
CHANGE_LAKE_COLUMNS = CHANGE_LAKE_SCHEMA.fieldNames()

# The event contract: the payload fields each event type must carry, with their JSON
# type ("int" is an integer number, "number" any number, "string" a JSON string).
EVENT_CONTRACT: dict[str, list[tuple[str, str]]] = {
    "START": [("speed", "int")],
    "STOP": [("reason", "string")],
    "ERROR": [("temp", "number"), ("severity", "string")],
    "HEARTBEAT": [("vibration", "number"), ("amp", "number")],
}
EVENT_TYPES = list(EVENT_CONTRACT)

# Valid change operations: snapshot read, create, update, delete.
CDC_OPS = ["r", "c", "u", "d"]
