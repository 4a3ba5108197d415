"""Declared schemas and table specs of the operational source tables.

A ``TableSpec`` says how a source table is replicated: its key, the column an
incremental load compares against, and the column whose date partitions the
landing table.  Specs can be loaded from YAML so a deployment lists its tables
in one file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

PARTITION_COLUMN = "created_date"


@dataclass(frozen=True)
class TableSpec:
    name: str
    keys: tuple[str, ...]
    incremental_column: str | None = "created_at"
    partition_column: str | None = "created_at"

    @property
    def key(self) -> str:
        return self.keys[0]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TS = T.TimestampNTZType()

RIDERS_SCHEMA = _schema(
    ("cust_id", T.LongType()),
    ("name", T.StringType()),
    ("phone_number", T.StringType()),
    ("email", T.StringType()),
    ("created_at", TS),
)

# In the drivers table the email precedes the phone number.
DRIVERS_SCHEMA = _schema(
    ("driver_id", T.LongType()),
    ("name", T.StringType()),
    ("email", T.StringType()),
    ("phone_number", T.StringType()),
    ("created_at", TS),
)

VEHICLES_SCHEMA = _schema(
    ("vehicle_id", T.LongType()),
    ("driver_id", T.LongType()),
    ("vehicle_type", T.StringType()),
    ("license_plate", T.StringType()),
    ("year", T.StringType()),
    ("brand", T.StringType()),
    ("created_at", TS),
)

RIDES_SCHEMA = _schema(
    ("ride_id", T.LongType()),
    ("cust_id", T.LongType()),
    ("driver_id", T.LongType()),
    ("start_time", TS),
    ("end_time", TS),
    ("distance_km", T.DecimalType(5, 2)),
    ("fare", T.DecimalType(10, 2)),
    ("ride_status", T.StringType()),
    ("created_at", TS),
)

LENDER_PAGES_SCHEMA = _schema(
    ("page_id", T.LongType()),
    ("url", T.StringType()),
    ("organization_name", T.StringType()),
    ("fetched_at", TS),
    ("html", T.StringType()),
)

# The nine page statistics, in the order the page lists them.
METRIC_COLUMNS = (
    "fund_recipients_since_est_no",
    "fund_recipients_current_year",
    "fund_recipients_endofperiod",
    "fund_providers_since_est",
    "fund_providers_current_year",
    "fund_providers_endofperiod",
    "funding_disbursed_since_est_rp",
    "funding_disbursed_current_year_rp",
    "funding_disbursed_endofperiod_rp",
)

LENDER_STATS_SCHEMA = _schema(
    ("organization_name", T.StringType()),
    *[(m, T.LongType()) for m in METRIC_COLUMNS],
    ("created_at", TS),
    ("updated_at", TS),
    ("is_active", T.BooleanType()),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "riders": RIDERS_SCHEMA,
    "drivers": DRIVERS_SCHEMA,
    "vehicles": VEHICLES_SCHEMA,
    "rides": RIDES_SCHEMA,
    "lender_pages": LENDER_PAGES_SCHEMA,
    "lender_stats": LENDER_STATS_SCHEMA,
}

# Replication specs of the four operational tables.
OPERATIONAL_SPECS: tuple[TableSpec, ...] = (
    TableSpec("riders", ("cust_id",)),
    TableSpec("drivers", ("driver_id",)),
    TableSpec("vehicles", ("vehicle_id",)),
    TableSpec("rides", ("ride_id",)),
)

SPEC_BY_NAME = {s.name: s for s in OPERATIONAL_SPECS}

# Declared column limits of the operational database, checked before appends.
MAX_NAME = 255
MAX_PHONE = 20
MAX_EMAIL = 50
MAX_STATUS = 20
MAX_VEHICLE_TYPE = 255


# Warehouse types of the type names that an operational database declares.
WAREHOUSE_TYPES = {
    "integer": "bigint",
    "bigint": "bigint",
    "smallint": "bigint",
    "serial": "bigint",
    "bigserial": "bigint",
    "numeric": "decimal(38,9)",
    "decimal": "decimal(38,9)",
    "real": "double",
    "double precision": "double",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "timestamp without time zone": "timestamp_ntz",
    "timestamp with time zone": "timestamp",
    "bytea": "binary",
}


def warehouse_type(declared: str) -> str:
    """The Spark type for a declared type name in any case; names not listed hold text."""
    return WAREHOUSE_TYPES.get(declared.lower(), "string")


#: Whole-number types with the digits they hold for certain and the digits they may need.
WHOLE_TYPES = {"tinyint": (2, 3), "smallint": (4, 5), "int": (9, 10), "bigint": (18, 19)}


def holds(kind: T.DataType, other: T.DataType) -> bool:
    """Whether type ``kind`` can hold every value of type ``other`` unchanged."""
    a, b = kind.simpleString(), other.simpleString()
    if a == b or (a, b) in (("double", "float"), ("timestamp_ntz", "date")):
        return True
    if a in WHOLE_TYPES and b in WHOLE_TYPES:
        return WHOLE_TYPES[a] >= WHOLE_TYPES[b]

    def digits(kind: T.DataType, name: str, at: int) -> tuple[int, int] | None:
        """Digits before and after the point."""
        if isinstance(kind, T.DecimalType):
            return kind.precision - kind.scale, kind.scale
        return (WHOLE_TYPES[name][at], 0) if name in WHOLE_TYPES else None

    room, need = digits(kind, a, 0), digits(other, b, 1)
    return bool(room and need) and room[0] >= need[0] and room[1] >= need[1]


def load_specs(text: str) -> tuple[TableSpec, ...]:
    """Parse table specs from YAML text.

    The document holds a list under ``tables``; each item has ``name``,
    ``primary_key`` (a column or a list), and optionally
    ``incremental_column`` and ``partition_field``.
    """
    import yaml

    doc = yaml.safe_load(text) or {}
    specs = []
    for item in doc.get("tables", []):
        keys = item["primary_key"]
        keys = (keys,) if isinstance(keys, str) else tuple(keys)
        specs.append(
            TableSpec(
                name=item["name"],
                keys=keys,
                incremental_column=item.get("incremental_column"),
                partition_column=item.get("partition_field"),
            )
        )
    return tuple(specs)
