"""Input schema definitions and schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    VarcharType,
)

Schema = Mapping[str, str]
# Maps declared column names to source column names, where they differ.
ColumnNames = Mapping[str, str] | None

ID = "bigint"
TEXT = "string"
TIME = "timestamp_ntz"
NUMBER = "double"

VERSION_KEY = ("order_no", "cpu", "gen")
CREW_KEY = ("crew_id", "crew_type")

SCHEMAS: dict[str, Schema] = {
    "service_orders": {
        "order_no": ID,
        "cpu": ID,
        "gen": ID,
        "unit_id": ID,
        "created_at": TIME,
        "created_by": TEXT,
        "order_type": ID,
        "subtype": TEXT,
        "status_type": ID,
        "status_code": TEXT,
        "status_at": TIME,
        "status_by": TEXT,
        "concluded_at": TIME,
        "conclusion_code": ID,
        "locality_id": ID,
    },
    "order_notes": {
        "order_no": ID,
        "cpu": ID,
        "gen": ID,
        "description": TEXT,
        "execution_note": TEXT,
    },
    "dispatches": {
        "order_no": ID,
        "cpu": ID,
        "gen": ID,
        "service_started_at": TIME,
        "km_start": NUMBER,
        "km_end": NUMBER,
        "crew_id": ID,
        "crew_type": ID,
    },
    "crews": {"crew_id": ID, "crew_type": ID, "crew_name": TEXT},
    "consumer_units": {"unit_id": ID, "book_code": TEXT, "pole_id": ID},
    "poles": {
        "pole_id": ID,
        "pole_status": TEXT,
        "easting": NUMBER,
        "northing": NUMBER,
    },
    "unit_areas": {"unit_id": ID, "area_id": ID, "valid_to": TIME},
    "interruptions": {
        "reference_date": TEXT,
        "interruption_type": TEXT,
        "electrical_zone": TEXT,
        "equipment_type": TEXT,
        "equipment_code": TEXT,
        "net_impact": NUMBER,
    },
    "equipment_register": {
        "entry_id": ID,
        "equipment_code": TEXT,
        "pole_id": ID,
        "area_id": ID,
    },
    "localities": {
        "locality_id": ID,
        "region_code": TEXT,
        "municipality": TEXT,
        "district_code": TEXT,
        "district_name": TEXT,
        "section_code": TEXT,
        "section_name": TEXT,
    },
    "code_lists": {
        "list_name": TEXT,
        "status_type": ID,
        "status_code": TEXT,
        "order_type": ID,
        "subtype": TEXT,
        "conclusion_code": ID,
        "area_id": ID,
        "label": TEXT,
    },
    "employees": {
        "employee_id": TEXT,
        "employee_name": TEXT,
        "org_unit": TEXT,
        "employment_status": TEXT,
    },
    "area_status": {"area_id": TEXT, "area_name": TEXT, "status": TEXT},
}

EXTRACT_SCHEMA = {
    "order_no": ID,
    "unit_id": ID,
    "book_code": TEXT,
    "created_at": TIME,
    "created_by": TEXT,
    "subtype": TEXT,
    "subtype_name": TEXT,
    "status_at": TIME,
    "status_code": TEXT,
    "status_name": TEXT,
    "status_by": TEXT,
    "service_started_at": TIME,
    "km_travelled": NUMBER,
    "crew_name": TEXT,
    "concluded_at": TIME,
    "conclusion_name": TEXT,
    "description": TEXT,
    "execution_note": TEXT,
    "region_code": TEXT,
    "municipality": TEXT,
    "district_code": TEXT,
    "district_name": TEXT,
    "section_code": TEXT,
    "section_name": TEXT,
    "easting": NUMBER,
    "northing": NUMBER,
    "area_id": ID,
    "area_name": TEXT,
}

# Optional input: orders pre-joined in the database, used instead of the underlying tables.
JOINED_ORDERS = "joined_orders"
INPUT_SCHEMAS = {**SCHEMAS, JOINED_ORDERS: EXTRACT_SCHEMA}

# Key columns of each lookup list stored in code_lists.
CODE_LIST_KEYS = {
    "status": ("status_type", "status_code"),
    "subtype": ("order_type", "subtype"),
    "conclusion": ("order_type", "subtype", "conclusion_code"),
    "area": ("area_id",),
}

# String columns that some producers supply as dates or timestamps, which need no parsing.
STRING_OR_TIMESTAMP_COLUMNS = frozenset({"reference_date"})

_LOCAL_TIME_TYPES = (TimestampNTZType, DateType)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has an incompatible type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def _is_compatible_type(actual_type: DataType, expected_type: str) -> bool:
    """Return whether `actual_type` is accepted for `expected_type`, e.g. a decimal for an ID."""
    compatible_types = {
        ID: (IntegralType, DecimalType),
        NUMBER: (NumericType,),
        TIME: _LOCAL_TIME_TYPES,
        TEXT: (StringType, CharType, VarcharType, NumericType),
    }
    return actual_type.simpleString() == expected_type or isinstance(
        actual_type, (NullType, *compatible_types.get(expected_type, ()))
    )


def resolve_source_columns(
    schema: Schema, column_mapping: ColumnNames
) -> dict[str, str]:
    """Map each declared column to its lowercase source column name."""
    return {name: (column_mapping or {}).get(name, name).lower() for name in schema}


def conform_to_schema(
    df: DataFrame, schema: Schema, source: str, column_mapping: ColumnNames = None
) -> DataFrame:
    """Select, rename and cast columns to match `schema`, or raise `SchemaError`.

    Only metadata is read, so an invalid source fails before any data is processed.
    """
    fields = {field.name.lower(): field for field in df.schema}
    source_names = resolve_source_columns(schema, column_mapping)
    missing_columns = [name for name in source_names.values() if name not in fields]
    if missing_columns:
        raise SchemaError(f"{source} lacks the columns {', '.join(missing_columns)}")
    if not column_mapping and df.dtypes == list(schema.items()):
        return df

    cast_exprs = []
    for name, expected_type in schema.items():
        source_field = fields[source_names[name]]
        if name in STRING_OR_TIMESTAMP_COLUMNS and isinstance(
            source_field.dataType, _LOCAL_TIME_TYPES
        ):
            expected_type = TIME
        if not _is_compatible_type(source_field.dataType, expected_type):
            actual_type = source_field.dataType.simpleString()
            raise SchemaError(
                f"{source}.{source_names[name]} is {actual_type}, not {expected_type}"
            )
        cast_exprs.append(f"CAST(`{source_field.name}` AS {expected_type}) AS `{name}`")
    return df.selectExpr(*cast_exprs)
