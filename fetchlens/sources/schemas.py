"""Declared schemas of the input tables. All timestamps are UTC, stored without a time zone."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
BINARY = BinaryType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of the base schemas, followed by the given nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in their original order."""
    return StructType([field for field in schema if field.name in names])


EVENT = build_schema(
    event_id=LONG,
    thread_id=STRING,
    user_id=STRING,
    account_id=STRING,
    provider_id=STRING,
    provider_name=STRING,
    status=STRING,
    initiator=STRING,
    created_at=TIMESTAMP_NTZ,
)
EVENT_LOG = build_schema(EVENT, loaded_at=TIMESTAMP_NTZ)
EVENT_FEED = build_schema(
    line_id=LONG, event_id=LONG, received_at=TIMESTAMP_NTZ, raw_json=STRING
)
EXPORTS = build_schema(export_id=LONG, exported_at=TIMESTAMP_NTZ, raw_json=STRING)
SEGMENT_RULES = build_schema(
    rule_no=LONG, match_kind=STRING, match_text=STRING, seg=STRING
)
