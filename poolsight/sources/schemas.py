"""Input table schemas. All columns are nullable and no key constraints are enforced."""

from __future__ import annotations

from pyspark.sql.types import (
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

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

VIEW_LOGS = ("views_a", "views_b")
REQUEST_LOG = "key_requests"
LOGS = (*VIEW_LOGS, REQUEST_LOG)
INPUT_TABLES = (*LOGS, "titles", "subscriptions")


def build_schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_VIEWS_SCHEMA = build_schema(
    customer_id=BIGINT,
    content_id=BIGINT,
    content_type=STRING,
    viewed_at=TIMESTAMP,
    loaded_on=DATE,
)

SCHEMAS = {
    "views_a": _VIEWS_SCHEMA,
    "views_b": _VIEWS_SCHEMA,
    "key_requests": build_schema(
        customer_id=BIGINT, requested_on=STRING, device_id=STRING, loaded_on=DATE
    ),
    "titles": build_schema(
        content_id=BIGINT,
        title=STRING,
        title_en=STRING,
        release_year=DOUBLE,
        actors=STRING,
        directors=STRING,
        producers=STRING,
        country=STRING,
        duration_min=DOUBLE,
        is_locked=INT,
    ),
    "subscriptions": build_schema(
        customer_id=BIGINT, service_id=INT, amount=DOUBLE, subscribed_on=DATE
    ),
    "upload_lines": build_schema(
        file_name=STRING,
        line_no=BIGINT,
        table_name=STRING,
        uploaded_on=DATE,
        line_text=STRING,
    ),
    "event_calendar": build_schema(label=STRING, first_day=DATE, last_day=DATE),
    "holding_plans": build_schema(
        plan_name=STRING, step=INT, effective_on=DATE, keys_held=BIGINT
    ),
}

# Union of the columns of the three log tables.
LOG_ROW_SCHEMA = build_schema(
    **{field.name: field.dataType for log in LOGS for field in SCHEMAS[log]}
)
