"""Strict parsing and validation of uploaded CSV lines.

Spark's CSV parser tolerates unclosed quotes and parses numbers and dates leniently, so it would
silently accept malformed lines. Here a line is loaded only if it is well formed and its field count
and values match the target table's schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField

from poolsight.functions.days import ISO_DATE
from poolsight.sources.files import Scratch
from poolsight.sources.schemas import INPUT_TABLES, SCHEMAS

LINE_KEY = ("file_name", "line_no")
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
_QUARANTINE = "quarantine"

# Regex that a field must match, by column type. String columns accept any value.
_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "date": ISO_DATE,
    "timestamp_ntz": ISO_DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}

# Matches a quoted or unquoted field. Possessive quantifiers avoid a stack overflow on long fields.
_CSV_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",][^,]*+|'


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Drop headers, deduplicate, and add parsed `fields` and a `reason` for each invalid line."""
    records_df = lines_df.filter("line_no <> 1").distinct()
    return records_df.withColumn("fields", _fields()).withColumn(
        "reason", _get_rejection_reason()
    )


def _fields() -> Column:
    """Split a line into unquoted fields (null if empty), or return null for malformed quoting."""
    unquote_sql = (
        "IF(startswith(f, '\"'), replace(substr(f, 2, length(f) - 2), '\"\"', '\"'), f)"
    )
    return expr(f"""CASE WHEN NOT contains(line_text, '"')
                 THEN transform(split(line_text, ','), f -> IF(f = '', NULL, f))
                 WHEN line_text || ',' RLIKE r'^(?:(?:{_CSV_FIELD_PATTERN}),)++\\z'
                 THEN transform(regexp_extract_all(line_text || ',', r'({_CSV_FIELD_PATTERN}),', 1),
                                f -> IF(f IN ('', '""'), NULL, {unquote_sql})) END""")


def _get_upload_columns(table: str) -> list[StructField]:
    return [column for column in SCHEMAS[table] if column.name != "loaded_on"]


def _get_rejection_reason() -> Column:
    """Return the reason `fields` fails validation against its table's schema, or null if valid.

    Column types are looked up from an array at runtime. With a separate check per table and column,
    codegen would produce a method too large for the JVM to compile, which runs several times slower.
    """
    table_cases = " ".join(
        f"WHEN '{table}' THEN {_field_types_sql(table)}" for table in INPUT_TABLES
    )
    types_sql = f"CASE table_name {table_cases} ELSE array() END"
    type_cases = " ".join(
        f"WHEN '{dtype}' THEN {_type_check_sql(dtype)}" for dtype in _TYPE_PATTERNS
    )
    is_valid_sql = f"f IS NULL OR CASE kind {type_cases} ELSE true END"
    valid_flags_sql = f"zip_with(fields, {types_sql}, (f, kind) -> {is_valid_sql})"
    return expr(
        f"""CASE WHEN fields IS NULL OR size(fields) <> size({types_sql}) THEN '{BAD_SHAPE}'
                 WHEN array_contains({valid_flags_sql}, false) THEN '{BAD_VALUE}' END"""
    )


def _field_types_sql(table: str) -> str:
    """Build a SQL array of the type names of the table's upload columns."""
    type_literals = (
        f"'{column.dataType.simpleString()}'" for column in _get_upload_columns(table)
    )
    return f"array({', '.join(type_literals)})"


def _type_check_sql(dtype: str) -> str:
    """Build a SQL predicate that checks field `f` against the format and range of `dtype`."""
    cast_sql = f"try_cast(f AS {dtype})"
    in_range_sql = (
        f"abs({cast_sql}) < double('Infinity')"
        if dtype == "double"
        else f"{cast_sql} IS NOT NULL"
    )
    return f"f RLIKE r'^{_TYPE_PATTERNS[dtype]}\\z' AND {in_range_sql}"


def partition_by_destination(
    validated_df: DataFrame, scratch_dir: Scratch
) -> DataFrame:
    """Stage lines by destination, so they are parsed once and each table scans one partition."""
    destination = expr(f"IF(reason IS NULL, table_name, '{_QUARANTINE}')")
    return scratch_dir.table(
        validated_df.withColumn("destination", destination), ["destination"]
    )


def get_typed_rows(staged_df: DataFrame, table: str) -> DataFrame:
    """Cast the valid lines for `table` to its schema and append source lineage columns.

    For log tables, `loaded_on` is set to the upload date.
    """
    select_exprs = [
        f"try_cast(get(fields, {i}) AS {column.dataType.simpleString()}) AS {column.name}"
        for i, column in enumerate(_get_upload_columns(table))
    ]
    if "loaded_on" in SCHEMAS[table].names:
        select_exprs.append("uploaded_on AS loaded_on")
    return staged_df.filter(f"destination = '{table}'").selectExpr(
        *select_exprs, "uploaded_on", *LINE_KEY
    )


def get_quarantined_lines(staged_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection `reason`."""
    rejected_df = staged_df.filter(f"destination = '{_QUARANTINE}'")
    return rejected_df.selectExpr(
        *LINE_KEY, "table_name", "uploaded_on", "line_text", "reason"
    )


def summarize_load(validated_df: DataFrame) -> DataFrame:
    """Count loaded rows, rejected lines by reason and loaded null fields per file and table."""
    return validated_df.groupBy("file_name", "table_name").agg(
        expr("count_if(reason IS NULL) AS loaded_rows"),
        expr(f"count_if(reason = '{BAD_SHAPE}') AS bad_shape"),
        expr(f"count_if(reason = '{BAD_VALUE}') AS bad_value"),
        expr(
            "sum(IF(reason IS NULL, size(fields) - size(array_compact(fields)), 0)) AS null_fields"
        ),
    )
