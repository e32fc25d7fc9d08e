"""Read and write options for lossless UTF-8 CSV files with a header row.

Quotes inside a quoted field are escaped by doubling, backslashes are literal and whitespace is
preserved. Null is written as an empty field and the empty string as `""`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

# Multiline CSV files are not splittable (one task reads each file), so cap the file size.
MAX_RECORDS_PER_FILE = 250_000

_COMMON_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    **_COMMON_CSV_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    # Spark also reads `""` as null unless nullValue is a string that never occurs in the data.
    "nullValue": uuid.uuid4().hex,
}

WRITE_OPTIONS = {
    **_COMMON_CSV_OPTIONS,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": str(MAX_RECORDS_PER_FILE),
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write the DataFrame to a new directory of CSV files."""
    df.write.options(**WRITE_OPTIONS).csv(path)
