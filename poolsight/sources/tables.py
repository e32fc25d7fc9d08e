"""Batch and streaming readers that load a directory's input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from poolsight.sources import csv_files
from poolsight.sources.files import HadoopPath
from poolsight.sources.schemas import SCHEMAS

Tables = Mapping[str, DataFrame]

BY_DAY_SUFFIX = "_by_day"

# Table path suffixes in order of precedence: delivered source files, then stored copies.
_SUFFIXES = (".parquet", ".csv", BY_DAY_SUFFIX, "")


class TableFolder(Tables):
    """A lazily loaded mapping from table name to DataFrame for the input tables in a directory.

    A table is a file or directory named `<name>.parquet` or `<name>.csv`. The directory of a
    `Store` with ingested tables is also supported, in which case logs stored by day take
    precedence.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self._spark.read.schema(SCHEMAS[name])
            basename = self._entry(name)
            self._opened[name] = reader.load(
                f"{self._folder}/{basename}", **_get_read_options(basename)
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def stream(self, name: str, max_files: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest first, up to `max_files` per micro-batch."""
        reader = self._spark.readStream.schema(SCHEMAS[name])
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        basename = self._entry(name)
        path = f"{self._folder}/{basename}"
        if HadoopPath(self._spark, path).is_file():
            # The file stream source requires a directory or glob, so wrap a single file in a glob.
            path = f"{self._folder}/{{{basename}}}"
        return reader.load(path, **_get_read_options(basename))

    def _entry(self, name: str) -> str:
        for suffix in _SUFFIXES:
            if HadoopPath(self._spark, f"{self._folder}/{name}{suffix}").exists():
                return name + suffix
        raise FileNotFoundError(f"no table {name} in {self._folder}")


def _get_read_options(basename: str) -> dict[str, str]:
    if basename.endswith(".csv"):
        return {"format": "csv", **csv_files.READ_OPTIONS}
    return {"format": "parquet"}


def select_tables(tables: Tables, table_names: tuple[str, ...]) -> dict[str, DataFrame]:
    """Return only the tables listed in `table_names`."""
    return {name: tables[name] for name in table_names}
