"""Versioned Parquet tables whose writes are idempotent and safe against failed runs."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, expr
from pyspark.sql.types import StructType

from poolsight.functions.frames import empty_frame, union_with_label
from poolsight.sources.files import HadoopPath
from poolsight.sources.store import Store

MAX_RETAINED_VERSIONS = 3


class VersionedTable:
    """A small table, such as a daily series, that each run rewrites to a new directory.

    Plain Parquet cannot be updated in place atomically, so a failure could lose rows. Instead,
    run `n` builds version `n` from the previous version, and the catalog location is updated only
    once that version is fully written. A long-running job deletes the versions it wrote itself
    once MAX_RETAINED_VERSIONS newer ones exist; versions written by earlier jobs are retained.
    """

    def __init__(self, store: Store, name: str, schema: StructType) -> None:
        self._store = store
        self._name = name
        self._schema = schema
        self._written: set[int] = set()
        if latest := self.latest_version():
            self._publish(latest)

    def latest_version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        success_markers = HadoopPath(
            self._store.spark, f"{self._path('*')}/_SUCCESS"
        ).matches()
        return max(
            (int(re.search(r"(\d+)/_SUCCESS$", path)[1]) for path in success_markers),
            default=0,
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest. Version 0 is the empty table."""
        version = self.latest_version() if version is None else version
        if not version:
            return empty_frame(self._store.spark, self._schema)
        return self._store.spark.read.schema(self._schema).parquet(self._path(version))

    def write(self, df: DataFrame, version: int) -> None:
        """Write `df` as `version` and point the catalog table at it."""
        writer = df.selectExpr(*self._schema.names).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._path(version), mode="overwrite")
        self._publish(version)
        self._written.add(version)
        if (expired_version := version - MAX_RETAINED_VERSIONS) in self._written:
            HadoopPath(self._store.spark, self._path(expired_version)).remove()
            self._written.remove(expired_version)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str], version: int) -> None:
        """Upsert `updates_df` into the previous version by `keys` and write it as `version`."""
        df = union_with_label(
            {"stored": self.read(version - 1), "changed": updates_df}, "origin"
        )
        is_update = expr("origin = 'changed'")
        df = df.withColumn(
            "replaced", bool_or(is_update).over(Window.partitionBy(*keys))
        )
        self.write(df.filter(is_update | ~col("replaced")), version)

    def _publish(self, version: int) -> None:
        table = self._store.qualified(self._name)
        path = self._path(version)
        self._store.declare(self._name, self._schema, path)
        self._store.spark.sql(f"ALTER TABLE {table} SET LOCATION {path!r}")

    def _path(self, version: int | str) -> str:
        return self._store.path(f"{self._name}/v{version}")
