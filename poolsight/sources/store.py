"""Storage for job results: a catalog namespace backed by a directory of Parquet tables."""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from poolsight.functions.frames import empty_frame
from poolsight.session import run_for_each_table
from poolsight.sources.files import HadoopPath, get_shared_dir

log = logging.getLogger(__name__)


class Store:
    """A catalog namespace and its backing directory, both created if they do not exist.

    All state is persisted in the directory, so a job can resume in a new session even if the
    catalog was lost. Jobs overwrite their own tables, so a non-empty directory that is not already
    a store is rejected. Only one run of a job may write to a store at a time.

    Args:
        namespace: the catalog schema name; a unique name is generated if omitted.
        folder: the root directory for tables; defaults to one under the cluster's shared directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str | None = None,
        folder: str | None = None,
    ) -> None:
        self.spark = spark
        self.namespace = namespace or f"poolsight_{uuid.uuid4().hex}"
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.namespace):
            raise ValueError(f"namespace {namespace!r} is not a plain SQL name")
        folder = folder or f"{get_shared_dir(spark)}/{self.namespace}"
        self.folder = HadoopPath(spark, str(folder)).absolute()
        self._claim_folder()
        self._create_namespace()
        log.info("namespace %s is stored in %s", self.namespace, self.folder)

    def _claim_folder(self) -> None:
        marker = HadoopPath(self.spark, self.path("_poolsight_store"))
        if not marker.exists():
            if HadoopPath(self.spark, self.path("*")).matches():
                raise ValueError(f"{self.folder} is neither empty nor a store")
            marker.touch()

    def _create_namespace(self) -> None:
        catalog = self.spark.catalog
        if not catalog.databaseExists(self.namespace):
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.namespace} "
                f"COMMENT 'Licence key demand analysis' LOCATION {self.folder!r}"
            )
        elif unquote(catalog.getDatabase(self.namespace).locationUri) != unquote(
            self.folder
        ):
            raise ValueError(f"namespace {self.namespace} belongs to another folder")

    def path(self, name: str) -> str:
        """Return the path of the named table or other item in the store."""
        return f"{self.folder}/{name}"

    def qualified(self, name: str) -> str:
        """Return the namespace-qualified table name."""
        return f"{self.namespace}.{name}"

    def pin(self, job_name: str, *parameters: object) -> None:
        """Record a hash of the job's parameters, or raise ValueError if they have changed.

        Resuming with different parameters would mix the results of two analyses.
        """
        journal = Journal(self, f"{job_name}_parameters")
        digest = hashlib.sha256(repr(parameters).encode()).hexdigest()
        stored_digests = journal.entries()
        if not stored_digests:
            journal.record(digest)
        elif stored_digests != [digest]:
            raise ValueError(
                f"{job_name} was begun with other inputs or settings; use a new store"
            )

    def declare(
        self,
        name: str,
        schema: StructType,
        location: str | None = None,
        nested: bool = False,
    ) -> None:
        """Create the table if it does not exist. `nested` enables recursive file lookup."""
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({columns_ddl}) USING parquet "
            f"OPTIONS (recursiveFileLookup '{nested}') LOCATION {location or self.path(name)!r}"
        )

    def table(self, name: str) -> DataFrame:
        """Read a saved table, re-registering it from its directory if it is not in the catalog."""
        if not self.spark.catalog.tableExists(self.qualified(name)):
            return self.spark.catalog.createTable(
                self.qualified(name), self.path(name), "parquet"
            )
        return self.spark.table(self.qualified(name))

    def appended(self, name: str, schema: StructType) -> DataFrame:
        """Read the rows written to the table by `append_missing` and `save_part`, if any."""
        if not HadoopPath(self.spark, self.path(name)).exists():
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            self.path(name), recursiveFileLookup=True
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Save `df` as a table, overwriting any existing one, and return the stored copy."""
        df.write.saveAsTable(
            self.qualified(name), "parquet", "overwrite", path=self.path(name)
        )
        return self.spark.table(self.qualified(name))

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Save independent tables concurrently."""
        return run_for_each_table(
            self.spark, tables, lambda name: self.save(name, tables[name])
        )

    def append_missing(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose `keys` are not yet stored. With non-null keys, a rerun is a no-op."""
        existing_df = self.appended(name, df.schema)
        new_df = df.join(existing_df, list(keys), "left_anti").select(*df.columns)
        if not (HadoopPath(self.spark, self.path(name)).exists() and new_df.isEmpty()):
            # Use a unique subdirectory, or Hadoop would also commit files left by a killed write.
            self.save_part(name, new_df, uuid.uuid4().hex)
        self.declare(name, df.schema, nested=True)

    def save_part(self, name: str, df: DataFrame, part_name: str) -> None:
        """Write `df` to the table's `part_name` subdirectory, overwriting only that part."""
        df.write.parquet(self.path(f"{name}/{part_name}"), mode="overwrite")
        self.declare(name, df.schema, nested=True)
        self.spark.catalog.refreshTable(self.qualified(name))

    def save_view(
        self, name: str, table: str, columns: Sequence[str], condition: str
    ) -> None:
        """Create or replace a view that selects `columns` from `table`, filtered by `condition`."""
        self.spark.catalog.refreshTable(self.qualified(table))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} AS "
            f"SELECT {', '.join(columns)} FROM {self.qualified(table)} WHERE {condition}"
        )

    def stream_writer(self, name: str, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the stream to the table with exactly-once semantics."""
        self.declare(name, stream_df.schema)
        return stream_df.writeStream.format("parquet").option("path", self.path(name))

    def streamed(self, name: str) -> DataFrame:
        """Read the rows that a `stream_writer` has committed to the table so far."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.table(name)


class Journal:
    """A durable log of completed steps, stored as one marker file per step."""

    def __init__(self, store: Store, name: str) -> None:
        self._spark = store.spark
        self._folder = store.path(f"journal/{name}")

    def entries(self) -> list[str]:
        """Return the recorded steps in alphabetical order."""
        markers = HadoopPath(self._spark, f"{self._folder}/*").matches()
        return sorted(marker.rpartition("/")[2] for marker in markers)

    def record(self, step: str) -> None:
        """Mark the step as complete. Call this only after its output has been persisted."""
        HadoopPath(self._spark, f"{self._folder}/{step}").touch()
