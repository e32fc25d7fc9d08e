"""Hadoop file system helpers, plus checkpointing and staging in the cluster's shared directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

# Writing many partition directories is slow even with few rows, so keep the write on all cores.
PARTITIONED_WRITE_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


class HadoopPath:
    """A path resolved with the session's Hadoop config, supporting HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file rather than a directory."""
        return self._fs.isFile(self._path)

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        ]

    def touch(self) -> None:
        """Create an empty file at this path, along with any missing parent directories."""
        self._fs.create(self._path).close()

    def remove(self) -> None:
        """Recursively delete the directory. Use only on one the caller created in the same run."""
        self._fs.delete(self._path, True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach and that outlives them: `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="poolsight-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize like `checkpointed`, but as Parquet, for repeated reads of subsets."""
    return _written(rows, get_shared_dir(rows.sparkSession), partition_by)


class Scratch:
    """Context manager for a temporary directory under the shared directory, deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = f"{get_shared_dir(spark)}/scratch_{uuid.uuid4().hex}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        HadoopPath(self._spark, self._folder).remove()

    def table(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> DataFrame:
        """Stage the DataFrame as Parquet so it survives executor loss, then read it back."""
        return _written(rows, self._folder, partition_by, **options)


def _written(
    rows: DataFrame, folder: str, partition_by: Sequence[str], **options: str
) -> DataFrame:
    path = f"{folder}/staged_{uuid.uuid4().hex}"
    rows.write.options(**options).parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
