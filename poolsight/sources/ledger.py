"""Job state persisted across runs, bucketed so that each run reads only the buckets it needs."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from poolsight.functions.frames import cached, empty_frame, union_with_label
from poolsight.session import session_config
from poolsight.sources.files import PARTITIONED_WRITE_CONFIG, HadoopPath
from poolsight.sources.schemas import BIGINT, INT, STRING, build_schema
from poolsight.sources.store import Store

MAX_SEGMENTS = 8

_PARTITION_SCHEMA = build_schema(run=INT, kind=STRING, bucket=BIGINT)


def compute_bucket_id(key_col: str, num_buckets: int) -> Column:
    """Hash `key_col` to a zero-based bucket ID."""
    return pmod(xxhash64(key_col), lit(num_buckets))


def collect_bucket_ids(df: DataFrame, bucket: Column) -> set[int]:
    """Collect the DataFrame's distinct bucket IDs to the driver."""
    return {row[0] for row in df.select(bucket).distinct().collect()}


class _Segment(NamedTuple):
    """Data one run wrote to one bucket: either appended rows or a compaction of earlier ones."""

    bucket: int
    run: int
    added: bool

    @property
    def folder(self) -> str:
        return f"run={self.run}/kind={'added' if self.added else 'merged'}/bucket={self.bucket}"


class Ledger:
    """A bucketed Parquet table where each run, numbered from 1, appends segments to its buckets.

    Each run reads the output of earlier runs and writes to its own directory, so it can be retried
    after a failure. Appending to a bucket that already has `max_pieces` segments also compacts
    those into one. A long-running job later deletes the superseded segments that it wrote itself;
    those written by earlier jobs remain on disk but are never read again.

    Args:
        keys: the lookup and sort key columns.
        bucket: the expression that computes a row's bucket ID.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        bucket: Column,
        max_pieces: int = MAX_SEGMENTS,
    ) -> None:
        self._store = store
        self._name = name
        self._table = f"{name}_ledger"
        self._schema = schema
        self._keys = keys
        self._bucket = bucket
        self._max_pieces = max_pieces
        self._own_runs: set[int] = set()

    def read(self, run_id: int, bucket_ids: Collection[int] | None = None) -> DataFrame:
        """Read the table as of the end of `run_id`, optionally limited to `bucket_ids`."""
        live = self._live(self._pieces(), run_id)
        ids_to_read = live if bucket_ids is None else bucket_ids
        return self._open(
            [segment for bucket in ids_to_read for segment in live.get(bucket, ())]
        )

    @contextmanager
    def lookup(
        self, df: DataFrame, run_id: int
    ) -> Iterator[tuple[DataFrame, set[int]]]:
        """Yield the rows stored before `run_id` for the keys in `df`, and the bucket IDs read.

        Collecting the bucket IDs triggers an action on `df`, so it is cached for the `with` block.
        """
        if run_id == 1:
            yield self._open([]), set()
            return
        with cached(df):
            bucket_ids = collect_bucket_ids(df, self._bucket)
            keys_df = df.select(
                *(col(key).alias(f"wanted_{key}") for key in self._keys)
            )
            join_cond = [expr(f"{key} <=> wanted_{key}") for key in self._keys]
            yield self.read(run_id - 1, bucket_ids).join(
                keys_df, join_cond, "left_semi"
            ), bucket_ids

    def add(
        self,
        df: DataFrame,
        run_id: int,
        bucket_ids: Collection[int] | None = None,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Append `df` for `run_id` and return the stored copy, compacting any full `bucket_ids`.

        `compact_fn` may reduce a full bucket's existing rows to a smaller, equivalent set.
        """
        segments = self._pieces()
        live = self._live(segments, run_id - 1)
        self._remove_own_outdated(segments, live, run_id)
        candidates = live.keys() if bucket_ids is None else live.keys() & bucket_ids
        full_buckets = [
            bucket for bucket in candidates if len(live[bucket]) >= self._max_pieces
        ]
        existing_df = self._open(
            [segment for bucket in full_buckets for segment in live[bucket]]
        )
        output_df = (
            union_with_label({"added": df, "merged": compact_fn(existing_df)}, "kind")
            .select(*self._schema.names, "kind", self._bucket.alias("bucket"))
            .hint("rebalance", "bucket")
            .sortWithinPartitions("kind", "bucket", *self._keys)
        )
        with session_config(df.sparkSession, PARTITIONED_WRITE_CONFIG):
            output_df.write.parquet(
                self._path(f"run={run_id}"), "overwrite", ["kind", "bucket"]
            )
        for bucket in full_buckets:
            # Write a marker so that an empty compaction still supersedes the earlier segments.
            self._file(
                f"{_Segment(bucket, run_id, added=False).folder}/_MERGED"
            ).touch()
        self._own_runs.add(run_id)
        return self._open(
            [segment for segment in self._pieces(run_id) if segment.added]
        )

    def publish(self, run_id: int) -> None:
        """Publish the snapshot as of the end of `run_id` as a SQL view under this table's name."""
        live = self._live(self._pieces(), run_id)
        min_runs = ", ".join(
            f"{bucket}, {segments[0].run}" for bucket, segments in live.items()
        )
        predicate = (
            f"run BETWEEN try_element_at(map({min_runs}), bucket) AND {run_id}"
            if live
            else "false"
        )
        self._store.declare(
            self._table, StructType([*self._schema, *_PARTITION_SCHEMA])
        )
        self._store.save_view(self._name, self._table, self._schema.names, predicate)

    def _pieces(self, run_id: int | str = "*") -> list[_Segment]:
        """List the segments on disk, sorted by bucket and then by write order."""
        paths = self._file(f"run={run_id}/kind=*/bucket=*").matches()
        matches = (
            re.search(r"run=(\d+)/kind=(\w+)/bucket=(-?\d+)$", path) for path in paths
        )
        return sorted(_Segment(int(m[3]), int(m[1]), m[2] == "added") for m in matches)

    @staticmethod
    def _live(segments: Sequence[_Segment], run_id: int) -> dict[int, list[_Segment]]:
        """Return each bucket's latest compacted segment and subsequent appends, as of `run_id`."""
        live: dict[int, list[_Segment]] = {}
        for segment in segments:
            if segment.run <= run_id:
                previous = live.get(segment.bucket, []) if segment.added else []
                live[segment.bucket] = [*previous, segment]
        return live

    def _remove_own_outdated(
        self, segments: Sequence[_Segment], live: dict[int, list[_Segment]], run_id: int
    ) -> None:
        completed_runs = {own_run for own_run in self._own_runs if own_run < run_id}
        for segment in segments:
            if segment.run in completed_runs and segment not in live[segment.bucket]:
                self._file(segment.folder).remove()
        for obsolete_run in completed_runs - {
            segment.run for group in live.values() for segment in group
        }:
            self._file(f"run={obsolete_run}").remove()
            self._own_runs.remove(obsolete_run)

    def _open(self, segments: Sequence[_Segment]) -> DataFrame:
        if not segments:
            return empty_frame(self._store.spark, self._schema)
        reader = self._store.spark.read.schema(self._schema)
        return reader.parquet(*(self._path(segment.folder) for segment in segments))

    def _path(self, relative_path: str) -> str:
        return self._store.path(f"{self._table}/{relative_path}")

    def _file(self, relative_path: str) -> HadoopPath:
        return HadoopPath(self._store.spark, self._path(relative_path))
