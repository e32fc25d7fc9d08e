"""Build n-gram count tables for a corpus and join the counts back to the n-gram occurrences.

Documents are exploded into n-grams, which are hash-partitioned in a single shuffle. Each task
aggregates its partition of the count table and then merge-joins the exploded n-grams to that
partition. The counts are then shuffled back to their documents.

Two optimizations reduce the shuffle size and avoid key skew:

- Documents are processed in blocks of a few megabytes, and each block emits each distinct n-gram
  once. Even the most frequent n-gram costs one entry per block, and its partition is streamed.
- A block's n-grams for one partition are packed into a single row of arrays. The counts are
  returned in the same order, so their keys can be omitted.

N-grams are identified by 64-bit hashes, so one in 2**64 / (distinct n-grams) collides and shares
its count with another. Every n-gram of every document is counted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from poolsight.llm.arrays import (
    slice_by_size,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    estimate_byte_sizes,
)
from poolsight.llm.frames import stored
from poolsight.llm.words import split_words
from poolsight.session import session_config
from poolsight.sources.files import Scratch

BLOCK_BYTES = 6 << 20

# A hash partition holds about one block's worth of n-grams, regardless of corpus size.
_PARTITIONS_PER_TASK = 2

# When shuffling to many tasks, Spark buffers each map task's entire output. Small input splits
# limit the number of blocks that a task explodes.
_SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}

_BLOCKS_SCHEMA = (
    "doc_ids array<long>, offsets array<long>, vocabulary binary, codes binary, "
    "n_docs long, n_words long"
)
_EXPLODED_SCHEMA = "block long, part long, ngrams array<long>, counts array<int>"
_JOINED_SCHEMA = "block long, part long, counts array<long>"


@dataclass(frozen=True)
class DocumentBlock:
    """A batch of documents stored as a flat array of word hashes with per-document offsets."""

    doc_ids: pa.Array
    offsets: np.ndarray
    words: np.ndarray

    @classmethod
    def at(cls, batch: pa.RecordBatch | pa.Table, row_index: int) -> DocumentBlock:
        """Decode the block stored in the given row of a corpus batch."""
        vocabulary = np.frombuffer(
            batch["vocabulary"][row_index].as_buffer(), np.uint64
        )
        codes = np.frombuffer(batch["codes"][row_index].as_buffer(), np.int32)
        offsets = batch["offsets"][row_index].values.to_numpy()
        return cls(batch["doc_ids"][row_index].values, offsets, vocabulary[codes])


# Returns a block's n-gram hashes, with one entry per occurrence to be counted.
NgramExtractor = Callable[[DocumentBlock], np.ndarray]


@dataclass(frozen=True)
class NgramCountTable:
    """Corpus-wide occurrence counts for one type of n-gram.

    Attributes:
        rows: the `ngrams` and partial `counts` for each `block` and hash partition `part`.
        parts: the number of hash partitions.
        explode: the function that extracts n-grams from a block.
        own_use: whether the table is only joined to the corpus it was built from.
    """

    rows: DataFrame
    parts: int
    explode: NgramExtractor
    own_use: bool


class Corpus:
    """A set of documents, tokenized into words once and stored in blocks.

    Attributes:
        n_docs: the number of documents.
        n_words: the total number of words.
    """

    def __init__(
        self, docs: DataFrame, scratch: Scratch, block_bytes: int = BLOCK_BYTES
    ) -> None:
        typed_docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        blocks = typed_docs.mapInArrow(
            partial(_split_into_blocks, block_bytes), _BLOCKS_SCHEMA
        )
        self._scratch = scratch
        self._blocks = stored(
            blocks.withColumn("block", monotonically_increasing_id()), scratch
        )
        self._n_blocks, self.n_docs, self.n_words = self._blocks.selectExpr(
            "count(*)", "coalesce(sum(n_docs), 0)", "coalesce(sum(n_words), 0)"
        ).first()

    def count_table(self, explode: NgramExtractor, own_use: bool) -> NgramCountTable:
        """Build an n-gram count table with as many hash partitions as the corpus has blocks.

        Set `own_use` if the table will only be joined to this corpus. Every n-gram looked up is
        then known to occur, so the table can omit the many n-grams with a count of one.
        """
        parts = max(self._n_blocks, 1)
        return NgramCountTable(self._exploded(explode, parts), parts, explode, own_use)

    def join(self, table: NgramCountTable) -> DataFrame:
        """Look up this corpus's n-grams in `table` and return `counts` by `block` and `part`."""
        if table.own_use:
            # The same rows are both aggregated and looked up, so duplicate them after the shuffle.
            n_tasks = math.ceil(table.parts / _PARTITIONS_PER_TASK)
            combined_df = table.rows.repartitionById(
                n_tasks, col("part").cast("int")
            ).selectExpr(
                "part",
                "ngrams",
                "stack(2, NULL, counts, block, NULL) AS (block, counts)",
            )
        else:
            build_df = table.rows.drop("block")
            probe_df = self._exploded(table.explode, table.parts).drop("counts")
            combined_df = build_df.unionByName(
                probe_df, allowMissingColumns=True
            ).repartition("part")
        # Build-side rows have a null `block`, so they sort before their partition's probe rows.
        sorted_df = combined_df.sortWithinPartitions("part", "block")
        joined_df = sorted_df.mapInArrow(
            partial(_count_and_join, int(table.own_use)), _JOINED_SCHEMA
        )
        with session_config(joined_df.sparkSession, _SMALL_SPLITS_CONF):
            return stored(joined_df, self._scratch)

    def map_blocks(
        self,
        count_dfs: Sequence[DataFrame],
        func: Callable[[DocumentBlock, list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to every block and its counts from each `join` result in `count_dfs`.

        Each count array covers the block's distinct n-grams, in ascending hash order.
        """
        table_ids = range(len(count_dfs))
        counts = reduce(
            DataFrame.union,
            (count_dfs[n].withColumn("table", lit(n)) for n in table_ids),
        )

        def apply_to_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
            block_counts = block_counts.sort_by("part")
            row_table_ids = block_counts["table"].to_numpy()
            counts_by_table = [
                _flatten_to_numpy(block_counts["counts"].filter(row_table_ids == n))
                for n in table_ids
            ]
            return func(DocumentBlock.at(block, 0), counts_by_table)

        blocks = self._blocks.groupBy("block")
        return blocks.cogroup(counts.groupBy("block")).applyInArrow(
            apply_to_block, schema
        )

    def _exploded(self, explode: NgramExtractor, parts: int) -> DataFrame:
        return self._blocks.mapInArrow(
            partial(_explode_blocks, explode, parts), _EXPLODED_SCHEMA
        )


def _split_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(estimate_byte_sizes(batch["text"]), block_bytes):
            doc_ids = batch["doc_id"][row_slice]
            words = split_words(batch["text"][row_slice])
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array([0, len(doc_ids)], doc_ids),
                    "offsets": to_list_array([0, len(words.offsets)], words.offsets),
                    "vocabulary": [words.vocabulary_hashes().tobytes()],
                    "codes": [words.codes.tobytes()],
                    "n_docs": [len(doc_ids)],
                    "n_words": [len(words.codes)],
                }
            )


def _explode_blocks(
    explode: NgramExtractor, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block and hash partition, with its distinct n-grams and their counts."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            ngrams, counts = np.unique(
                explode(DocumentBlock.at(batch, row_index)), return_counts=True
            )
            partition_ids = ((ngrams >> 32) * parts >> 32).view(np.int64)
            offsets = run_offsets(partition_ids)
            yield pa.record_batch(
                {
                    "block": pa.repeat(batch["block"][row_index], len(offsets) - 1),
                    "part": partition_ids[offsets[:-1]],
                    "ngrams": to_list_array(offsets, ngrams.view(np.int64)),
                    "counts": to_list_array(offsets, counts.astype(np.int32)),
                }
            )


def _count_and_join(
    unlisted: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream each partition: aggregate the build rows (null `block`), then join the probe rows.

    N-grams missing from the partition's count table get the default count `unlisted`.
    """
    empty_array = pa.array([], pa.int64())
    for _, partition in groupby(
        _split_at_group_boundaries(batches), lambda batch: batch["part"][0].as_py()
    ):
        table = pa.record_batch({"ngrams": empty_array, "counts": empty_array})
        for has_block, group_batches in groupby(
            partition, lambda batch: batch["block"][0].is_valid
        ):
            if has_block:
                yield from _merge_join(group_batches, table, unlisted)
            else:
                table = _count_partition(group_batches, unlisted)


def _split_at_group_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at partition boundaries and between rows with a null and non-null `block`."""
    for batch in batches:
        has_block = batch["block"].is_valid().to_numpy(zero_copy_only=False)
        for start, stop in pairwise(run_offsets(batch["part"].to_numpy(), has_block)):
            yield batch[start:stop]


def _count_partition(
    batches: Iterator[pa.RecordBatch], unlisted: int
) -> pa.RecordBatch:
    """Aggregate one partition's counts, buffering at most about twice its distinct n-grams."""

    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        ngrams, counts = map(np.concatenate, zip(*partial_counts))
        encoded = pa.array(ngrams).dictionary_encode()
        return encoded.dictionary.to_numpy(), np.bincount(
            encoded.indices, counts
        ).astype(np.int64)

    buffer = []
    for batch in batches:
        if buffer and sum(len(ngrams) for ngrams, _ in buffer) >= 2 * len(buffer[0][0]):
            buffer = [merge_counts(buffer)]
        buffer.append(
            (_flatten_to_numpy(batch["ngrams"]), _flatten_to_numpy(batch["counts"]))
        )
    ngrams, counts = merge_counts(buffer)
    retained_indices = np.flatnonzero(counts > unlisted)
    return pa.record_batch(
        {"ngrams": ngrams[retained_indices], "counts": counts[retained_indices]}
    )


def _merge_join(
    batches: Iterator[pa.RecordBatch], table: pa.RecordBatch, unlisted: int
) -> Iterator[pa.RecordBatch]:
    """Look up each block's n-grams in the partition's count table."""
    for batch in batches:
        indices = pc.index_in(batch["ngrams"].flatten(), table["ngrams"])
        counts = table["counts"].take(indices).fill_null(unlisted)
        offsets = lengths_to_offsets(batch["ngrams"].value_lengths().to_numpy())
        yield batch.select(["block", "part"]).append_column(
            "counts", to_list_array(offsets, counts)
        )


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
