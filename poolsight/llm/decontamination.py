"""Detect and remove training documents that contain benchmark text.

Each corpus partition is split into shards of whole documents, and a word-level suffix array is
built per shard. Every suffix of every benchmark item is binary-searched in every shard, which
gives the longest exact match at each position. No training text is shuffled.

The benchmark's size is computed first so it can be broadcast in size-bounded blocks; each block
takes one pass over the corpus. Text is tokenized with `words.split_words`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    expr,
    flatten,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from poolsight.llm.arrays import (
    BATCH_BYTES,
    batched_udf,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from poolsight.llm.frames import null_safe_anti_join
from poolsight.llm.suffix_array import SENTINEL, SuffixArray
from poolsight.llm.words import TokenizedTexts, split_words

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 8 << 20

_MATCH_RESULT_SCHEMA = (
    "struct<n_words long, item_ids array<string>, "
    "matches array<struct<start long, length long, item_id string>>>"
)

# Count the words covered by the matches, which are sorted by start position and may overlap.
_COVERED_WORDS_SQL = """
    aggregate(
        matches,
        named_struct('words', 0L, 'end', 0L),
        (seen, match) -> named_struct(
            'words',
            seen.words + greatest(match.start + match.length - greatest(seen.end, match.start), 0),
            'end', greatest(seen.end, match.start + match.length)),
        seen -> seen.words)
"""


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = BATCH_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find exact matches between each document and the benchmark items (`item_id`, `text`).

    A match is at least `window` consecutive words of an item, or all of a shorter item. Returns
    `doc_id`, `text_hash`, `n_words`, `item_ids` (sorted as strings), `matches` (the `start` word,
    `length` and one `item_id` of each maximal match) and `n_hit`, the number of matched words.

    Null and empty texts have no words in either input. Duplicate documents produce one row, and
    duplicate item ids are listed once. Items with a null id are matched but not listed. Other
    columns are ignored. An empty corpus returns no rows, and an empty benchmark matches nothing.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")

    def search_block(items: Broadcast[pa.Table]) -> DataFrame:
        match_udf = batched_udf(
            partial(_ShardMatcher, items, window), _MATCH_RESULT_SCHEMA, shard_bytes
        )
        text = col("text").cast("string")
        return docs_df.select(
            "doc_id", xxhash64(text).alias("text_hash"), match_udf(text).alias("found")
        )

    results_df = reduce(
        DataFrame.unionByName,
        map(search_block, _broadcast_blocks(benchmark_df, block_bytes)),
    )
    merged_df = results_df.groupBy("doc_id", "text_hash").agg(
        F.max("found.n_words").alias("n_words"),
        *(
            sort_array(array_distinct(flatten(collect_set(f"found.{name}")))).alias(
                name
            )
            for name in ("item_ids", "matches")
        ),
    )
    return merged_df.withColumn("n_hit", expr(_COVERED_WORDS_SQL))


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows that have no benchmark match, with all columns unchanged.

    Each row is checked on its own text, even if its id is null or duplicated.
    """
    contaminated_df = find_benchmark_matches(docs_df, benchmark_df, window).where(
        "n_hit > 0"
    )
    return null_safe_anti_join(
        docs_df,
        contaminated_df,
        {"doc_id": col("doc_id"), "text_hash": xxhash64("text")},
    )


def _broadcast_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[Broadcast[pa.Table]]:
    """Hash-partition the distinct items into blocks of about `block_bytes` and broadcast each."""
    items_df = benchmark_df.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    total_bytes = items_df.selectExpr(
        "sum(octet_length(concat_ws(' ', item_id, text)))"
    ).first()[0]
    num_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    for block_id in range(num_blocks):
        block_df = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        table = block_df.toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        yield benchmark_df.sparkSession.sparkContext.broadcast(table)


class _ShardMatcher:
    """Searches shards of training texts for one block of benchmark items."""

    def __init__(self, items: Broadcast[pa.Table], window: int) -> None:
        self._item_ids = items.value["item_id"].combine_chunks()
        words = split_words(items.value["text"].combine_chunks())
        self._vocabulary = words.vocabulary
        self._patterns, offsets = self._tokens(words)
        self._item_at = offsets_to_parent_indices(offsets)
        self._window_at = np.minimum(np.diff(words.offsets), window)[self._item_at]

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts)
        tokens, offsets = self._tokens(words)
        text_indices = offsets_to_parent_indices(offsets)
        match_lengths, item_indices, matched_pairs = self._search(
            SuffixArray(tokens), text_indices
        )

        # Keep only maximal matches: one that ends where the previous match ends is a suffix of it.
        starts = np.flatnonzero(match_lengths)
        max_ends = np.maximum.accumulate(starts + match_lengths[starts])
        starts = starts[np.diff(max_ends, prepend=0) > 0]
        matches = pa.StructArray.from_arrays(
            [
                starts - offsets[text_indices[starts]],
                match_lengths[starts],
                self._ids_of(item_indices[starts]),
            ],
            ["start", "length", "item_id"],
        )

        def group_by_text(parent_indices: np.ndarray, values: pa.Array) -> pa.ListArray:
            return to_list_array(
                lengths_to_offsets(np.bincount(parent_indices, minlength=len(texts))),
                values,
            )

        item_ids = group_by_text(matched_pairs[:, 0], self._ids_of(matched_pairs[:, 1]))
        return pa.StructArray.from_arrays(
            [
                np.diff(words.offsets),
                item_ids,
                group_by_text(text_indices[starts], matches),
            ],
            ["n_words", "item_ids", "matches"],
        )

    def _tokens(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Encode words with the benchmark vocabulary. Unknown words and text ends become `SENTINEL`."""
        token_ids = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        tokens = np.insert(token_ids[words.codes], words.offsets[1:], SENTINEL)
        return tokens, words.offsets + np.arange(len(words.offsets))

    def _search(
        self, suffix_array: SuffixArray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the longest match length and item per position, and all matched (text, item) pairs."""
        match_lengths, item_indices = np.zeros((2, len(text_indices)), np.int64)
        pair_chunks = [np.empty((0, 2), np.int64)]
        for length, starts, low, high in suffix_array.matches(self._patterns):
            is_long_enough = self._window_at[starts] <= length
            if not is_long_enough.any():
                continue
            starts = starts[is_long_enough]
            low = low[is_long_enough]
            high = high[is_long_enough]
            # Identical n-grams share a suffix array range, so each position is visited once per length.
            range_starts, first_indices = np.unique(low, return_index=True)
            range_sizes = high[first_indices] - range_starts
            positions = suffix_array.locations(range_starts, high[first_indices])
            match_lengths[positions] = length
            item_indices[positions] = np.repeat(
                self._item_at[starts[first_indices]], range_sizes
            )

            is_window_length = self._window_at[starts] == length
            if is_window_length.any():
                texts_pdf = pd.DataFrame(
                    {
                        "low": np.repeat(range_starts, range_sizes),
                        "text": text_indices[positions],
                    }
                )
                items_pdf = pd.DataFrame({"low": low, "item": self._item_at[starts]})[
                    is_window_length
                ]
                pairs = texts_pdf.drop_duplicates().merge(items_pdf.drop_duplicates())
                pair_chunks.append(pairs[["text", "item"]].to_numpy())
        pairs = np.unique(np.concatenate(pair_chunks), axis=0)
        has_id = self._item_ids.is_valid().to_numpy(zero_copy_only=False)
        return match_lengths, item_indices, pairs[has_id[pairs[:, 1]]]

    def _ids_of(self, item_indices: np.ndarray) -> pa.Array:
        return self._item_ids.take(item_indices)
