"""Test that shards are balanced, contiguous, shuffled, reproducible and stratified by source."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from poolsight.llm.sharding import assign_shards, write_shards
from poolsight.session import session_config
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SOURCE_SIZES = {"hot": 1500, "large": 1103, "small": 97, None: 250, "": 31, "single": 1}


def make_corpus_df(spark, source_sizes=SOURCE_SIZES):
    rows = enumerate(Counter(source_sizes).elements())
    return spark.createDataFrame(rows, "doc_id long, source string")


def assert_shards_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_shards_and_shard_prefixes_preserve_source_distribution(spark):
    sharded_df = assign_shards(make_corpus_df(spark), 16)
    rows = sharded_df.collect()
    total = sum(SOURCE_SIZES.values())
    assert sorted(row.doc_id for row in rows) == list(range(total))
    assert_shards_balanced_and_contiguous(rows, 16)
    for shard in range(16):
        for prefix_length in (20, total):
            source_counts = Counter(
                row.source
                for row in rows
                if row.shard == shard and row.slot < prefix_length
            )
            for source, size in SOURCE_SIZES.items():
                assert source_counts[source] == pytest.approx(
                    source_counts.total() * size / total, abs=2
                )
    assert_native_plan(sharded_df)


def test_assignment_depends_on_seed_not_partitioning(spark):
    baseline = collect_sorted_rows(assign_shards(make_corpus_df(spark), 4))
    with session_config(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(assign_shards(make_corpus_df(spark).repartition(5), 4))
            == baseline
        )
    reseeded = collect_sorted_rows(assign_shards(make_corpus_df(spark), 4, seed=1))
    num_reassigned = sum(old[2] != new[2] for old, new in zip(baseline, reseeded))
    assert num_reassigned / len(baseline) == pytest.approx(0.75, abs=0.05)


def test_single_row_sources_are_distributed_evenly_across_shards(spark):
    source_sizes = {"hot": 1000, **{f"tiny{i}": 1 for i in range(1000)}}
    single_row_sources_df = assign_shards(
        make_corpus_df(spark, source_sizes), 4
    ).filter("source <> 'hot'")
    rows_per_shard = [
        count
        for _, count in collect_sorted_rows(
            single_row_sources_df.groupBy("shard").count()
        )
    ]
    assert rows_per_shard == pytest.approx([250] * 4, abs=30)


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark, shards):
    docs_df = spark.createDataFrame(
        [(1, "a")] * 4 + [(None, None)] * 3, "doc_id long, source string"
    )
    sharded_df = assign_shards(
        with_conflicting_columns(docs_df).selectExpr("*", "'old' shard"), shards
    )
    assert sharded_df.count() == 7
    assert_shards_balanced_and_contiguous(sharded_df.collect(), shards)
    assert_conflicting_columns_preserved(sharded_df)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(make_corpus_df(spark), 2), str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(sum(SOURCE_SIZES.values()) // 2))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_corpus_df(spark, {}), 16).isEmpty()
