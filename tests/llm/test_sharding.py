"""Tests for histogram-sort sharding: shard balance, sort order and slot numbering."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from quotemill.llm.sharding import shard_documents, write_shards
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.faults import collect_with_executor_loss
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)


def assert_contiguous_slots(sharded):
    assignments = collect_rows(sharded.select("shard", "slot"))
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


@pytest.fixture
def skewed(spark):
    """Create documents of varying length, half of which share the same text."""
    return create_documents_df(
        spark,
        [
            generate_text(n, n % 40) if n % 2 else generate_text(0, 20)
            for n in range(6000)
        ],
    )


@pytest.mark.parametrize("n_shards", [1, 3, 24])
def test_shard_boundaries_are_within_tolerance_on_skewed_data(skewed, n_shards):
    sharded = shard_documents(skewed, n_shards)
    sizes = [
        size for _, size in sorted(collect_rows(sharded.groupBy("shard").sum("size")))
    ]
    target_size = sum(sizes) / n_shards
    max_doc_size = sharded.agg(F.max("size")).first()[0]
    assert len(sizes) == n_shards
    for shard_count, cumulative_size in enumerate(accumulate(sizes), start=1):
        assert abs(cumulative_size - shard_count * target_size) <= max(
            0.001 * target_size, max_doc_size / 2
        )
    assert_contiguous_slots(sharded)
    sort_keys = collect_rows(
        sharded.orderBy("shard", "slot").select(xxhash64("text"), "doc_id")
    )
    assert sort_keys == sorted(sort_keys)


def test_shuffles_once_and_spreads_shards_across_partitions(skewed):
    sharded = shard_documents(skewed, 2)
    assert get_physical_plan(sharded).count(
        "Exchange"
    ) == 1 and "from_json" not in get_physical_plan(sharded)
    assert (
        max(
            row_count
            for _, row_count in collect_rows(
                sharded.groupBy(spark_partition_id()).count()
            )
        )
        < 0.25 * 6000
    )


def test_assignments_are_independent_of_row_order_and_executor_loss(skewed):
    resharded = shard_documents(skewed.repartition(5, "text"), 4)
    assert_rows_equal(collect_with_executor_loss(resharded), shard_documents(skewed, 4))


def test_small_duplicate_groups_stay_in_same_shard(spark):
    sharded = shard_documents(
        create_documents_df(spark, [generate_text(n % 1000, 10) for n in range(3000)]),
        8,
        tolerance=0.02,
    )
    assert sharded.select("text", "shard").distinct().count() == 1000


def test_shards_round_trip_through_parquet(spark, skewed, tmp_path):
    sharded = shard_documents(skewed, 3)
    write_shards(sharded, f"{tmp_path}/shards")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/shards").select(*sharded.columns), sharded
    )


def test_handles_edge_cases_and_empty_input(spark):
    sharded = shard_documents(create_edge_case_documents_df(spark), 24)
    expected = [
        (doc_id, text, len((text or "").encode()) + 8, "key", "part")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(sharded.select("doc_id", "text", "size", "key", "part"), expected)
    assert_contiguous_slots(sharded)
    assert sharded.filter(~col("shard").between(0, 23)).isEmpty()
    assert shard_documents(create_documents_df(spark, []), 24).isEmpty()
