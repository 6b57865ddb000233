"""Tests for versioned tables, text output and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, length, lit

from quotemill.sources import scratch
from quotemill.sources.csv import read_stocks, parse_stock_lines
from quotemill.sources.tables import BucketSpec, UpsertTable, VersionedTable
from quotemill.sources.text import unpack_archive, write_report
from quotemill.sources.versions import VersionedFolder
from tests.compare import assert_rows_equal
from tests.faults import only_readable_partitions, stopped_before_publishing
from tests.markets import make_archive_rows, create_market_df, create_df


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "key string, value int", rows).coalesce(1)


def test_reader_snapshot_is_isolated_from_later_writes(spark, tmp_path, pairs):
    table = VersionedTable(spark, tmp_path, partition_by=["value"])
    table.replace(pairs(("a", 1)))
    assert_rows_equal(table.append(pairs(("b", 2))), [("b", 2)])
    snapshot = table.read()
    table.replace(pairs())
    assert_rows_equal(snapshot, [("a", 1), ("b", 2)])
    assert_rows_equal(VersionedTable(spark, tmp_path).read(), [])


def test_uncommitted_write_is_not_visible(spark, tmp_path, pairs):
    table = VersionedTable(spark, tmp_path)
    with stopped_before_publishing("_versions"):
        table.append(pairs(("lost", 1)))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(pairs(("kept", 2)))
    assert_rows_equal(table.read(), [("kept", 2)])


def test_current_returns_latest_version(spark, tmp_path):
    for version in range(1, 12):
        with VersionedFolder(spark, tmp_path).commit(keep_earlier=True):
            pass
        assert VersionedFolder(spark, tmp_path).current().number == version


def test_concurrent_write_fails_on_commit_conflict(spark, tmp_path):
    with pytest.raises(FileExistsError), VersionedFolder(spark, tmp_path).commit(
        keep_earlier=True
    ):
        with VersionedFolder(spark, tmp_path).commit(
            keep_earlier=True
        ) as committed_path:
            pass
    assert VersionedFolder(spark, tmp_path).paths() == [committed_path]


@pytest.mark.parametrize("max_pending", [2, 16], ids=["compacted", "pending"])
def test_upsert_replaces_or_deletes_all_rows_for_key(
    spark, tmp_path, pairs, max_pending
):
    table = UpsertTable(spark, tmp_path, ["key"], max_pending)
    table.upsert(pairs(("a", 1), ("a", 2), ("b", 1), ("c", 1), ("d", 1)))
    table.upsert(
        pairs(("a", 3), ("d", 9)),
        touched=pairs(("a", 0), ("b", 0), ("c", 0)).select("key"),
    )
    table.upsert(pairs(("c", 4), ("c", None)))
    assert_rows_equal(table.read(), [("a", 3), ("c", 4), ("c", None), ("d", 1)])
    assert_rows_equal(
        table.read(only=pairs(("a", 0), ("b", 0)).select("key")), [("a", 3)]
    )
    assert len(VersionedFolder(spark, tmp_path).paths()) == (
        1 if max_pending == 2 else 3
    )


def test_upsert_reads_and_compacts_only_affected_partition(spark, tmp_path, pairs):
    table = UpsertTable(spark, tmp_path, ["key"], max_pending=2, part=length("key"))
    table.replace(pairs(("a", 1), ("b", 1), ("cc", 1), ("ddd", 1)))
    table.upsert(pairs(("cc", 2)))
    with only_readable_partitions(tmp_path, {1}):
        for value in (2, 3):
            table.upsert(pairs(("a", value)))
            assert_rows_equal(
                table.read(only=pairs(("a", 0)).select("key")), [("a", value)]
            )
    assert sorted(path[-1] for path in VersionedFolder(spark, tmp_path).paths()) == [
        "1",
        "2",
        "2",
        "3",
    ]
    assert_rows_equal(table.read(), [("a", 3), ("b", 1), ("cc", 2), ("ddd", 1)])


def test_table_retains_initial_bucket_count(spark, tmp_path):
    original_table, reopened_table = (
        UpsertTable(spark, tmp_path, ["id"], part=BucketSpec("id", n_buckets))
        for n_buckets in (3, 64)
    )
    original_table.replace(spark.range(30).withColumn("value", lit(0)))
    reopened_table.upsert(spark.range(10).withColumn("value", lit(1)))
    assert {partition_dir.name for partition_dir in tmp_path.glob("*/part=*")} == {
        "part=0",
        "part=1",
        "part=2",
    }
    assert_rows_equal(
        reopened_table.read(only=spark.range(8, 12)), [(8, 1), (9, 1), (10, 0), (11, 0)]
    )
    with pytest.raises(ValueError, match="bucket"):
        BucketSpec("id", 0)


def test_embedded_carriage_return_does_not_split_line(spark):
    lines = create_market_df(
        spark,
        "stock_lines",
        make_archive_rows(
            {"a.csv": ['A,NYSE,"ONE\rTWO",TECH,CHIPS', "B,NYSE,N,TECH,CHIPS\r"]}
        ),
    )
    assert parse_stock_lines(lines).count() == 2
    assert_rows_equal(
        read_stocks(spark, unpack_archive(lines)), parse_stock_lines(lines)
    )


def test_scratch_scope_cleans_up_only_its_own_directories(spark, tmp_path):
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark))
    lines = create_market_df(spark, "stock_lines", make_archive_rows({"a.csv": ["x"]}))
    existing_df = scratch.materialize(spark.range(3))
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope():
        scratch.materialize(spark.range(3))
        unpack_archive(lines)
        explicit_dir = unpack_archive(lines, f"{tmp_path}/given")
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 2
    assert set(checkpoint_dir.iterdir()) == existing_paths
    assert existing_df.count() == 3 and Path(explicit_dir).exists()


def test_write_report_preserves_order_and_rejects_existing_directory(
    spark, settings, tmp_path
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = spark.range(200).orderBy(desc("id")).select(col("id").cast("string"))
    write_report(lines, tmp_path / "report")
    with pytest.raises(FileExistsError):
        write_report(lines.limit(1), tmp_path / "report")
    part_files = sorted((tmp_path / "report").glob("part-*"))
    assert len(part_files) > 1
    assert [
        int(line) for part_file in part_files for line in part_file.read_text().split()
    ] == list(range(199, -1, -1))


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    scratch.checkpoint(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) > existing_checkpoints
    assert all(
        checkpoint_dir in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(fake_spark)
