"""Fault injection helpers: failures just before publishing, lost shuffle output and corrupt files."""

import itertools
from collections.abc import Container, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from quotemill.sources.filesystem import Location

STOP_MESSAGE = "stopped by the test"


@contextmanager
def stopped_before_publishing(part_of_path: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` publishes to matching paths, then inject a failure and assert that the block raises it."""
    original_publish = Location.publish_as
    attempts = itertools.count()

    def publish_or_fail(staging: Location, target: Location) -> None:
        if part_of_path in target.path and next(attempts) >= after:
            raise RuntimeError(STOP_MESSAGE)
        original_publish(staging, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        patch.setattr(Location, "publish_as", publish_or_fail)
        yield


def collect_with_executor_loss(df: DataFrame) -> list[tuple]:
    """Collect one partition, unregister all shuffle output to simulate executor loss, then collect the rest."""
    rows = df.toLocalIterator()
    first_row = next(rows)
    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return [tuple(row) for row in (first_row, *rows)]


@contextmanager
def only_readable_partitions(table: Path, parts: Container[int]) -> Iterator[None]:
    """Temporarily corrupt all partitions of ``table`` except ``parts``, so that reading them fails."""
    files_to_corrupt = [
        file
        for file in table.rglob("*.parquet")
        if int(file.parent.name.removeprefix("part=")) not in parts
    ]
    original_contents = {file: file.read_bytes() for file in files_to_corrupt}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)
