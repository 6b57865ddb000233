"""Scratch and checkpoint storage that is shared by all executors and survives executor failure."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.filesystem import ScratchFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[ScratchFolder]] = ContextVar("made_in_block")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, in which case it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotemill-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, with a name starting with ``prefix``."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Like :func:`make_unique_path`, but deleted when the enclosing :func:`scratch_scope` or the application exits."""
    folder = ScratchFolder(spark, get_checkpoint_dir(spark), prefix)
    _scoped_folders.get([]).append(folder)
    return f"{folder.path}/data"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the intermediate tables and extracted input files created within the block.

    DataFrames built in the block may depend on those files, so write or collect them before it exits.
    """
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.release()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint directory, truncating its lineage."""
    spark = df.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary Parquet files and read it back, truncating its lineage.

    Unlike :func:`checkpoint`, the result is compact, supports pruning and has a size known to the planner.
    The higher fixed cost pays off for daily-grain data. Loops require it: a checkpoint inherits its
    plan's size estimate, which every self-join squares until query planning itself stalls.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "intermediate")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
