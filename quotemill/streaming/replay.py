"""Replay a stored table as a stream to backfill a live table or test a job on historical data."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.sources.versions import VersionedFolder


def replay_as_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    staging_path: str,
    batches: int = 3,
) -> DataFrame:
    """Read the Parquet table at ``path`` as a file stream of roughly ``batches`` micro-batches.

    Each batch consists of whole files. A table with enough files is streamed in place; otherwise it
    is first split into smaller files under ``staging_path``. The staged files are retained so that a
    restarted stream sees the same input.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < batches:
        path = _stage_replay_files(df, VersionedFolder(spark, staging_path), batches)
        df = spark.read.schema(schema).parquet(path)
    n_files = len(df.inputFiles())
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max(n_files // batches, 1))
        .parquet(path)
    )


def _stage_replay_files(df: DataFrame, staging: VersionedFolder, n_files: int) -> str:
    if not staging.paths():
        with staging.commit(keep_earlier=False) as folder:
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / n_files)
            ).parquet(folder)
    return staging.paths()[0]
