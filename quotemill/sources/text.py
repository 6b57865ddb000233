"""Text file I/O: read input files as ``file_name`` and ``line`` rows, and publish reports."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    monotonically_increasing_id,
    when,
)

from quotemill.functions.names import safe_folder_name
from quotemill.skew import join_lookup
from quotemill.sources.filesystem import Location
from quotemill.sources.scratch import checkpoint, materialize, scratch_path

# By default, Spark also splits lines on a lone carriage return, even inside a quoted name.
_TEXT_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as ``file_name`` and ``line`` rows, including blank lines."""
    return spark.read.text(str(path), **_TEXT_READ_OPTIONS).select(*_line_columns())


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive, with the same schema as :func:`read_lines`."""
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(str(path), **_TEXT_READ_OPTIONS).select(*_line_columns())


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like :func:`read_lines`, adding the 1-based line number within each file as ``line_no``.

    Large files are still read in parallel: lines are numbered within each block, then offset by a
    running total of the per-block line counts.
    """
    lines = materialize(
        spark.read.text(str(path), **_TEXT_READ_OPTIONS).select(
            *_line_columns(),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("size")
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(count("*").alias("size"), F.min("serial").alias("first_serial"))
        .select(
            "file_name",
            "block",
            (lines_before + 1 - col("first_serial")).alias("shift"),
        )
    )
    return join_lookup(lines, checkpoint(block_offsets), ["file_name", "block"]).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line"
    )


def unpack_archive(lines: DataFrame, path: str | None = None) -> str:
    """Restore archived lines as CSV files for reprocessing and return the output path.

    Each archived file becomes a folder of part files, so large files are written in parallel.
    ``path`` defaults to a scratch location. If it already exists, it is left unchanged.
    """
    target = Location(
        lines.sparkSession, path or scratch_path(lines.sparkSession, "delivery")
    )
    if not target.exists():
        staging = target.sibling(f"_draft-{uuid.uuid4().hex}")
        file_lines = lines.select(
            safe_folder_name(col("file_name")).alias("file"), "line"
        )
        # Write CRLF line endings so that a trailing carriage return in the data is preserved.
        file_lines.write.partitionBy("file").text(staging.path, lineSep="\r\n")
        staging.publish_as(target)
    return target.path


def write_report(lines: DataFrame, path: str) -> None:
    """Atomically write a single text column to a new folder at ``path``.

    Reading the part files in name order preserves the DataFrame's row order. Raises
    ``FileExistsError`` if the folder already exists.
    """
    target = Location(lines.sparkSession, path)
    if target.exists():
        raise FileExistsError(f"{target.path} already exists.")
    staging = target.sibling(f"_draft-{uuid.uuid4().hex}")
    lines.write.text(staging.path)
    staging.publish_as(target)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a published report into a single ``line`` column."""
    return read_lines(spark, path).select("line")


def _line_columns() -> list[Column]:
    value = col("value")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    return [col("_metadata.file_path").alias("file_name"), line.alias("line")]
