"""Helpers for running vectorised kernels over text columns in size-bounded Arrow slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2**21
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    kernel: Callable, return_type: str, text: Column, *extra_columns: Column
) -> Column:
    """Apply :func:`map_slices` to ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return map_slices(
        kernel, return_type, make_valid_utf8(null_to_empty(text)), *extra_columns
    )


def map_slices(
    kernel: Callable, return_type: str, payload: Column, *extra_columns: Column
) -> Column:
    """Apply ``kernel`` to Arrow arrays of ``payload`` and ``extra_columns``, returning a ``return_type`` column.

    ``payload`` must not be null. Each kernel call receives at most ``SLICE_BYTES`` of it plus one row, which
    bounds the kernel's working memory. :func:`limit_arrow_batch_size` does the same for the input buffers.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in _iter_slices(columns[0]):
                yield pa.array(
                    kernel(*(column[row_slice] for column in columns)), arrow_type
                )
        # Workers are reused across tasks, and Arrow would otherwise hold its peak memory for their lifetime.
        pa.default_memory_pool().release_unused()

    return apply_kernel(payload, *extra_columns)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES``, unless the session already sets ``BATCH_BYTES_CONF_KEY``.

    By default a batch of texts is tens of megabytes, and each task holds several off-heap copies of it.
    Spark reads the setting at execution time, so it must remain set. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, SLICE_BYTES)


def null_to_empty(text: Column) -> Column:
    """Replace nulls in ``text`` with the empty string."""
    return coalesce(text, lit(""))


def broadcast_with_worker_cache[Built](
    spark: SparkSession, data: object, build: Callable[..., Built]
) -> Callable[[], Built]:
    """Broadcast ``data`` and return a getter that computes ``build(data)`` once per worker.

    The caller must bound the size of ``data``.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. This is the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    sizes = pc.binary_length(texts).to_numpy()
    _, starts = np.unique((sizes.cumsum() - sizes) // SLICE_BYTES, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )
