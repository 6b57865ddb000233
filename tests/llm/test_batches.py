"""Tests for the batch and slice size limits on text sent to Python workers."""

import pytest
from pyspark.sql.functions import col, rpad

from quotemill.llm.batches import BATCH_BYTES_CONF_KEY, SLICE_BYTES, map_texts

TEXT_BYTES, N_TEXTS = 50_000, 200


def measure_max_slice_and_batch_bytes(spark):
    """Return the byte sizes of the largest slice passed to a kernel and the largest underlying Arrow batch."""

    def measure_sizes(texts):
        return [[texts.nbytes, texts.get_total_buffer_size()]] * len(texts)

    text = rpad(col("id").cast("string"), TEXT_BYTES, "x")
    rows = (
        spark.range(N_TEXTS, numPartitions=1)
        .select(map_texts(measure_sizes, "array<long>", text))
        .collect()
    )
    assert len(rows) == N_TEXTS
    return [max(column) for column in zip(*(row[0] for row in rows))]


def test_batch_size_defaults_to_slice_size(spark):
    spark.conf.unset(BATCH_BYTES_CONF_KEY)
    assert measure_max_slice_and_batch_bytes(spark) == pytest.approx(
        [SLICE_BYTES, SLICE_BYTES], abs=TEXT_BYTES
    )


def test_respects_session_batch_size_and_still_slices_kernel_input(spark, settings):
    settings(BATCH_BYTES_CONF_KEY, "64MB")
    assert measure_max_slice_and_batch_bytes(spark) == pytest.approx(
        [SLICE_BYTES, N_TEXTS * TEXT_BYTES], abs=TEXT_BYTES
    )
