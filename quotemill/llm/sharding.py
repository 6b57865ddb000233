"""Size-balanced sharding using histogram sort.

Follows Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993): propose key
boundaries, compute the exact size below each, refine those that miss their target, and then
shuffle the data once.

Documents are sorted by a hash of their text, then by id. Shards therefore mix all sources, and
duplicate texts stay in the same shard unless that would exceed the tolerance.
"""

import json
import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    floor,
    from_json,
    get,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from quotemill.llm.batches import null_to_empty
from quotemill.session import get_shuffle_partitions
from quotemill.sources.scratch import materialize

RECORD_OVERHEAD_BYTES = 8

# Shards are split into partitions only for parallelism, so those boundaries can be approximate.
_PART_TOLERANCE = 0.2
_PROBES_PER_PASS = 4096
_MIN_PROBES_PER_SPLITTER = 8

Key = tuple[int, ...]


class Splitter(NamedTuple):
    """A partition's lower bound and the number of rows that sort before it."""

    key: Key
    rows_below: int


class _Bin(NamedTuple):
    """A histogram bin from the probe ``start`` to the next probe, with the min and max of each key field."""

    start: Key
    lowest: Key
    highest: Key
    n_rows: int
    n_bytes: int


def shard_documents(
    docs: DataFrame, n_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (position within the shard) to every row of ``docs``.

    A row's size is the UTF-8 length of its text (0 for null) plus ``RECORD_OVERHEAD_BYTES``. Each
    boundary deviates from its target by at most ``tolerance`` times the shard size, or by half a document
    if a very long one straddles it. Shards and slots are zero-based and independent of input order.

    Rows with the same id and text get adjacent slots in one shard, and null ids sort first. Some shards
    are empty if there are too few rows. Existing columns with the output names are overwritten.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive.")
    text = null_to_empty(col("text"))
    keyed_df = docs.select(
        array(
            xxhash64(text), coalesce(col("doc_id").cast("long"), lit(-(2**63)))
        ).alias("key"),
        (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        struct("*").dropFields("size", "shard", "slot").alias("document"),
    )
    partitions_per_shard = math.ceil(
        get_shuffle_partitions(docs.sparkSession) / n_shards
    )
    tolerances = [
        tolerance * partitions_per_shard,
        *[_PART_TOLERANCE] * (partitions_per_shard - 1),
    ] * n_shards
    splitters = find_splitters(materialize(keyed_df.select("key", "size")), tolerances)
    slot_offsets = [
        splitter.rows_below
        - splitters[partition_id - partition_id % partitions_per_shard].rows_below
        for partition_id, splitter in enumerate(splitters)
    ]

    partition_id = col("part")
    assigned_df = keyed_df.withColumn(
        "part",
        bisect_right_column([splitter.key for splitter in splitters], col("key")) - 1,
    )
    row_number = F.row_number().over(Window.partitionBy(partition_id).orderBy("key"))
    return assigned_df.repartitionById(len(tolerances), partition_id).select(
        "document.*",
        "size",
        floor(partition_id / partitions_per_shard).cast("int").alias("shard"),
        (
            get(_array_literal(slot_offsets, "array<long>"), partition_id)
            + row_number
            - 1
        ).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of :func:`shard_documents` to a new ``path`` as Parquet, partitioned by shard.

    Each file holds consecutive slots in order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(keys_df: DataFrame, tolerances: Sequence[float]) -> list[Splitter]:
    """Find splitters that divide rows of ``key`` (two longs) and ``size`` into size-balanced partitions.

    There is one tolerance per partition: the allowed error in its lower bound, as a fraction of the
    partition size. Partitions that would start after the last row are omitted. Each pass collects one
    row per probe, regardless of the size of ``keys_df``.
    """
    probes: list[Key] = [()]
    while bins := _build_histogram(keys_df, probes):
        bytes_below = [0, *accumulate(bin_.n_bytes for bin_ in bins)]
        partition_bytes = bytes_below[-1] / len(tolerances)
        edges, bounding_keys, misses = [], set(), Counter()
        for partition_id, tolerance in enumerate(tolerances):
            target_bytes = partition_id * partition_bytes
            bin_index = bisect_right(bytes_below, target_bytes) - 1
            error, edge = min(
                (abs(bytes_below[edge] - target_bytes), edge)
                for edge in (bin_index, bin_index + 1)
            )
            edges.append(edge)
            bounding_keys.update(bin_.start for bin_ in bins[bin_index : bin_index + 2])
            if (
                error > tolerance * partition_bytes
                and bins[bin_index].lowest != bins[bin_index].highest
            ):
                misses[bins[bin_index]] += 1
        if not misses:
            rows_below = [0, *accumulate(bin_.n_rows for bin_ in bins)]
            return [
                Splitter(bins[edge].start, rows_below[edge])
                for edge in edges
                if edge < len(bins)
            ]
        probes_per_miss = max(
            _PROBES_PER_PASS // misses.total(), _MIN_PROBES_PER_SPLITTER
        )
        probes = sorted(
            bounding_keys.union(
                *(
                    _generate_probes(bin_, n * probes_per_miss)
                    for bin_, n in misses.items()
                )
            )
        )
    return []


def bisect_right_column(bounds: Sequence[Key], key: Column) -> Column:
    """Count the ascending ``bounds`` less than or equal to ``key`` (an array of longs) using binary search."""
    bounds_array = _array_literal(bounds, "array<array<long>>")
    steps = _array_literal(
        [2**power for power in reversed(range(len(bounds).bit_length()))], "array<int>"
    )
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: acc
        + when(get(bounds_array, acc + step - 1) <= key, step).otherwise(0),
    )


def _build_histogram(keys_df: DataFrame, probes: Sequence[Key]) -> list[_Bin]:
    fields = [col("key")[0], col("key")[1]]
    histogram_df = keys_df.groupBy(bisect_right_column(probes, col("key"))).agg(
        array(*map(F.min, fields)),
        array(*map(F.max, fields)),
        count("*"),
        F.sum("size"),
    )
    return [
        _Bin(
            probes[insertion_point - 1],
            tuple(min_values),
            tuple(max_values),
            n_rows,
            n_bytes,
        )
        for insertion_point, min_values, max_values, n_rows, n_bytes in sorted(
            histogram_df.collect()
        )
    ]


def _generate_probes(bin_: _Bin, n: int) -> set[Key]:
    """Generate up to ``n`` evenly spaced probes over the first key field that varies within the bin."""
    field = 0 if bin_.lowest[0] != bin_.highest[0] else 1
    low = bin_.lowest[field]
    high = bin_.highest[field]
    return {
        (*bin_.lowest[:field], high - (high - low) * step // n) for step in range(n)
    }


def _array_literal(values: Sequence, data_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    return from_json(lit(json.dumps(values)), data_type)
