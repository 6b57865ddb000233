"""Skew-resistant joins and aggregations, and repartitioning to limit task size."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from quotemill.bloom import is_within_capacity, might_match
from quotemill.session import broadcast_limit, get_shuffle_partitions
from quotemill.sources.scratch import checkpoint

HOT_KEY_SHARE = 0.001
ROWS_PER_TASK = 1_000_000
_FIELD_OVERHEAD_BYTES = 16

Combiner = Callable[[Column], Column]


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    n_bytes: int | None = None,
) -> DataFrame:
    """Join an unaggregated ``df`` to a lookup table that has few rows per key but grows with the data.

    If its estimated size is within ``spark.sql.autoBroadcastJoinThreshold``, ``lookup_df`` is
    broadcast and ``df`` is not shuffled. Otherwise this falls back to :func:`join_salted`.
    Estimating the size takes an extra scan of the lookup, so checkpoint it if it is expensive to
    compute, or pass its :func:`estimated_size_bytes` as ``n_bytes``.
    """
    if fits_broadcast(lookup_df, n_bytes):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return join_salted(df, lookup_df, join_keys, how)


def join_sparse(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join like :func:`join_lookup`, for a low match rate. Only candidate matches are shuffled.

    The salted join reads its input twice, so rows that pass the Bloom filter are checkpointed in one scan. An
    over-capacity filter yields too many false positives to be worth checkpointing, so ``df`` is rescanned instead.
    """
    n_keys, n_bytes = lookup_df.agg(
        count("*"), estimated_size_bytes(lookup_df.columns)
    ).first()
    if fits_broadcast(lookup_df, n_bytes):
        return df.join(broadcast(lookup_df), list(join_keys), "left")
    is_candidate = might_match(lookup_df.select(*join_keys), n_keys=n_keys)
    candidates_df = (
        checkpoint(df.filter(is_candidate))
        if is_within_capacity(n_keys)
        else df.filter(is_candidate)
    )
    joined_df = join_salted(candidates_df, lookup_df, join_keys, "left")
    return joined_df.unionByName(df.filter(~is_candidate), allowMissingColumns=True)


def fits_broadcast(df: DataFrame, n_bytes: int | None = None) -> bool:
    """Whether ``rows``, when measured, are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    limit = broadcast_limit(df.sparkSession)
    return (
        limit > 0
        and (
            df.agg(estimated_size_bytes(df.columns)).first()[0]
            if n_bytes is None
            else n_bytes
        )
        <= limit
    )


def estimated_size_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that conservatively estimates the in-memory size of ``columns``."""
    widths = [
        coalesce(octet_length(col(name).cast("string")), lit(0)) for name in columns
    ]
    return coalesce(F.sum(sum(widths) + _FIELD_OVERHEAD_BYTES * len(widths)), lit(0))


def join_salted(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``df`` to spread them across partitions.

    A frequent-items sketch returns at most ``1 / HOT_KEY_SHARE`` keys, including every key above
    that share. Only their lookup rows are replicated. The salt hashes a row's values and its input
    partition ID, so exact duplicates are also distributed and task retries produce the same salts.
    """
    key_hash = xxhash64(*join_keys)
    hot_keys = (
        df.select(key_hash.alias("key"))
        .stat.freqItems(["key"], HOT_KEY_SHARE)
        .first()[0]
    )
    is_hot = key_hash.isin(hot_keys)
    n_salts = get_shuffle_partitions(df.sparkSession)
    salt = when(
        is_hot, pmod(F.hash(*df.columns, spark_partition_id()), lit(n_salts))
    ).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
    replicated_df = lookup_df.withColumn("_salt", explode(all_salts))
    return (
        df.withColumn("_salt", salt)
        .join(replicated_df, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], spread: str, **totals: tuple[Combiner, Column]
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a group to one task.

    Pass each aggregate as ``name=(agg_fn, value)``, where ``agg_fn`` is ``F.sum``, ``F.min`` or ``F.max``.
    Groups are salted by a hash of the ``spread`` column; only the partial aggregates are merged per
    group, and the result is joined back. The ``keys`` columns must not be null. ``df`` is read twice,
    so checkpoint it if it is expensive to compute.

    A sort-merge join is forced to prevent a broadcast: the totals can have as many rows as the input,
    and the planner underestimates ``explode`` output by assuming it has the same row count as its input.
    """
    n_salts = get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_slice", pmod(xxhash64(spread), lit(n_salts)))
    partial_df = salted_df.groupBy(*keys, "_slice").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items()]
    )
    window = Window.partitionBy(*keys)
    totals_df = partial_df.withColumns(
        {name: agg_fn(col(name)).over(window) for name, (agg_fn, _) in totals.items()}
    )
    return salted_df.join(totals_df.hint("merge"), [*keys, "_slice"]).select(
        *df.columns, *totals
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition ``df`` by ``keys`` for an aggregation or window, targeting ``ROWS_PER_TASK`` rows per partition.

    With a fixed number of shuffle partitions, per-task memory would grow with the data. If the session's
    parallelism already meets the target, ``df`` is returned unchanged. This triggers a count, which is
    cheap for a Parquet table; checkpoint an expensive input, or pass an upper bound as ``n_rows``.
    """
    spark = df.sparkSession
    n_partitions = math.ceil((df.count() if n_rows is None else n_rows) / ROWS_PER_TASK)
    if n_partitions <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return df
    return df.repartition(n_partitions, *keys)
