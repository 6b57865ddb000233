"""Ranking and top-k operators that avoid shuffling a whole table or group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from quotemill.skew import with_group_totals
from quotemill.sources.scratch import checkpoint

SortOrder = Sequence[Column | str]


def with_global_rank(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort all rows by ``order_by``, which must leave no ties, and add the 1-based rank as ``place``.

    Rows are range-partitioned, sorted and numbered within each partition. Only one summary row per
    partition is collected, to compute its rank offset. The checkpoint pins the sampled range
    boundaries, so the counts and ordering stay consistent across later actions on the result.
    """
    indexed = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_rank = 1
    for partition_id, first_row_id, n_rows in partition_stats:
        offsets[partition_id] = next_rank - first_row_id
        next_rank += n_rows
    rank = col("_serial") + lit(offsets)[col("_range")]
    return indexed.select(rank.alias("place"), *df.columns)


def with_group_rank(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add the 1-based rank within each group as ``place``, and the group size as ``n_places``.

    Like :func:`with_global_rank`, this lets a large group span multiple partitions.
    """
    ranked = with_group_totals(
        with_global_rank(df, [*group_by, *order_by]),
        group_by,
        spread="place",
        _start=(F.min, col("place")),
        n_places=(F.sum, lit(1)),
    )
    return ranked.withColumn("place", col("place") - col("_start") + 1).drop("_start")


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with the 1-based rank as ``place``.

    Spark also applies the limit before the shuffle, so each task sends at most ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)
