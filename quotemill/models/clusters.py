"""Cluster companies by multi-year trend, covering the many that have no exact match."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    when,
)

from quotemill.functions.numbers import finite_or_null
from quotemill.operators.quotes import TREND_YEARS
from quotemill.sources.scratch import checkpoint


class TrendClusters(NamedTuple):
    """Cluster assignments (``members``) and each cluster's mean trend and size (``centres``)."""

    members: DataFrame
    centres: DataFrame


def fit_trend_clusters(
    changes: DataFrame,
    years: Sequence[int] = TREND_YEARS,
    tolerance: float = 0.02,
    max_passes: int = 1000,
) -> TrendClusters:
    """Run k-means on the yearly changes of companies with data for all years; three years give 8 clusters.

    ``changes`` comes from :func:`~quotemill.operators.companies.company_year_change`. Clusters are
    initialized by splitting on each year's median, which MLlib does not support. This needs no random
    sampling, and since every iteration lowers the squared error, the result is never worse than the
    median split. The fit converges once the fraction of companies that would change cluster is at most
    ``tolerance``. Raises ``RuntimeError`` if it has not converged after ``max_passes`` iterations.
    """
    columns = [f"pct_{year}" for year in years]
    by_year = (
        changes.groupBy("name").pivot("year", list(years)).agg(F.max("avg_pct_change"))
    )
    points = checkpoint(by_year.toDF("name", *columns).dropna(subset=columns))

    cluster = _initial_cluster(points, columns)
    centroids = _compute_centroids(points, columns, cluster).collect()
    for _ in range(max_passes):
        nearest = _nearest_cluster(centroids, columns) if centroids else cluster
        centroids = _compute_centroids(
            points, columns, nearest, count_if(nearest != cluster).alias("n_moved")
        ).collect()
        if sum(row["n_moved"] for row in centroids) <= tolerance * sum(
            row["n_companies"] for row in centroids
        ):
            return TrendClusters(
                points.withColumn("cluster", cluster),
                _compute_centroids(points, columns, cluster),
            )
        cluster = nearest
    raise RuntimeError(f"The clusters have not settled after {max_passes} passes.")


def _initial_cluster(points: DataFrame, columns: Sequence[str]) -> Column:
    medians = points.agg(*[percentile_approx(name, 0.5) for name in columns]).first()
    above_median = [
        col(name) > median for name, median in zip(columns, medians, strict=True)
    ]
    return sum(
        when(is_above, 2**bit).otherwise(0) for bit, is_above in enumerate(above_median)
    )


def _compute_centroids(
    points: DataFrame, columns: Sequence[str], cluster: Column, *extra_aggs: Column
) -> DataFrame:
    means = [
        coalesce(avg(finite_or_null(col(name))), lit(0.0)).alias(name)
        for name in columns
    ]
    return points.groupBy(cluster.alias("cluster")).agg(
        *means, count("*").alias("n_companies"), *extra_aggs
    )


def _nearest_cluster(centroids: Sequence[Row], columns: Sequence[str]) -> Column:
    """Return the cluster of the nearest centroid. Uses a SQL string, which is much faster to build per iteration."""

    def build_distance_sql(centroid: Row) -> str:
        distance = " + ".join(
            f"pow({name} - {centroid[name]!r}D, 2)" for name in columns
        )
        return f"struct({distance} AS distance, {centroid['cluster']} AS cluster)"

    return expr(
        f"array_min(array({', '.join(map(build_distance_sql, centroids))})).cluster"
    )
