"""Nearest-neighbour search over tickers, by the correlation of their monthly return profiles.

Comparisons use ``cell`` as a blocking key: either an industry or a group of k-means clusters (regions).
Each cell is split into tiles of bounded size. A task computes each tile as one matrix product and emits
only each ticker's top peers, so the full set of ticker pairs is never materialised as rows.
"""

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pandas_udf,
    percentile,
    pmod,
    sequence,
    sort_array,
    substr,
    transform,
    when,
    xxhash64,
)

from quotemill.functions.aggregates import collect_ordered
from quotemill.operators import kernels
from quotemill.operators.directory import select_classified_stocks
from quotemill.operators.ranking import top_k_per_group
from quotemill.skew import fits_broadcast, join_lookup
from quotemill.sources.scratch import checkpoint

TILE_SIZE = 20_000
# Region count as a multiple of sqrt(n_tickers). Smaller regions are cheaper to search but make assignment costlier.
REGION_DENSITY = 4
KMEANS_ITERATIONS = 2


def find_industry_peers(
    profiles: DataFrame, stocks: DataFrame, k: int = 5, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find the exact ``k`` most correlated peers of each ticker within each of its known industries.

    Ties are broken by ascending ticker. Exact search is quadratic in the size of an
    industry; if that is too expensive, use :func:`find_similar_tickers`.
    """
    industries = select_classified_stocks(stocks, "industry").withColumnRenamed(
        "industry", "cell"
    )
    members = checkpoint(_drop_constant_profiles(profiles).join(industries, "ticker"))
    peers = _top_k_peers(
        _find_peers_in_cells(members, members, k, tile_size), ["cell", "ticker"], k
    )
    return peers.withColumnRenamed("cell", "industry")


def find_similar_tickers(
    profiles: DataFrame,
    k: int = 5,
    recall: float = 0.93,
    tolerance: float = 0.01,
    n_probes: int = 1000,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find each ticker's approximate top ``k`` peers across the market. The reported correlations are exact.

    This is an inverted-file (IVF) search. k-means clusters all profiles into regions, and each ticker
    searches its nearest regions. The number to search is calibrated by an exact search for ``n_probes``
    hash-sampled tickers, so that a fraction ``recall`` of the peers found are within ``tolerance``
    of the true ``k``-th best correlation.

    Regions are grouped into tile-sized cells, so a profile is shuffled once per cell rather than per region.
    """
    profiles = checkpoint(_drop_constant_profiles(profiles))
    n_tickers = profiles.count()
    if n_tickers < 2:
        return profiles.sparkSession.createDataFrame(
            [], "ticker string, place int, peer string, correlation double"
        )

    centroids = _fit_centroids(profiles, REGION_DENSITY * math.isqrt(n_tickers))
    candidates = checkpoint(_with_nearest_regions(profiles, centroids, 1))
    centroids = checkpoint(
        centroids.join(
            candidates.select(col("regions")[0].alias("region")).distinct(), "region"
        )
    )
    sample_queries = _sample_profiles(profiles, n_probes, "probes")
    # Empty regions have been dropped, so searching k + 1 regions always yields k peers.
    n_search_regions = max(
        _estimate_regions_to_search(
            candidates, sample_queries, centroids, k, recall, tolerance
        ),
        k + 1,
    )

    n_cells = math.ceil(n_tickers / tile_size)
    queries = checkpoint(_with_nearest_regions(profiles, centroids, n_search_regions))
    pairs = _find_peers_in_cells(
        _group_regions_by_cell(queries, n_cells),
        _group_regions_by_cell(candidates, n_cells),
        k,
        tile_size,
    )
    return _top_k_peers(pairs, ["ticker"], k)


def _drop_constant_profiles(profiles: DataFrame) -> DataFrame:
    """Drop zero-variance profiles, for which correlation is undefined."""
    return profiles.where(array_min("returns") < array_max("returns"))


def _top_k_peers(pairs: DataFrame, group_by: Sequence[str], k: int) -> DataFrame:
    return top_k_per_group(pairs, group_by, [desc("correlation"), "peer"], k).select(
        *group_by, "place", "peer", "correlation"
    )


def _find_peers_in_cells(
    queries: DataFrame, candidates: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """Return each query's top ``k`` peers per tile of its cell as ``cell``, ``ticker``, ``peer``, ``correlation``."""
    # Ties are broken by ticker, so only the lowest k + 1 tickers with identical profiles can be selected as peers.
    candidates = top_k_per_group(
        candidates, ["cell", "returns"], ["ticker"], k + 1
    ).drop("place")
    members = queries.withColumn("seeks", lit(True)).unionByName(
        candidates.withColumn("seeks", lit(False))
    )

    def search_tile(tile: pd.DataFrame) -> pd.DataFrame:
        if tile["seeks"].nunique() < 2:
            return pd.DataFrame()
        return kernels.find_top_peers(tile[tile["seeks"]], tile[~tile["seeks"]], k)

    cell_type = queries.schema["cell"].dataType.simpleString()
    tiles = _assign_tiles(members, tile_size).groupBy("cell", "row", "column")
    return tiles.applyInPandas(
        search_tile, f"cell {cell_type}, ticker string, peer string, correlation double"
    )


def _assign_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Split cells into tile grids, replicating each query across a ``row`` and each candidate down a ``column``."""
    is_query = col("seeks")
    grid_sizes = members.groupBy("cell").agg(
        floor(count_if(is_query) / tile_size + 1).alias("n_rows"),
        floor(count_if(~is_query) / tile_size + 1).alias("n_columns"),
    )

    def explode_buckets(count_column: str, is_hash_partitioned: Column) -> Column:
        hash_bucket = array(pmod(xxhash64("ticker"), col(count_column)))
        return explode(
            when(is_hash_partitioned, hash_bucket).otherwise(
                sequence(lit(0), col(count_column) - 1)
            )
        )

    joined = join_lookup(members, checkpoint(grid_sizes), ["cell"])
    return joined.withColumn("row", explode_buckets("n_rows", is_query)).withColumn(
        "column", explode_buckets("n_columns", ~is_query)
    )


def _group_regions_by_cell(profiles: DataFrame, n_cells: int) -> DataFrame:
    """Explode profiles to one row per ticker and cell, keeping only the ``regions`` in that cell."""
    cells = array_distinct(
        transform("regions", lambda region: pmod(region, lit(n_cells)))
    )
    cell_regions = F.filter(
        "regions", lambda region: pmod(region, lit(n_cells)) == col("cell")
    )
    return profiles.withColumn("cell", explode(cells)).withColumn(
        "regions", cell_regions
    )


def _sample_profiles(profiles: DataFrame, n_samples: int, salt: str) -> DataFrame:
    """Sample profiles by hash. Vary ``salt`` per use, as reusing the centroid seeds would overestimate recall."""
    return checkpoint(
        profiles.orderBy(xxhash64("ticker", lit(salt)), "ticker").limit(n_samples)
    )


def _fit_centroids(profiles: DataFrame, n_regions: int) -> DataFrame:
    """Run spherical k-means seeded with sampled profiles, returning each ``region`` and its centroid as ``returns``."""

    @pandas_udf("array<double>")
    def normalize(returns: pd.Series) -> pd.Series:
        return pd.Series(list(kernels.normalize_profiles(returns)))

    centroids = _sample_profiles(profiles, n_regions, "centres").select(
        F.hash("ticker").alias("region"), "returns"
    )
    vector_sum = array(
        *(F.sum(col("unit")[month]) for month in range(len(centroids.first().returns)))
    )
    for _ in range(KMEANS_ITERATIONS):
        members = _with_nearest_regions(profiles, centroids, 1).withColumn(
            "unit", normalize("returns")
        )
        centroids = checkpoint(
            _drop_constant_profiles(
                members.groupBy(col("regions")[0].alias("region")).agg(
                    vector_sum.alias("returns")
                )
            )
        )
    return centroids


def _estimate_regions_to_search(
    candidates: DataFrame,
    sample_queries: DataFrame,
    centroids: DataFrame,
    k: int,
    recall: float,
    tolerance: float,
) -> int:
    """Estimate how many regions must be searched to reach the target ``recall`` on ``sample_queries``.

    A peer is relevant if it is within ``tolerance`` of the ``k``-th best correlation or better. Relevant
    peers are taken from each query's top matches, found in one linear scan of all profiles.
    """
    queries_pdf = sample_queries.toPandas()
    n_top_peers = 4 * k

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = kernels.find_top_peers(queries_pdf, batch, n_top_peers)
            yield pairs.assign(
                home=pairs["peer"].map(batch.set_index("ticker")["regions"].str[0])
            )

    pairs = candidates.mapInPandas(
        search_batches, "ticker string, peer string, correlation double, home int"
    )
    top_peers = top_k_per_group(
        pairs, ["ticker"], [desc("correlation"), "peer"], n_top_peers
    )
    threshold = (
        F.min(when(col("place") <= k, col("correlation"))).over(
            Window.partitionBy("ticker")
        )
        - tolerance
    )
    relevant_peers = top_peers.withColumn("bar", threshold).where(
        col("correlation") >= col("bar")
    )
    peer_regions = relevant_peers.groupBy("ticker").agg(
        collect_list("home").alias("homes")
    )
    search_depths = F.slice(
        sort_array(
            transform("homes", lambda region: array_position("regions", region))
        ),
        1,
        k,
    )
    query_regions = peer_regions.join(
        _with_nearest_regions(sample_queries, centroids, centroids.count()), "ticker"
    )
    return math.ceil(
        query_regions.select(explode(search_depths).alias("depth"))
        .agg(percentile("depth", recall))
        .first()[0]
    )


def _with_nearest_regions(
    profiles: DataFrame, centroids: DataFrame, n_regions: int
) -> DataFrame:
    """Add the ``n_regions`` nearest ``regions`` in order, using tiles if the centroids are too large to broadcast."""
    if not fits_broadcast(centroids):
        # Tiled search excludes self-matches, so prefix the centroid IDs to avoid collisions with real tickers.
        centroid_profiles = centroids.select(
            concat(lit("\0"), "region").alias("ticker"), "returns"
        )
        search_inputs = (
            df.withColumn("cell", lit(0)) for df in (profiles, centroid_profiles)
        )
        nearest_centroids = _top_k_peers(
            _find_peers_in_cells(*search_inputs, n_regions, TILE_SIZE),
            ["ticker"],
            n_regions,
        )
        regions = collect_ordered(substr("peer", lit(2)).cast("int"), col("place"))
        return profiles.join(
            nearest_centroids.groupBy("ticker").agg(regions.alias("regions")), "ticker"
        )

    centroids_pdf = centroids.toPandas().sort_values("region")
    index = centroids_pdf["region"].to_numpy(), kernels.normalize_profiles(
        centroids_pdf["returns"]
    )
    broadcast_index = profiles.sparkSession.sparkContext.broadcast(index)

    @pandas_udf("array<int>")
    def find_nearest_regions(returns: pd.Series) -> pd.Series:
        regions, centroid_vectors = broadcast_index.value
        return pd.Series(
            list(
                regions[
                    kernels.top_k_correlations(
                        kernels.normalize_profiles(returns), centroid_vectors, n_regions
                    )[0]
                ]
            )
        )

    return profiles.withColumn("regions", find_nearest_regions("returns"))
