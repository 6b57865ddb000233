"""Find and cluster companies with similar yearly trends.

Trend signatures are points on a grid of integer percentages. Companies are first grouped by grid
cell, and each cell is joined to its neighbours, which avoids a pairwise self-join of companies.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, try_add

from quotemill.operators.graph import with_component
from quotemill.operators.quotes import TREND_YEARS
from quotemill.skew import join_lookup, with_group_totals
from quotemill.sources.scratch import checkpoint


def near_trend_peers(
    signatures: DataFrame, n_years: int = len(TREND_YEARS), tolerance: int = 1
) -> DataFrame:
    """Count each company's peers with an identical trend, and those within ``tolerance`` in every year."""
    companies = checkpoint(signatures.select("name", "signature"))
    peer_counts = (
        _join_adjacent_cells(_cells(companies), n_years, tolerance)
        .groupBy("signature")
        .agg(
            (F.max("size") - 1).alias("n_same"),
            (F.sum("other_size") - 1).alias("n_near"),
        )
    )
    return join_lookup(companies, checkpoint(peer_counts), ["signature"]).select(
        "name", *peer_counts.columns
    )


def near_trend_clusters(
    signatures: DataFrame, n_years: int = len(TREND_YEARS), tolerance: int = 1
) -> DataFrame:
    """Group companies into connected components of similar trends, labelling each ``cluster`` by its lowest name."""
    companies = checkpoint(signatures.select("name", "signature"))
    cells = checkpoint(_cells(companies))
    edges = _join_adjacent_cells(cells, n_years, tolerance).select(
        "first_name", "other_first_name"
    )
    clusters = with_group_totals(
        with_component(cells, "first_name", edges, "cluster"),
        ["cluster"],
        spread="signature",
        n_companies=(F.sum, col("size")),
    ).select("signature", "cluster", "n_companies")
    return join_lookup(companies, checkpoint(clusters), ["signature"]).drop("signature")


def _cells(companies: DataFrame) -> DataFrame:
    return companies.groupBy("signature").agg(
        count("*").alias("size"), F.min("name").alias("first_name")
    )


def _join_adjacent_cells(cells: DataFrame, n_years: int, tolerance: int) -> DataFrame:
    """Join each cell to itself and its non-empty neighbours, adding their columns as ``other_*``."""
    offsets = [
        list(offset)
        for offset in itertools.product(
            range(-tolerance, tolerance + 1), repeat=n_years
        )
    ]
    neighbour_signature = array(
        *[try_add(col("signature")[i], col("step")[i]) for i in range(n_years)]
    )
    neighbours = cells.toDF(*[f"other_{name}" for name in cells.columns])
    candidates = cells.withColumn("step", explode(lit(offsets))).withColumn(
        "other_signature", neighbour_signature
    )
    return candidates.join(neighbours, "other_signature")
