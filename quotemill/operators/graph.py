"""Graph algorithms whose iteration count grows logarithmically with path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    stack,
    when,
)

from quotemill.functions.aggregates import has_multiple_values
from quotemill.operators import kernels
from quotemill.skew import join_lookup, with_group_totals
from quotemill.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's minimum node ID.

    ``edges`` is an undirected edge list with two columns, both strings or both numeric. The minimum
    node of each component is omitted from the result; :func:`with_component` fills it in.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the edge count. Between iterations, each task
    contracts the paths within its own edge batches to speed up convergence.
    """
    contracted = _contract_edges(edges)
    while not _is_star_forest(contracted):
        contracted = _contract_edges(_small_star(_large_star(contracted)))
    return contracted.distinct().toDF("node", "component")


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum node ID in the connected component of each ``node_col`` value."""
    joined = df.join(
        connected_components(edges).toDF(node_col, output_col), node_col, "left"
    )
    return joined.select(*df.columns, coalesce(output_col, node_col).alias(output_col))


def edges_within(df: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Build an edge from each node to its group's minimum node, connecting the group without generating all pairs."""
    return with_group_totals(
        df, [group_col], spread=node_col, _lowest=(F.min, col(node_col))
    ).select(node_col, "_lowest")


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``target`` to find its terminal node (``end``) and path length (``n_steps``).

    Both are null if the path leads to a cycle. Uses pointer jumping, so each iteration doubles the
    distance covered. Every suffix of a terminating path is a shorter terminating path, so once an
    iteration resolves no new paths, all remaining paths lead to cycles.
    """
    paths = materialize(
        pointers.select(
            "node", "target", lit(1).alias("n_steps"), lit(False).alias("ended")
        )
    )
    n_unresolved = paths.count()
    while n_unresolved:
        paths = materialize(_double_paths(paths))
        prev_n_unresolved = n_unresolved
        n_unresolved = paths.where(~col("ended")).count()
        if n_unresolved == prev_n_unresolved:
            break
    end, n_steps = (when(col("ended"), col(name)) for name in ("target", "n_steps"))
    return paths.select("node", end.alias("end"), n_steps.alias("n_steps"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each batch of edges, preserving connectivity, and materialize them as (``high``, ``low``) pairs."""
    oriented = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    oriented = oriented.where(col("high") != col("low")).distinct()
    return materialize(oriented.mapInPandas(kernels.local_stars, oriented.schema))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    adjacency = with_group_totals(
        _symmetrize_edges(edges),
        ["node"],
        spread="neighbour",
        lowest=(F.min, col("neighbour")),
    )
    larger_neighbours = adjacency.where(col("neighbour") > col("node"))
    return larger_neighbours.select(
        col("neighbour").alias("high"), least("node", "lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    adjacency = with_group_totals(
        edges, ["high"], spread="low", lowest=(F.min, col("low"))
    )
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return adjacency.select(source_node.alias("moved"), "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    has_smaller = bool_or(col("neighbour") < col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_smaller & has_multiple_values(col("neighbour"))).alias("unsettled"))
    )
    return nodes.where("unsettled").isEmpty()


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its target."""
    next_paths = paths.toDF("target", "next_target", "next_steps", "next_ended")
    extended = join_lookup(
        paths.where(~col("ended")), next_paths, ["target"], "left"
    ).select(
        "node",
        coalesce("next_target", "target").alias("target"),
        (col("n_steps") + coalesce("next_steps", lit(0))).alias("n_steps"),
        coalesce("next_ended", lit(True)).alias("ended"),
    )
    return paths.where("ended").unionByName(extended)
