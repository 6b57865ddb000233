"""Tests for graph algorithms (chains, cycles and hubs against brute force) and company entity resolution."""

import itertools
import random

import pytest

from quotemill.operators import companies, graph, identity
from tests.compare import assert_rows_equal
from tests.markets import (
    create_market_df,
    make_listing,
    make_listing_upsert,
    make_yearly_quotes,
    create_df,
)


@pytest.mark.parametrize("edges_per_batch", [3, 10_000])
def test_connected_components_match_brute_force(spark, settings, edges_per_batch):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    rng = random.Random(3)
    chain = list(itertools.pairwise(rng.sample(range(100), 100)))
    hub = [(150, spoke) for spoke in range(100, 200)]
    sparse = [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    edges = chain + hub + sparse + sparse[:5]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert_rows_equal(
        graph.connected_components(create_df(spark, "a int, b int", edges)), expected
    )


def test_resolve_pointer_chains_matches_sequential_traversal(spark):
    chain = {node: node + 1 for node in range(33)}
    pointers = {**chain, 40: 40, 41: 42, 42: 43, 43: 41, 44: 41, 45: 44, 46: 5}
    expected = []
    for node, target in pointers.items():
        hops = 1
        while target in pointers and hops <= len(pointers):
            target, hops = pointers[target], hops + 1
        expected.append(
            (node, None, None) if target in pointers else (node, target, hops)
        )
    assert_rows_equal(
        graph.resolve_pointer_chains(
            create_df(spark, "node int, target int", pointers.items())
        ),
        expected,
    )


def test_fuzzy_name_match_requires_shared_ticker(spark):
    names = [
        ("A", "ACME MINING, INC."),
        ("A.B", "ACME MINING, INC."),
        ("C", "Acme Mining Incorporated "),
    ]
    names += [
        ("D", "ACME DINING, INC."),
        ("E", "AB CO"),
        ("E", "AC CO"),
        ("F", ""),
        ("F", None),
    ]
    stocks = create_market_df(spark, "stocks", [make_listing(*pair) for pair in names])
    changes = [
        make_listing_upsert(1, "2016-01-01", "A", name="ACME MINNIG INC"),
        make_listing_upsert(2, "2017-01-01", "A", name="ZENITH"),
    ]
    matches = identity.match_company_names(
        stocks, create_market_df(spark, "listing_changes", changes)
    )
    variants = ["ACME MINING, INC.", "Acme Mining Incorporated ", "ACME MINNIG INC"]
    unmatched = ["ACME DINING, INC.", "AB CO", "AC CO", "ZENITH"]
    assert_rows_equal(
        matches,
        [(name, variants[0], 3) for name in variants]
        + [(name, name, 1) for name in unmatched],
    )


def test_trend_groups_deduplicate_company_name_variants(spark):
    stocks = create_market_df(
        spark,
        "stocks",
        [
            make_listing("A", "ACME CO"),
            make_listing("A", "Acme Co."),
            make_listing("B", None),
        ],
    )
    prices = create_market_df(
        spark,
        "prices",
        make_yearly_quotes("A", 1, 2, 3) + make_yearly_quotes("B", 4, 5, 6),
    )
    matches = identity.match_company_names(
        stocks, create_market_df(spark, "listing_changes", [])
    )
    groups = companies.same_trend_groups(
        prices, identity.with_canonical_names(stocks, matches), min_size=1
    )
    assert_rows_equal(groups.select("companies"), [("ACME CO",), ("",)])
