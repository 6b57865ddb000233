"""Tests for SimHash and its covering-mask search against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from quotemill.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.markets import create_df


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[n : n + 4]), 42)
        for n in range(max(len(words) - 3, bool(words)))
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def test_masks_cover_every_four_bit_difference():
    bit_flips = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], 4)],
        np.uint64,
    )
    masks = covering_masks(2**64 - 1, 4)
    assert np.any([bit_flips & np.uint64(mask) == 0 for mask in masks], axis=0).all()
    assert len(masks) == 31 and min(mask.bit_count() for mask in masks) == 32


@pytest.mark.parametrize(
    ("radius", "bucket_limit"), [(0, 1000), (4, 1000), (4, 40), (2, 4)]
)
def test_components_match_brute_force_even_with_bucket_overflow(
    spark, settings, radius, bucket_limit
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    rng = random.Random(radius)
    center = rng.getrandbits(64)
    sparse_cluster = {
        center ^ sum(1 << bit for bit in rng.sample(range(44, 64), rng.randint(0, 9)))
        for _ in range(500)
    }
    dense_cluster = {~center % 2**64 ^ low_bits for low_bits in range(128)}
    fingerprints = [
        to_signed_int64(value)
        for value in sparse_cluster
        | dense_cluster
        | {rng.getrandbits(64) for _ in range(200)}
    ]
    edges = collect_rows(
        find_near_duplicate_edges(
            create_df(spark, "fingerprint long", zip(fingerprints)),
            radius,
            bucket_limit,
        )
    )
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected_edges
    )


def test_groups_near_duplicates_transitively(spark):
    words = generate_text(1, 700).split()
    texts = [" ".join(words[shift : shift + 400]) for shift in range(0, 300, 3)] + [
        generate_text(n) for n in range(2, 30)
    ] * 2
    random.Random(0).shuffle(texts)
    fingerprints = list(map(fingerprint, texts))
    expected_edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    component_ids = find_connected_components(range(len(texts)), expected_edges)
    assert any(
        hamming_distance(fingerprints[n], fingerprints[component_ids[n]]) > 4
        for n in component_ids
    )
    docs = create_documents_df(spark, texts)
    assert_rows_equal(
        near_duplicate_groups(docs),
        [(n, fingerprints[n], component_ids[n]) for n in component_ids],
    )
    assert_rows_equal(
        drop_near_duplicates(docs), [(n, texts[n]) for n in set(component_ids.values())]
    )


@pytest.mark.usefixtures("no_broadcast")
def test_handles_edge_cases(spark):
    group_ids = [1, 1, 1, 4, 1, 4, 5, 5, 6, 6, -(2**62)]
    expected = [
        (doc_id, fingerprint(text), group_id)
        for (doc_id, text), group_id in zip(EDGE_CASE_ROWS, group_ids, strict=True)
    ]
    docs = create_edge_case_documents_df(spark)
    assert_rows_equal(near_duplicate_groups(docs), expected)
    assert_rows_equal(
        drop_near_duplicates(docs), [collect_rows(docs)[n] for n in (0, 5, 6, 8, 9, 10)]
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
