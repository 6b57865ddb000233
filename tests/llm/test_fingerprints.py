"""Tests for scaled sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import col, lit

from quotemill.llm.fingerprints import (
    ScaledSketch,
    compare_texts,
    fingerprint_documents,
)
from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.markets import create_df

SKETCHER = ScaledSketch()
EVERYTHING = ScaledSketch(fraction=1)


def shingles(text):
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def compute_pair_metric(spark, pairs, sketcher, metric):
    results = compare_texts(
        create_df(spark, "text string, other string", pairs), ["other"], sketcher
    )
    return [value for (value,) in collect_rows(results.select(col("other")[metric]))]


def test_full_sketch_gives_exact_similarities(spark):
    pairs = [
        (generate_text(1, 40), f"{generate_text(2)} {generate_text(1, 25).upper()}"),
        ("a b c d e " * 9, "a\tb\nc  d e"),
        ("a b", "a b c"),
    ]
    shingle_sets = [(shingles(left), shingles(right)) for left, right in pairs]
    assert compute_pair_metric(spark, pairs, EVERYTHING, "containment") == [
        len(a & b) / len(a) for a, b in shingle_sets
    ]
    assert compute_pair_metric(spark, pairs, EVERYTHING, "resemblance") == [
        len(a & b) / len(a | b) for a, b in shingle_sets
    ]


def test_sketch_keeps_all_hashes_below_threshold(spark):
    text = col("text")
    sampled_hashes, all_hashes = (
        create_documents_df(spark, [generate_text(3, 8000)])
        .select(SKETCHER.of(text), EVERYTHING.of(text))
        .first()
    )
    assert sampled_hashes == [value for value in all_hashes if value < 2**60]
    assert len(sampled_hashes) == pytest.approx(1000, rel=0.1)


def test_containment_detects_passage_in_100x_longer_text(spark):
    passage = generate_text(4, 600)
    long_text = f"{generate_text(5, 30_000)} {passage} {generate_text(6, 30_000)}"
    pairs = [
        (passage, long_text),
        (f"{passage} {generate_text(7, 600)}", long_text),
        (long_text, passage),
        (generate_text(8, 600), long_text),
        ("", long_text),
    ]
    estimates = compute_pair_metric(spark, pairs, SKETCHER, "containment")
    assert estimates == [
        1.0,
        pytest.approx(0.5, abs=0.12),
        pytest.approx(0.01, abs=0.004),
        0.0,
        None,
    ]


def test_merged_sketches_of_overlapping_chunks_equal_document_sketch(spark):
    words = generate_text(9, 400).split()
    chunk_sketches = [
        SKETCHER.of(lit(" ".join(chunk)))
        for chunk in (words[:5], words[1:200], words[196:], [])
    ]
    document_sketch = SKETCHER.of(col("text"))
    assert (
        create_documents_df(spark, [" ".join(words)])
        .select(SKETCHER.merge(*chunk_sketches) == document_sketch)
        .first()[0]
    )


def test_short_texts_match_only_when_equal_after_normalization(spark):
    pairs = [("one", "ONE"), ("one", "two"), (None, " "), ("one", "")]
    assert compute_pair_metric(spark, pairs, SKETCHER, "resemblance") == [
        1.0,
        0.0,
        1.0,
        0.0,
    ]


def test_handles_edge_cases_and_empty_input(spark):
    fingerprinted = fingerprint_documents(create_edge_case_documents_df(spark))
    ids, _, fingerprints = zip(*collect_rows(fingerprinted))
    assert list(ids) == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        0,
        3,
        0,
        3,
        6,
        6,
        8,
        9,
        10,
    ]
    assert fingerprints[0] == "[]"
    assert fingerprint_documents(create_documents_df(spark, [])).isEmpty()


def test_sketching_uses_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(
        fingerprint_documents(
            spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
        )
    )
    assert plan.count("split(") == 1
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
