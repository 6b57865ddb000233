"""Tests for benchmark decontamination against a brute-force n-gram search. Benchmark items are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.aho_corasick import Automaton
from quotemill.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.markets import create_df

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(rows, items, window=13):
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item_words in (
            (item_id, split_words(item_text))
            for item_id, item_text in items
            if split_words(item_text)
        ):
            width = min(window, len(item_words))
            ngrams = {
                tuple(item_words[start : start + width])
                for start in range(len(item_words) - width + 1)
            }
            for start in range(len(words)):
                if tuple(words[start : start + width]) in ngrams:
                    matched_positions.update(range(start, start + width))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=7), max_size=12),
    st.integers(0, 400),
)
def test_automaton_reports_each_match_once(patterns, n_symbols):
    text = random.Random(n_symbols).choices([1, 2, 3, 4], [6, 3, 2, 1], k=n_symbols)
    lengths = np.array([len(pattern) for pattern in patterns], np.int64)
    automaton = Automaton(
        np.array(sum(patterns, []), np.int32), lengths.cumsum() - lengths, lengths
    )
    matches = [
        match
        for batch in automaton.matches(np.array(text, np.int32))
        for match in zip(*batch)
    ]
    candidates = (
        (end, length)
        for end in range(n_symbols + 1)
        for length in range(1, min(end, 7) + 1)
    )
    assert sorted(matches) == [
        (end, length)
        for end, length in candidates
        if text[end - length : end] in patterns
    ]


@pytest.mark.parametrize(
    ("window", "automaton_bytes"), [(13, 10**6), (13, 400), (6, 10**6), (1, 10**6)]
)
def test_overlapping_ngrams_match_brute_force_on_small_vocabulary(
    spark, window, automaton_bytes
):
    rng = random.Random(window)

    def generate_random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "aa"]) + rng.choice([" ", ", ", "_"])
            for _ in range(n_words)
        )

    items = [(n, generate_random_text(rng.randint(5, 30))) for n in range(20)]
    texts = [generate_random_text(3 * n) for n in range(80)]
    options = {"window_words": window, "automaton_bytes": automaton_bytes}
    result = find_contamination(
        create_documents_df(spark, texts),
        create_df(spark, ITEMS_SCHEMA, items),
        **options,
    )
    assert_rows_equal(
        result.drop("spans"), brute_force_contamination(enumerate(texts), items, window)
    )


def test_spans_index_original_text_and_ngrams_do_not_cross_fields(spark):
    benchmark = create_df(
        spark,
        "item_id string, question string, answer string",
        [("q", "Où est 𠮷?", "In the garden")],
    )
    text = "𠮷É… — OÙ? No: Où -- EST\n𠮷! Surely (in  THE_garden)."
    result = find_contamination(
        create_documents_df(spark, [text]), benchmark, fields=["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in result.spans] == [
        "Où -- EST\n𠮷",
        "in  THE_garden",
    ]


def test_drops_document_when_at_least_five_percent_of_words_match(spark):
    item = generate_text(1, 13)
    texts = [
        f"{item} {generate_text(2, 247)}",
        f"{item} {generate_text(2, 248)}",
        item.rsplit(" ", 1)[0],
        f"x{item}",
    ]
    decontaminated = drop_contaminated(
        create_documents_df(spark, texts), create_df(spark, ITEMS_SCHEMA, [(1, item)])
    )
    assert_rows_equal(decontaminated, list(enumerate(texts))[1:])


def test_ngrams_do_not_cross_rows_and_suffixes_are_not_treated_as_short_items(spark):
    words = [f"w{n}" for n in range(40)]
    items = [
        (n, " ".join(words[start:end]))
        for n, (start, end) in enumerate([(0, 20), (20, 40), (37, 40), (38, 40)])
    ]
    texts = [
        " ".join(words[start:end])
        for start, end in [(0, 10), (10, 20), (8, 32), (37, 38), (38, 40), (28, 40)]
    ]
    result = find_contamination(
        create_documents_df(spark, texts).coalesce(1),
        create_df(spark, ITEMS_SCHEMA, items),
    )
    assert_rows_equal(
        result.drop("spans"), brute_force_contamination(enumerate(texts), items)
    )
    assert_rows_equal(
        result.filter("n_hit > 0").select("doc_id", "items"),
        [(4, ["3"]), (5, ["2", "3"])],
    )


def test_multi_megabyte_benchmark_uses_single_pass_without_shuffle(spark):
    items = [(n, generate_text(n, 500)) for n in range(2000)]
    result = find_contamination(
        create_documents_df(spark, [items[0][1], generate_text(9999), items[-1][1]]),
        create_df(spark, ITEMS_SCHEMA, items),
    )
    plan = get_physical_plan(result)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert_rows_equal(
        result.select("doc_id", "n_hit", "items"),
        [(0, 500, ["0"]), (1, 0, []), (2, 500, ["1999"])],
    )


def test_handles_edge_cases_and_empty_input(spark):
    items = [
        (1, None),
        (2, "?!"),
        (None, "one"),
        (10, generate_text(2, 40)),
        (10, generate_text(2, 40)),
        (9, generate_text(2, 14)),
    ]
    items.append((3, LONG_TEXT[-300:]))
    docs = create_edge_case_documents_df(spark)
    benchmark = create_df(spark, ITEMS_SCHEMA, items)
    expected = list(brute_force_contamination(EDGE_CASE_ROWS, items))
    assert_rows_equal(find_contamination(docs, benchmark).drop("spans"), expected)
    assert_rows_equal(
        drop_contaminated(docs, benchmark),
        [
            row
            for row, (*_, contaminated) in zip(collect_rows(docs), expected)
            if not contaminated
        ],
    )
    assert_rows_equal(drop_contaminated(docs, create_df(spark, ITEMS_SCHEMA, [])), docs)
    assert find_contamination(create_documents_df(spark, []), benchmark).isEmpty()
