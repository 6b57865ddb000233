"""Tests for sequence packing: comparison with a per-piece best-fit-decreasing reference, and a round trip."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotemill.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_slots,
)
from quotemill.llm.queries import PACKING_TOKENIZER
from quotemill.llm.tokenizer_files import resolve_tokenizer_path
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    with_conflicting_columns,
)
from tests.markets import create_df

PIECES_SCHEMA = "doc_id long, piece int, length long"


def best_fit_decreasing(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    return sorted(bin_loads)


def get_sequence_lengths(placements):
    """Return the sorted sequence lengths, asserting consecutive IDs from 0 and no gaps or overlaps between pieces."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (
            slots.first_sequence + row,
            slots.first_offset + column * slots.length,
            slots.length,
        )
        for slots in plan_slots(histogram, 24)
        for row, column in (
            divmod(slot, slots.per_sequence)
            for slot in range(slots.end_rank - slots.first_rank)
        )
    ]
    assert Counter(length for _, _, length in placements) == histogram
    assert get_sequence_lengths(placements) == best_fit_decreasing(
        Counter(histogram).elements(), 24
    )


def test_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(1)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(10**10) for length in range(1, 1025)}, 1024
            )
        )
        < 5000
    )


def test_packing_matches_best_fit_decreasing_regardless_of_row_order(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lengths = [random.Random(n).randint(1, 64) if n % 2 else 20 for n in range(1500)]
    pieces = with_conflicting_columns(
        create_df(
            spark, PIECES_SCHEMA, [(n, 0, length) for n, length in enumerate(lengths)]
        )
    )
    packed = pack_pieces(pieces, 64)
    assert get_sequence_lengths(
        collect_rows(packed.select("sequence_id", "offset", "length"))
    ) == best_fit_decreasing(lengths, 64)
    assert_rows_equal(
        packed.drop("sequence_id", "offset"), pieces.drop("sequence_id", "offset")
    )
    assert_rows_equal(pack_pieces(pieces.repartition(5), 64), packed)


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 64"):
        pack_pieces(create_df(spark, PIECES_SCHEMA, [(1, 0, 5), (2, 0, length)]), 64)


def test_splits_only_documents_exceeding_capacity(spark):
    docs = create_documents_df(spark, [" the" * n_tokens for n_tokens in (7, 8, 15)])
    pieces = tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), capacity=8, end_id=2
    )
    assert_rows_equal(
        pieces.drop("ids"),
        [(0, 0, 0, 8), (1, 0, 0, 1), (1, 1, 1, 8), (2, 0, 0, 8), (2, 1, 8, 8)],
    )


def test_round_trips_edge_cases_and_handles_empty_input(spark):
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    expected = []
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in EDGE_CASE_ROWS:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected += [
            (doc_id, max(end - 500, 0), token_ids[max(end - 500, 0) : end])
            for end in range(len(token_ids), 0, -500)
        ]
    packed = pack_pieces(
        tokenize_and_split(create_edge_case_documents_df(spark), path, 500, 2), 500
    )
    sequences = {
        sequence_id: np.frombuffer(token_bytes, "<u4").tolist()
        for sequence_id, token_bytes, _ in collect_rows(assemble_sequences(packed))
    }
    unpacked = [
        (p.doc_id, p.start, sequences[p.sequence_id][p.offset : p.offset + p.length])
        for p in packed.collect()
    ]
    assert_rows_equal(unpacked, expected)
    assert max(map(len, sequences.values())) == 500
    assert pack_pieces(
        tokenize_and_split(create_documents_df(spark, []), path, 500, 2), 500
    ).isEmpty()
