"""Tests that compare token IDs and counts with the tokenizers library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotemill.llm import token_ids
from quotemill.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from quotemill.llm.token_counts import count_by_chunks, count_tokens
from quotemill.llm.tokenizer_files import resolve_tokenizer_path
from quotemill.llm.transducer import Transducer, read_word_level_spec
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)

# Whitespace, contractions, combining marks, letters with unusual lowercase mappings, and special tokens.
EDGE_CASE_CHARS = [
    *"  \n\t\0\x1c\x85\xa0\u2028\u3000",
    *"'''stmdrvelLSaé.!_=7½İΣẞ𠮷😀",
    *"\u0301\u0323\u1100\u1161\u212b",
]
EDGE_CASE_CHARS += [
    "ing",
    "the",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
]
TEXTS_STRATEGY = st.lists(
    st.text() | st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=60).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def library():
    tokenizers = {
        name: Tokenizer.from_file(resolve_tokenizer_path(name))
        for name in (COUNTING_TOKENIZER, PACKING_TOKENIZER)
    }
    return lambda name, texts: [
        encoding.ids
        for encoding in tokenizers[name].encode_batch(texts, add_special_tokens=False)
    ]


@pytest.fixture(scope="module")
def transducer():
    return Transducer(read_word_level_spec(resolve_tokenizer_path(COUNTING_TOKENIZER)))


@pytest.fixture(scope="module")
def encode():
    encoder = token_ids.WordEncoder(
        token_ids.read_byte_level_spec(resolve_tokenizer_path(PACKING_TOKENIZER))
    )

    def encode_texts(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]

    return encode_texts


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS_STRATEGY, chunk_bytes=st.sampled_from([1, 2, 5, 32]))
def test_token_counts_are_independent_of_chunk_boundaries(
    library, transducer, texts, chunk_bytes
):
    expected = list(map(len, library(COUNTING_TOKENIZER, texts)))
    assert count_by_chunks(transducer, texts, chunk_bytes).tolist() == expected


def test_token_counts_match_library_for_long_words_and_random_unicode(
    library, transducer
):
    rng = random.Random(1)
    characters = [
        chr(code_point)
        for code_point in (
            *range(0x600),
            *range(0x600, 0xD800, 23),
            *range(0xE000, 0x20000, 23),
        )
    ]
    texts = [
        "x" + "a" * 20_001,
        "ha" * 9000 + "h",
        "=" * 30_000,
        "".join(rng.choices("acgt", k=30_000)),
    ]
    texts += ["".join(rng.sample(characters, 200)) for _ in range(100)]
    transducer.clear()
    assert count_by_chunks(transducer, texts).tolist() == list(
        map(len, library(COUNTING_TOKENIZER, texts))
    )


def test_count_tokens_handles_edge_case_rows_and_empty_input(spark, library):
    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    encoded = zip(EDGE_CASE_ROWS, texts, library(COUNTING_TOKENIZER, texts))
    expected = [
        (doc_id, len(text.encode()), len(ids)) for (doc_id, _), text, ids in encoded
    ]
    assert_rows_equal(
        count_tokens(create_edge_case_documents_df(spark), path), expected
    )
    assert count_tokens(create_documents_df(spark, []), path).isEmpty()


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(library, encode, texts):
    assert encode(texts) == library(PACKING_TOKENIZER, texts)


def test_token_ids_are_correct_when_word_cache_is_full(library, encode, monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_REMEMBERED_WORDS", 50)
    for texts in (
        [generate_text(1), " " * 100_000 + "x"],
        [generate_text(2), generate_text(1)],
        ["a" * 100_000],
    ):
        assert encode(texts) == library(PACKING_TOKENIZER, texts)


def test_spec_readers_reject_incompatible_tokenizers():
    with pytest.raises(ValueError, match="word ends"):
        read_word_level_spec(resolve_tokenizer_path(PACKING_TOKENIZER))
    with pytest.raises(ValueError, match="byte-level"):
        token_ids.read_byte_level_spec(resolve_tokenizer_path(COUNTING_TOKENIZER))
