"""Byte-level BPE encoding with a per-worker cache to avoid re-encoding repeated words."""

import json
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from quotemill.llm.batches import unflatten_bytes, flatten_bytes
from quotemill.llm.tokenizer_files import special_token_pattern, token_to_bytes

MAX_REMEMBERED_WORDS = 2**18

# Pre-tokenization regex that every byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LONG_WORD_BYTES = 256
# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def read_byte_level_spec(path: str) -> str:
    """Read a ``tokenizers`` file and validate that :class:`WordEncoder` supports it."""
    text = Path(path).read_text(encoding="utf-8")
    spec = json.loads(text)
    pre_tokenizer = spec["pre_tokenizer"] or {}
    splits_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    tokens_span_words = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in spec["added_tokens"]
    )
    if (
        spec["normalizer"]
        or tokens_span_words
        or not splits_words
        or spec["model"]["type"] != "BPE"
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    merge_ids = [
        spec["model"]["vocab"][left + right] for left, right in spec["model"]["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)):
        raise ValueError(f"The ids of {path} do not follow the order of its merges.")
    return text


class WordEncoder:
    """Caching encoder that produces the same ids as tokenizing whole texts, several times faster.

    A byte-level tokenizer never merges a space with a preceding visible character. Texts are split into
    words at these boundaries, and only words missing from the worker's cache are encoded. Short words
    without special tokens are encoded by ``tiktoken`` with the same vocabulary, as it is faster for them.
    """

    def __init__(self, spec: str):
        self._spec, parsed = spec, json.loads(spec)
        ranks = {
            token_to_bytes(token): token_id
            for token, token_id in parsed["model"]["vocab"].items()
        }
        self._quick = tiktoken.Encoding(
            "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._specials = special_token_pattern(parsed).pattern
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        data, offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, unflatten_bytes(data, boundaries)]
        ).dictionary_encode()
        ids_by_word = pa.concat_arrays(
            [self._ids, self._encode_words(dict_encoded.dictionary[n_cached:])]
        )
        ids, word_offsets = flatten_bytes(
            ids_by_word.take(dict_encoded.indices[n_cached:])
        )
        # Frequent words tend to appear early, so keep the earliest entries in the cache.
        self._words, self._ids = (
            dict_encoded.dictionary[:MAX_REMEMBERED_WORDS],
            ids_by_word[:MAX_REMEMBERED_WORDS],
        )
        return ids.view("<u4"), word_offsets[np.searchsorted(boundaries, offsets)] // 4

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._spec)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.large_string())
        is_long = pc.greater(pc.binary_length(words), _LONG_WORD_BYTES)
        fallback_mask = pc.or_(is_long, pc.match_substring_regex(words, self._specials))
        encode_fast = self._quick.encode_ordinary
        ids = [
            (
                self._general.encode(word, add_special_tokens=False).ids
                if needs_fallback
                else encode_fast(word)
            )
            for word, needs_fallback in zip(
                np.asarray(words), np.asarray(fallback_mask).tolist()
            )
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), "<u4")
        return unflatten_bytes(
            flat_ids.view(np.uint8), 4 * np.cumsum([0, *map(len, ids)])
        )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces guaranteed to follow a visible character."""
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_byte = data[spaces - 1]
    second_prev_byte = data[spaces - 2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~np.isin(second_prev_byte, _WIDE_SPACE_BYTES)
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
