"""Compile a word-level BPE tokenizer into a deterministic transducer from bytes to token counts.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is (Berglund, Martens
and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). A partial word can have several candidate
tokenizations. Each is stored as a ``Reading``: the byte prefix of its incomplete token, a bitmask of the
allowed completions, and its token count relative to the shortest candidate. A state is a set of candidates,
and a transition emits their minimum token count.

UTF-8 decoding, lowercasing and word splitting are encoded in the same states. The transition table is
finite and compiled lazily: each transition is added the first time an input reaches it.
"""

import json
import unicodedata
from bisect import bisect_left
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, normalizers

from quotemill.llm.tokenizer_files import special_token_pattern, token_to_bytes

START_STATE = 0
# Sentinel bytes for a special token and for the end of a word or text. Neither occurs in valid UTF-8.
SPECIAL, END = b"\xfe", b"\xff"

# The only normalization and pre-tokenization pipeline that the transducer supports.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_TOKENIZER_STEPS = [
    ("NFC", None),
    ("Replace", r"\s+"),
    ("Lowercase", None),
    ("Split", _WORD_PATTERN),
    ("ByteLevel", None),
]

_NEVER = np.iinfo(np.int32).max
_COUNT_BITS = 16
_BETWEEN_WORDS = ("", ())

Reading = tuple[bytes, int, int]
Word = tuple[str, tuple[Reading, ...]]


def read_word_level_spec(path: str) -> str:
    """Read a ``tokenizers`` JSON file and validate that :class:`Transducer` supports it."""
    text = Path(path).read_text(encoding="utf-8")
    spec = json.loads(text)
    steps = (spec["normalizer"] or {}).get("normalizers", []) + (
        spec["pre_tokenizer"] or {}
    ).get("pretokenizers", [])
    is_supported = [
        (step["type"], step.get("pattern", {}).get("Regex")) for step in steps
    ] == _TOKENIZER_STEPS
    if not is_supported or not spec["model"].get("end_of_word_suffix"):
        raise ValueError(f"{path} is not a lower-casing BPE tokenizer with word ends.")
    return text


class _Vocabulary:
    """BPE tokens sorted by bytes. A set of tokens with a common prefix is a bitmask offset to the first match."""

    def __init__(self, model: dict):
        suffix = model["end_of_word_suffix"]

        def to_bytes(token: str) -> bytes:
            return token_to_bytes(token.removesuffix(suffix)) + END * token.endswith(
                suffix
            )

        sorted_tokens = sorted(model["vocab"], key=to_bytes)
        token_ids = {token: index for index, token in enumerate(sorted_tokens)}
        merges = [
            (token_ids[left], token_ids[right], token_ids[left + right])
            for left, right in model["merges"]
        ]
        self._tokens = [to_bytes(token) for token in sorted_tokens]
        self._lefts, self._rights, _ = np.array(merges).T.copy()
        self._made_by = {
            merged: (rank, left, right)
            for rank, (left, right, merged) in enumerate(merges)
        }
        left_edges = [
            (token, *part)
            for token in range(len(sorted_tokens))
            for part in self._edge(token, side=1)
        ]
        self._front_owners, self._front_parts, self._front_ends = np.array(
            left_edges
        ).T.copy()
        self._followers: dict[int, int] = {}
        self.any_token = 2 ** len(sorted_tokens) - 1

    def extend(self, candidates: tuple[Reading, ...], byte: bytes) -> list[Reading]:
        """Advance the candidates by ``byte``, which either extends the current token or starts a new one."""
        extended = []
        for prefix, allowed_mask, count in candidates:
            start = bisect_left(self._tokens, prefix)
            extended.append(self._narrowed(prefix + byte, allowed_mask, start, count))
            if byte != END and allowed_mask & 1 and self._tokens[start] == prefix:
                extended.append(
                    self._narrowed(byte, self._may_follow(start), 0, count + 1)
                )
        return [candidate for candidate in extended if candidate[1]]

    def _narrowed(
        self, prefix: bytes, allowed_mask: int, mask_offset: int, count: int
    ) -> Reading:
        start = bisect_left(self._tokens, prefix)
        end = bisect_left(self._tokens, prefix + END + END)
        return (
            prefix,
            (allowed_mask >> (start - mask_offset)) & ((1 << (end - start)) - 1),
            count,
        )

    def _may_follow(self, token: int) -> int:
        """Return a bitmask of tokens that can follow ``token`` with no cross-boundary merge before both are complete."""
        if token not in self._followers:
            merge_ranks = np.full(len(self._tokens), _NEVER + 1)
            for part, rank_limit in self._edge(token, side=2):
                ranks = np.flatnonzero(self._lefts[:rank_limit] == part)
                merge_ranks[self._rights[ranks]] = ranks
            is_compatible = np.ones(len(self._tokens), bool)
            is_compatible[
                self._front_owners[merge_ranks[self._front_parts] <= self._front_ends]
            ] = False
            self._followers[token] = int.from_bytes(
                np.packbits(is_compatible, bitorder="little"), "little"
            )
        return self._followers[token]

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Return the nodes along one side of the merge tree of ``token``, each with the rank of its parent merge."""
        parts = [(token, _NEVER)]
        while merge := self._made_by.get(parts[-1][0]):
            parts.append((merge[side], merge[0]))
        return parts


class Transducer:
    """A tokenizer's transition table. States are integer IDs, and every text starts in ``START_STATE``."""

    def __init__(self, spec: str):
        parsed_spec = json.loads(spec)
        tokenizer = Tokenizer.from_str(spec)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._vocabulary = _Vocabulary(parsed_spec["model"])
        self._specials = special_token_pattern(parsed_spec)
        self._characters: dict[str, list[tuple[str, str]]] = {}
        self.clear()

    def clear(self) -> None:
        """Reset the transition table. Each state gets a block of 16 cells per high nibble in use."""
        self._states = [(b"", _BETWEEN_WORDS)]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._blocks, self._cells, self._n_cells = (
            np.zeros(16, np.int32),
            np.full(16, -1),
            16,
        )

    def __len__(self) -> int:
        return len(self._states)

    def input_for(self, text: str) -> bytes:
        """Encode ``text`` as NFC-normalized UTF-8, replacing each special token with ``SPECIAL``."""
        return SPECIAL.join(
            _normalize_nfc(part).encode() for part in self._specials.split(text)
        )

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of ``chunks`` from its state in one vectorized batch; return final states and token counts."""
        counts = np.zeros(len(chunks), np.int64)
        for column in np.ascontiguousarray(chunks.T):
            cells = self._cells[
                self._blocks[states * 16 + (column >> 4)] + (column & 15)
            ]
            missing = np.flatnonzero(cells < 0)
            cells[missing] = list(
                map(self._cell, states[missing].tolist(), column[missing].tolist())
            )
            states = cells >> _COUNT_BITS
            counts += cells & (2**_COUNT_BITS - 1)
        return states, counts

    def run_one(self, state: int, chunk: bytes) -> tuple[int, int]:
        """Like :meth:`run` for a single chunk."""
        total = 0
        for byte in chunk:
            state, count = divmod(self._cell(state, byte), 2**_COUNT_BITS)
            total += count
        return state, total

    def _cell(self, state: int, byte: int) -> int:
        """Return a transition's target state and token count as a packed integer, compiling it on first use."""
        slot = state * 16 + (byte >> 4)
        if not self._blocks.item(slot):
            self._blocks[slot], self._n_cells = self._n_cells, self._n_cells + 16
            self._cells = _ensure_capacity(self._cells, self._n_cells, -1)
        cell_index = self._blocks.item(slot) + (byte & 15)
        if self._cells.item(cell_index) < 0:
            target, count = self._after_byte(*self._states[state], bytes([byte]))
            target_id = self._numbers.setdefault(target, len(self._states))
            if target_id == len(self._states):
                self._states.append(target)
                self._blocks = _ensure_capacity(self._blocks, 16 * len(self._states), 0)
            self._cells[cell_index] = target_id << _COUNT_BITS | count
        return self._cells.item(cell_index)

    def _after_byte(
        self, undecoded: bytes, word: Word, byte: bytes
    ) -> tuple[tuple[bytes, Word], int]:
        if byte in (SPECIAL, END):
            return (b"", _BETWEEN_WORDS), self._closed(word) + (byte == SPECIAL)
        undecoded += byte
        if len(undecoded) < 1 + (undecoded[0] >= 0xC0) + (undecoded[0] >= 0xE0) + (
            undecoded[0] >= 0xF0
        ):
            return (undecoded, word), 0
        # A speculative run may start in the middle of a multi-byte character, so ignore invalid bytes.
        word, count = self._after_text(word, undecoded.decode(errors="ignore"))
        return (b"", word), count

    def _after_text(self, word: Word, text: str) -> tuple[Word, int]:
        total = 0
        for raw_char in text:
            for char, char_class in self._lowered(raw_char):
                word, count = self._after_character(word, char, char_class)
                total += count
        return word, total

    def _after_character(
        self, word: Word, char: str, char_class: str
    ) -> tuple[Word, int]:
        """Advance ``word`` by one character. It holds a character class and candidates, or a contraction prefix."""
        if word[0].startswith("'"):
            pending = word[0] + char
            if pending in _CONTRACTIONS:
                return _BETWEEN_WORDS, self._count_word(pending)
            if any(contraction.startswith(pending) for contraction in _CONTRACTIONS):
                return (pending, ()), 0
            return self._without_contraction(pending)
        if char_class == word[0]:
            return self._continued(word, char)
        flushed_count = self._closed(word)
        if char_class == "space":
            return _BETWEEN_WORDS, flushed_count
        if char_class == "digit":
            return _BETWEEN_WORDS, flushed_count + self._count_word(char)
        if char == "'":
            return ("'", ()), flushed_count
        word, count = self._begun(char_class, char)
        return word, flushed_count + count

    def _without_contraction(self, pending: str) -> tuple[Word, int]:
        apostrophe, count = self._begun("symbol", "'")
        word, suffix_count = self._after_text(apostrophe, pending[1:])
        return word, count + suffix_count

    def _begun(self, char_class: str, text: str) -> tuple[Word, int]:
        return self._continued(
            (char_class, ((b"", self._vocabulary.any_token, 1),)), text
        )

    def _continued(self, word: Word, text: str) -> tuple[Word, int]:
        char_class, candidates = word
        for byte in text.encode():
            candidates = self._vocabulary.extend(candidates, bytes([byte]))
        min_count = min(count for _, _, count in candidates)
        return (
            char_class,
            tuple(
                sorted(
                    (prefix, mask, count - min_count)
                    for prefix, mask, count in candidates
                )
            ),
        ), min_count

    def _closed(self, word: Word) -> int:
        """Return the remaining token count if ``word`` ends here, using the only candidate that can end."""
        word, count = (
            self._without_contraction(word[0]) if word[0].startswith("'") else (word, 0)
        )
        return count + sum(
            remaining for _, _, remaining in self._vocabulary.extend(word[1], END)
        )

    def _count_word(self, text: str) -> int:
        word, count = self._begun("symbol", text)
        return count + self._closed(word)

    def _lowered(self, raw_char: str) -> list[tuple[str, str]]:
        """Normalize a character into (character, class) pairs using the tokenizer's own Unicode tables."""
        if raw_char not in self._characters:
            normalized = self._normalizer.normalize_str(raw_char)
            self._characters[raw_char] = [
                (char, self._kind(char)) for char in normalized
            ]
        return self._characters[raw_char]

    def _kind(self, char: str) -> str:
        split = self._splitter.pre_tokenize_str
        if not split(char):
            return "space"
        if len(split("a" + char)) == 1:
            return "letter"
        return "symbol" if len(split("!" + char)) == 1 else "digit"


def _normalize_nfc(text: str) -> str:
    return (
        text
        if unicodedata.is_normalized("NFC", text)
        else normalizers.NFC().normalize_str(text)
    )


def _ensure_capacity(table: np.ndarray, size: int, fill_value: int) -> np.ndarray:
    return (
        table
        if size <= len(table)
        else np.pad(table, (0, len(table)), constant_values=fill_value)
    )
