"""Benchmark contamination detection with an Aho-Corasick automaton.

Texts are tokenised into words (runs of digits, letters and non-ASCII characters), with A-Z
lower-cased. A *window* is a word n-gram of a benchmark item, or the whole item if it is shorter.

The automaton operates on whole words. It indexes short items in full and splits the others into
half-window *seeds*, so it needs one state per benchmark word instead of a dozen. Every full-length window
contains a seed. A single scan of a document finds all seeds, and the candidate windows around each are
then verified by exact match.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from quotemill.llm.aho_corasick import Automaton
from quotemill.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    null_to_empty,
    broadcast_with_worker_cache,
)
from quotemill.skew import join_lookup
from quotemill.sources.scratch import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
AUTOMATON_BYTES = 2**25

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(n if _WORD.match(chr(n)) else ord(" ") for n in range(256)).lower(), np.uint8
)
# Word ids start at ``_FIRST_WORD``. ``_FOREIGN`` marks out-of-vocabulary words and the end of a document.
_PADDING, _ITEM_END, _FOREIGN, _FIRST_WORD = range(4)
# Short items are padded to a full window, so size estimates count at least this many bytes per window word.
_MIN_WORD_BYTES = 4
_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_FINDINGS_SCHEMA = (
    f"struct<n_words: long, n_hit: long, items: array<string>, spans: {_SPANS_SCHEMA}>"
)


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Find the overlap between each row of ``docs`` and the ``benchmark`` items, identified by ``item_id``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a matched window), ``items`` (matched ids, as
    sorted distinct strings), ``spans`` and ``contaminated``. A span is a run of matched words, with its
    ``start`` and exclusive ``end`` in code points of the original text. Supported ``options``:

    - ``fields``: the benchmark's text columns, such as question and answer. Windows never cross fields.
    - ``window_words``: the window length in words.
    - ``min_hit_percent``: the minimum percentage of matched words to flag a document that has matches.
    - ``automaton_bytes``: the bytes of benchmark text per automaton. A worker needs about five times as much
      memory, and twenty times during construction. A larger benchmark takes several scans, with the same result.

    Null and empty texts have no words and match nothing. An item with a null id still matches but is not
    listed. Duplicate rows and null ids in ``docs`` are preserved, and other columns are dropped.
    An empty benchmark flags no documents.
    """
    scanned = _scan(docs.select("doc_id", "text"), benchmark, **options)
    return scanned.select("document.doc_id", "findings.*", "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns."""
    return (
        _scan(docs, benchmark, **options)
        .filter(~col("contaminated"))
        .select("document.*")
    )


def _scan(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    items = (
        items.filter(col("text").isNotNull())
        .withColumn("text", make_valid_utf8("text"))
        .distinct()
    )
    text_bytes = greatest(octet_length("text"), lit(_MIN_WORD_BYTES * window_words))
    n_bytes = items.agg(
        F.sum(text_bytes + octet_length(null_to_empty(col("item_id"))))
    ).first()[0]
    n_shards = math.ceil((n_bytes or 1) / automaton_bytes)
    final_shard, *other_shards = (
        items.filter(pmod(xxhash64(*items.columns), lit(n_shards)) == n)
        for n in range(n_shards)
    )

    digest = sha2("document.text", 256).alias("digest")
    scan_input = docs.select(
        struct("*").alias("document"),
        lit(None).cast(f"array<{_FINDINGS_SCHEMA}>").alias("earlier"),
    )
    if other_shards:
        scans = (
            scan_input.select(digest, _match_benchmark_items(shard, window_words))
            for shard in other_shards
        )
        hits = [
            materialize(scan.filter("findings.n_hit > 0").distinct()) for scan in scans
        ]
        earlier = (
            reduce(DataFrame.union, hits)
            .groupBy("digest")
            .agg(collect_list("findings").alias("earlier"))
        )
        scan_input = join_lookup(
            scan_input.select("document", digest),
            materialize(earlier),
            ["digest"],
            "left",
        )
    n_hit = col("findings.n_hit")
    n_words = col("findings.n_words")
    scanned = scan_input.select(
        "document", _match_benchmark_items(final_shard, window_words)
    )
    return scanned.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)
    )


def _match_benchmark_items(items: DataFrame, window_words: int) -> Column:
    """Match ``document`` against ``items`` and merge the result with the ``earlier`` findings.

    ``items`` is collected to the driver, so the caller must bound its size.
    """
    get_matcher = broadcast_with_worker_cache(
        items.sparkSession,
        items.toArrow(),
        partial(_Matcher, window_words=window_words),
    )

    def scan_batch(texts: pa.Array, earlier: pa.Array) -> list[dict]:
        return list(
            map(_summary, texts, get_matcher().search(texts), earlier.to_pylist())
        )

    return map_texts(
        scan_batch, _FINDINGS_SCHEMA, col("document.text"), col("earlier")
    ).alias("findings")


class _MatchResult(NamedTuple):
    """A text's word count, the word ranges of its matched windows, and the matched item ids."""

    n_words: int
    windows: list[tuple[int, int]]
    items: set[str]


class _Matcher:
    """Finds candidate benchmark matches with an automaton and verifies them against a sorted window index."""

    def __init__(self, items: pa.Table, window_words: int):
        self._width = window_words
        self._stride = (window_words + 1) // 2
        self._ids = items["item_id"].combine_chunks()
        words, n_words = _words(items["text"].combine_chunks())
        self._vocabulary = words.dictionary
        word_ids, self._bounds = _pad_and_terminate(
            words.indices.to_numpy() + _FIRST_WORD, n_words, window_words, _ITEM_END
        )

        lengths = np.where(n_words < window_words, n_words, self._stride)
        n_patterns = n_words // np.maximum(lengths, 1)
        starts = (
            np.repeat(self._bounds[:-1], n_patterns)
            + _concat_ranges(0, n_patterns) * self._stride
        )
        self._automaton = Automaton(word_ids, starts, np.repeat(lengths, n_patterns))
        self._windows = _as_sort_keys(self._sliding(word_ids))
        self._order = np.argsort(self._windows)

    def search(self, texts: pa.Array) -> Iterator[_MatchResult]:
        """Return the matches for each text. A window repeated within a text is resolved to its items only once."""
        words, n_words = _words(texts)
        word_id_lookup = np.full(len(words.dictionary), _FOREIGN)
        dictionary_indices = pc.index_in(self._vocabulary, words.dictionary)
        word_id_lookup[dictionary_indices.drop_null()] = (
            np.flatnonzero(dictionary_indices.is_valid()) + _FIRST_WORD
        )
        word_ids, offsets = _pad_and_terminate(
            word_id_lookup[words.indices], n_words, 0, _FOREIGN
        )

        windows = defaultdict(list)
        index_ranges = defaultdict(set)
        for starts, widths in self._candidates(word_ids):
            keys = _as_sort_keys(
                np.where(
                    np.arange(self._width) < widths[:, None],
                    self._sliding(word_ids)[starts],
                    _PADDING,
                )
            )
            lows, highs = (
                np.searchsorted(self._windows, keys, side, self._order)
                for side in ("left", "right")
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            verified = np.column_stack(
                [rows, starts - offsets[rows], widths, lows, highs - lows]
            )[lows < highs]
            for row, start, width, low, n_occurrences in zip(*verified.T.tolist()):
                windows[row].append((start, start + width))
                index_ranges[row].add((low, n_occurrences))
        return (
            _MatchResult(n, windows[row], self._items(index_ranges[row]))
            for row, n in enumerate(n_words.tolist())
        )

    def _candidates(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and widths of the automaton's matches, then of the windows containing a seed."""
        has_seed = np.zeros(len(word_ids), bool)
        for ends, lengths in self._automaton.matches(word_ids):
            yield ends - lengths, lengths
            for lookback in range(self._stride, self._width + 1):
                has_seed[np.maximum(ends[lengths == self._stride] - lookback, 0)] = True
        yield np.flatnonzero(has_seed), np.full(has_seed.sum(), self._width)

    def _items(self, index_ranges: set[tuple[int, int]]) -> set[str]:
        """Return the item ids for the given ``(start, length)`` ranges of the sorted window index."""
        if not index_ranges:
            return set()
        positions = self._order[_concat_ranges(*np.array(list(index_ranges)).T)]
        item_indices = np.unique(np.searchsorted(self._bounds, positions, "right") - 1)
        return set(self._ids.take(item_indices).to_pylist()) - {None}

    def _sliding(self, word_ids: np.ndarray) -> np.ndarray:
        return sliding_window_view(
            np.pad(word_ids, (0, self._width), constant_values=_PADDING), self._width
        )


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenise ``texts``, returning a flat array of normalised words and the word count of each text."""
    data, offsets = flatten_bytes(texts)
    tokens = pc.ascii_split_whitespace(
        unflatten_bytes(_BYTE_NORMALIZATION_TABLE[data], offsets).view(
            pa.large_string()
        )
    )
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    n_blanks = np.searchsorted(np.flatnonzero(~is_word), tokens.offsets)
    return tokens.flatten().filter(is_word).dictionary_encode(), np.diff(
        tokens.offsets - n_blanks
    )


def _pad_and_terminate(
    word_ids: np.ndarray, n_words: np.ndarray, min_words: int, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text's word ids to ``min_words`` and append ``terminator``. Return the ids and the text offsets."""
    offsets = np.append(0, np.cumsum(np.maximum(n_words, min_words) + 1))
    padded = np.full(offsets[-1], _PADDING, np.int32)
    padded[_concat_ranges(offsets[:-1], n_words)] = word_ids
    padded[offsets[1:] - 1] = terminator
    return padded, offsets


def _concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts + lengths - lengths.cumsum(), lengths) + np.arange(
        lengths.sum()
    )


def _as_sort_keys(windows: np.ndarray) -> np.ndarray:
    """View each row of word ids as a single sortable byte string, without copying."""
    return windows.view(f"S{windows.shape[1] * windows.itemsize}")[:, 0]


def _summary(text: pa.Scalar, hits: _MatchResult, earlier: list[dict] | None) -> dict:
    """Build the findings for a text, mapping matched word ranges back to code point offsets."""
    n_words, windows, items = hits
    for findings in earlier or ():
        windows += [
            (span["first_word"], span["end_word"]) for span in findings["spans"]
        ]
        items.update(findings["items"])
    word_ranges = _merged(windows)
    char_spans = (
        [
            word.span()
            for word in islice(_WORD.finditer(text.as_py()), word_ranges[-1][1])
        ]
        if word_ranges
        else []
    )
    return {
        "n_words": n_words,
        "n_hit": sum(end - start for start, end in word_ranges),
        "items": sorted(items),
        "spans": [
            (start, end, char_spans[start][0], char_spans[end - 1][1])
            for start, end in word_ranges
        ],
    }


def _merged(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
