"""Credential detection and redaction using regex patterns and sliding-window Shannon entropy.

Three patterns are always reported: a value assigned to a name like ``password`` (``assign``), a cloud
access key (``access``) and a long lower-case hexadecimal string (``hex``).

Secrets with no known pattern are detected by their high entropy. Each run of characters from one
class is a candidate, and is reported as ``entropy`` if any window reaches that class's threshold,
unless the run matches the allow-list. The sliding window catches keys embedded in long strings
whose overall entropy is low.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from quotemill.llm.batches import map_texts


class CharacterClass(NamedTuple):
    """An alphabet with its window size and entropy threshold in bits per character."""

    alphabet: str
    window: int
    min_bits: float

    @property
    def run_pattern(self) -> str:
        """Regex matching runs of the alphabet that are at least one window long."""
        return f"[{self.alphabet}]{{{self.window},}}"


# Hexadecimal, base32 and base64 (including the URL-safe variant).
CHARACTER_CLASSES = (
    CharacterClass("0-9a-fA-F", 24, 3.0),
    CharacterClass("A-Z0-9", 20, 3.5),
    CharacterClass("A-Za-z0-9+/_-", 24, 3.9),
)

# Known high-entropy false positives. A candidate is suppressed if it fully matches any of these.
ALLOW_LIST = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUIDs
    r"sha(1|256|384|512)-.*",  # integrity digests
    r"(?i).*(example|placeholder|changeme|xxxxxx|abcdefgh|01234567).*",  # placeholders and alphabets
    r"[0-9_/+-]+",  # numbers
    r"((?>[A-Z]?[a-z]+|[A-Z]+|[0-9]+)[0-9]{0,4}+([_/+-]++|$)|[_/+-]++)++",  # words, paths and slugs
    r"(?>[A-Z]?[a-z]{2,}|[_/-])++[0-9]{0,4}",  # camelCase identifiers
)

REDACTION = "[REDACTED]"

# Maps each kind to (regex, minimum secret length). Capture group 1 is the secret.
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
PATTERN_KINDS = tuple(_SECRET_PATTERNS)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``: ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans are sorted by start, then by kind in ``PATTERN_KINDS`` order with ``entropy`` last. Spans of
    different kinds may overlap. Null and empty texts have no spans, and runtime is linear in text
    length. Duplicate rows and rows with null ids are preserved; other columns are dropped.

    An ``assign`` span covers only the value; with ``whole_matches`` it starts at the preceding name.
    """
    scan_batch = _SecretScanner(classes, allow_list, whole_matches).spans
    spans = map_texts(
        scan_batch, "array<struct<kind: string, start: long, end: long>>", col("text")
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    replacement: str = REDACTION,
) -> DataFrame:
    """Redact the spans that :func:`find_secrets` reports in ``text``, keeping all rows and columns.

    Overlapping spans are merged into one replacement. Null texts and texts without secrets are unchanged.
    """
    redact_batch = partial(
        _SecretScanner(classes, allow_list).redacted, replacement=replacement
    )
    return docs.withColumn(
        "text", coalesce(map_texts(redact_batch, "string", col("text")), "text")
    )


def window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield the entropy of each window of ``candidate`` in bits per character, in constant time per step.

    Entropy is ``log2(n) - sum(c * log2(c)) / n`` over the character counts, and each step updates two counts.
    """
    entropy_terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    counts, total = Counter(), 0.0
    for position, char_in in enumerate(candidate):
        if position >= window:
            char_out = candidate[position - window]
            counts[char_out] -= 1
            total += (
                entropy_terms[counts[char_out]] - entropy_terms[counts[char_out] + 1]
            )
        counts[char_in] += 1
        total += entropy_terms[counts[char_in]] - entropy_terms[counts[char_in] - 1]
        if position >= window - 1:
            yield math.log2(window) - total / window


class _SecretScanner:
    def __init__(
        self,
        classes: Sequence[CharacterClass],
        allow_list: Sequence[str],
        whole_matches: bool = False,
    ):
        self._reported_group = 0 if whole_matches else 1
        self._shapes = [
            (kind, re.compile(pattern, re.ASCII), min_length)
            for kind, (pattern, min_length) in _SECRET_PATTERNS.items()
        ]
        self._classes = [
            (re.compile(char_class.run_pattern), char_class.window, char_class.min_bits)
            for char_class in classes
        ]
        self._allowed = [re.compile(pattern) for pattern in allow_list]
        patterns = [pattern for pattern, _ in _SECRET_PATTERNS.values()] + [
            char_class.run_pattern for char_class in classes
        ]
        self._any_candidate = "|".join(patterns)

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return each text's secret spans. An Arrow regex prefilter limits the full scan to the few candidate texts."""
        spans_by_row = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self._any_candidate)
        ).to_pylist():
            text = texts[row].as_py()
            spans_by_row[row] = sorted(
                [*self._by_shape(text), *self._by_entropy(text)],
                key=lambda span: span[1],
            )
        return spans_by_row

    def redacted(self, texts: pa.Array, replacement: str) -> list[str | None]:
        """Redact each text, returning null for those without secrets to avoid serializing them back to the JVM."""
        return [
            _replace_spans(texts[row].as_py(), spans, replacement) if spans else None
            for row, spans in enumerate(self.spans(texts))
        ]

    def _by_shape(self, text: str) -> Iterator[tuple[str, int, int]]:
        for kind, pattern, min_length in self._shapes:
            matches = (
                match for match in pattern.finditer(text) if len(match[1]) >= min_length
            )
            yield from ((kind, *match.span(self._reported_group)) for match in matches)

    def _by_entropy(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Yield high-entropy runs, skipping any contained in a high-entropy run of a broader class."""
        runs = [
            run.span()
            for pattern, window, min_bits in self._classes
            for run in pattern.finditer(text)
            if not any(
                allow_pattern.fullmatch(run[0]) for allow_pattern in self._allowed
            )
            and any(bits >= min_bits for bits in window_entropies(run[0], window))
        ]
        max_end = 0
        for start, end in sorted(runs, key=lambda run: (run[0], -run[1])):
            if end > max_end:
                max_end = end
                yield "entropy", start, end


def _replace_spans(
    text: str, spans: list[tuple[str, int, int]], replacement: str
) -> str:
    segments, max_end = [], 0
    for _, start, end in spans:
        if start >= max_end:
            segments.append(text[max_end:start])
        max_end = max(max_end, end)
    return replacement.join([*segments, text[max_end:]])
