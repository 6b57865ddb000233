"""Document fingerprints as threshold-scaled sketches, in built-in expressions only.

A sketch keeps every shingle hash in the lowest fixed fraction of the hash range (Irber et al.,
"Lightweight compositional analysis of metagenomes with FracMinHash", 2022). All texts thus sample
the same shingles: sketches merge by union, and a paragraph can be looked for in a book, which
sketches of a fixed size cannot do.

A text too short to have a hash below the threshold keeps its lowest one instead, so that short texts
do not all look alike. That hash counts for resemblance but never for containment.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from quotemill.llm.batches import null_to_empty

_HASH_RANGE = 2**63


@dataclass(frozen=True)
class ScaledSketch:
    """Makes and compares sketches of one ``fraction`` of the shingles of ``shingle_words`` words."""

    fraction: float = 0.125
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                "fraction must lie in (0, 1] and shingle_words must be positive."
            )

    def of(self, text: Column) -> Column:
        """The sketch of a text, as an ascending array of distinct hashes.

        Case and the kind of ASCII white space do not matter. A text of fewer words than a shingle is
        one shingle. A null, empty or blank text has the empty sketch.
        """
        words = array_remove(split(lower(null_to_empty(text)), r"\s+"), "")
        return self._retained(
            _evaluate_once(
                transform(words, lambda word: xxhash64(word)), self._shingle_hashes
            )
        )

    def merge(self, *sketches: Column) -> Column:
        """The sketch of all the shingles behind ``sketches`` together."""
        return self._retained(concat(*sketches))

    def containment(self, part: Column, whole: Column) -> Column:
        """The estimated share of the shingles of ``part`` that ``whole`` has; null if none was sampled."""
        sampled = F.filter(part, self._is_sampled)
        return try_divide(size(array_intersect(sampled, whole)), size(sampled))

    @staticmethod
    def resemblance(one: Column, other: Column) -> Column:
        """The estimated Jaccard similarity of two texts' shingles; 1 for two texts without words."""
        shared = try_divide(
            size(array_intersect(one, other)), size(array_union(one, other))
        )
        return coalesce(shared, lit(1.0))

    @staticmethod
    def as_text(sketch: Column) -> Column:
        """A sketch as 16 hex digits for each of its hashes, joined by commas and put in brackets."""
        digits = transform(sketch, lambda value: lpad(F.hex(value), 16, "0"))
        return concat(lit("["), lower(array_join(digits, ",")), lit("]"))

    def _shingle_hashes(self, words: Column) -> Column:
        def shingle_at(first: Column, place: Column) -> Column:
            others = (get(words, place + step) for step in range(1, self.shingle_words))
            return shiftrightunsigned(xxhash64(first, *others), 1)

        return transform(
            F.slice(words, 1, greatest(size(words) - self.shingle_words + 1, lit(1))),
            shingle_at,
        )

    def _is_sampled(self, value: Column) -> Column:
        return value <= int(self.fraction * _HASH_RANGE) - 1

    def _retained(self, hashes: Column) -> Column:
        kept = _evaluate_once(
            hashes,
            lambda values: concat(
                F.filter(values, self._is_sampled), array(array_min(values))
            ),
        )
        return sort_array(array_distinct(array_compact(kept)))


def fingerprint_documents(
    docs: DataFrame, sketcher: ScaledSketch = ScaledSketch()
) -> DataFrame:
    """``doc_id``, ``sketch`` and its text form ``fingerprint`` for every row, without any shuffle.

    Repeated rows and null ids each keep their row, and an empty table stays empty. A sketch grows in
    proportion to its text, however long. Other columns are left out.
    """
    sketched = docs.select("doc_id", sketcher.of(col("text")).alias("sketch"))
    return sketched.withColumn("fingerprint", sketcher.as_text(col("sketch")))


def compare_texts(
    rows: DataFrame, others: Sequence[str], sketcher: ScaledSketch = ScaledSketch()
) -> DataFrame:
    """Hold each row's ``text`` against its text columns ``others``, such as a revision or a suspected source.

    Returns the input as the struct ``row``, the text's ``fingerprint``, and for each other column a
    struct of the same name: its ``fingerprint``, its ``resemblance`` to the text, and the text's
    ``containment`` in it. Odd rows are treated as by :func:`fingerprint_documents`.
    """
    sketches = array(*(sketcher.of(col(name)) for name in ("text", *others)))
    own, *theirs = (col("sketches")[place] for place in range(len(others) + 1))
    compared = (
        struct(
            sketcher.as_text(other).alias("fingerprint"),
            sketcher.resemblance(own, other).alias("resemblance"),
            sketcher.containment(own, other).alias("containment"),
        ).alias(name)
        for name, other in zip(others, theirs)
    )
    sketched = rows.select(struct("*").alias("row"), sketches.alias("sketches"))
    return sketched.select("row", sketcher.as_text(own).alias("fingerprint"), *compared)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once even where ``use`` reads it for each element of an array."""
    return transform(array(value), use)[0]
