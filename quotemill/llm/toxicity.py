"""Multi-label toxicity classification using a chain of linear classifiers.

In a classifier chain (Read et al., "Classifier Chains for Multi-label Classification", 2011), each
category's model also takes the probabilities of the preceding categories as features. Training uses
out-of-fold probabilities, with the row held out of both fitting and feature selection, so that
leakage does not cause later classifiers to overweight them.

The text features are *terms*: hashes of words and word prefixes. Prefixes generalize to inflections
and compounds that are missing from the labelled documents.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    lit,
    log,
    lower,
    pmod,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quotemill.llm.batches import flatten_bytes, map_texts
from quotemill.llm.learning import (
    Design,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)
from quotemill.sources.scratch import materialize

MAX_TRAINING_ROWS = 40_000
MAX_TERMS = 8192
N_FOLDS = 5

# Common English words that indicate each abuse category.
SEED_WORDS = {
    "insult": ("clown", "fool", "idiot", "imbecile", "loser", "moron", "stupid"),
    "degradation": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "shoot", "stab", "strangle"),
}

_MIN_TERM_BYTES, _MAX_TERM_BYTES = 3, 16
_TERM_BITS = 40
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Cap term frequency per text and down-weight repeats, so a single occurrence can be enough to flag it.
_MAX_TERM_FREQUENCY = 3
_REPEAT_VALUE = 0.4
# Select a term if it is this many times more frequent in flagged texts and its G-test gives p < 0.0001.
_MIN_LIFT = 5
_MIN_EVIDENCE = 15.14
_TERM_PENALTY = 1.0
_LINK_PENALTY = 0.05


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. Each category has ``weights`` for the ``terms``, an intercept and the preceding categories."""

    categories: tuple[str, ...]
    terms: np.ndarray
    weights: tuple[np.ndarray, ...]


def fit_categories(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
) -> ClassifierChain:
    """Fit a classifier chain on the binary ``categories`` columns of ``labels``, in the given order.

    Uses at most ``max_rows`` labelled ids and deduplicates texts. Rows with a null label are ignored.
    A category with no positive examples gets a probability near 0.
    """
    return _fit_chain(
        sample_labelled_documents(docs, labels, categories, max_rows), categories
    )


def fit_flags(
    docs: DataFrame,
    labels: DataFrame,
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    max_rows: int = MAX_TRAINING_ROWS,
) -> ClassifierChain:
    """Fit a chain like :func:`fit_categories` when ``labels`` has only a binary ``toxic`` flag.

    A flagged document is assigned to every category with a matching seed word, or to ``other_abuse`` if
    none match. The chain ends with ``toxic``. Seed words alone never label a text as toxic.
    """
    is_flagged = col("marks")[0] > 0
    words = split(lower("text"), r"\P{L}+")
    seed_matches = [
        coalesce(arrays_overlap(words, lit(list(seeds))), lit(False))
        for seeds in seed_words.values()
    ]
    category_conditions = [
        *seed_matches,
        ~array_contains(array(lit(False), *seed_matches), True),
        lit(True),
    ]
    weak_labels = array(
        *((is_flagged & condition).cast("int") for condition in category_conditions)
    )
    sample = sample_labelled_documents(docs, labels, ["toxic"], max_rows).withColumn(
        "marks", weak_labels
    )
    return _fit_chain(sample, [*seed_words, "other_abuse", "toxic"])


def predict_categories(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return ``doc_id`` and a ``p_<category>`` probability per category for every row, without a shuffle.

    Scores ignore term position and text length, so abuse is not diluted in very long texts. Null and
    empty texts are scored as texts without terms. Duplicate rows and null ids are preserved, empty
    input produces empty output, and other columns are dropped.
    """

    def predict(texts: pa.Array) -> list[np.ndarray]:
        design = _build_design_matrix(
            _lookup_term_indices(texts, chain.terms), len(chain.terms)
        )
        for weights in chain.weights:
            design = design.with_feature(sigmoid(design.times(weights)))
        return list(design.dense[:, 1:])

    probabilities = map_texts(predict, "array<double>", col("text"))
    probability_cols = (
        col("chances")[i].alias(f"p_{name}") for i, name in enumerate(chain.categories)
    )
    return docs.select("doc_id", probabilities.alias("chances")).select(
        "doc_id", *probability_cols
    )


def predict_out_of_fold(
    design: Design,
    targets: np.ndarray,
    folds: np.ndarray,
    term_masks: Sequence[np.ndarray],
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds, using the terms in ``term_masks[fold]``."""
    probabilities = np.empty(len(targets))
    for fold in np.unique(folds):
        is_held_out = folds == fold
        weights = _fit_chain_classifier(
            design.only(~is_held_out).using(term_masks[fold]), targets[~is_held_out]
        )
        probabilities[is_held_out] = sigmoid(design.only(is_held_out).times(weights))
    return probabilities


def assign_fold(text: Column) -> Column:
    """Assign a cross-validation fold by text hash, so duplicate texts share a fold."""
    return pmod(xxhash64(text), lit(N_FOLDS)).cast("byte")


def select_discriminative_terms(sample: DataFrame) -> list[np.ndarray]:
    """Select terms associated with any positive label in ``marks``: once per held-out fold, then on all rows."""
    terms = map_texts(_extract_terms, "array<long>", col("text"))
    fold = assign_fold(col("text"))
    doc_terms = sample.select(
        fold.alias("fold"),
        (array_max("marks") > 0).alias("flagged"),
        terms.alias("terms"),
    )
    by_term = doc_terms.mapInArrow(
        _count_terms, "term long, fold byte, total long, flagged long"
    ).groupBy("term")
    held_out_folds = range(N_FOLDS + 1)
    sum_exprs = {
        f"{count}_{n}": F.sum(when(col("fold") != n, col(count)).otherwise(0))
        for n in held_out_folds
        for count in ("total", "flagged")
    }
    counts = materialize(
        by_term.agg(*(expr.alias(name) for name, expr in sum_exprs.items()))
    )
    totals = (
        counts.agg(*(F.sum(name).alias(name) for name in sum_exprs)).fillna(0).first()
    )
    return [
        _select_top_terms(counts, f"total_{n}", f"flagged_{n}", totals)
        for n in held_out_folds
    ]


def _fit_chain(sample: DataFrame, categories: Sequence[str]) -> ClassifierChain:
    term_sets = select_discriminative_terms(sample)
    terms = np.unique(np.concatenate(term_sets))
    *fold_term_masks, term_mask = (np.isin(terms, term_set) for term_set in term_sets)
    term_indices = map_texts(
        partial(_lookup_term_indices, terms=terms), "array<int>", col("text")
    )
    fold = assign_fold(col("text")).alias("fold")
    row = struct(
        xxhash64("text").alias("text_hash"), "marks", fold, term_indices.alias("terms")
    )
    per_id = (
        sample.select("doc_id", row.alias("row"))
        .groupBy("doc_id")
        .agg(F.min("row").alias("row"))
    )
    per_text = per_id.groupBy("row.text_hash").agg(F.max("row").alias("row"))
    table = per_text.select("row.*").toArrow().sort_by("text_hash")

    design = _build_design_matrix(table["terms"].combine_chunks(), len(terms))
    weights = []
    for targets in (
        pc.list_flatten(table["marks"]).to_numpy().reshape(-1, len(categories)).T > 0
    ):
        weights.append(_fit_chain_classifier(design.using(term_mask), targets))
        if len(weights) < len(categories):
            design = design.with_feature(
                predict_out_of_fold(
                    design, targets, table["fold"].to_numpy(), fold_term_masks
                )
            )
    return ClassifierChain(tuple(categories), terms, tuple(weights))


def _fit_chain_classifier(design: Design, targets: np.ndarray) -> np.ndarray:
    penalty = np.repeat(
        [_TERM_PENALTY, _LINK_PENALTY], [design.n_sparse, design.dense.shape[1]]
    )
    return fit_logistic(design, targets, penalty)


def _build_design_matrix(term_indices: pa.ListArray, n_terms: int) -> Design:
    rows = pc.list_parent_indices(term_indices).to_numpy()
    columns = term_indices.flatten().to_numpy().astype(np.intp)
    is_repeat = np.diff(rows * n_terms + columns, prepend=-1) == 0
    return Design(
        np.ones((len(term_indices), 1)),
        rows,
        columns,
        np.where(is_repeat, _REPEAT_VALUE, 1),
        n_terms,
    )


def _select_top_terms(
    counts: DataFrame, total_col: str, flagged_col: str, totals: Row
) -> np.ndarray:
    """Return up to ``MAX_TERMS`` terms that pass the lift and significance thresholds, ranked by G statistic."""
    flagged = col(flagged_col)
    clean = col(total_col) - col(flagged_col)
    n_flagged = float(totals[flagged_col])
    n_clean = float(totals[total_col] - totals[flagged_col])
    rate = (flagged + clean) / max(n_flagged + n_clean, 1)
    cells = [(flagged, rate * n_flagged), (clean, rate * n_clean)]
    cells += [
        (n_flagged - flagged, (1 - rate) * n_flagged),
        (n_clean - clean, (1 - rate) * n_clean),
    ]
    g_stat = 2 * sum(
        coalesce(observed * log(try_divide(observed, expected)), lit(0.0))
        for observed, expected in cells
    )
    significant = counts.filter(
        (flagged * n_clean >= _MIN_LIFT * clean * n_flagged) & (g_stat >= _MIN_EVIDENCE)
    )
    top_terms = (
        significant.orderBy(g_stat.desc(), "term").limit(MAX_TERMS).select("term")
    )
    return np.array([row.term for row in top_terms.collect()], np.intp)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch occurrence counts by term and fold, for all documents and for flagged documents."""
    for batch in batches:
        text_indices = pc.list_parent_indices(batch["terms"])
        flags = batch["flagged"].take(text_indices).cast(pa.int8())
        folds = batch["fold"].take(text_indices)
        terms = pa.table(
            {"term": batch["terms"].flatten(), "fold": folds, "flagged": flags}
        )
        grouped = terms.group_by(["term", "fold"], use_threads=False)
        counts = grouped.aggregate([("flagged", "count"), ("flagged", "sum")])
        yield from counts.rename_columns(
            ["term", "fold", "total", "flagged"]
        ).to_batches()


def _extract_terms(texts: pa.Array) -> pa.ListArray:
    return _group_terms_by_text(*_hash_terms(texts), len(texts))


def _lookup_term_indices(texts: pa.Array, terms: np.ndarray) -> pa.ListArray:
    """Return each text's indices into ``terms``, one per occurrence up to the term frequency cap."""
    hashes, text_indices = _hash_terms(texts)
    term_indices = pc.index_in(hashes, pa.array(terms))
    return _group_terms_by_text(
        term_indices.drop_null().to_numpy(),
        text_indices[np.asarray(term_indices.is_valid())],
        len(texts),
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each term. A whole word hashes differently from an identical prefix."""
    separator = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(normalized, empty, separator)
    )
    in_word = _IS_WORD_BYTE[data]
    positions = np.flatnonzero(in_word & ~np.roll(in_word, 1))
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(positions, offsets))
    )
    prefix_hashes = np.zeros(len(positions), np.uint64)
    hashes = []
    term_text_indices = []
    for length in range(1, _MAX_TERM_BYTES + 1):
        prefix_hashes = (prefix_hashes + data[positions]) * _HASH_MULTIPLIER
        has_next = in_word[positions + 1]
        if length >= _MIN_TERM_BYTES:
            hashes.append(
                (prefix_hashes + has_next) * _HASH_MULTIPLIER
                >> np.uint64(64 - _TERM_BITS)
            )
            term_text_indices.append(text_indices)
        prefix_hashes = prefix_hashes[has_next]
        positions = positions[has_next] + 1
        text_indices = text_indices[has_next]
    return np.concatenate(hashes).view(np.int64), np.concatenate(term_text_indices)


def _group_terms_by_text(
    values: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> pa.ListArray:
    packed_keys = np.sort(text_indices << _TERM_BITS | values)
    packed_keys = packed_keys[
        packed_keys
        != np.append(np.full(_MAX_TERM_FREQUENCY, -1), packed_keys)[: len(packed_keys)]
    ]
    offsets = np.searchsorted(packed_keys, np.arange(n_texts + 1) << _TERM_BITS)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), packed_keys & (2**_TERM_BITS - 1)
    )
