"""A quality filter trained on pairwise preferences with the Bradley-Terry model.

Each document has a *strength*, a linear function of its text features. The probability that it is
preferred to another is the sigmoid of the difference in strengths. The weights are fitted on the
feature differences of preference pairs. Strengths are only relative, so the filter thresholds them
at a corpus-wide quantile.

The features describe word shape and repetition rather than vocabulary, so one model works for all
languages that separate words with spaces.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, exp, explode, xxhash64

from quotemill.llm.batches import map_texts
from quotemill.llm.learning import (
    Design,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)
from quotemill.sources.scratch import materialize

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_PAIRS = 50_000

# Each pattern defines a feature: the fraction of a text's words that match it.
_WORD_FEATURE_PATTERNS = (
    r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$",  # all caps
    r"[^\pL\pN.,'\"()]{2}",  # consecutive symbols
    r"^[^\pL\pN]+$",  # symbols only
    r"^\pL{1,3}\pP?$",  # short words, a proxy for function words
)
# Each fraction is expanded into ramp features that saturate at these values, allowing nonlinear effects.
_SATURATION_THRESHOLDS = np.array([0.1, 0.25, 0.5, 1.0])
_PENALTY_PER_PAIR = 1e-4
_CALIBRATION_PENALTY = 1e-3
_STEPS_PER_UNIT = 256


@dataclass(frozen=True)
class Ranker:
    """A fitted model. ``calibration`` is the slope and intercept mapping strength to log-odds of good quality."""

    weights: np.ndarray
    calibration: np.ndarray | None = None

    def strength(self, text: Column) -> Column:
        """Return the quantized strength of ``text``. Features are bounded, so its cardinality is too."""
        weights = self.weights
        raw_strength = map_texts(
            lambda texts: Design(_extract_features(texts)).times(weights),
            "double",
            text,
        )
        return F.round(raw_strength * _STEPS_PER_UNIT) / _STEPS_PER_UNIT


def fit_preferences(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_TRAINING_PAIRS
) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` distinct (``winner``, ``loser``) id pairs, sampled by hash.

    Pairs with a null or unknown id are ignored. If no pairs remain, all texts get the same strength.
    """
    pairs_df = preferences.select("winner", "loser").dropna().distinct()
    pairs_df = materialize(
        pairs_df.orderBy(xxhash64("winner", "loser"), "winner", "loser").limit(
            max_pairs
        )
    )
    doc_ids_df = pairs_df.select(explode(array("winner", "loser")).alias("doc_id"))
    table, features = _collect_features(
        docs.select("doc_id", "text").join(broadcast(doc_ids_df), "doc_id", "semi")
    )
    row_by_id = {doc_id: row for row, doc_id in enumerate(table["doc_id"].to_pylist())}
    valid_pairs = [
        (row_by_id[winner], row_by_id[loser])
        for winner, loser in pairs_df.collect()
        if {winner, loser} <= row_by_id.keys()
    ]
    return _fit_ranker(features, *np.array(valid_pairs, np.intp).reshape(-1, 2).T)


def fit_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_pairs: int = MAX_TRAINING_PAIRS,
) -> Ranker:
    """Fit a calibrated ranker on up to ``max_rows`` documents, preferring ``quality`` 1 over 0.

    Up to ``max_pairs`` pairs are sampled with a fixed seed. Null labels are ignored. If either class
    is missing, no pairs can be formed and all texts get the same strength.
    """
    table, features = _collect_features(
        sample_labelled_documents(docs, labels, ["quality"], max_rows)
    )
    is_positive = pc.list_flatten(table["marks"]).to_numpy() > 0
    positives = np.flatnonzero(is_positive)
    negatives = np.flatnonzero(~is_positive)
    n_pairs = min(len(positives) * len(negatives), max_pairs)
    rng = np.random.default_rng(0)
    ranker = _fit_ranker(
        features,
        np.resize(positives, n_pairs),
        rng.permutation(np.resize(negatives, n_pairs)),
    )
    strengths = Design(features).times(ranker.weights)
    calibration_design = Design(np.column_stack([strengths, np.ones_like(strengths)]))
    return replace(
        ranker,
        calibration=fit_logistic(calibration_design, is_positive, _CALIBRATION_PENALTY),
    )


def score_documents(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``score`` and ``accepted`` for every row, dropping other columns.

    The threshold is the ``reject_share`` quantile of strength across ``docs``. By default that share is
    the fraction of low-quality documents predicted by the ranker's calibration, since labelled rows are
    rarely representative. ``score`` is the probability of being preferred to a document at the threshold,
    and scores of 0.5 or more are accepted.

    Equal strengths get the same decision, and the highest is always accepted. A null text is scored as
    an empty string, whose features are all zero. Duplicate rows and rows with null ids are preserved and
    count towards the quantile. Empty input yields empty output.
    """
    strengths_df = materialize(
        docs.select("doc_id", ranker.strength(col("text")).alias("strength"))
    )
    margin = col("strength") - _rejection_threshold(strengths_df, ranker, reject_share)
    return strengths_df.withColumns(
        {"score": 1 / (1 + exp(-margin)), "accepted": margin >= 0}
    )


def drop_low_quality_documents(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`score_documents` accepts, keeping all columns.

    The texts are scanned twice, which is cheaper than shuffling them to join with their scores.
    """
    strength = ranker.strength(col("text"))
    return docs.filter(
        strength
        >= _rejection_threshold(
            docs.select(strength.alias("strength")), ranker, reject_share
        )
    )


def _rejection_threshold(
    strengths_df: DataFrame, ranker: Ranker, reject_share: float | None
) -> float:
    """Return the threshold between observed strengths whose rejection rate is closest to ``reject_share``."""
    if reject_share is None and ranker.calibration is None:
        raise ValueError("A ranker fitted on preferences alone needs a reject_share.")
    histogram = sorted(strengths_df.groupBy("strength").count().collect())
    if not histogram:
        return 0.0
    strengths, counts = np.array(histogram).T
    if reject_share is None:
        reject_share = np.average(
            sigmoid(-np.polyval(ranker.calibration, strengths)), weights=counts
        )
    first_accepted = np.abs(
        counts.cumsum() - counts - reject_share * counts.sum()
    ).argmin()
    return float(strengths[max(first_accepted - 1, 0) : first_accepted + 1].mean())


def _fit_ranker(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> Ranker:
    differences = Design(features[winners] - features[losers])
    return Ranker(
        fit_logistic(
            differences, np.ones(len(winners)), _PENALTY_PER_PAIR * max(len(winners), 1)
        )
    )


def _collect_features(sample_df: DataFrame) -> tuple[pa.Table, np.ndarray]:
    """Collect one row per id and the feature matrix to the driver. ``sample_df`` must be bounded in size."""
    features = map_texts(
        lambda texts: list(_extract_features(texts)), "array<double>", col("text")
    )
    grouped = sample_df.withColumn("features", features).groupBy(
        *sample_df.drop("text").columns
    )
    table = grouped.agg(F.min("features").alias("features")).toArrow().sort_by("doc_id")
    n_features = _extract_features(pa.array([""])).shape[1]
    return table, pc.list_flatten(table["features"]).to_numpy().reshape(-1, n_features)


def _extract_features(texts: pa.Array) -> np.ndarray:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word).dictionary_encode()
    doc_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_ids = words.indices.to_numpy()
    vocab_size = max(len(words.dictionary), 1)

    def count_per_doc(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    def count_duplicates(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Count the duplicate values in each document, comparing only their low 40 bits."""
        sorted_keys = np.sort(indices << 40 | values & (2**40 - 1))
        return count_per_doc(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 40)

    pattern_masks = [
        pc.match_substring_regex(words.dictionary, pattern).to_numpy(
            zero_copy_only=False
        )
        for pattern in _WORD_FEATURE_PATTERNS
    ]
    bigram_starts = np.flatnonzero(doc_indices[1:] == doc_indices[:-1])
    left_ids = word_ids[bigram_starts].astype(np.int64)
    right_ids = word_ids[bigram_starts + 1]
    counts = [
        *(count_per_doc(doc_indices[mask[word_ids]]) for mask in pattern_masks),
        count_per_doc(doc_indices[bigram_starts][left_ids == right_ids]),
        count_duplicates(doc_indices[bigram_starts], left_ids * vocab_size + right_ids),
    ]
    # Ignore the first occurrence: a single match is not a signal, even in a short text.
    fractions = (
        np.maximum(np.column_stack(counts) - 1, 0)
        / np.maximum(count_per_doc(doc_indices), 1)[:, None]
    )
    return np.minimum(fractions[:, :, None] / _SATURATION_THRESHOLDS, 1).reshape(
        len(texts), -1
    )
