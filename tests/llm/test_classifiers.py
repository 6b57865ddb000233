"""Tests for the quality ranker and toxicity classifier chain on held-out data. All texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import array, col, desc

from quotemill.llm import quality, toxicity
from quotemill.llm.learning import (
    Design,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.markets import create_df

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
EDGE_CASE_LABELS = [
    (None, 1, 1),
    (1, None, None),
    (2, 0, 0),
    (4, 1, 0),
    (5, 1, 1),
    (5, 0, 0),
    (6, 0, 1),
    (99, 1, 1),
]


def generate_low_quality_text(seed):
    words = generate_text(seed, 60).split()
    corrupted_variants = [
        [f"{word.upper()}!!" for word in words],
        [f"{word} |" for word in words],
        sorted(words[:6] * 10),
    ]
    return " ".join(corrupted_variants[seed % 3])


def create_labeled_documents(spark, seed, n_rows, low_quality_interval):
    """Create documents and their labels, with one low-quality document every ``low_quality_interval`` rows."""
    texts = [
        (
            generate_text(seed + n, 20 + n % 150)
            if n % low_quality_interval
            else generate_low_quality_text(seed + n // low_quality_interval)
        )
        for n in range(n_rows)
    ]
    return create_documents_df(spark, texts), create_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % low_quality_interval > 0), 0) for n in range(n_rows)],
    )


def test_fit_logistic_converges_to_dense_optimum():
    rng = np.random.default_rng(1)
    sparse = rng.random((200, 6)) < 0.3
    dense = rng.normal(size=(200, 3))
    targets = rng.random(200) < 0.4
    train_mask = rng.random(200) < 0.8
    design = Design(dense, *np.nonzero(sparse), np.ones(sparse.sum()), 6)
    weights = fit_logistic(design.only(train_mask), targets[train_mask], 0.5)
    matrix = np.column_stack([sparse, dense])[train_mask]
    assert matrix.T @ (
        sigmoid(matrix @ weights) - targets[train_mask]
    ) + 0.5 * weights == pytest.approx(0, abs=1e-3)


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    docs, labels = create_labeled_documents(spark, 0, 100, 4)
    sample = sample_labelled_documents(docs, labels, ["quality"], 30)
    assert sample.count() == 30
    assert_rows_equal(
        sample_labelled_documents(
            docs.repartition(3), labels.orderBy(desc("doc_id")), ["quality"], 30
        ),
        sample,
    )


class TestQuality:
    @pytest.mark.parametrize("one_in", [2, 20])
    def test_threshold_adapts_to_class_prior_shift(self, spark, one_in):
        ranker = quality.fit_labels(*create_labeled_documents(spark, 0, 200, 5))
        docs, labels = create_labeled_documents(spark, 1000, 200, one_in)
        scored = quality.score_documents(docs, ranker)
        assert_rows_equal(
            scored.select("doc_id", col("accepted").cast("int")), labels.drop("toxic")
        )
        assert scored.filter("accepted <> (score >= 0.5)").isEmpty()
        assert_rows_equal(
            quality.drop_low_quality_documents(docs, ranker),
            docs.filter(col("doc_id") % one_in > 0),
        )

    def test_adjacent_preferences_recover_full_ranking_with_quantile_cutoff(
        self, spark
    ):
        words = generate_text(1, 100).split()
        docs = create_documents_df(
            spark,
            [
                " ".join([*map(str.upper, words[:n]), *words[n:]])
                for n in range(0, 100, 5)
            ],
        )
        pairs = [(n, n + 1) for n in range(19)] + [(None, 3), (4, 999), (0, 1)]
        ranker = quality.fit_preferences(
            docs, create_df(spark, "winner long, loser long", pairs)
        )
        _, strengths, _, accepted = zip(
            *sorted(
                collect_rows(quality.score_documents(docs, ranker, reject_share=0.25))
            )
        )
        assert all(np.diff(strengths) < 0)
        assert accepted == (True,) * 15 + (False,) * 5
        with pytest.raises(ValueError, match="reject_share"):
            quality.score_documents(docs, ranker)

    def test_handles_edge_cases(self, spark):
        docs = create_edge_case_documents_df(spark)
        ranker = quality.fit_labels(
            docs, create_df(spark, LABELS_SCHEMA, EDGE_CASE_LABELS)
        )
        scored = quality.score_documents(docs, ranker)
        assert_rows_equal(
            scored.filter(col("score").between(0, 1)).select("doc_id"),
            docs.select("doc_id"),
        )
        assert (
            scored.filter("doc_id <= 3 AND doc_id > 0")
            .select("score")
            .distinct()
            .count()
            == 1
        )
        filtered = quality.drop_low_quality_documents(docs, ranker)
        assert (
            filtered.columns == docs.columns
            and filtered.count() == scored.filter("accepted").count()
        )

    @pytest.mark.parametrize(
        "labels", [[], [(4, 0, 0), (5, 0, 0)]], ids=["no labels", "one kind"]
    )
    def test_accepts_all_documents_with_empty_or_single_class_labels(
        self, spark, labels
    ):
        docs = create_edge_case_documents_df(spark)
        ranker = quality.fit_labels(docs, create_df(spark, LABELS_SCHEMA, labels))
        assert_rows_equal(
            quality.score_documents(docs, ranker),
            [(doc_id, 0.0, 0.5, True) for doc_id, _ in EDGE_CASE_ROWS],
        )
        assert quality.score_documents(create_documents_df(spark, []), ranker).isEmpty()


class TestToxicity:
    @staticmethod
    def abusive(seed, suffixes):
        """Generate a text. One seed in five adds two inflections of a fake abusive stem; another adds an English insult."""
        rng = random.Random(seed)
        toxic_terms = {
            0: [f"grawl{suffix}" for suffix in rng.sample(suffixes, 2)],
            1: ["you IDIOT,"],
        }.get(seed % 5, [])
        return " ".join(
            [generate_text(seed, 30), *toxic_terms, generate_text(-seed - 1, 30)]
        )

    def test_detects_unseen_inflections_even_at_end_of_long_text(self, spark):
        train_docs = create_documents_df(
            spark, [self.abusive(n, ["a", "en", "ix", "os", "um"]) for n in range(300)]
        )
        chain = toxicity.fit_flags(
            train_docs,
            create_df(
                spark, LABELS_SCHEMA, [(n, 1, int(n % 5 < 2)) for n in range(300)]
            ),
        )
        texts = [self.abusive(n, ["ful", "ster", "y"]) for n in range(1000, 1100)] + [
            f"{generate_text(7, 3000)} «Grawlness»"
        ]
        predictions = toxicity.predict_categories(
            create_documents_df(spark, texts), chain
        )
        flags = [
            col(f"p_{name}") > 0.5
            for name in ("insult", "threat", "other_abuse", "toxic")
        ]
        expected = [(n, n % 5 == 1, False, n % 5 == 0, n % 5 < 2) for n in range(101)]
        assert_rows_equal(predictions.select("doc_id", *flags), expected)

    def test_chained_classifier_uses_earlier_category_as_feature(self, spark):
        docs = create_documents_df(
            spark, [self.abusive(n, ["a", "en"]) for n in range(200)]
        )
        labels = create_df(
            spark,
            "doc_id long, rude int, banned int",
            [(n, *[int(n % 5 == 0)] * 2) for n in range(200)],
        )
        rude_weights, banned_weights = toxicity.fit_categories(
            docs, labels, ["rude", "banned"]
        ).weights
        assert len(banned_weights) == len(rude_weights) + 1 and banned_weights[-1] > 2

    def test_out_of_fold_predictions_do_not_leak_labels(self):
        row_indices = np.arange(100)
        targets = np.arange(100) % 2 == 0
        one_hot_design = Design(
            np.ones((100, 1)), row_indices, row_indices, np.ones(100), 100
        )
        probabilities = toxicity.predict_out_of_fold(
            one_hot_design, targets, row_indices % 5, np.ones((5, 100), bool)
        )
        assert probabilities == pytest.approx(0.5, abs=0.01)

    def test_term_selection_ignores_held_out_fold_labels(self, spark):
        category = col("doc_id") % 5
        in_first_fold = toxicity.assign_fold(col("text")) == 0
        # The English insult appears only in the first fold and is labeled toxic only in the second run.
        docs = create_documents_df(
            spark, [self.abusive(n, ["a", "en"]) for n in range(400)]
        ).filter((category != 1) | in_first_fold)
        terms_before, terms_after = (
            toxicity.select_discriminative_terms(
                docs.withColumn("marks", array(is_toxic.cast("int")))
            )
            for is_toxic in (category == 0, category <= 1)
        )
        assert len(terms_before[0]) and set(terms_before[0]) == set(terms_after[0])
        assert set(terms_before[-1]) < set(terms_after[-1])

    @pytest.mark.parametrize(
        "labels", [EDGE_CASE_LABELS, []], ids=["odd labels", "no labels"]
    )
    def test_handles_edge_cases_and_empty_input(self, spark, labels):
        docs = create_edge_case_documents_df(spark)
        chain = toxicity.fit_flags(docs, create_df(spark, LABELS_SCHEMA, labels))
        ids, *probabilities = zip(
            *collect_rows(toxicity.predict_categories(docs, chain))
        )
        assert list(ids) == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
        assert all(
            0 < min(column) and max(column) < 1 and column[0] == column[1]
            for column in probabilities
        )
        assert toxicity.predict_categories(
            create_documents_df(spark, []), chain
        ).isEmpty()
