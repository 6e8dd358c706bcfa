"""Tests for document statistics and the two quality models trained on them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from itemsim.llm import queries
from itemsim.llm.frames import is_held_out
from itemsim.llm.kernels.logistic import fit_lasso, sigmoid
from itemsim.llm.kernels.trees import BoostingSettings, fit_forest
from itemsim.llm.quality_filter import fit_filter, with_quality_verdicts
from itemsim.llm.rule_ensemble import fit_rules, with_quality_score
from itemsim.llm.statistics import (
    COUNTS,
    FEATURES,
    sample_training_data,
    feature,
    with_statistics,
)
from itemsim.llm.tables import load
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_corpus,
    make_text,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted


@pytest.fixture
def labelled(spark):
    """Return (docs, labels): prose with every third text corrupted (label 0), followed by unlabelled edge cases."""
    texts = [
        make_text(30 + n, n).replace(" ", " " if n % 3 else " $$ ") for n in range(150)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(120)] + [
        (1, 1),
        (None, 0),
        (150, None),
        (151, 7),
        (999, 0),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [*texts, *EDGE_CASE_TEXTS]),
        "score",
        "n_words",
        "kept",
        "quality",
        "length",
    )
    return docs, with_conflicting_columns(
        create_df(spark, labels, "doc_id BIGINT, quality INT"), "text"
    )


def test_statistics_match_expected_counts(spark):
    texts = [
        "Éa #1!\n \nÉa #1!\n \nÉa #1!\r\n<\U0001f600>",
        "a b c d e f g h x a b c d e f g h",
        "a " * 9,
        None,
    ]
    assert collect_sorted(
        with_statistics(make_corpus(spark, texts).coalesce(1)).select("doc_id", *COUNTS)
    ) == [
        (0, 7, 3, 0, 4, 1, 18, 5, 3, 3, 3, 3),
        (1, 17, 9, 16, 1, 0, 17, 0, 0, 17, 0, 0),
        (2, 9, 1, 9, 1, 0, 9, 0, 0, 9, 0, 0),
        (3, *[0] * 11),
    ]


def test_monotonic_constraints_hold_despite_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features).sum(axis=1) + 2 * features[:, 0] - 2 * features[:, 1] > 0
    ).astype(float)
    forest = fit_forest(
        features, labels, np.array([1, -1, 0]), BoostingSettings(depth=4)
    )
    deltas = [
        forest.probabilities(features + 0.07 * direction)
        - forest.probabilities(features)
        for direction in np.eye(3)
    ]
    assert (
        deltas[0].min() >= 0 >= deltas[1].max()
        and deltas[2].min() < 0 < deltas[2].max()
    )
    unconstrained_forest = fit_forest(
        features, labels, np.zeros(3, int), BoostingSettings(depth=4)
    )
    assert (
        (unconstrained_forest.probabilities(features) > 0.5) == labels
    ).mean() > 0.95


def test_lasso_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = (rng.random((2000, 12)) < 0.4).astype(float)
    labels = rng.random(2000) < sigmoid(3 * features[:, 0] - 2 * features[:, 1])
    intercept, weights = fit_lasso(features, labels, np.ones(2000), 0.02)
    gradient = (labels - sigmoid(intercept + features @ weights)) @ features / 2000
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([0.02, -0.02], abs=1e-4)
        and np.abs(gradient[2:]).max() <= 0.02
    )


def test_training_sample_is_bounded_and_skips_invalid_labels(labelled):
    docs, labels = labelled
    assert sample_training_data(docs.union(docs), labels, 1000)[0].shape == (
        120,
        len(FEATURES),
    )
    assert len(sample_training_data(docs, labels, 50)[1]) == 50


def test_rule_ensemble_is_sparse_and_scores_match_python_evaluation(labelled):
    docs, labels = labelled
    ensemble = fit_rules(docs, labels)
    assert 0 < len(ensemble.weights) < 10 and " if " in str(ensemble)
    scored = with_quality_score(docs, ensemble).select(
        "doc_id", "score", *[feature(name).alias(name) for name in FEATURES]
    )
    for row in scored.collect():
        matched_weights = [
            w
            for rule, w in ensemble.weights.items()
            if all(condition.holds(row[condition.name]) for condition in rule)
        ]
        assert row.score == pytest.approx(
            sigmoid(ensemble.intercept + sum(matched_weights))
        )
        assert row.doc_id >= 150 or (row.score > 0.5) == (row.doc_id % 3 > 0)


def test_filter_drops_corrupted_short_and_repetitive_texts(labelled):
    docs, labels = labelled
    assert (
        by_id(with_quality_verdicts(docs, fit_filter(docs, labels)), "kept")
        == [n % 3 > 0 for n in range(150)] + [False] * 8
    )


def test_models_handle_empty_labels_or_documents(labelled):
    docs, labels = labelled
    ensemble = fit_rules(docs, labels.limit(0))
    forest = fit_filter(docs.limit(0), labels)
    assert set(
        by_id(with_quality_score(docs, ensemble), "score")
        + by_id(with_quality_verdicts(docs, forest), "score")
    ) == {0.5}
    assert (
        collect_sorted(with_quality_score(docs.limit(0), ensemble))
        == collect_sorted(with_quality_verdicts(docs.limit(0), forest))
        == []
    )
    assert fit_rules(docs, labels.filter("quality = 1")).weights == {}


def test_quality_queries_on_sample_tables(spark, data_root):
    data_dir = data_root / "sf0.01"
    predictions = queries.quality_rules(spark, str(data_dir))
    assert collect_sorted(predictions.drop("kept", "score")) == run_duckdb_query(
        queries.BASE_QUALITY_RULES_SQL, data_dir
    )
    held_out = load(spark, str(data_dir), "labels").filter(is_held_out())
    for result, prediction_col in (
        (predictions, "kept"),
        (queries.quality_scores(spark, str(data_dir)), "predicted"),
    ):
        is_correct = F.col(prediction_col).cast("int") == F.col("quality")
        assert (
            result.join(held_out, "doc_id")
            .select(F.avg(is_correct.cast("int")))
            .first()[0]
            > 0.93
        )
