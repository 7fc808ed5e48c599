"""Tests for the quality classifier's components and its scores on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cellmill.llm.quality import (
    N_STATISTICS,
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    compute_text_statistics,
)
from tests.llm.corpora import (
    create_documents_df,
    random_text,
    with_edge_case_rows,
    words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_text(rng, is_high_quality):
    n_words = rng.randint(20, 200)
    if is_high_quality:
        return " ".join(
            f"{random_text(rng, 10).capitalize()}." for _ in range(n_words // 10)
        )
    return rng.choice(
        [
            " | ".join(words(rng, n_words)),
            "buy " * n_words,
            "!! ".join(words(rng, n_words)).upper(),
        ]
    )


def collect_scores(model, docs_df):
    return [
        tuple(row)
        for row in docs_df.select("doc_id", model.probability(docs_df)).collect()
    ]


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, N_STATISTICS))
    features = FourierFeatures(
        np.zeros(1), np.ones(1), rng.normal(0, 1 / 4, (N_STATISTICS, 5000))
    )(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 4**2))
    assert features @ features.T == pytest.approx(1 + kernel, abs=0.04)


def test_isotonic_regression_pools_adjacent_violators():
    bins = np.array([[2, 0.2, 0], [1, 0.3, 1], [0, 0, 0], [3, 1.5, 1], [1, 0.9, 1]])
    assert np.array(fit_isotonic_curve(bins)) == pytest.approx(
        np.array([[0.1, 0.45, 0.9], [0, 0.5, 1]])
    )


def test_text_statistics_are_independent_of_other_rows_in_batch():
    texts = pa.array(["One, two.\nOne, two.", None, "", "x", " \n", "A1 ### é"])
    per_row_stats = np.vstack(
        [compute_text_statistics(texts[row : row + 1]) for row in range(len(texts))]
    )
    assert per_row_stats.shape[1] == N_STATISTICS and np.array_equal(
        compute_text_statistics(texts), per_row_stats
    )


def test_classifies_held_out_documents_and_scores_edge_case_rows(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, doc_id % 4 > 0) for doc_id in range(400)]
    rows = with_edge_case_rows(texts)
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)] + [
        (0, 0),
        (None, 1),
        (301, None),
        (999, 0),
    ]
    docs_df = create_documents_df(spark, rows + [(5, texts[5])] * 50)
    model = fit_quality_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))

    features = model.features(compute_text_statistics(pa.array(texts[:300])))
    expected_weights = np.linalg.solve(
        features.T @ features + 0.01 * np.eye(features.shape[1]),
        features.T @ (np.arange(300) % 4 > 0),
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)

    scored = collect_scores(model, docs_df)
    score_by_id = dict(scored)
    assert len(scored) == len(rows) + 50 and all(0 <= score <= 1 for _, score in scored)
    assert score_by_id[-1] == pytest.approx(score_by_id[-2])
    assert all(
        (score_by_id[doc_id] >= 0.5) == (doc_id % 4 > 0) for doc_id in range(300, 400)
    )


def test_scores_match_explicit_leave_one_out_calibration(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, doc_id % 2) for doc_id in range(30)]
    labels = np.array([doc_id % 2 ^ (doc_id < 6) for doc_id in range(30)])
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    model = fit_quality_model(
        docs_df,
        spark.createDataFrame(enumerate(labels.tolist()), LABELS_SCHEMA),
        n_waves=8,
        ridge=1,
    )
    features = model.features(compute_text_statistics(pa.array(texts)))

    def fit_ridge(subset):
        return np.linalg.solve(
            features[subset].T @ features[subset] + np.eye(features.shape[1]),
            features[subset].T @ labels[subset],
        )

    loo_predictions = sorted(
        (features[row] @ fit_ridge(np.arange(30) != row), labels[row])
        for row in range(30)
    )
    curve = fit_isotonic_curve(np.array([(1, *example) for example in loo_predictions]))
    expected = np.interp(features @ fit_ridge(slice(None)), *curve)
    assert [
        score for _, score in sorted(collect_scores(model, docs_df))
    ] == pytest.approx(expected, abs=0.02)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_fewer_than_two_classes_give_constant_score(spark, labels, score):
    docs_df = create_documents_df(spark, [(1, "Some text."), (2, None), (3, "### ###")])
    model = fit_quality_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert dict(collect_scores(model, docs_df)) == {1: score, 2: score, 3: score}
