import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, random_text, stored_rows
from tierflow.llm import queries
from tierflow.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    isotonic_regression,
    with_quality_score,
    with_statistics,
)
from tierflow.llm.text_statistics import compute_text_statistics


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    features = FourierFeatures.draw(3, 20_000, bandwidth=2, seed=0)(points)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_regression_pools_violators_by_weight():
    assert isotonic_regression([0, 0.9, 0.6, 0.1, 1], [1, 1, 1, 2, 1]) == pytest.approx(
        [0, *[0.425] * 3, 1]
    )


def test_statistics_do_not_truncate_long_text():
    text = random_text(0, 400_000)
    base_stats, suffixed_stats = compute_text_statistics(pa.array([text, text + "!"]))
    assert (base_stats != suffixed_stats).any()


def test_fitted_weights_match_closed_form_ridge_solution(spark):
    rows = [
        (n, random_text(n, 20 + n).upper() if n % 3 else random_text(n, 20 + n))
        for n in range(90)
    ]
    clean_labels = [(n, int(n % 3 == 0)) for n in range(90)]
    noisy_labels = [(0, 0), (0, None), (None, 1), (1, 7), (500, 1)]
    stats_df = with_statistics(documents(spark, [*rows, (None, "no id")]))
    model = fit_quality_model(
        stats_df, labels(spark, clean_labels + noisy_labels), features=32, ridge=0.1
    )
    features = model.features(
        compute_text_statistics(pa.array([text for _, text in rows]))
    )
    targets = [0.5, *(quality for _, quality in clean_labels[1:])]
    expected = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(32), features.T @ targets
    )
    assert model.weights == pytest.approx(expected)
    assert model.examples == 90 and (np.diff(model.chances) >= 0).all()


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(2, 1), (4, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_edge_case_rows_get_constant_score_with_fewer_than_two_classes(
    spark, marks, score
):
    stats_df = with_statistics(documents(spark, EDGE_CASE_DOCUMENTS))
    scored_df = with_quality_score(
        stats_df, fit_quality_model(stats_df, labels(spark, marks), features=8)
    )
    assert [row.score for row in scored_df.select("score").collect()] == [score] * len(
        EDGE_CASE_DOCUMENTS
    )


def test_empty_input_returns_empty_result(spark):
    stats_df = with_statistics(documents(spark, []))
    assert with_quality_score(
        stats_df, fit_quality_model(stats_df, labels(spark, [(1, 1)]))
    ).isEmpty()


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, recording):
    true_labels = dict(stored_rows(recording, "labels", "doc_id", "quality"))
    scored = queries.quality_scores(spark, recording).collect()
    held_out = [row for row in scored if row.held_out and row.doc_id in true_labels]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out]) >= 0.97
    )
    assert (
        np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in held_out])
        <= 0.02
    )
