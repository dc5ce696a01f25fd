"""Validate the models against NumPy reference implementations and held-out payments."""

import numpy as np
import pytest

from tests.builders import add_to_bronze, clean_payments, day, create_df, payment
from tests.support import assert_same_rows, collect_sorted_rows, sql_rows
from tierflow.functions.times import DAY
from tierflow.models import queries, screening
from tierflow.models.forecast import forecast_week
from tierflow.models.segments import segment_customers
from tierflow.plans.feeds import TRANSACTIONS

FEATURES_SQL = """[1, ln(1 + abs(amount)), (kind = 'transfer')::INT, (kind = 'cash_out')::INT,
    (countryOrig <> countryDest)::INT, (hour(event_date) < 6)::INT]"""
REVIEWED_FILTER = """id IN (
    SELECT id FROM raw_fraud_reports WHERE COLUMNS(*) IS NOT NULL AND report_date NOT LIKE '#%')"""


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


def mean_log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


@pytest.fixture(scope="module")
def best_weights(recording):
    """Compute the screening model's optimal weights using Newton's method."""
    training_sql = f"""SELECT {FEATURES_SQL}, fraud FROM flagged_payments
        WHERE event_date IS NOT NULL AND {REVIEWED_FILTER}"""
    x, y = map(np.array, zip(*sql_rows(recording, "flagged_payments", training_sql)))
    penalty = np.diag([0] + [0.01] * 5)
    weights = np.zeros(6)
    for _ in range(25):
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - y) / len(y) + penalty @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(y) + penalty, gradient)
    return weights


def test_screening_model_converges_to_optimal_weights(spark, recording, best_weights):
    expected = dict(zip(["intercept", *screening.FEATURES], np.exp(best_weights)))
    odds_ratios = dict(
        collect_sorted_rows(queries.fraud_logistic_model(spark, recording))
    )
    assert odds_ratios == pytest.approx(expected, rel=1e-6)


def test_single_class_training_data_yields_no_model_and_null_scores(spark, lake):
    labels_df = create_df(spark, "id bigint, fraud boolean", (1, False), (2, True))
    screening.train(
        lake, clean_payments(spark, payment(1), payment(2, event_date="")), labels_df
    )
    assert screening.compute_odds_ratios(spark, screening.load_model(lake)).isEmpty()
    add_to_bronze(lake, TRANSACTIONS, 0, payment(3))
    screening.score_stream(lake)
    assert collect_sorted_rows(
        screening.scores_table(lake).read().select("fraud_probability")
    ) == [(None,)]


def test_segments_are_compact_and_stable(spark, recording):
    segment_rows = collect_sorted_rows(queries.customer_segments(spark, recording))
    customer_features_sql = """SELECT customer_id, ln(1 + count(*)), ln(1 + avg(abs(amount))),
        avg((countryOrig <> countryDest)::INT) FROM clean_payments GROUP BY customer_id"""
    assert_same_rows(
        [row[:4] for row in segment_rows],
        sql_rows(recording, "clean_payments", customer_features_sql),
    )
    points = np.array([row[1:4] for row in segment_rows])
    labels = np.array([row[4] for row in segment_rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()


@pytest.mark.parametrize(
    "amounts, used", [([], 0), ([1, 1], 1), ([1] * 200 + [2, 3, 4, 500], 5)]
)
def test_segments_with_few_distinct_customers(spark, amounts, used):
    payments = [
        payment(n, customer_id=n, amount=float(amount))
        for n, amount in enumerate(amounts)
    ]
    segments_df = segment_customers(clean_payments(spark, *payments))
    assert segments_df.select("segment").distinct().count() == used


def test_forecast_matches_least_squares_fit_and_requires_two_weeks_of_history(spark):
    daily_counts = [9, 7, 0, 8, 6, 1, 2, 6, 5, 0, 4, 4, 0, 1, 3, 2]
    payments = [
        payment(n, at=d * DAY)
        for d, count in enumerate(daily_counts)
        for n in range(count)
    ]
    design_matrix = np.array(
        [[*(d % 7 == np.arange(7)), d] for d in range(len(daily_counts) + 7)],
        dtype=float,
    )
    predictions = (
        design_matrix[-7:] @ np.linalg.lstsq(design_matrix[:-7], daily_counts)[0]
    )
    expected = [
        ("XAA", day(16 + n), round(max(float(y), 0.0), 6))
        for n, y in enumerate(predictions)
    ]
    payments_df = clean_payments(spark, *payments)
    assert_same_rows(collect_sorted_rows(forecast_week(payments_df)), expected)
    assert forecast_week(
        clean_payments(spark, payment(1), payment(2, at=12 * DAY))
    ).isEmpty()
