"""Test approximate and sampled results against exact values."""

from math import ceil, floor

from tests.builders import clean_payments, day, payment
from tests.support import collect_sorted_rows, sql_rows
from tierflow.analytics import queries
from tierflow.analytics.estimates import estimate_active_customers, customer_sketches
from tierflow.functions.times import DAY


def test_approx_active_customers_are_close_to_exact_counts(spark, recording):
    exact = sql_rows(
        recording,
        "timed_payments",
        """SELECT DISTINCT countryOrig, event_date::DATE AS day,
            count(DISTINCT customer_id) OVER (PARTITION BY countryOrig, day),
            count(DISTINCT customer_id) OVER (
                PARTITION BY countryOrig ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING
            )
        FROM timed_payments""",
    )
    result_df = queries.approx_active_customers(spark, recording)
    estimated = {row[:2]: row[2:] for row in collect_sorted_rows(result_df)}
    assert set(estimated) == {row[:2] for row in exact}
    for row in exact:
        for estimate, exact_count in zip(estimated[row[:2]], row[2:]):
            assert abs(estimate - exact_count) <= 0.03 * exact_count


def test_sketches_from_separate_loads_are_mergeable(spark):
    initial_df = clean_payments(
        spark, payment(1), payment(2, at=6 * DAY, customer_id=2)
    )
    late_df = clean_payments(
        spark,
        payment(1),
        payment(3, customer_id=3),
        payment(4, at=7 * DAY),
        payment(5, event_date=""),
    )
    merged_df = estimate_active_customers(
        customer_sketches(initial_df).union(customer_sketches(late_df))
    )
    assert collect_sorted_rows(merged_df.drop("countryOrig")) == [
        (day(0), 2, 2),
        (day(6), 1, 3),
        (day(7), 1, 2),
    ]


def test_approx_quantiles_are_within_rank_error_bound(spark, recording):
    amounts_sql = (
        "SELECT kind, countryOrig, list(amount) FROM clean_payments GROUP BY ALL"
    )
    amounts_by_group = {
        row[:2]: row[2] for row in sql_rows(recording, "clean_payments", amounts_sql)
    }
    estimated = collect_sorted_rows(queries.approx_amount_quantiles(spark, recording))
    assert len(estimated) == len(amounts_by_group)
    for kind, country, row_count, *estimates in estimated:
        amounts = sorted(amounts_by_group[kind, country])
        assert row_count == len(amounts)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = floor((q - 0.001) * row_count)
            max_rank = ceil((q + 0.001) * row_count)
            assert estimate in amounts[max(min_rank - 1, 0) : max_rank]
