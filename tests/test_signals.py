from time import perf_counter

from tests.builders import clean_payments, day, create_df, payment
from tests.support import assert_same_rows, collect_sorted_rows
from tierflow.analytics.behaviour import find_pass_through_payments
from tierflow.analytics.fraud_patterns import estimate_label_maturity
from tierflow.functions.times import DAY


def test_label_maturity_includes_reports_delayed_exactly_ninety_days(spark):
    payments = [
        payment(1),
        payment(2),
        payment(3, at=30 * DAY),
        payment(4, at=-9_000 * DAY),
    ]
    reports = [(1, 1, day(1)), (2, 1, day(90)), (3, 1, day(31)), (4, 1, day(50))]
    estimates_df = estimate_label_maturity(
        clean_payments(spark, *payments),
        create_df(spark, "id bigint, is_fraud int, ingestion_date date", *reports),
        as_of=day(100),
    )
    expected = [
        (day(0), 2, 1.0, 2.0),
        (day(30), 1, 0.5, 2.0),
        (day(-9_000), 1, 1.0, 1.0),
    ]
    assert_same_rows(collect_sorted_rows(estimates_df), expected)


def test_pass_through_detection_avoids_quadratic_comparisons_for_hot_account(spark):
    def measure_runtime(size):
        # Half of the outgoing payments are slightly too large to match; the rest occur too early.
        ids_df = spark.range(size)
        payment_dfs = [
            ids_df.selectExpr(
                "id", "'X'", "'hot'", "1e6 + id / 100", "1000 + id % 900"
            ),
            ids_df.selectExpr(
                "-id - 2", "'hot'", "'Y'", "1.01e6 + id / 100", "2000 + id % 900"
            ),
            ids_df.selectExpr("-id - 2", "'hot'", "'Y'", "1e6 - id / 100", "id % 900"),
            spark.range(1).selectExpr(
                "-1L", "'hot'", "'Y'", f"1e6 + {size - 3} / 100", "3000L"
            ),
        ]
        combined_df = (
            payment_dfs[0]
            .union(payment_dfs[1])
            .union(payment_dfs[2])
            .union(payment_dfs[3])
        )
        payments_df = combined_df.toDF(
            "id", "accountOrig", "accountDest", "amount", "at"
        )
        start_time = perf_counter()
        pairs_df = find_pass_through_payments(
            payments_df.selectExpr("*", "timestamp_seconds(at) AS event_date")
        )
        actual = sorted(collect_sorted_rows(pairs_df.select("in_id", "out_id")))
        assert actual == [(size - 3, -1), (size - 2, -1), (size - 1, -1)]
        return perf_counter() - start_time

    assert measure_runtime(20_000) * 8 > measure_runtime(160_000)
