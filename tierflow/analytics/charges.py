"""Detect duplicate charges and recurring payments.

Both detectors expect bookings with a ``source`` column and one row per source and id.
"""

from pyspark.sql import DataFrame

from tierflow.functions.measures import cents
from tierflow.functions.sql import exprs
from tierflow.functions.times import seconds_between, time_bucket, utc_day
from tierflow.operators.joins import join_skewed
from tierflow.operators.ordered import with_previous, with_running_total
from tierflow.storage.scratch import materialise

_SERIES_KEYS = ["source", "accountOrig", "accountDest", "amount_cents"]


def find_duplicate_charges(bookings: DataFrame, within: int = 600) -> DataFrame:
    """Find charges made at most ``within`` seconds after one with the same accounts and amount.

    Consecutive duplicates form a session that starts at ``original_id`` and may last longer than
    ``within``. Charges in the same time bucket always share a session, so sessionisation uses one
    row per bucket. This spreads a heavily retried charge across many tasks.
    """
    charges = materialise(_get_valid_charges(bookings))
    repeated_keys = charges.groupBy(*_SERIES_KEYS).count().filter("count > 1")
    order_by = ["event_date", "id"]
    lagged = with_previous(
        join_skewed(charges, repeated_keys, _SERIES_KEYS, "left_semi"),
        _SERIES_KEYS,
        order_by,
    )
    bucketed = lagged.selectExpr(
        "* EXCEPT (previous)",
        f"{seconds_between('previous.event_date', 'event_date')} AS gap_seconds",
        f"{time_bucket('event_date', within + 1)} AS slot",
        "1 AS one",
    )
    numbered = materialise(with_running_total(bucketed, _SERIES_KEYS, order_by, "one"))

    is_duplicate = f"gap_seconds <= {within}"
    session_start = (
        f"min(if({is_duplicate}, NULL, struct(running_total, id))) AS original"
    )
    latest_start = f"max(original) OVER (PARTITION BY {', '.join(_SERIES_KEYS)} ORDER BY slot) AS original"
    buckets = numbered.groupBy(*_SERIES_KEYS, "slot").agg(*exprs(session_start))
    sessions = buckets.selectExpr(*_SERIES_KEYS, "slot", latest_start)
    return join_skewed(
        numbered.filter(is_duplicate), sessions, [*_SERIES_KEYS, "slot"]
    ).selectExpr(
        "source",
        "id",
        "accountOrig",
        "accountDest",
        "amount",
        "event_date",
        "gap_seconds",
        "original.id AS original_id",
        "running_total - original.running_total AS repeat_no",
    )


def find_recurring_series(bookings: DataFrame) -> DataFrame:
    """Find recurring payments with the same accounts and amount, and their next due dates.

    The period is the lower median of the gaps between payment dates. A series needs at least three
    distinct dates, with at least two thirds of its gaps deviating from the period by no more than
    one seventh. The collected set of dates is bounded by the number of calendar days.
    """
    days_expr = f"sort_array(collect_set({utc_day('event_date')})) AS days"
    gaps_expr = "transform(slice(days, 2, size(days)), (day, place) -> datediff(day, days[place]))"
    regular_gaps_expr = "filter(gaps, gap -> 7 * abs(gap - period_days) <= period_days)"
    return (
        _get_valid_charges(bookings)
        .groupBy(*_SERIES_KEYS)
        .agg(*exprs(days_expr))
        .selectExpr("*", f"{gaps_expr} AS gaps")
        .selectExpr(
            "*", "get(sort_array(gaps), int((size(gaps) - 1) div 2)) AS period_days"
        )
        .filter(f"size(days) >= 3 AND 3 * size({regular_gaps_expr}) >= 2 * size(gaps)")
        .selectExpr(
            *_SERIES_KEYS,
            "period_days",
            "bigint(size(days)) AS payment_days",
            "array_min(days) AS first_day",
            "array_max(days) AS last_day",
            "date_add(array_max(days), period_days) AS next_due",
        )
    )


def _get_valid_charges(bookings: DataFrame) -> DataFrame:
    columns = ["source", "id", "accountOrig", "accountDest", "amount", "event_date"]
    charges = bookings.selectExpr(*columns, f"{cents('amount')} AS amount_cents")
    return charges.filter("event_date IS NOT NULL AND amount_cents > 0")
