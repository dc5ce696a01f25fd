from itertools import pairwise

from tests.builders import add_to_bronze, day, timestamp_at, payment, report
from tests.support import assert_same_rows, collect_sorted_rows, sql_rows
from tierflow.functions.times import DAY
from tierflow.monitors import recent_copies, sessions, verdicts, windows
from tierflow.monitors.queries import stream_bounded_dedup
from tierflow.plans.feeds import FRAUD_REPORTS, TRANSACTIONS


def test_late_payment_merges_two_sessions_across_midnight(lake):
    add_to_bronze(
        lake, TRANSACTIONS, 0, payment(1, at=DAY - 1_800), payment(2, at=DAY + 1_800)
    )
    sessions.track_sessions(lake)
    assert sessions.sessions_table(lake).read().count() == 2
    add_to_bronze(lake, TRANSACTIONS, 9, payment(3, at=DAY))
    sessions.track_sessions(lake)
    merged_session = (
        1,
        timestamp_at(DAY - 1_800),
        timestamp_at(DAY + 1_800),
        3,
        30.0,
        day(1),
    )
    assert collect_sorted_rows(sessions.sessions_table(lake).read()) == [merged_session]


def test_dedup_state_expires_after_seven_days(lake):
    for load_day in (0, 7, 8):
        add_to_bronze(lake, TRANSACTIONS, load_day, payment(1, event_date="soon"))
        recent_copies.drop_recent_copies(lake)
    ingestion_dates_df = (
        recent_copies.deduplicated_table(lake).read().select("ingestion_date")
    )
    assert collect_sorted_rows(ingestion_dates_df) == [(day(0),), (day(8),)]


def test_bounded_dedup_keeps_first_occurrence_and_drops_duplicates_within_window(
    spark, awkward_recording
):
    dates_by_row = {}
    for *row, ingestion_date in collect_sorted_rows(
        stream_bounded_dedup(spark, awkward_recording)
    ):
        dates_by_row.setdefault(tuple(row), []).append(ingestion_date)
    expected = sql_rows(awkward_recording, "clean_payments", "FROM clean_payments")
    assert_same_rows(
        [(*row, min(dates)) for row, dates in dates_by_row.items()], expected
    )
    gaps = [
        (b - a).days
        for dates in dates_by_row.values()
        for a, b in pairwise(sorted(dates))
    ]
    assert min(gaps) > 7


def test_max_lateness_evicts_state_and_preserves_finalized_windows(lake):
    batches = [
        [payment(1)],
        [payment(2, at=5 * DAY)],
        [payment(3), payment(4, at=5 * DAY)],
    ]
    for load_day, payments in enumerate(batches):
        add_to_bronze(lake, TRANSACTIONS, load_day, *payments)
        windows.track_hourly_totals(lake, max_lateness="1 day")
    totals_df = (
        windows.hourly_totals_table(lake).read().select("hour_start", "payment_count")
    )
    assert collect_sorted_rows(totals_df) == [
        (timestamp_at(0), 1),
        (timestamp_at(5 * DAY), 2),
    ]


def test_report_matches_late_arriving_payment(lake):
    add_to_bronze(
        lake, FRAUD_REPORTS, 0, report(1, 1, at=7 * DAY), report(1, 0, at=7 * DAY + 1)
    )
    for load_day, record in enumerate([payment(2), payment(1)]):
        add_to_bronze(lake, TRANSACTIONS, load_day, record)
        verdicts.track_matches(lake)
    matches_df = (
        verdicts.matches_table(lake).read().select("id", "is_fraud", "delay_seconds")
    )
    assert collect_sorted_rows(matches_df) == [(1, 1, 7 * DAY)]
