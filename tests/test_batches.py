"""Test that streaming jobs are independent of batch boundaries and skip unaffected partitions."""

from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

from tests.builders import (
    add_to_bronze,
    customer,
    day,
    payment,
    report,
    feed_timestamp_at,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    parametrize_concurrently,
)
from tierflow.functions.times import DAY
from tierflow.plans.feeds import CUSTOMERS, FRAUD_REPORTS, TRANSACTIONS
from tierflow.plans.silver import load_silver_transactions
from tierflow.registry import STREAMING_JOBS, StreamingJob


def _silver_payments(lake):
    return lake.silver(TRANSACTIONS)


JOBS = STREAMING_JOBS | {
    "silver": StreamingJob(load_silver_transactions, _silver_payments)
}

# One (load day, payments, reports, customers) tuple per batch. The last two share a load day.
SPLIT_DAY_LOADS = [
    (
        0,
        [payment(1), payment(2, at=3_000)],
        [report(4, 0, at=2_000)],
        [customer(1), customer(2)],
    ),
    (
        1,
        [
            payment(3, at=10, countryDest="XCC", amount=5.0),
            payment(1),
            payment(5, at=20),
        ],
        [report(1, 1, at=50)],
        [
            customer(1),
            customer(2, status="closed", last_activity_date=feed_timestamp_at(-5)),
        ],
    ),
    (
        1,
        [
            payment(4, at=1_500, countryDest="XCC", amount=900.0),
            *(payment(payment_id, at=20) for payment_id in (5, 6, 7)),
        ],
        [report(1, 1, at=50), report(1, 0, at=40), report(5, 1, at=30)],
        [
            customer(1, status="closed", last_activity_date=feed_timestamp_at(-5)),
            customer(2),
        ],
    ),
]

ROWS_AFTER_SMALL_BATCHES = {
    "account-balances": 2,
    "latest-verdicts": 3,
    "quarantine": 1,
    "report-matches": 2,
    "sessions": 2,
    "silver": 3,
}


def load(lake, load_day, payments, reports, customers):
    for feed, rows in (
        (TRANSACTIONS, payments),
        (FRAUD_REPORTS, reports),
        (CUSTOMERS, customers),
    ):
        if rows:
            add_to_bronze(lake, feed, load_day, *rows)


def filter_feeds_for_job(job_name, load_day, payments, reports, customers):
    """Return the batch with empty lists for feeds that the job doesn't read."""
    if job_name == "customer-history":
        return load_day, [], [], customers
    reads_reports = job_name in ("latest-verdicts", "report-matches", "silver")
    return load_day, payments, reports if reads_reports else [], []


@contextmanager
def unreadable(files):
    """Zero out files so reads fail. On exit, assert they weren't rewritten and restore them."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        assert not any(file.read_bytes())
        file.write_bytes(content)


@parametrize_concurrently(STREAMING_JOBS)
def test_day_split_across_batches_matches_single_batch(lake, name):
    job = STREAMING_JOBS[name]
    single_batch_lake = replace(
        lake, storage=f"{lake.storage}-once", database=f"{lake.database}_once"
    )
    for batch in SPLIT_DAY_LOADS:
        load(lake, *filter_feeds_for_job(name, *batch))
        job.run(lake)
    Path(single_batch_lake.storage).mkdir()
    Path(single_batch_lake.storage, "bronze").symlink_to(Path(lake.storage, "bronze"))
    job.run(single_batch_lake)
    expected = collect_sorted_rows(job.table(single_batch_lake).read())
    assert expected
    assert_same_rows(collect_sorted_rows(job.table(lake).read()), expected)


@parametrize_concurrently(ROWS_AFTER_SMALL_BATCHES)
def test_small_batch_does_not_read_or_write_unrelated_partitions(lake, name):
    job, time_offset = JOBS[name], 30 * DAY
    load(lake, *filter_feeds_for_job(name, 0, [payment(1)], [report(1, 1, at=5)], []))
    job.run(lake)
    old_files = [
        f for f in Path(lake.storage).rglob("*.parquet") if "bronze" not in f.parts
    ]
    payment_2, payment_3 = (
        payment(n, at=time_offset + n, customer_id=2, accountOrig="A7") for n in (2, 3)
    )
    with unreadable(old_files):
        for batch in ([payment_2], []), (
            [payment_2, payment_3],
            [report(2, 1, at=time_offset + 9)],
        ):
            load(lake, *filter_feeds_for_job(name, 30, *batch, []))
            job.run(lake)
    assert job.table(lake).read().count() == ROWS_AFTER_SMALL_BATCHES[name]


def test_closed_scd2_versions_are_not_read_or_rewritten(lake):
    job = JOBS["customer-history"]
    for load_day, status in enumerate(["active", "dormant"]):
        add_to_bronze(lake, CUSTOMERS, load_day, customer(1, status=status))
    job.run(lake)
    add_to_bronze(lake, CUSTOMERS, 5, customer(1, status="closed"))
    with unreadable(Path(lake.storage).rglob(f"valid_to={day(1)}/*.parquet")):
        job.run(lake)
    periods_df = job.table(lake).read().select("valid_from", "valid_to")
    assert collect_sorted_rows(periods_df) == [
        (day(0), day(1)),
        (day(1), day(5)),
        (day(5), None),
    ]


def test_late_payment_does_not_rewrite_newer_session_partitions(lake):
    job = JOBS["sessions"]
    add_to_bronze(lake, TRANSACTIONS, 9, payment(1, at=9 * DAY))
    job.run(lake)
    files = set(job.table(lake).read().inputFiles())
    add_to_bronze(lake, TRANSACTIONS, 10, payment(2))
    job.run(lake)
    assert files < set(job.table(lake).read().inputFiles())
