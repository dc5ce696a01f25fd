"""Deduplicate the payment stream with bounded state."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierflow.functions.hashing import FINGERPRINT_COLUMNS, fingerprint
from tierflow.operators.audit_columns import LOAD_DATE, get_payload_schema
from tierflow.operators.cleaning import FIRST_DAY, deduplicate_with_first_day
from tierflow.operators.joins import join_skewed
from tierflow.plans.feeds import TRANSACTIONS
from tierflow.plans.lakehouse import Lakehouse
from tierflow.plans.silver import clean_stream
from tierflow.storage.daily import DailyTable
from tierflow.streaming.runner import AVAILABLE_NOW, Trigger, for_each_batch


def deduplicate_within_horizon(
    incoming: DataFrame, recent: DataFrame, horizon_days: int
) -> DataFrame:
    """Keep each row's first occurrence unless ``recent`` has a match loaded within the horizon."""
    fingerprint_exprs = fingerprint(get_payload_schema(incoming.schema))
    earliest = deduplicate_with_first_day(incoming).withColumnRenamed(
        FIRST_DAY, LOAD_DATE
    )
    seen = recent.selectExpr(*fingerprint_exprs, f"{LOAD_DATE} AS _seen_on")
    within_horizon = f"abs(datediff({LOAD_DATE}, _seen_on)) <= {horizon_days}"
    new_rows = join_skewed(
        earliest.selectExpr("*", *fingerprint_exprs),
        seen,
        FINGERPRINT_COLUMNS,
        "anti",
        within_horizon,
    )
    return new_rows.drop(*FINGERPRINT_COLUMNS)


def deduplicated_table(lake: Lakehouse) -> DailyTable:
    return lake.table(DailyTable, "monitors", "deduplicated_payments", day=LOAD_DATE)


def drop_recent_copies(
    lake: Lakehouse, trigger: Trigger = AVAILABLE_NOW, horizon_days: int = 7
) -> StreamingQuery:
    """Append cleaned payments, skipping duplicates of output rows loaded within ``horizon_days``.

    The output table's recent partitions act as the deduplication state, so it survives restarts and
    expires as partitions leave the horizon. ``dropDuplicatesWithinWatermark`` would keep an
    arbitrary duplicate from a batch spanning several loads; this keeps the earliest. Replays are
    idempotent because a replayed batch is deduplicated against its own output.
    """
    target = deduplicated_table(lake)
    payments = clean_stream(lake, TRANSACTIONS, target, trigger)
    day_offsets = [timedelta(days) for days in range(-horizon_days, horizon_days + 1)]

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        recent = target.read_days(
            {day + offset for day in target.days_in(batch) for offset in day_offsets}
        )
        target.append(deduplicate_within_horizon(batch, recent, horizon_days))

    target.create(payments.schema)
    return for_each_batch(payments, target, append_batch, trigger)
