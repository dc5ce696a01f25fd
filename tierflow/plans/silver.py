"""Load bronze tables into cleaned, deduplicated silver tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierflow.errors import ColumnTypeChanged
from tierflow.functions.names import check_name_collisions
from tierflow.functions.sql import quoted
from tierflow.operators.audit_columns import (
    LOAD_DATE,
    get_payload_schema,
    with_load_date,
)
from tierflow.operators.cleaning import (
    FIRST_DAY,
    clean_with_duplicates,
    drop_corrupt,
    deduplicate_with_first_day,
)
from tierflow.operators.joins import join_skewed, filter_by_key_range
from tierflow.operators.schemas import as_schema, conform_to_schema
from tierflow.operators.sifting import sift
from tierflow.plans.bronze import load_bronze
from tierflow.plans.feeds import FRAUD_REPORTS, TRANSACTIONS
from tierflow.plans.lakehouse import Lakehouse
from tierflow.sources.feed import LoadDatePolicy, Feed
from tierflow.storage.scratch import stored_briefly
from tierflow.storage.tables import AppendTable, Table, batch_label
from tierflow.streaming.memory import StreamDeduplicator
from tierflow.streaming.merge import upsert_stream
from tierflow.streaming.runner import (
    AVAILABLE_NOW,
    LiveStreams,
    Trigger,
    for_each_batch,
)

_VERSION_DAY = "_version_day"
_OPTIONAL = "optional"


def with_balance_changes(payments: DataFrame) -> DataFrame:
    """Add ``diffOrig`` and ``diffDest``: new minus old balance.

    Tag rows in a CSV file cause balances to be read as strings. Non-numeric values yield null.
    """
    string_cols = {name.lower() for name, dtype in payments.dtypes if dtype == "string"}
    diff_exprs = []
    for side in ("Orig", "Dest"):
        new_balance, old_balance = (
            f"try_cast({name} AS double)" if name.lower() in string_cols else name
            for name in (f"newBalance{side}", f"oldBalance{side}")
        )
        diff_exprs.append(f"{new_balance} - {old_balance} AS diff{side}")
    return payments.selectExpr("*", *diff_exprs)


def label_payments(payments: DataFrame, reports: DataFrame) -> DataFrame:
    """Left join cleaned payments to their fraud reports and add balance changes."""
    labelled = join_skewed(payments, reports, "id", "left").selectExpr(
        "id", "* EXCEPT (id)"
    )
    check_name_collisions(labelled.columns)
    return with_balance_changes(labelled)


def clean_stream(
    lake: Lakehouse, feed: Feed, target: Table, trigger: Trigger = AVAILABLE_NOW
) -> DataFrame:
    """Stream and clean a feed's bronze rows for ``target``, keeping load dates and duplicates."""
    if trigger.interval and not feed.schema:
        raise ValueError(
            f"A running stream can't follow type changes; give {feed.name} a schema"
        )
    return _clean_for_target(
        target, feed, lake.bronze(feed).scan(trigger.reader(lake.spark))
    )


def clean_table(lake: Lakehouse, feed: Feed, target: Table) -> DataFrame:
    """Read and clean all current bronze rows; the batch equivalent of :func:`clean_stream`."""
    return _clean_for_target(target, feed, lake.bronze(feed).scan(lake.spark.read))


def load_silver(
    lake: Lakehouse, feed: Feed, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Clean new bronze rows and upsert by key, or deduplicate and append if there are no keys."""
    target = lake.silver(feed)
    df = clean_stream(lake, feed, target, trigger)
    if not feed.keys:
        return _append_deduplicated(df.drop(LOAD_DATE), target, trigger)
    feed_order_cols = [name for name in feed.order_by if name in df.columns]
    order_by = [_VERSION_DAY, *feed_order_cols]
    if feed.dating is LoadDatePolicy.FIRST_LOAD:
        # The aggregation state tracks all versions, so a redelivered one keeps its first load date.
        versions = deduplicate_with_first_day(df).withColumnRenamed(
            FIRST_DAY, _VERSION_DAY
        )
    elif feed.dating is LoadDatePolicy.EACH_LOAD:
        versions = df.withColumnRenamed(LOAD_DATE, _VERSION_DAY)
    else:
        versions = df.drop(LOAD_DATE)
        order_by = feed_order_cols
    lacks_order_col = len(feed_order_cols) < len(feed.order_by)
    return upsert_stream(
        versions, target, feed.keys, order_by, trigger, refuse_ties=lacks_order_col
    )


def load_silver_transactions(
    lake: Lakehouse,
    feed: Feed = TRANSACTIONS,
    trigger: Trigger = AVAILABLE_NOW,
    reports: Feed = FRAUD_REPORTS,
    after_write: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Append new, deduplicated payments to silver, with their fraud reports and balance changes.

    Each batch reads the reports in its id range. Labels are not updated once written.
    ``after_write`` is called with the batch id after the write and before the checkpoint commit.
    """
    target = lake.silver(feed)
    payments = clean_stream(lake, feed, target, trigger).drop(LOAD_DATE)
    deduplicator = StreamDeduplicator(target, payments.schema)

    def read_matching_reports(ids: DataFrame) -> DataFrame:
        in_range_df = filter_by_key_range(
            lake.bronze(reports).scan(lake.spark.read), ids, "id"
        )
        cleaned_df = _clean_for_target(target, reports, in_range_df).drop(LOAD_DATE)
        # Spark broadcasts a small set of ids, which avoids shuffling the reports for the join.
        return join_skewed(cleaned_df, ids.select("id"), "id", "left_semi").distinct()

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            deduplicator.unseen_copies(batch_df, batch_id) as new_df,
            stored_briefly(batch_df.groupBy("id").count()) as id_counts,
            stored_briefly(read_matching_reports(id_counts)) as reports_df,
        ):
            target.append(
                batch_label(batch_id),
                _deduplicate_and_label(new_df, id_counts, reports_df),
            )
        if after_write:
            after_write(batch_id)

    all_reports = clean_table(lake, reports, target).drop(LOAD_DATE)
    _ensure_table(target, label_payments(payments, all_reports).schema)
    return for_each_batch(payments, target, append_batch, trigger)


def rebuild_silver(
    lake: Lakehouse,
    feed: Feed,
    add_columns: StructType | str | None = None,
    load: Callable[[Lakehouse, Feed], object] = load_silver,
) -> None:
    """Rebuild a feed's silver table from bronze to add columns or widen types.

    Added columns are nullable because older rows lack them. The table is empty until ``load``
    populates it. Later runs resume from the new build and complete it after a failure.
    """
    source_schema = _get_source_schema(feed, lake.bronze(feed).scan(lake.spark.read))
    source_types = {field.name: field.dataType for field in source_schema}
    schema = StructType()
    for field in lake.silver(feed).pin_input(feed.name, source_schema):
        schema.add(
            field.name,
            source_types.get(field.name, field.dataType),
            metadata=field.metadata,
        )
    for field in as_schema(add_columns or StructType()):
        schema.add(field.name, field.dataType, metadata={_OPTIONAL: True})
    check_name_collisions(schema.names)
    lake.silver(feed, new_build=True).pin_input(feed.name, schema)
    load(lake, feed)


@contextmanager
def live_payments(
    lake: Lakehouse,
    source: str,
    interval: str,
    feed: Feed = TRANSACTIONS,
    reports: Feed = FRAUD_REPORTS,
) -> Iterator[LiveStreams]:
    """Stream payment files through bronze into silver on a processing-time trigger."""
    trigger = Trigger(interval)
    with LiveStreams() as streams:
        streams.add(load_bronze(lake, feed, source, trigger=trigger))
        streams.add(load_silver_transactions(lake, feed, trigger, reports))
        yield streams


def _deduplicate_and_label(
    df: DataFrame, id_counts: DataFrame, reports: DataFrame
) -> DataFrame:
    """Deduplicate and label payments, using the row ``count`` per id in ``id_counts``.

    Rows with a unique id and no fraud report need no deduplication or lookup, so skip the shuffle.
    """
    reported_ids = join_skewed(
        id_counts.select("id"), reports.select("id"), "id", "left_semi"
    )
    shuffle_df, bypass_df = sift(
        df, id_counts.filter("count > 1").select("id").union(reported_ids), "id"
    )
    # Adding zero normalises -0.0 to 0.0, as distinct() does for the other rows.
    normalised_exprs = [
        (
            f"{quoted(name)} + 0F AS {quoted(name)}"
            if dtype in ("float", "double")
            else quoted(name)
        )
        for name, dtype in bypass_df.dtypes
    ]
    unreported_df = label_payments(
        bypass_df.selectExpr(*normalised_exprs), reports.limit(0)
    )
    return label_payments(shuffle_df.distinct(), reports).union(unreported_df)


def _get_source_schema(feed: Feed, bronze: DataFrame) -> StructType:
    return feed.declared_schema() or get_payload_schema(bronze.schema)


def _clean_for_target(target: Table, feed: Feed, bronze: DataFrame) -> DataFrame:
    """Conform bronze rows to the target's pinned input schema and clean them, keeping duplicates.

    Columns added to bronze later are ignored: they would invalidate the deduplication state, and
    every older row would be dropped for having nulls in them.
    """
    source_schema = _get_source_schema(feed, bronze)
    schema = target.pin_input(feed.name, source_schema)
    for field in source_schema:
        if field.name in schema.names and field.dataType != schema[field.name].dataType:
            raise ColumnTypeChanged(
                f"{feed.name} now has {field.simpleString()}; rebuild {target.name}"
            )
    optional_cols = tuple(
        field.name for field in schema if field.metadata.get(_OPTIONAL)
    )
    rules = replace(feed.cleaning, optional=feed.cleaning.optional + optional_cols)
    return clean_with_duplicates(
        conform_to_schema(drop_corrupt(bronze), with_load_date(schema)), rules
    )


def _append_deduplicated(
    df: DataFrame, target: AppendTable, trigger: Trigger
) -> StreamingQuery:
    deduplicator = StreamDeduplicator(target, df.schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with deduplicator.unseen(batch_df, batch_id) as new_df:
            target.append(batch_label(batch_id), new_df)

    _ensure_table(target, df.schema)
    return for_each_batch(df, target, append_batch, trigger)


def _ensure_table(target: AppendTable, schema: StructType) -> None:
    target.create(schema)
    if target.own_columns() != schema.names:
        raise ValueError(
            f"{target.name} was built by another job; rebuild it with this one"
        )
