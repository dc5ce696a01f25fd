"""Quarantine the rows that cleaning rejects, so that they can be inspected and repaired."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierflow.functions.hashing import FINGERPRINT_COLUMNS, row_hash
from tierflow.functions.sql import columns, exprs, quoted
from tierflow.operators.audit_columns import LOAD_DATE, get_payload_schema
from tierflow.operators.cleaning import CleaningRules
from tierflow.operators.joins import join_skewed
from tierflow.operators.multisets import repeat_rows
from tierflow.plans.lakehouse import Lakehouse
from tierflow.sources.feed import Feed
from tierflow.storage.evolving import EvolvingTable
from tierflow.storage.scratch import stored_briefly
from tierflow.storage.tables import AppendTable, batch_label
from tierflow.streaming.memory import StreamDeduplicator
from tierflow.streaming.runner import AVAILABLE_NOW, Trigger, for_each_batch


def quarantine_table(lake: Lakehouse, feed: Feed) -> EvolvingTable:
    """Return the table of rejected rows: all bronze columns plus ``reason`` and ``bad_column``."""
    return lake.table(EvolvingTable, "quality", feed.table_in("quarantined"))


def accepted_table(lake: Lakehouse, feed: Feed) -> AppendTable:
    """Return the table of cleaned, deduplicated rows."""
    return lake.table(AppendTable, "quality", feed.table_in("accepted"))


def quarantine(
    lake: Lakehouse, feed: Feed, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Route each new bronze row of a feed to either its accepted table or its quarantine table."""
    quarantine_sink = quarantine_table(lake, feed)
    accepted_sink = accepted_table(lake, feed)
    stream = lake.bronze(feed).scan(trigger.reader(lake.spark))
    validation_schema = accepted_sink.pin_input(
        feed.name, feed.declared_schema() or get_payload_schema(stream.schema)
    )
    cleaning_exprs = _build_cleaning_exprs(validation_schema, feed.cleaning)
    deduplicator = StreamDeduplicator(
        accepted_sink, stream.selectExpr(*cleaning_exprs).schema
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with stored_briefly(
            _validate_rows(batch_df, validation_schema, feed.cleaning, deduplicator)
        ) as validated_df:
            valid_df = validated_df.filter("_fault IS NULL")
            seen_df = deduplicator.memory.recall(
                batch_id, valid_df, FINGERPRINT_COLUMNS
            )
            with stored_briefly(
                _find_duplicate_fingerprints(valid_df, seen_df)
            ) as duplicates_df:
                flagged_df = _mark_survivors(validated_df, duplicates_df)
                accepted_df = flagged_df.filter("_kept")
                quarantine_sink.append(
                    batch_label(batch_id),
                    _get_rejected_rows(flagged_df, batch_df.columns),
                )
                accepted_sink.append(
                    batch_label(batch_id), accepted_df.selectExpr(*cleaning_exprs)
                )
                deduplicator.memory.remember(batch_id, accepted_df)

    quarantine_sink.create(
        StructType([*stream.schema]).add("reason", "string").add("bad_column", "string")
    )
    accepted_sink.create(stream.selectExpr(*cleaning_exprs).schema)
    return for_each_batch(stream, accepted_sink, route_batch, trigger)


def _validate_rows(
    df: DataFrame,
    schema: StructType,
    rules: CleaningRules,
    deduplicator: StreamDeduplicator,
) -> DataFrame:
    """Return each distinct bronze row with its count, first violation and cleaned fingerprint.

    Only the columns in ``schema`` are validated and fingerprinted. Identical rows are collapsed.
    """
    counts_df = df.groupBy(*columns(df.columns)).agg(*exprs("count(*) AS _copies"))
    validated_df = counts_df.selectExpr(
        "*",
        f"{rules.first_fault(schema)} AS _fault",
        f"struct({', '.join(_build_cleaning_exprs(schema, rules))}) AS _clean",
        # Earlier loads rank first. The hash breaks ties between raw variants from the same day.
        f"unix_date({LOAD_DATE}) * {2**64}BD + {row_hash(df.schema)} AS _rank",
    )
    return validated_df.selectExpr("* EXCEPT (_clean)", *deduplicator.marks("_clean."))


def _find_duplicate_fingerprints(valid_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the fingerprints that repeat in this batch or were accepted in an earlier one."""
    return (
        valid_df.select(*FINGERPRINT_COLUMNS, "_rank")
        .unionByName(seen_df, allowMissingColumns=True)
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            *exprs("count(*) AS _claims", "count(_rank) AS _new", "min(_rank) AS _best")
        )
        .filter("_claims > 1")
    )


def _mark_survivors(validated_df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Add ``_kept``: true for the top-ranked valid row of each fingerprint not yet accepted."""
    is_survivor = "_claims IS NULL OR _claims = _new AND _rank = _best"
    joined_df = join_skewed(validated_df, duplicates_df, FINGERPRINT_COLUMNS, "left")
    return joined_df.selectExpr("*", f"_fault IS NULL AND ({is_survivor}) AS _kept")


def _get_rejected_rows(flagged_df: DataFrame, column_names: list[str]) -> DataFrame:
    reasons_df = flagged_df.selectExpr(
        *map(quoted, column_names),
        "coalesce(_fault.reason, 'duplicate') AS reason",
        "_fault.bad_column",
        "_copies - int(_kept) AS _removed",
    )
    return repeat_rows(reasons_df, "_removed")


def _build_cleaning_exprs(schema: StructType, rules: CleaningRules) -> list[str]:
    return [
        f"{rules.standard_value(field)} AS {quoted(field.name)}" for field in schema
    ]
