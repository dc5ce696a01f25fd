"""Batch plans that derive silver and gold from bronze rows.

The results match what the incremental jobs would produce in a single full load. Audits and reports
use them to query any date range without writing a table. For a lakehouse, the stored silver and
gold tables are read instead.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tierflow.functions.sql import exprs
from tierflow.functions.times import today
from tierflow.operators.audit_columns import LOAD_DATE, with_load_date
from tierflow.operators.cleaning import (
    FIRST_DAY,
    clean_and_deduplicate,
    clean_with_duplicates,
    clean_with_first_day,
    drop_corrupt,
)
from tierflow.operators.joins import repartition_with_salt
from tierflow.operators.schemas import conform_to_schema, create_empty_df
from tierflow.operators.upsert import get_latest_per_key
from tierflow.plans.feeds import COUNTRIES, CUSTOMERS, FRAUD_REPORTS, TRANSACTIONS
from tierflow.plans.gold import GOLD_TABLE, enrich_payments
from tierflow.plans.lakehouse import Lakehouse
from tierflow.plans.silver import label_payments
from tierflow.sources.feed import Feed
from tierflow.sources.recording import Recording


class Tiers:
    """Lazy bronze, silver and gold views of the payment feeds."""

    def __init__(self, bronze: Callable[[Feed], DataFrame]):
        self.bronze = bronze

    @classmethod
    def recorded(cls, spark: SparkSession, folder: str) -> Tiers:
        """Create tiers from a folder containing either a recording or lakehouse storage."""
        lake = Lakehouse(spark, folder, "default")
        if lake.folder("bronze").exists():
            return cls.stored(lake)
        recording = Recording(spark, folder)
        return cls(lambda feed: recording.raw(feed.name))

    @classmethod
    def stored(cls, lake: Lakehouse) -> StoredTiers:
        """Create tiers backed by a lakehouse's tables."""

        def read_conformed_bronze(feed: Feed) -> DataFrame:
            table = lake.bronze(feed)
            schema = with_load_date(feed.declared_schema())
            if table.stored_schema() is None and not lake.spark.catalog.tableExists(
                table.name
            ):
                return create_empty_df(lake.spark, schema)
            return conform_to_schema(drop_corrupt(table.scan(lake.spark.read)), schema)

        return StoredTiers(read_conformed_bronze, lake)

    def as_of(self, cutoff: date) -> Tiers:
        """Return tiers restricted to rows loaded on or before ``cutoff``."""
        return Tiers(
            lambda feed: self.bronze(feed).filter(f"{LOAD_DATE} <= DATE'{cutoff}'")
        )

    def after(self, cutoff: date) -> Tiers:
        """Return tiers restricted to rows loaded after ``cutoff``."""
        return Tiers(
            lambda feed: self.bronze(feed).filter(f"{LOAD_DATE} > DATE'{cutoff}'")
        )

    def last_load(self, feed: Feed) -> date:
        """Return a feed's latest load date, or the current date if it has no loads."""
        return self.bronze(feed).selectExpr(f"max({LOAD_DATE})").first()[0] or today()

    def copies(self, feed: Feed) -> DataFrame:
        """Return a feed's cleaned rows with their load dates, before deduplication."""
        return clean_with_duplicates(self.bronze(feed), feed.cleaning)

    def with_first_day(self, feed: Feed) -> DataFrame:
        """Return a feed's cleaned, deduplicated rows with their first load dates."""
        return clean_with_first_day(self.bronze(feed), feed.cleaning)

    @cached_property
    def payments(self) -> DataFrame:
        """Cleaned, deduplicated payments."""
        return clean_and_deduplicate(self.bronze(TRANSACTIONS), TRANSACTIONS.cleaning)

    @cached_property
    def timed_payments(self) -> DataFrame:
        """Cleaned payments with a non-null ``event_date``."""
        return self.payments.filter("event_date IS NOT NULL")

    @cached_property
    def reports(self) -> DataFrame:
        """Cleaned, deduplicated fraud reports."""
        return clean_and_deduplicate(self.bronze(FRAUD_REPORTS), FRAUD_REPORTS.cleaning)

    @cached_property
    def verdicts(self) -> DataFrame:
        """One row per reviewed payment ``id``. ``fraud`` is true if any report flags it."""
        return (
            self.copies(FRAUD_REPORTS)
            .groupBy("id")
            .agg(*exprs("any(is_fraud != 0) AS fraud"))
        )

    @cached_property
    def countries(self) -> DataFrame:
        return self.latest(COUNTRIES)

    @cached_property
    def customers(self) -> DataFrame:
        return self.latest(CUSTOMERS)

    @cached_property
    def labelled_payments(self) -> DataFrame:
        """Silver payments: deduplicated payments left joined to their fraud reports."""
        salted_df = repartition_with_salt(
            self.copies(TRANSACTIONS).drop(LOAD_DATE), "id"
        )
        return label_payments(salted_df.distinct(), self.reports)

    @cached_property
    def gold(self) -> DataFrame:
        return enrich_payments(self.labelled_payments, self.customers, self.countries)

    def latest(self, feed: Feed) -> DataFrame:
        """Return the latest cleaned record per ``id``, ordering versions by first load date."""
        versions = self.with_first_day(feed)
        return get_latest_per_key(versions, ["id"], [FIRST_DAY, *feed.order_by]).drop(
            FIRST_DAY
        )


class StoredTiers(Tiers):
    """Tiers that read silver and gold from storage. Tables not yet built are read as empty."""

    def __init__(self, bronze: Callable[[Feed], DataFrame], lake: Lakehouse):
        super().__init__(bronze)
        self._lake = lake
        self.expected = Tiers(bronze)

    @cached_property
    def countries(self) -> DataFrame:
        return self._silver(COUNTRIES, lambda: self.expected.countries)

    @cached_property
    def customers(self) -> DataFrame:
        return self._silver(CUSTOMERS, lambda: self.expected.customers)

    @cached_property
    def labelled_payments(self) -> DataFrame:
        return self._silver(TRANSACTIONS, lambda: self.expected.labelled_payments)

    @cached_property
    def gold(self) -> DataFrame:
        folder = self._lake.folder("gold", GOLD_TABLE)
        if folder.children():
            return self._lake.spark.read.parquet(folder.uri)
        return self.expected.gold.limit(0)

    def _silver(self, feed: Feed, get_expected: Callable[[], DataFrame]) -> DataFrame:
        stored_df = self._lake.silver(feed).stored_rows()
        return get_expected().limit(0) if stored_df is None else stored_df
