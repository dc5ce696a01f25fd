"""Replay a recording into a fresh lakehouse so the production jobs can run against it."""

from collections.abc import Callable, Iterator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tierflow.functions.times import today
from tierflow.operators.audit_columns import LOAD_DATE, with_load_date
from tierflow.plans.bronze import load_bronze
from tierflow.plans.feeds import COUNTRIES, CUSTOMERS, TRANSACTIONS
from tierflow.plans.lakehouse import Lakehouse
from tierflow.plans.tiers import Tiers
from tierflow.sources.feed import Feed
from tierflow.sources.recording import Recording, restore_files
from tierflow.storage.catalog import create_database, replace_table
from tierflow.storage.filesystem import Location
from tierflow.storage.scratch import new_scratch_folder


class Replay:
    """A scratch environment for a recording, with its own landing folder, storage and database."""

    def __init__(self, spark: SparkSession, recording: str):
        self.recording = Recording(spark, recording)
        self.tiers = Tiers.recorded(spark, recording)
        self.folder = new_scratch_folder(spark, "replay")
        self.source = (self.folder / "landing").uri
        database = self.folder.name.replace("-", "_")
        create_database(spark, database, (self.folder / "warehouse").uri)
        self.lake = Lakehouse(spark, (self.folder / "storage").uri, database)

    def landing_folder(self, feed: Feed) -> Location:
        return self.folder / "landing" / feed.folder_name

    def deliveries(self, *feeds: Feed) -> Iterator[date]:
        """Land the feeds' recorded files one day at a time, yielding the date after each."""
        staged_folders = [
            restore_files(
                self.recording.landing(feed.name), self.folder.new_child("waiting")
            )
            for feed in feeds
        ]
        for feed in feeds:
            self.landing_folder(feed).make_folder()
        for day in sorted(set().union(*staged_folders)) or [today()]:
            for feed, folders in zip(feeds, staged_folders):
                if day in folders:
                    folders[day].move_to(self.landing_folder(feed) / folders[day].name)
            yield day

    def land_all(self, *feeds: Feed) -> date:
        """Land all recorded files for the given feeds and return the latest delivery date."""
        return max(self.deliveries(*feeds))

    def load_deliveries(self, feed: Feed) -> DataFrame:
        """Run the bronze job after each of a feed's deliveries, and return the final table."""
        for day in self.deliveries(feed):
            load_bronze(self.lake, feed, self.source, day)
        table = self.lake.bronze(feed)
        # A feed without a schema has no table yet if nothing was delivered.
        table.create(with_load_date(feed.declared_schema()))
        return table.read()

    def restore_bronze(self, *feeds: Feed) -> None:
        """Append all recorded rows for the given feeds to their bronze tables."""
        for feed in feeds:
            self.lake.bronze(feed).append("recorded", self.tiers.bronze(feed))

    def restore_silver(self) -> None:
        """Overwrite the three silver tables with the result of a full load of the recording."""
        for feed, df in (
            (COUNTRIES, self.tiers.countries),
            (CUSTOMERS, self.tiers.customers),
            (TRANSACTIONS, self.tiers.labelled_payments),
        ):
            replace_table(df, self.lake.database, feed.table_in("silver"))

    def in_two_runs(
        self,
        job: Callable[[Lakehouse], object],
        *feeds: Feed,
        cutoff: date | None = None,
    ) -> None:
        """Run a job after loading bronze up to ``cutoff``, and again after loading the rest.

        The second run relies only on state persisted by the first. ``cutoff`` defaults to the
        midpoint of the recorded load dates.
        """
        cutoff = cutoff or self._middle_day(feeds)
        for label, comparison in (("recorded-early", "<="), ("recorded-late", ">")):
            for feed in feeds:
                bronze_df = self.tiers.bronze(feed)
                batch_df = bronze_df.filter(f"{LOAD_DATE} {comparison} DATE'{cutoff}'")
                self.lake.bronze(feed).append(label, batch_df)
            job(self.lake)

    def _middle_day(self, feeds: tuple[Feed, ...]) -> date:
        dates = [self.tiers.bronze(feed).select(LOAD_DATE) for feed in feeds]
        bounds = reduce(DataFrame.union, dates).selectExpr(
            f"min({LOAD_DATE})", f"max({LOAD_DATE})"
        )
        min_date, max_date = bounds.first()
        return min_date + (max_date - min_date) // 2 if min_date else today()
