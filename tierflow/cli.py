"""Run the jobs from the command line."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierflow.landing.feeds import INDICATORS, PARTNER_PAYMENTS, PARTNER_TRANSACTIONS
from tierflow.landing.inspection import inspect_folder
from tierflow.maintenance.repair import repair_gold
from tierflow.maintenance.rollback import rollback_load
from tierflow.models.screening import train
from tierflow.plans.bronze import load_bronze
from tierflow.plans.feeds import PAYMENT_FEEDS, TRANSACTIONS, PaymentFeeds
from tierflow.plans.gold import build_gold, publish
from tierflow.plans.lakehouse import Lakehouse
from tierflow.plans.refresh import recover_tables, refresh
from tierflow.plans.silver import (
    live_payments,
    load_silver,
    load_silver_transactions,
    rebuild_silver,
)
from tierflow.plans.tiers import Tiers
from tierflow.registry import STREAMING_JOBS, all_queries
from tierflow.session import build_session
from tierflow.sources.csv_files import CsvFormat
from tierflow.sources.feed import Feed
from tierflow.sources.json_files import JsonFormat, read_lines
from tierflow.storage.catalog import preview
from tierflow.streaming.runner import Trigger

OTHER_FEEDS = (INDICATORS, PARTNER_PAYMENTS, PARTNER_TRANSACTIONS)

ARGUMENTS = {
    "feed": {"choices": [feed.name for feed in (*PAYMENT_FEEDS, *OTHER_FEEDS)]},
    "job": {"choices": list(STREAMING_JOBS)},
    "table": {"help": "a table of the database"},
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "a query listed below",
    },
    "day": {"type": date.fromisoformat, "help": "a load day, e.g. 2024-01-01"},
    "folder": {"help": "any folder of landed files"},
    "--format": {"choices": ["csv", "json"], "default": "csv"},
    "--delimiter": {"default": ",", "help": "separates the fields of CSV files"},
    "--sample": {
        "action": "store_true",
        "help": "show five raw lines and the inferred schema",
    },
    "--decisions": {
        "required": True,
        "help": "Parquet with decisions on wrong country codes",
    },
    "--source": {"required": True, "help": "holds one landing folder per feed"},
    "--storage": {"required": True, "help": "holds the tables and their progress"},
    "--database": {"required": True, "help": "where the tables are registered"},
    "--destination": {
        "help": "where consumers find the snapshot (default: STORAGE/exports)"
    },
    "--infer-schema": {
        "action": "store_true",
        "help": "take whatever columns the files have",
    },
    "--interval": {
        "help": "keep running, with a batch as often as this, e.g. '2 minutes'"
    },
    "--max-files": {"type": int, "help": "the most files in one batch"},
    "--max-lateness": {
        "help": "bound a monitor's state by ignoring later rows, e.g. '15 days'"
    },
    "--add-columns": {
        "help": "bronze columns for silver to gain, e.g. 'risk_tier string'"
    },
    "--input": {
        "required": True,
        "help": "a recording, or the storage path of a lakehouse",
    },
    "--output": {"help": "a new folder for the result, which is otherwise shown"},
}


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Process new files through bronze, silver and gold, and publish the result."""
    report = refresh(
        _lake(spark, args),
        args.source,
        args.destination,
        feeds=_get_payment_feeds(args),
    )
    for outcome in report.outcomes:
        print(f"{outcome.stage}: {outcome.status}")
    report.raise_for_failure()


def _bronze(spark: SparkSession, args: Namespace) -> None:
    """Ingest a feed's new files into its bronze table."""
    query = load_bronze(
        _lake(spark, args), _get_feed(args), args.source, trigger=_build_trigger(args)
    )
    query.awaitTermination()


def _silver(spark: SparkSession, args: Namespace) -> None:
    """Clean a feed's new bronze rows and load them into its silver table."""
    _get_silver_job(args)(
        _lake(spark, args), _get_feed(args), _build_trigger(args)
    ).awaitTermination()


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a feed's silver table from bronze."""
    rebuild_silver(
        _lake(spark, args), _get_feed(args), args.add_columns, _get_silver_job(args)
    )


def _gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the gold table."""
    lake = _recover_lakehouse(spark, args)
    build_gold(spark, lake.database, lake.folder("gold").uri)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a gold snapshot for consumers, replacing the previous one."""
    lake = _recover_lakehouse(spark, args)
    print(publish(spark, lake.database, args.destination or lake.exports))


def _live(spark: SparkSession, args: Namespace) -> None:
    """Stream payment files into bronze and silver until interrupted."""
    with live_payments(
        _lake(spark, args), args.source, args.interval or "1 minute"
    ) as streams:
        streams.wait()


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table downstream of bronze."""
    job = STREAMING_JOBS[args.job].run
    if args.max_lateness:
        if "max_lateness" not in signature(job).parameters:
            raise SystemExit(
                f"{args.job} takes rows of any age; leave out --max-lateness"
            )
        job = partial(job, max_lateness=args.max_lateness)
    job(_lake(spark, args), trigger=_build_trigger(args)).awaitTermination()


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the fraud model used to score the stream."""
    lake = _lake(spark, args)
    tiers = Tiers.stored(lake)
    train(lake, tiers.payments, tiers.verdicts)


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Show a table's schema and five of its rows."""
    preview(spark, _recover_lakehouse(spark, args).database, args.table).show()


def _inspect(spark: SparkSession, args: Namespace) -> None:
    """Validate file headers and records in a landing folder without ingesting them."""
    file_format = JsonFormat() if args.format == "json" else CsvFormat(args.delimiter)
    if args.sample:
        read_lines(spark.read, args.folder).show(5, truncate=False)
        print(file_format.infer_schema(spark, args.folder).treeString())
    _write_or_show(
        inspect_folder(spark, args.folder, file_format), args, truncate=False
    )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Apply approved country code corrections to gold, now and on every future refresh."""
    lake = _recover_lakehouse(spark, args)
    repair_gold(
        lake.database, spark.read.parquet(args.decisions), lake.folder("gold").uri
    )


def _rollback(spark: SparkSession, args: Namespace) -> None:
    """Roll back one day's load from bronze, silver, gold and the published snapshot."""
    rollback_load(
        _lake(spark, args), args.day, args.destination, _get_payment_feeds(args)
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query without modifying its input."""
    _write_or_show(all_queries()[args.name](spark, args.input), args, truncate=True)


COMMANDS = {
    "refresh": (_refresh, "--source --storage --database --destination --infer-schema"),
    "bronze": (
        _bronze,
        "feed --source --storage --database --infer-schema --interval --max-files",
    ),
    "silver": (
        _silver,
        "feed --storage --database --infer-schema --interval --max-files",
    ),
    "rebuild": (_rebuild, "feed --storage --database --infer-schema --add-columns"),
    "gold": (_gold, "--storage --database"),
    "publish": (_publish, "--storage --database --destination"),
    "live": (_live, "--source --storage --database --interval"),
    "follow": (
        _follow,
        "job --storage --database --interval --max-files --max-lateness",
    ),
    "train": (_train, "--storage --database"),
    "preview": (_preview, "table --storage --database"),
    "inspect": (_inspect, "folder --format --delimiter --sample --output"),
    "repair": (_repair, "--storage --database --decisions"),
    "rollback": (_rollback, "day --storage --database --destination --infer-schema"),
    "query": (_query, "name --input --output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tierflow", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    subparsers.choices["query"].formatter_class = RawDescriptionHelpFormatter
    subparsers.choices["query"].epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in all_queries().items()
    )
    args = parser.parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(args.master), args)


def _write_or_show(df: DataFrame, args: Namespace, truncate: bool) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=truncate)


def _lake(spark: SparkSession, args: Namespace) -> Lakehouse:
    return Lakehouse(spark, args.storage, args.database)


def _recover_lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    lake = _lake(spark, args)
    recover_tables(lake, (*PAYMENT_FEEDS, *OTHER_FEEDS))
    for job in STREAMING_JOBS.values():
        job.table(lake).recover()
    return lake


def _get_payment_feeds(args: Namespace) -> PaymentFeeds:
    return PAYMENT_FEEDS.inferred() if args.infer_schema else PAYMENT_FEEDS


def _get_feed(args: Namespace) -> Feed:
    return next(
        feed
        for feed in (*_get_payment_feeds(args), *OTHER_FEEDS)
        if feed.name == args.feed
    )


def _get_silver_job(args: Namespace) -> Callable[..., StreamingQuery]:
    if args.feed == TRANSACTIONS.name:
        return partial(
            load_silver_transactions, reports=_get_payment_feeds(args).fraud_reports
        )
    return load_silver


def _build_trigger(args: Namespace) -> Trigger:
    return Trigger(args.interval, args.max_files)
