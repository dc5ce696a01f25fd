"""Definitions of the four payment pipeline feeds.

The jobs only require the keys, country codes and coordinates, the four balance columns and the
fraud flag. To load files with different columns, use these feeds with schema inference.
"""

from dataclasses import replace
from typing import NamedTuple

from tierflow.operators.cleaning import DIMENSION
from tierflow.sources.csv_files import CsvFormat
from tierflow.sources.feed import Feed
from tierflow.sources.json_files import JsonFormat

COUNTRIES = Feed(
    "countries",
    CsvFormat(),
    folder="country_code",
    table="country_coordinates",
    schema="""country string, alpha3_code string, numeric_code bigint,
        lat_avg double, long_avg double""",
    cleaning=DIMENSION,
    keys=("id",),
)

CUSTOMERS = Feed(
    "customers",
    CsvFormat(),
    schema="""id bigint, full_name string, email string, address string, country string,
        age_group int, credit double, status string,
        creation_date string, last_activity_date string""",
    cleaning=DIMENSION,
    keys=("id",),
    order_by=("last_activity_date",),
)

FRAUD_REPORTS = Feed(
    "fraud_reports",
    CsvFormat(),
    folder="fraud_report",
    schema="id bigint, is_fraud int, report_date string",
)

TRANSACTIONS = Feed(
    "transactions",
    JsonFormat(),
    schema="""id bigint, customer_id bigint, kind string, amount double, event_date string,
        accountOrig string, accountDest string, countryOrig string, countryDest string,
        oldBalanceOrig double, newBalanceOrig double, oldBalanceDest double, newBalanceDest double,
        memo string""",
)


class PaymentFeeds(NamedTuple):
    """The feeds loaded by a pipeline refresh."""

    countries: Feed = COUNTRIES
    customers: Feed = CUSTOMERS
    fraud_reports: Feed = FRAUD_REPORTS
    transactions: Feed = TRANSACTIONS

    def inferred(self) -> "PaymentFeeds":
        """Return copies of these feeds that infer their schemas from the source files."""
        return PaymentFeeds(*(replace(feed, schema=None) for feed in self))


PAYMENT_FEEDS = PaymentFeeds()
