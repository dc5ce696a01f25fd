"""Definitions of the feeds loaded alongside the payment pipeline."""

from tierflow.operators.cleaning import LENIENT, CleaningRules
from tierflow.sources.csv_files import CsvFormat
from tierflow.sources.feed import Feed

# Health indicators. Nearly every row has empty fields, so strict cleaning would drop everything.
# Column names come from the header, but types are pinned so codes such as 004 always stay strings.
INDICATORS = Feed(
    "indicators",
    CsvFormat(),
    pinned="""MEASURE_CODE string, MEASURE_LABEL string, MEASURE_LINK string,
        YEAR_CODE int, YEAR_LABEL string, COUNTRY_CODE string, COUNTRY_LABEL string,
        AGE_BAND_CODE string, SEX_CODE string, Shown_Value string, Exact_Value string,
        Low double, High double, Remarks string""",
    cleaning=LENIENT,
)

# Payments from another bank. The schema is declared because marker rows would cause every column
# to be inferred as a string.
PARTNER_TRANSACTIONS = Feed(
    "partner_transactions",
    CsvFormat(delimiter=";", flag_malformed=True),
    schema="""id bigint, customer_id bigint, amount double, event_date string,
        oldBalanceOrig double, newBalanceOrig double,
        oldBalanceDest double, newBalanceDest double""",
    evolve=False,
)

# The clearing partner's ledger. An entry doesn't have to reference one of our payments.
PARTNER_PAYMENTS = Feed(
    "partner_payments",
    CsvFormat(),
    schema="""id bigint, payment_id bigint, accountOrig string, accountDest string, amount double,
        event_date string""",
    cleaning=CleaningRules(optional=("payment_id",), unfilled=("payment_id",)),
    keys=("id",),
)
