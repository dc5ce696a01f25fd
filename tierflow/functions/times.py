"""UTC date and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime

from tierflow.functions.sql import literal

HOUR = 3_600
DAY = 86_400

# Timestamp format used by the payment feeds.
FEED_TIME_FORMAT = "MM-dd-yyyy HH:mm:ss"


def today() -> date:
    """Return the current UTC date as a Python ``date``."""
    return datetime.now(UTC).date()


def parse_utc(text_expr: str, time_format: str = FEED_TIME_FORMAT) -> str:
    """Return SQL that parses a timestamp with no time zone as UTC, or null on a format mismatch."""
    parsed = (
        f"try_to_timestamp(concat({text_expr}, ' Z'), {literal(time_format + ' X')})"
    )
    if time_format == FEED_TIME_FORMAT:
        # The year pattern alone would also accept signed years such as +12024.
        return f"if(length({text_expr}) = {len(time_format)}, {parsed}, NULL)"
    return parsed


def time_bucket(timestamp_expr: str, seconds: int) -> str:
    """Return SQL for the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    return f"floor(unix_seconds({timestamp_expr}) / {seconds})"


def utc_day(timestamp_expr: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"date_from_unix_date(int({time_bucket(timestamp_expr, DAY)}))"


def utc_hour(timestamp_expr: str) -> str:
    """Return SQL for the UTC hour of a timestamp, from 0 to 23."""
    return f"pmod({time_bucket(timestamp_expr, HOUR)}, 24)"


def seconds_between(start_expr: str, end_expr: str) -> str:
    """Return SQL for the whole seconds from the start timestamp to the end timestamp."""
    return f"(unix_seconds({end_expr}) - unix_seconds({start_expr}))"
