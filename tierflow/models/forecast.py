"""Forecast daily payment counts using weekly seasonality and a linear trend."""

from statistics import fmean

from pyspark.sql import DataFrame

from tierflow.functions.sql import exprs
from tierflow.functions.times import DAY, time_bucket
from tierflow.operators.schemas import conform_to_schema
from tierflow.storage.scratch import cut_lineage

MIN_DAYS = 14


def forecast_week(payments: DataFrame) -> DataFrame:
    """Forecast daily payment counts per origin country for the next seven days.

    Fits least squares with one intercept per weekday and a shared slope. Centring the day index
    within each weekday reduces the slope and intercepts to simple sums, so days without payments
    need no zero-filling. Returns an empty DataFrame if the history spans less than two weeks.
    """
    grouped = payments.groupBy(
        *exprs("countryOrig", f"{time_bucket('event_date', DAY)} AS day")
    )
    daily_counts = cut_lineage(grouped.count().filter("day IS NOT NULL"))
    first_day, last_day = daily_counts.selectExpr(
        "nvl(min(day), 0)", "nvl(max(day), 0)"
    ).first()
    if last_day - first_day + 1 < MIN_DAYS:
        return conform_to_schema(
            daily_counts.limit(0),
            "countryOrig string, forecast_day date, forecast double",
        )

    # For each forecast day, find the historical days on the same weekday and their mean index.
    history_days = {
        day: range(day - 7, first_day - 1, -7)
        for day in range(last_day + 1, last_day + 8)
    }
    day_means = {day: fmean(history_days[day]) for day in history_days}
    sum_squares = sum(
        (past_day - day_means[day]) ** 2
        for day in history_days
        for past_day in history_days[day]
    )

    weekday_mean_cases = " ".join(
        f"WHEN {day % 7} THEN {day_means[day]}D" for day in history_days
    )
    slope = f"sum((day - CASE pmod(day, 7) {weekday_mean_cases} END) * count) / {sum_squares}D"
    forecast_exprs = []
    for day in history_days:
        level = (
            f"sum(if(pmod(day, 7) = {day % 7}, count, 0)) / {len(history_days[day])}"
        )
        forecast_exprs.append(
            f"struct({day} AS day, {level} + {slope} * {day - day_means[day]}D AS fitted)"
        )
    forecasts = daily_counts.groupBy("countryOrig").agg(
        *exprs(f"array({', '.join(forecast_exprs)}) AS week")
    )
    return forecasts.selectExpr("countryOrig", "inline(week)").selectExpr(
        "countryOrig",
        "date_from_unix_date(day) AS forecast_day",
        "round(greatest(fitted, 0D), 6) AS forecast",
    )
