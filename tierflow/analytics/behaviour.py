"""Behavioural fraud signals derived from customer and account payment sequences.

All functions expect cleaned payments with non-null timestamps at second precision.
"""

from itertools import pairwise
from math import log

from pyspark.sql import DataFrame

from tierflow.functions.measures import cents, great_circle_km
from tierflow.functions.sql import exprs
from tierflow.functions.times import DAY, HOUR, seconds_between
from tierflow.operators.joins import join_skewed
from tierflow.operators.ordered import with_previous
from tierflow.storage.scratch import materialise


def with_velocity(payments: DataFrame) -> DataFrame:
    """Add customer velocity features for the 1 hour and 24 hours strictly before each payment.

    Payments are pre-aggregated by customer and second. Each window partition covers one day and
    the previous day, so it has at most 172,801 rows regardless of customer volume. Frames are
    cumulative, so Spark adds each row once; a sliding frame would be recomputed for every row.
    """
    timestamped = materialise(
        payments.selectExpr("*", "unix_seconds(event_date) AS _second")
    )
    per_second = (
        timestamped.groupBy("customer_id", "_second")
        .agg(*exprs("count(*) AS payments", "sum(abs(amount)) AS money"))
        .selectExpr("*", f"floor(_second / {DAY}) AS day")
    )
    # Carry the last timestamp across inactive days so that lag() can still compute the gap.
    last_before_gap = (
        per_second.groupBy("customer_id", "day")
        .agg(*exprs("max(_second) AS _second"))
        .selectExpr(
            "*", "lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS seen_from"
        )
        .filter("seen_from > day + 1")
    )
    expanded = per_second.selectExpr(
        "*", "explode(array(day, day + 1)) AS seen_from"
    ).unionByName(last_before_gap, allowMissingColumns=True)
    partition_by = "PARTITION BY customer_id, seen_from"

    def running_sum(value: str, seconds_ago: int) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {seconds_ago} PRECEDING"
        return (
            f"coalesce(sum({value}) OVER ({partition_by} ORDER BY _second {frame}), 0)"
        )

    # Sum amounts in two parts, because subtracting two large running sums would lose precision.
    current_day_sum = running_sum("if(day = seen_from, money, 0)", 1)
    previous_day_sum = f"sum(if(day < seen_from, money, 0)) OVER ({partition_by} ORDER BY pmod(_second, {DAY}) DESC)"
    features = expanded.selectExpr(
        "customer_id",
        "_second",
        "day = seen_from AS own",
        f"{running_sum('payments', 1)} - {running_sum('payments', HOUR + 1)} AS count_1h",
        f"{running_sum('payments', 1)} - {running_sum('payments', DAY + 1)} AS count_24h",
        f"{current_day_sum} + {previous_day_sum} AS amount_24h",
        f"_second - lag(_second) OVER ({partition_by} ORDER BY _second) AS seconds_since_previous",
    )
    joined = join_skewed(
        timestamped, features.filter("own"), ["customer_id", "_second"]
    )
    return joined.drop("own", "_second")


def find_impossible_travel(
    payments: DataFrame, countries: DataFrame, max_speed_kmh: float = 900
) -> DataFrame:
    """Find consecutive payments by a customer that imply travel faster than ``max_speed_kmh``."""
    coordinates = countries.groupBy(*exprs("alpha3_code AS countryOrig")).agg(
        *exprs("min_by(lat_avg, id) AS latitude", "min_by(long_avg, id) AS longitude")
    )
    origins = payments.select("customer_id", "event_date", "id", "countryOrig")
    geolocated = join_skewed(origins, coordinates, "countryOrig")
    lagged = with_previous(
        geolocated, ["customer_id"], ["event_date", "id", "countryOrig"]
    )
    distance = great_circle_km(
        "previous.latitude", "previous.longitude", "latitude", "longitude"
    )
    country_changes = lagged.filter("previous.countryOrig != countryOrig").selectExpr(
        "customer_id",
        "previous.id AS previous_id",
        "id",
        "previous.countryOrig AS previous_country",
        "countryOrig",
        f"{seconds_between('previous.event_date', 'event_date')} AS gap_seconds",
        f"{distance} AS distance_km",
    )
    return country_changes.filter(
        f"distance_km > gap_seconds * {max_speed_kmh / HOUR}D"
    )


def find_pass_through_payments(
    payments: DataFrame, within: int = HOUR, min_percent: int = 90
) -> DataFrame:
    """Find payment pairs where an account receives funds and quickly forwards most of them.

    The outgoing payment must follow by at most ``within`` seconds and be between ``min_percent``
    and 100 percent of the incoming amount.

    This is a hierarchical range join. Outgoing payments are aggregated into bounding boxes (min/max
    time and amount) per account, amount bucket and time bucket. Incoming payments are joined to
    progressively finer time buckets, down to one second, pruning boxes outside their search range.
    Amount buckets are narrower than that range, so an overlapping box almost always contains a
    match, and the cost scales with matches rather than near misses.
    """

    def amount_bucket(amount: str) -> str:
        return f"floor(ln({amount} + 1) / {log(max(100 / min_percent, 1.001))}D)"

    def overlaps(min_time: str, max_time: str, min_cents: str, max_cents: str) -> str:
        return f"""{max_time} > got.second AND {min_time} <= got.second + {within}
            AND {max_cents} * 100 >= got.cents * {min_percent} AND {min_cents} <= got.cents"""

    measures = [
        "amount",
        f"{cents('amount')} AS cents",
        "unix_seconds(event_date) AS second",
    ]
    positive = payments.filter("amount > 0")
    transfers = materialise(
        positive.selectExpr("id", "accountOrig", "accountDest", *measures)
    )
    bucket_sizes = [1]
    while bucket_sizes[0] < within:
        bucket_sizes.insert(0, 60 * bucket_sizes[0])

    join_keys = ["account", "band", "span"]
    outgoing = transfers.selectExpr(
        "*", "accountOrig AS account", f"{amount_bucket('cents')} AS band"
    )
    time_bucket_range = f"floor((second + 1) / {bucket_sizes[0]}), floor((second + {within}) / {bucket_sizes[0]})"
    amount_bucket_range = f"{amount_bucket(f'(got.cents * {min_percent} DIV 100)')}, {amount_bucket('got.cents')}"
    incoming = transfers.selectExpr(
        "accountDest AS account",
        "struct(id, amount, second, cents) AS got",
        f"explode(sequence({time_bucket_range})) AS span",
    ).selectExpr("*", f"explode(sequence({amount_bucket_range})) AS band")
    bounds = exprs(
        "min(second) first", "max(second) last", "min(cents) least", "max(cents) most"
    )
    for coarse, fine in pairwise([bucket_sizes[0], *bucket_sizes]):
        bucket_cols = exprs(
            f"floor(second / {coarse}) AS span", f"floor(second / {fine}) AS part"
        )
        bounding_boxes = outgoing.groupBy("account", "band", *bucket_cols).agg(*bounds)
        candidates = join_skewed(
            incoming,
            bounding_boxes,
            join_keys,
            where=overlaps("first", "last", "least", "most"),
        )
        incoming = candidates.selectExpr("account", "band", "part AS span", "got")

    is_match = f"got.id != id AND {overlaps('second', 'second', 'cents', 'cents')}"
    pairs = join_skewed(
        incoming, outgoing.selectExpr("*", "second AS span"), join_keys, where=is_match
    )
    return pairs.selectExpr(
        "account",
        "got.id AS in_id",
        "id AS out_id",
        "got.amount AS in_amount",
        "amount AS out_amount",
        "second - got.second AS gap_seconds",
    )
