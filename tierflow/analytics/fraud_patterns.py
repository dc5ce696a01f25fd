"""Point-of-compromise detection and fraud label maturity estimation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, product

from tierflow.functions.sql import exprs
from tierflow.functions.times import DAY, seconds_between, utc_day
from tierflow.operators.audit_columns import LOAD_DATE
from tierflow.operators.joins import join_skewed
from tierflow.storage.scratch import cut_lineage, materialise


def find_points_of_compromise(
    payments: DataFrame, labels: DataFrame, within: int = 7 * DAY
) -> DataFrame:
    """Score each payee by how many customers had their first fraud soon after paying it.

    Stolen payment details often trace back to a payee shared by the victims. ``customers`` counts
    those who paid the account before having any fraud; ``victims`` counts those whose first fraud
    followed by at most ``within`` seconds. ``z_score`` is the number of standard errors by which
    the payee's victim rate exceeds the overall rate.
    """
    payments = materialise(
        payments.select("id", "customer_id", "accountDest", "event_date")
    )
    frauds = join_skewed(payments, labels.filter("fraud"), "id", "left_semi")
    first_frauds = frauds.groupBy("customer_id").agg(
        *exprs("min(event_date) AS first_fraud")
    )
    exposures = (
        join_skewed(payments, first_frauds, "customer_id", "left")
        .filter("first_fraud IS NULL OR event_date < first_fraud")
        .groupBy("accountDest", "customer_id")
        .agg(
            *exprs(
                f"min({seconds_between('event_date', 'first_fraud')}) <= {within} AS victim"
            )
        )
    )
    payees = cut_lineage(
        exposures.groupBy("accountDest").agg(
            *exprs("count(*) customers", "count_if(victim) victims")
        )
    )
    (rate,) = payees.selectExpr("nvl(sum(victims) / sum(customers), 0)").first()
    z_score = f"try_divide(victims - customers * {rate}D, sqrt(customers * {rate * (1 - rate)}D))"
    return payees.selectExpr("*", f"{z_score} AS z_score")


def estimate_label_maturity(
    payments: DataFrame, raw_reports: DataFrame, as_of: date
) -> DataFrame:
    """Return the count reported by ``as_of`` and the projected total for each day with fraud.

    Reporting lag understates fraud on recent days. The chain-ladder method corrects for this by
    estimating each development factor from only the days old enough to have reached that lag.
    There is no maximum lag. A lag is skipped if those days had no cases reported before it (for
    example, because of an outlier date), since its development factor is undefined.
    """
    known_frauds = raw_reports.filter(f"is_fraud != 0 AND {LOAD_DATE} <= DATE'{as_of}'")
    first_reports = known_frauds.groupBy("id").agg(
        *exprs(f"min({LOAD_DATE}) AS reported_on")
    )

    def days_since_event(end_date: str) -> str:
        return f"greatest(datediff({end_date}, event_day), 0)"

    case_counts = (
        join_skewed(payments, first_reports, "id")
        .selectExpr(f"{utc_day('event_date')} AS event_day", "reported_on")
        .groupBy(*exprs("event_day", f"{days_since_event('reported_on')} AS delay"))
        .count()
        .selectExpr("*", days_since_event(f"DATE'{as_of}'") + " AS age")
    )
    # Inverse development factors: cases reported by lag n - 1 divided by cases reported by lag n.
    factors = (
        case_counts.selectExpr("*", "explode(sequence(delay, age)) AS days")
        .filter("days > 0")
        .groupBy("days")
        .agg(*exprs("sum(if(delay < days, count, 0)) / sum(count) AS known_sooner"))
        .filter("known_sooner > 0")
        .selectExpr("days - 1 AS age", "known_sooner")
    )
    daily_counts = case_counts.groupBy("event_day", "age").agg(
        *exprs("sum(count) AS known_frauds")
    )
    # An unpartitioned window is safe here: there is only one row per day and one per lag.
    reported_share = product("known_sooner").over(Window.orderBy(desc("age")))
    shares = daily_counts.unionByName(factors, allowMissingColumns=True).withColumn(
        "share", reported_share
    )
    return shares.filter("known_frauds IS NOT NULL").selectExpr(
        "event_day",
        "known_frauds",
        "coalesce(share, 1) AS share_known",
        "known_frauds / share_known AS expected_frauds",
    )
