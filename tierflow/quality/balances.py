"""Consistency checks for the account balances on payments."""

from pyspark.sql import DataFrame

from tierflow.functions.times import utc_day
from tierflow.operators.ordered import with_previous
from tierflow.operators.upsert import get_latest_per_key
from tierflow.plans.silver import with_balance_changes

BALANCE_TOLERANCE = 0.005

# The feed sets both destination balances to zero when they are unknown.
_DESTINATION_KNOWN = "(oldBalanceDest != 0 OR newBalanceDest != 0)"


def mismatches(payments: DataFrame, tolerance: float = BALANCE_TOLERANCE) -> DataFrame:
    """Find payments whose balance change differs from the amount by more than ``tolerance``."""
    flagged_df = with_balance_changes(payments).selectExpr(
        "id",
        "amount",
        "diffOrig",
        "diffDest",
        f"abs(diffOrig + amount) > {tolerance} AS orig_mismatch",
        f"abs(diffDest - amount) > {tolerance} AND {_DESTINATION_KNOWN} AS dest_mismatch",
    )
    return flagged_df.filter("orig_mismatch OR dest_mismatch")


def build_postings(payments: DataFrame) -> DataFrame:
    """Unpivot each payment to one row per side (``is_dest``), omitting unknown balances."""
    unpivot_expr = f"""stack(2,
        accountOrig, false, oldBalanceOrig, newBalanceOrig, true,
        accountDest, true, oldBalanceDest, newBalanceDest, {_DESTINATION_KNOWN}
    ) AS (account, is_dest, old_balance, new_balance, known)"""
    return (
        payments.selectExpr("id", "event_date", unpivot_expr)
        .filter("known")
        .drop("known")
    )


def find_chain_breaks(
    payments: DataFrame, tolerance: float = BALANCE_TOLERANCE
) -> DataFrame:
    """Find postings whose opening balance differs from the account's previous closing balance."""
    order_by = ["event_date", "id", "is_dest", "old_balance", "new_balance"]
    lagged_df = with_previous(
        build_postings(payments).distinct(), ["account"], order_by
    )
    return lagged_df.filter(
        f"abs(old_balance - previous.new_balance) > {tolerance}"
    ).selectExpr(
        "account",
        "id",
        "if(is_dest, 'dest', 'orig') AS side",
        "event_date",
        "old_balance",
        "previous.id AS previous_id",
        "previous.new_balance AS previous_balance",
    )


def compute_closing_balances(payments: DataFrame) -> DataFrame:
    """Compute each account's closing balance and its validity period for each day with activity.

    ``valid_to`` is the account's next active day, or null. This supports point-in-time lookups and
    reconciliation against bank statements without storing a row for every inactive day.
    """
    postings = build_postings(payments).selectExpr(
        "*", f"{utc_day('event_date')} AS event_day"
    )
    order_by = ["event_date", "id", "is_dest", "new_balance"]
    return get_latest_per_key(postings, ["account", "event_day"], order_by).selectExpr(
        "account",
        "event_day",
        "new_balance AS closing_balance",
        "lead(event_day) OVER (PARTITION BY account ORDER BY event_day) AS valid_to",
    )
