"""Reconcile payments with the partner bank's bookings."""

from pyspark.sql import DataFrame

from tierflow.functions.measures import cents
from tierflow.functions.sql import exprs
from tierflow.functions.times import utc_day
from tierflow.operators.joins import join_skewed
from tierflow.operators.ordered import with_running_total
from tierflow.storage.scratch import materialise

CLEARED_KINDS = ("transfer", "direct_debit", "standing_order")

_MATCH_KEYS = {
    "accountOrig": "accountOrig",
    "accountDest": "accountDest",
    "amount": cents("amount"),
    "day": utc_day("event_date"),
}


def reconcile_with_partner(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Match payments one-to-one with partner bookings. Both inputs must have one row per id.

    Each payment is first matched to the lowest-id booking that references it. Remaining payments
    of the kinds the partner clears are matched to bookings with no ``payment_id`` on accounts,
    amount and day, in event time order. Matched pairs list their ``differences``. Unmatched
    bookings and unmatched payments of those kinds are also returned.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in _MATCH_KEYS.items())
    details = f"struct({fields}) AS details"
    internal_df = materialise(
        payments.selectExpr("id", "kind", "amount", "event_date", details)
    )
    partner_df = materialise(
        bookings.selectExpr("id", "payment_id", "amount", "event_date", details)
    )

    bookings_by_ref = partner_df.groupBy("payment_id").agg(
        *exprs("min(struct(id, amount, details)) AS partner")
    )
    in_scope_df = materialise(
        internal_df.join(
            bookings_by_ref.withColumnRenamed("payment_id", "id"), "id", "left"
        ).filter(f"partner IS NOT NULL OR kind IN {CLEARED_KINDS}")
    )
    unmatched_payments = _with_occurrence_number(
        in_scope_df.filter("partner IS NULL")
    ).select("details", "running_total", "id")
    bookings_without_ref = _with_occurrence_number(
        partner_df.filter("payment_id IS NULL")
    ).selectExpr("details", "running_total", "struct(id, amount, details) AS alike")
    detail_matches = unmatched_payments.join(
        bookings_without_ref, ["details", "running_total"]
    ).select("id", "alike")
    match_results = materialise(
        in_scope_df.join(detail_matches, "id", "left").selectExpr(
            "struct(id, amount, details) AS our",
            "coalesce(partner, alike) AS partner",
            "nvl2(partner, 'reference', nvl2(alike, 'details', NULL)) AS matched_by",
        )
    )
    partner_only_df = join_skewed(
        partner_df, match_results.select("partner.id"), "id", "left_anti"
    )
    combined_df = match_results.unionByName(
        partner_only_df.selectExpr("struct(id, amount, details) AS partner"),
        allowMissingColumns=True,
    )
    diff_sql = ", ".join(
        f"if(our.details.{name} <=> partner.details.{name}, NULL, '{name}')"
        for name in _MATCH_KEYS
    )
    return combined_df.selectExpr(
        "our.id AS our_id",
        "partner.id AS partner_id",
        """CASE WHEN partner IS NULL THEN 'ours_only' WHEN our IS NULL THEN 'partner_only'
            WHEN our.details = partner.details THEN 'matched' ELSE 'differs' END AS status""",
        "matched_by",
        f"if(status = 'differs', concat_ws(',', {diff_sql}), NULL) AS differences",
        "our.amount AS our_amount",
        "partner.amount AS partner_amount",
    )


def _with_occurrence_number(df: DataFrame) -> DataFrame:
    """Number rows by event time within each ``details`` group, however large the group.

    Rows with a null ``event_date`` are dropped.
    """
    dated_df = df.filter("event_date IS NOT NULL")
    increments_df = dated_df.selectExpr(
        "id", "amount", "event_date", "details", "1 AS one"
    )
    return with_running_total(increments_df, ["details"], ["event_date", "id"], "one")
