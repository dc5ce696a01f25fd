"""Restore payments with incorrect country codes to the gold table."""

from pyspark.sql import DataFrame

from tierflow.functions.sql import exprs
from tierflow.plans.gold import FIXES_TABLE, build_gold
from tierflow.storage.catalog import replace_table


def get_approved_fixes(decisions: DataFrame) -> DataFrame:
    """Return the ``right_code`` for each ``wrong_code`` whose latest decision is ``approved``.

    Same-day ties prefer a rejection, then the greatest code. Decisions with nulls are ignored.
    """
    complete_decisions = decisions.select(
        "wrong_code", "right_code", "approved", "decided_on"
    ).dropna()
    latest_expr = (
        "max(struct(decided_on, NOT approved AS refused, right_code)) AS decision"
    )
    latest_decisions = complete_decisions.groupBy("wrong_code").agg(*exprs(latest_expr))
    return latest_decisions.filter("NOT decision.refused").select(
        "wrong_code", "decision.right_code"
    )


def repair_gold(
    database: str, decisions: DataFrame, base_path: str | None = None
) -> None:
    """Overwrite the fixes table next to gold with the approved fixes, then rebuild gold from silver.

    Bronze and silver are unchanged. All subsequent gold builds also apply the stored fixes.
    """
    replace_table(get_approved_fixes(decisions), database, FIXES_TABLE, base_path)
    build_gold(decisions.sparkSession, database, base_path)
