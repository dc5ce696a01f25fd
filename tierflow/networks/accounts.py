"""Analyse the transfer graph, with accounts as nodes and transfers as edges."""

from itertools import count

from pyspark.sql import DataFrame

from tierflow.functions.sql import exprs
from tierflow.functions.times import DAY
from tierflow.operators.graphs import connected_components, page_rank, propagate_labels
from tierflow.operators.joins import join_skewed, with_group_totals
from tierflow.storage.scratch import IterationState, materialise

_PASSES_PER_POINTER_JUMP = 12


def build_transfer_edges(payments: DataFrame) -> DataFrame:
    """Return transfers as edges from ``src`` to ``dst``, excluding self-loops."""
    transfers = payments.filter("kind = 'transfer' AND accountOrig != accountDest")
    return transfers.selectExpr(
        "id", "accountOrig AS src", "accountDest AS dst", "amount", "event_date"
    )


def with_fraud_flag(edges: DataFrame, fraud_labels: DataFrame) -> DataFrame:
    """Add a ``fraud`` column, defaulting to false for unlabelled transfers."""
    return join_skewed(edges, fraud_labels.filter("fraud"), "id", "left").fillna(
        False, ["fraud"]
    )


def find_fraud_rings(edges: DataFrame) -> DataFrame:
    """Group accounts into fraud rings, the connected components of fraudulent transfers."""
    fraud_edges = materialise(edges.filter("fraud").groupBy("src", "dst").count())
    sent_counts = fraud_edges.groupBy(*exprs("src AS account")).agg(
        *exprs("sum(count) AS sent")
    )
    members = (
        connected_components(fraud_edges)
        .toDF("account", "ring")
        .join(sent_counts, "account", "left")
    )
    agg_exprs = ["count(*) AS ring_accounts", "sum(sent) AS ring_transfers"]
    return with_group_totals(members, "ring", agg_exprs).drop("sent")


def rank_accounts(edges: DataFrame) -> DataFrame:
    """Compute each account's PageRank, weighting transfers by amount."""
    weighted_edges = edges.filter("amount > 0").selectExpr(
        "src", "dst", "amount AS weight"
    )
    return page_rank(weighted_edges).toDF("account", "score")


def detect_communities(edges: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Assign each account to a community using label propagation."""
    members = propagate_labels(edges, num_iterations).toDF("account", "community")
    return with_group_totals(members, "community", ["count(*) AS community_size"])


def trace_funds(edges: DataFrame, window_seconds: int = DAY) -> DataFrame:
    """Find accounts reachable by fraudulent funds, with first arrival time and transfer count.

    A transfer is tainted if it is fraudulent or leaves an account at most ``window_seconds`` after
    a tainted transfer arrived. Each breadth-first iteration expands the newly tainted arrivals.
    Periodic pointer jumping avoids spending one iteration per hop on long chains.
    """
    transfers = materialise(
        edges.filter("amount > 0 AND event_date IS NOT NULL")
        .groupBy(*exprs("src", "dst", "unix_seconds(event_date) AS second", "fraud"))
        .count()
    ).selectExpr("*", "struct(dst AS account, second) AS arrival")
    fraud_edges = transfers.filter("fraud")
    non_fraud_edges = transfers.filter("NOT fraud")
    state = IterationState(edges.sparkSession)
    tainted = fraud_edges.selectExpr("arrival", "0 AS found_in")
    for iteration in count(1):
        frontier = tainted.filter(f"found_in = {iteration - 1}")
        if frontier.isEmpty():
            break
        reached = _find_funded_transfers(
            non_fraud_edges, frontier, window_seconds
        ).select("arrival")
        if iteration % _PASSES_PER_POINTER_JUMP == 0:
            reached = reached.union(
                _propagate_by_pointer_jumping(
                    _find_funded_transfers(non_fraud_edges, transfers, window_seconds),
                    tainted,
                )
            )
        visited = tainted.union(reached.selectExpr("arrival", str(iteration)))
        tainted = state.replace(
            visited.groupBy("arrival").agg(*exprs("min(found_in) AS found_in"))
        )
    downstream_edges = (
        _find_funded_transfers(non_fraud_edges, tainted, window_seconds)
        .drop("source")
        .distinct()
    )
    return (
        fraud_edges.unionByName(downstream_edges)
        .groupBy(*exprs("dst AS account"))
        .agg(
            *exprs(
                "timestamp_seconds(min(second)) AS reached_at",
                "sum(count) AS tainted_transfers",
                "any(fraud) AS direct",
            )
        )
    )


def _find_funded_transfers(
    transfers: DataFrame, arrivals: DataFrame, window_seconds: int
) -> DataFrame:
    """Find transfers leaving an account 1 to ``window_seconds`` seconds after an arrival.

    The matching arrival is returned as ``source``. Arrivals are bucketed by ``window_seconds``: if
    any arrival in a bucket is in range of a transfer, so is the bucket's earliest or latest. Each
    transfer is therefore returned at most twice, regardless of the account's volume.
    """
    bucket_expr = f"floor(second / {window_seconds}) AS slot"
    bucket_bounds = (
        arrivals.select("arrival.*")
        .groupBy(*exprs("account AS src", bucket_expr))
        .agg(*exprs("min(second) AS earliest", "max(second) AS latest"))
        .selectExpr(
            "src", "earliest", "latest", "explode(array(slot, slot + 1)) AS slot"
        )
    )
    arrival_time = "if(latest < second, latest, earliest)"
    in_range = f"second - {arrival_time} BETWEEN 1 AND {window_seconds}"
    funded = join_skewed(
        transfers.selectExpr("*", bucket_expr),
        bucket_bounds,
        ["src", "slot"],
        where=in_range,
    )
    source_expr = f"struct(src AS account, {arrival_time} AS second) AS source"
    return funded.selectExpr(*transfers.columns, source_expr)


def _propagate_by_pointer_jumping(funded: DataFrame, tainted: DataFrame) -> DataFrame:
    """Return a subset of the arrivals reachable from tainted arrivals in any number of hops.

    Each untainted arrival keeps one source as its parent. In the resulting forest a tainted arrival
    can only be a root, so its entire connected component is reachable from it.
    """
    parents = funded.groupBy("arrival").agg(*exprs("max(source) AS source"))
    forest = parents.join(tainted, "arrival", "left_anti").toDF("dst", "src")
    trees = connected_components(forest).toDF("arrival", "tree")
    tainted_trees = trees.join(tainted, "arrival", "left_semi").select("tree")
    return join_skewed(trees, tainted_trees, "tree", "left_semi").select("arrival")
