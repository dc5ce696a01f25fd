"""Iterative graph algorithms on an edge DataFrame with ``src`` and ``dst`` columns.

No step collects a node's neighbours. Incoming messages are partially aggregated before the shuffle
and outgoing messages are sent through a join, so high-degree nodes do not become a bottleneck.
"""

from pyspark.sql import DataFrame, Observation

from tierflow.functions.sql import exprs
from tierflow.operators.joins import join_skewed, with_group_totals
from tierflow.storage.scratch import IterationState, stored_briefly

# Iterations between two state checkpoints reuse a single shuffle of the edges.
_STEPS_PER_STATE = 4
_STEPS_PER_BLOCK = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another with the smallest node ID in its ``component``.

    Alternates the large-star and small-star operations of Kiveris et al. (2014), which converge in
    a logarithmic number of iterations even on a long chain.
    """
    state = IterationState(edges.sparkSession)
    ordered = edges.filter("src != dst").selectExpr(
        "greatest(src, dst) high", "least(src, dst) low"
    )
    current_edges = state.replace(ordered.distinct())
    while True:
        observation = Observation()
        next_edges = _small_star(_large_star(current_edges))
        current_edges = state.replace(
            next_edges.observe(observation, *exprs("count_if(moved) AS moves"))
        )
        if not observation.get["moves"]:
            components = current_edges.selectExpr(
                "explode(array(high, low)) AS node", "low AS component"
            )
            return components.distinct()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. Edges must have a positive ``weight``.

    Dangling nodes distribute their score across all nodes. This only rescales the solution of
    x = 1 + damping * P x, so the series for that simpler system is summed in blocks of iterations
    and normalised at the end. Once no node's increment in a block exceeds ``tolerance`` times its
    value after the first block, every node is within that relative error of its limit. Because the
    criterion is relative, high-degree nodes need no extra iterations.
    """
    edge_weights = edges.groupBy("src", "dst").agg(
        *exprs("sum(double(weight)) AS weight")
    )
    state = IterationState(edges.sparkSession)
    max_growth = 1.0
    total = 0.0
    with stored_briefly(edge_weights) as weighted, stored_briefly(
        _normalise_edge_weights(weighted, damping)
    ) as normalised:
        # Using the same filter in every iteration lets a block reuse one shuffle of the edges.
        transitions = normalised.filter("src IS NOT NULL AND dst IS NOT NULL")
        nodes = (
            weighted.selectExpr("explode(array(src, dst)) AS src").dropna().distinct()
        )
        gains = initial_gains = state.replace(nodes).selectExpr("src", "1D AS gain")
        for _ in range(_STEPS_PER_BLOCK - 1):
            gains = _sum_by_node(
                _propagate_gains(transitions, gains).union(initial_gains)
            )
        scores = state.replace(
            gains.selectExpr("src", "gain", "gain AS value", "gain AS first")
        )
        while max_growth > tolerance:
            gains = scores.filter("gain > 0").select("src", "gain")
            for _ in range(_STEPS_PER_BLOCK):
                gains = _sum_by_node(_propagate_gains(transitions, gains))
            prev_scores = scores.selectExpr("src", "0D AS gain", "value", "first")
            next_scores = _sum_by_node(
                prev_scores.union(gains.selectExpr("src", "gain", "gain", "0D"))
            )
            observation = Observation()
            metrics = exprs(
                "nvl(max(gain / first), 0) AS growth", "nvl(sum(value), 0) AS total"
            )
            scores = state.replace(next_scores.observe(observation, *metrics))
            max_growth, total = observation.get["growth"], observation.get["total"]
    return scores.selectExpr("src AS node", f"value / {total}D AS score")


def propagate_labels(edges: DataFrame, num_iterations: int) -> DataFrame:
    """Run synchronous label propagation and return each ``node`` with its final ``label``.

    Edges are deduplicated and treated as undirected. Each node starts with its own ID as its label
    and adopts the most frequent label among itself and its neighbours. Ties go to the smallest.
    """
    neighbours = edges.selectExpr(
        "stack(4, src, dst, dst, src, src, src, dst, dst) AS (src, dst)"
    )
    top_label = exprs("min(struct(-count, label)).label AS label")
    state = IterationState(edges.sparkSession)
    with stored_briefly(neighbours.distinct()) as adjacency:
        labels = adjacency.filter("src = dst").selectExpr("src", "src AS label")
        for iteration in range(num_iterations):
            if iteration and iteration % _STEPS_PER_STATE == 0:
                labels = state.replace(labels)
            label_counts = (
                join_skewed(adjacency, labels, "src").groupBy("dst", "label").count()
            )
            labels = label_counts.groupBy(*exprs("dst AS src")).agg(*top_label)
        return state.replace(labels.withColumnRenamed("src", "node"))


def _normalise_edge_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's ``share`` of its source's outgoing weight, scaled by ``damping``."""
    return with_group_totals(edges, "src", ["sum(weight) AS sent"]).selectExpr(
        "src", "dst", f"coalesce(try_divide(weight, sent), 0) * {damping}D AS share"
    )


def _propagate_gains(transitions: DataFrame, gains: DataFrame) -> DataFrame:
    return join_skewed(transitions, gains, "src").selectExpr(
        "dst AS src", "share * gain AS gain"
    )


def _sum_by_node(df: DataFrame) -> DataFrame:
    sum_exprs = (f"sum({name}) AS {name}" for name in df.columns if name != "src")
    return df.groupBy("src").agg(*exprs(*sum_exprs))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*exprs("min(low) AS smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return join_skewed(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to the smallest of them."""
    next_edges = join_skewed(edges, _find_min_neighbours(edges), "high").selectExpr(
        "if(low = smallest, high, low) AS high",
        "smallest AS low",
        "moved OR low != smallest AS moved",
    )
    return next_edges.groupBy("high", "low").agg(*exprs("any(moved) AS moved"))
