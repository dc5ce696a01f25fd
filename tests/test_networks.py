"""Validate the graph algorithms and similarity join against brute-force implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.builders import clean_payments, create_df, payment
from tests.support import assert_same_rows, collect_sorted_rows, sql_rows
from tierflow.functions.times import DAY
from tierflow.networks import accounts, queries
from tierflow.operators import graphs, similarity


def chain_payment(index, at):
    return payment(index, at, accountOrig=f"A{index}", accountDest=f"A{index + 1}")


def solve_page_rank(edges):
    node_index = {
        node: n for n, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for src, dst, weight in edges:
        adjacency[node_index[dst], node_index[src]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(node_index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), 0.15 / len(node_index))
            ),
        )
    )


def reference_label_propagation(edges, iterations):
    neighborhoods = defaultdict(set)
    for edge in edges:
        for node in edge:
            neighborhoods[node].update(edge)
    labels = {node: node for node in neighborhoods}
    for _ in range(iterations):
        votes = {
            node: Counter(labels[neighbor] for neighbor in neighborhoods[node])
            for node in neighborhoods
        }
        labels = {
            node: max(sorted(counts), key=counts.get) for node, counts in votes.items()
        }
    return labels


def brute_force_similar_pairs(texts, threshold=0.7):
    trigrams = {
        key: {text[i : i + 3] for i in range(len(text) - 2)} for key, text in texts
    }
    pairs = combinations(sorted(key for key in trigrams if trigrams[key]), 2)
    scored_pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in pairs
    ]
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(300), 300)
    star = [(2_000, leaf) for leaf in range(1_000, 1_200)]
    edges_df = create_df(
        spark, "src int, dst int", *pairwise(chain), *star, *star, (5_000, 5_000)
    )
    expected = [(node, 0) for node in chain] + [
        (n, 1_000) for n in (2_000, *range(1_000, 1_200))
    ]
    assert_same_rows(
        collect_sorted_rows(graphs.connected_components(edges_df)), expected
    )


def test_account_rank_matches_linear_system_solution(spark, recording):
    edges_sql = "SELECT accountOrig, accountDest, amount FROM account_transfers WHERE amount > 0"
    expected = solve_page_rank(sql_rows(recording, "account_transfers", edges_sql))
    scores = dict(collect_sorted_rows(queries.account_rank(spark, recording)))
    assert scores == pytest.approx(expected, rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_page_rank_iteration_count_is_independent_of_hub_degree(spark, monkeypatch):
    update_counts = Counter()
    original_replace = graphs.IterationState.replace

    def spy_replace(state, df):
        update_counts[num_nodes] += 1
        return original_replace(state, df)

    monkeypatch.setattr(graphs.IterationState, "replace", spy_replace)
    for num_nodes in (20, 1_000):
        edges = [(0, 1, 1), *((src, 0, 1) for src in range(1, num_nodes))]
        ranks_df = graphs.page_rank(
            create_df(spark, "src int, dst int, weight int", *edges)
        )
        assert dict(collect_sorted_rows(ranks_df)) == pytest.approx(
            solve_page_rank(edges), rel=1e-3
        )
    assert update_counts[1_000] == update_counts[20]


def test_communities_match_ten_iterations_of_label_propagation(spark, recording):
    edges_sql = "SELECT accountOrig, accountDest FROM account_transfers"
    labels = reference_label_propagation(
        sql_rows(recording, "account_transfers", edges_sql), 10
    )
    sizes = Counter(labels.values())
    expected = [(account, label, sizes[label]) for account, label in labels.items()]
    assert_same_rows(
        collect_sorted_rows(queries.account_communities(spark, recording)), expected
    )


def test_graph_results_are_unchanged_by_skew_handling(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        }
    )
    edges = [(0, n, float(n)) for n in range(1, 20)] + [
        (3, 4, 1.0),
        (3, 4, 2.0),
        (4, 30, 1.0),
    ]
    edges_df = create_df(spark, "src int, dst int, weight double", *edges)
    scores = dict(collect_sorted_rows(graphs.page_rank(edges_df)))
    assert scores == pytest.approx(solve_page_rank(edges), rel=1e-3)
    assert dict(
        collect_sorted_rows(graphs.propagate_labels(edges_df, 3))
    ) == reference_label_propagation([e[:2] for e in edges], 3)


def test_graph_algorithms_return_empty_results_without_edges(spark):
    edges_df = create_df(spark, "src int, dst int, weight double")
    assert graphs.connected_components(edges_df).isEmpty()
    assert graphs.page_rank(edges_df).isEmpty()
    assert graphs.propagate_labels(edges_df, 2).isEmpty()


def test_taint_propagation_stops_at_transfer_outside_time_window(spark):
    times = [0, 1, 1 + DAY, 2 + DAY, 3 + DAY, 4 + 2 * DAY, 5 + 2 * DAY]
    transfers = [chain_payment(index, at) for index, at in enumerate(times)]
    transfers.append(payment(9, at=0, accountOrig="A1", accountDest="same second"))
    edges_df = accounts.build_transfer_edges(
        clean_payments(spark, *transfers)
    ).selectExpr("*", "id = 0 AS fraud")
    tainted_df = accounts.trace_funds(edges_df).select("account", "direct")
    assert collect_sorted_rows(tainted_df) == [(f"A{n}", n == 1) for n in range(1, 6)]


def test_similarity_join_preserves_pairs_in_oversized_buckets(spark, monkeypatch):
    rng = random.Random(5)
    names = ["".join(rng.choices("ab😀", k=rng.randrange(3, 14))) for _ in range(150)]
    edge_cases = ["", "ab", "ab", "aaa", "aaaa", "😀😀", "😀😀", "x\ny", "x\ny"]
    texts = list(enumerate([f"{name} 12 mill lane" for name in names] + edge_cases))
    texts_df = create_df(spark, "id int, text string", *texts, (-1, None))
    results = []
    for bucket_threshold in (2, len(texts)):
        monkeypatch.setattr(similarity, "CROWD_SIZE", bucket_threshold)
        results.append(
            collect_sorted_rows(similarity.find_similar_pairs(texts_df, 0.7))
        )
    assert results[0] == results[1] and len(set(results[0])) == len(results[0])
    expected = set(brute_force_similar_pairs(texts))
    false_negatives = expected - set(results[0])
    assert set(results[0]) <= expected and len(false_negatives) <= 0.02 * len(expected)
    assert all(score < 1 for *_, score in false_negatives)


def test_trace_funds_handles_long_chain_without_iterating_per_transfer(spark):
    transfers = [chain_payment(index, at=index) for index in range(2_000)]
    edges_df = accounts.build_transfer_edges(
        clean_payments(spark, *transfers)
    ).selectExpr("*", "id = 100 AS fraud")
    tainted_df = accounts.trace_funds(edges_df).select("account", "tainted_transfers")
    assert_same_rows(
        collect_sorted_rows(tainted_df), [(f"A{n}", 1) for n in range(101, 2_001)]
    )
