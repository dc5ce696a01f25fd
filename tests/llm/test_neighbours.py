from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import stored_rows, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows
from tierflow.llm import queries
from tierflow.llm.hilbert import hilbert_keys
from tierflow.llm.neighbours import find_nearest_neighbours


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def cosines_by_query(rows, query_ids):
    ids = [row[0] for row in rows]
    matrix = np.array([row[1] for row in rows])
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return {
        query_id: dict(zip(ids, unit_vectors @ unit_vectors[ids.index(query_id)]))
        for query_id in query_ids
    }


def recall(neighbours, cosines):
    assert all(
        row.score == pytest.approx(cosines[row.query_id][row.vec_id])
        for row in neighbours
    )
    expected = {
        (query_id, vec_id)
        for query_id, scores in cosines.items()
        for vec_id in sorted(scores.keys() - {query_id}, key=scores.get)[-5:]
    }
    assert len(neighbours) == len(expected)
    return len(expected & {(row.query_id, row.vec_id) for row in neighbours}) / len(
        expected
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_query_meets_recall_target(spark, recording):
    rows = stored_rows(recording, "embeddings", "vec_id", "embedding")
    cosines = cosines_by_query(rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0])
    assert (
        recall(queries.similar_embeddings(spark, recording).collect(), cosines) >= 0.9
    )


def test_narrow_window_meets_recall_for_unsampled_queries_on_low_rank_vectors(
    spark, many_partitions
):
    rng = np.random.default_rng(0)
    rows = list(
        enumerate((rng.normal(size=(4000, 5)) @ rng.normal(size=(5, 32))).tolist())
    )
    vectors_df = create_vectors_df(spark, rows)
    result = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 8 = 0"), curves=8, sample_size=100
    )
    assert (
        recall(result.neighbours.collect(), cosines_by_query(rows, range(0, 4000, 8)))
        >= 0.9
    )
    assert result.recall >= 0.96 and 2 * result.window * 8 < len(rows) / 10


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [nan, 1.0],
        [inf, 1.0],
        [None, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (8, [1e300, 1e300]),
        (8, [1e300, 1e300]),
    ]
    rows += [(100 + i, [2.0, 0.0]) for i in range(200)]
    vectors_df = create_vectors_df(spark, rows)
    result = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id <= 100 OR vec_id = 299"), k=2, curves=2
    )
    expected = [(8, 1, 100, 0.5**0.5), (8, 2, 101, 0.5**0.5), (100, 1, 101, 1.0)]
    expected += [(100, 2, 102, 1.0), (299, 1, 100, 1.0), (299, 2, 101, 1.0)]
    assert_same_rows(collect_sorted_rows(result.neighbours), expected)


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_other_vectors_when_fewer_than_k(spark, size):
    vectors_df = create_vectors_df(spark, [(i, [1.0, float(i)]) for i in range(size)])
    assert find_nearest_neighbours(
        vectors_df, vectors_df, curves=2
    ).neighbours.count() == size * (size - 1)
