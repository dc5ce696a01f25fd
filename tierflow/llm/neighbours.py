"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Based on Liao, Lopez and Leutenegger (2001). Each curve sorts the vectors by the Hilbert key of its
own randomly shifted random projection. A query is scored against a window of rows around its
position on every curve, and the top candidates are merged and ranked by exact cosine similarity.

The required window size depends on the data: small if the vectors lie near a low-dimensional
manifold, and large if they fill the space. It is therefore calibrated against brute-force search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierflow.functions.sql import exprs
from tierflow.llm.batches import lengths_to_offsets, segment_positions
from tierflow.llm.frames import with_index_per_key
from tierflow.llm.hilbert import hilbert_keys
from tierflow.operators.joins import join_skewed
from tierflow.storage.scratch import materialise, stored_briefly

_AXES, _BITS = 12, 5
# Side length and maximum shift of a curve's grid, in standard deviations of the projection.
_GRID_SIDE, _SHIFT = 8.0, 0.5
# A task scores one block of a curve against one lane (a bounded range of query positions).
_BLOCK, _LANE = 1024, 8192

_SCORED_SCHEMA = "probe long, point long, score double"
_VALID_VECTOR_FILTER = (
    "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) "
    "AND forall(embedding, x -> abs(x) < double('infinity'))"
)


class SearchResult(NamedTuple):
    """The ``neighbours`` found, the search ``window`` radius, and the ``recall`` on the sample."""

    neighbours: DataFrame
    window: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    curves: int = 32,
    target_recall: float = 0.96,
    sample_size: int = 256,
    seed: int = 0,
) -> SearchResult:
    """Find the ``k`` nearest other rows by ``embedding`` for each ``vec_id`` in ``queries``.

    Neighbours have the columns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the
    double-precision cosine similarity of the original vectors. Ties go to the smaller id. Every row
    is indexed; at most ``sample_size`` vectors are used to scale the grids, and at most as many
    queries to calibrate the window.

    A row is excluded if its id or vector is null, or if the vector is zero, contains a null or
    non-finite value, or does not have the most common dimension. Rows are deduplicated by id,
    keeping the greatest vector. If there are fewer than ``k`` other rows, all are returned. Other
    columns are ignored, and empty input produces empty output.
    """
    valid_df = _get_valid_vectors(vectors)
    index = _build_index(_deduplicate_vectors(valid_df, k), curves, sample_size, seed)
    query_df = valid_df.join(
        queries.selectExpr("bigint(vec_id) AS vec_id"), "vec_id", "left_semi"
    )
    query_df = join_skewed(query_df, index.select("embedding", "point"), "embedding")
    query_df = materialise(query_df.selectExpr("vec_id AS query_id", "point AS probe"))
    probes = materialise(
        index.join(query_df.selectExpr("probe AS point"), "point", "left_semi")
    )

    gaps = _measure_true_neighbour_gaps(index, _sample_points(probes, sample_size), k)
    window = max(int(np.quantile(gaps, target_recall, method="higher")), k)
    scored = _score_windows(index, probes, window, k + 1).distinct()
    nearest = _top_k_per_query(scored, "probe", "point", k + 1)
    with_members = join_skewed(nearest, index.select("point", "members"), "point")
    candidates = with_members.selectExpr("probe", "explode(members) AS vec_id", "score")
    non_self_matches = join_skewed(query_df, candidates, "probe").filter(
        "vec_id != query_id"
    )
    ranked = _top_k_per_query(non_self_matches, "query_id", "vec_id", k)
    neighbours = ranked.select("query_id", "rank", "vec_id", "score")
    return SearchResult(neighbours, window, float(np.mean(gaps <= window)))


@dataclass(frozen=True)
class _CurveProjections:
    """Per-curve affine transforms that map unit vectors to coordinates in a unit grid."""

    projections: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, curves: int, seed: int) -> _CurveProjections:
        rng = np.random.default_rng(seed)
        dim = sample.shape[1]
        axes = np.linalg.qr(rng.normal(size=(curves, dim, min(dim, _AXES)))).Q
        projected = _l2_normalise(sample) @ axes
        scales = _GRID_SIDE * np.maximum(projected.std(axis=1, keepdims=True), 1e-9)
        shifts = rng.uniform(-_SHIFT, _SHIFT, scales.shape) / _GRID_SIDE
        return cls(
            axes / scales, 0.5 + shifts - projected.mean(axis=1, keepdims=True) / scales
        )

    def keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _l2_normalise(_to_scaled_matrix(batch))
            for curve, (projection, offset) in enumerate(
                zip(self.projections, self.offsets)
            ):
                cells = np.clip(
                    (unit_vectors @ projection + offset) * 2**_BITS, 0, 2**_BITS - 1
                )
                columns = [
                    np.full(len(batch), curve),
                    hilbert_keys(cells, _BITS),
                    batch["point"],
                ]
                yield pa.record_batch(columns, names=["curve", "key", "point"])


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        _VALID_VECTOR_FILTER
    )
    dim = valid_df.selectExpr("coalesce(mode(size(embedding), true), 0)").first()[0]
    by_id = valid_df.filter(f"size(embedding) = {dim}").groupBy("vec_id")
    return materialise(by_id.agg(*exprs("max(embedding) AS embedding")))


def _deduplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Deduplicate by embedding, keeping the ``k + 1`` smallest ids; no others can be neighbours."""
    row_number_sql = (
        "row_number() OVER (PARTITION BY embedding ORDER BY vec_id) AS copy"
    )
    by_vector = (
        df.selectExpr("*", row_number_sql)
        .filter(f"copy <= {k + 1}")
        .groupBy("embedding")
    )
    points = by_vector.agg(
        *exprs("min(vec_id) AS point", "collect_list(vec_id) AS members")
    )
    return materialise(points)


def _build_index(
    points: DataFrame, curves: int, sample_size: int, seed: int
) -> DataFrame:
    """Add each point's ``positions``, one per curve. Only keys and ids are sorted."""
    sample = _sample_points(points, sample_size)
    projections = _CurveProjections.fit(
        _to_scaled_matrix(sample) if len(sample) else np.ones((1, 1)), curves, seed
    )
    keys = points.mapInArrow(projections.keys, "curve long, key long, point long")
    with stored_briefly(keys) as keys:
        by_point = with_index_per_key(
            keys, ["curve"], ["key", "point"], "position"
        ).groupBy("point")
        positions_sql = (
            "sort_array(collect_list(struct(curve, position))).position AS positions"
        )
        return materialise(points.join(by_point.agg(*exprs(positions_sql)), "point"))


def _measure_true_neighbour_gaps(
    index: DataFrame, sample: pa.Table, k: int
) -> np.ndarray:
    """Return the minimum position gap across curves for each sampled query and true neighbour."""
    if not len(sample):
        return np.zeros(1)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            non_self_mask = (
                sample["point"].to_numpy()[:, None] != batch["point"].to_numpy()
            )
            yield from _find_nearest_points(
                sample, pa.table(batch), non_self_mask, k
            ).to_batches()

    scored = index.select("point", "embedding").mapInArrow(
        search_brute_force, _SCORED_SCHEMA
    )
    ground_truth = (
        _top_k_per_query(scored, "probe", "point", k)
        .join(index, "point")
        .select("probe", "positions")
    )
    probe_positions = dict(
        zip(sample["point"].to_pylist(), sample["positions"].to_numpy())
    )
    return np.array(
        [
            abs(probe_positions[probe] - positions).min()
            for probe, positions in ground_truth.collect()
        ]
        or [0]
    )


def _score_windows(
    index: DataFrame, probes: DataFrame, window: int, k: int
) -> DataFrame:
    """Return each probe's top ``k`` points from every block that overlaps one of its windows."""
    columns = ["point", "embedding", "posexplode(positions) AS (curve, position)"]
    num_lanes = ceil((_BLOCK + 2 * window) / _LANE)
    index_blocks = index.selectExpr(*columns).selectExpr(
        "*",
        f"position div {_BLOCK} AS block",
        f"explode(sequence(0L, {num_lanes - 1})) AS lane",
    )
    block_range_sql = f"greatest(position - {window}, 0) div {_BLOCK}, (position + {window}) div {_BLOCK}"
    probe_blocks = (
        probes.selectExpr(*columns)
        .selectExpr("*", f"explode(sequence({block_range_sql})) AS block")
        .selectExpr(
            "*", f"(position + {window} - block * {_BLOCK}) div {_LANE} AS lane"
        )
    )

    def score_block(block_probes: pa.Table, block_points: pa.Table) -> pa.Table:
        gaps = (
            block_probes["position"].to_numpy()[:, None]
            - block_points["position"].to_numpy()
        )
        return _find_nearest_points(block_probes, block_points, abs(gaps) <= window, k)

    group_keys = ["curve", "block", "lane"]
    return (
        probe_blocks.groupBy(*group_keys)
        .cogroup(index_blocks.groupBy(*group_keys))
        .applyInArrow(score_block, _SCORED_SCHEMA)
    )


def _find_nearest_points(
    probes: pa.Table, points: pa.Table, pair_mask: np.ndarray, k: int
) -> pa.Table:
    """Return each probe's ``k`` nearest points among those allowed by ``pair_mask``.

    A matrix product selects the candidates. Its rounding depends on the block's shape, so the
    candidates are rescored pairwise to give each pair the same score in every block.
    """
    if not pair_mask.any():
        return pa.schema(
            {"probe": "int64", "point": "int64", "score": "double"}
        ).empty_table()
    left = _to_scaled_matrix(probes)
    right = _to_scaled_matrix(points)
    approx_scores = np.where(
        pair_mask, _l2_normalise(left) @ _l2_normalise(right).T, -np.inf
    )
    cutoff_idx = max(len(points) - k, 0)
    cutoff = np.partition(approx_scores, cutoff_idx, axis=1)[:, [cutoff_idx]]
    probe_idx, point_idx = np.nonzero(pair_mask & (approx_scores >= cutoff - 1e-12))
    scores = np.concatenate(
        [
            _cosine_similarities(
                left[probe_idx[start : start + _LANE]],
                right[point_idx[start : start + _LANE]],
            )
            for start in range(0, len(probe_idx), _LANE)
        ]
    )
    point_ids = points["point"].to_numpy()[point_idx]
    top_k = np.lexsort((point_ids, -scores, probe_idx))[
        segment_positions(lengths_to_offsets(np.bincount(probe_idx))) < k
    ]
    columns = [probes["point"].take(probe_idx[top_k]), point_ids[top_k], scores[top_k]]
    return pa.table(columns, names=["probe", "point", "score"])


def _top_k_per_query(
    scored: DataFrame, query_col: str, candidate_col: str, k: int
) -> DataFrame:
    rank_sql = f"row_number() OVER (PARTITION BY {query_col} ORDER BY score DESC, {candidate_col}) AS rank"
    return scored.selectExpr("*", rank_sql).filter(f"rank <= {k}")


def _sample_points(points: DataFrame, sample_size: int) -> pa.Table:
    return points.orderBy(*exprs("xxhash64(point)")).limit(sample_size).toArrow()


def _to_scaled_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return vectors as doubles, scaled by powers of two to avoid over/underflow when squared."""
    values = pa.table(batch)["embedding"].combine_chunks().flatten().to_numpy()
    matrix = values.astype(np.float64).reshape(len(batch), -1)
    return np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norm_products = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    return (left * right).sum(axis=1) / norm_products
