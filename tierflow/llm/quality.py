"""Quality classifier using kernel ridge regression on document statistics and isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting reduces
to one linear system. Its normal equations are aggregated per partition over all labelled rows, and
only their fixed-size sum and a histogram of scores are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, count, expr

from tierflow.functions.sql import exprs
from tierflow.llm.batches import to_list_array
from tierflow.llm.frames import VALID_TEXT_SQL
from tierflow.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tierflow.operators.joins import join_skewed
from tierflow.storage.scratch import stored_briefly

_NUM_FOLDS = 4
_BINS_PER_UNIT = 200
_MIN_BANDWIDTH = 0.1


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose dot products approximate ``exp(-distance**2 / (2 * bandwidth**2))``."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, input_dim: int, num_features: int, bandwidth: float, seed: int
    ) -> FourierFeatures:
        return cls(
            np.random.default_rng(seed).normal(size=(input_dim, num_features // 2))
            / bandwidth
        )

    def __call__(self, points: np.ndarray) -> np.ndarray:
        angles = points @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a calibration from scores (``knots``) to probabilities (``chances``)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray
    examples: int

    def scores(self, statistics: pa.Array) -> pa.Array:
        ridge_scores = self.features(_lists_to_matrix(statistics)) @ self.weights
        return pa.array(np.interp(ridge_scores, self.knots, self.chances).round(9))


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add or replace ``statistics``, computed on the full ``text``. Nulls are treated as empty."""

    @arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return _matrix_to_lists(compute_text_statistics(texts))

    return documents.withColumn("statistics", compute_statistics(expr(VALID_TEXT_SQL)))


def with_quality_score(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that a document is good given its ``statistics``.

    The score depends only on the text, so duplicates score the same and null ids have no effect.
    Empty texts are also scored. Other columns are preserved, and empty input produces empty output.
    """
    return stats_df.withColumn("score", arrow_udf(model.scores, "double")("statistics"))


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    features: int = 384,
    ridge: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all rows with ``statistics`` whose ``doc_id`` has a ``quality`` of 0 or 1.

    The kernel bandwidth is the root mean square distance between examples. Calibration uses
    out-of-fold scores, from models trained without the example or any duplicate of it.

    Multiple labels for an id are averaged. Null ids and other label values are ignored. With only
    one class, every score equals that class; with no examples, every score is 0.5.
    """
    labels_by_doc = labels.filter("int(quality) IN (0, 1)").groupBy("doc_id")
    targets = labels_by_doc.agg(*exprs("avg(int(quality)) AS target"))
    labelled = join_skewed(
        stats_df.select("doc_id", "statistics"), targets, "doc_id"
    ).selectExpr(
        "statistics", "target", f"pmod(xxhash64(statistics), {_NUM_FOLDS}) AS fold"
    )
    with stored_briefly(labelled) as examples:
        feature_map = FourierFeatures.draw(
            len(STATISTIC_NAMES), features, _estimate_bandwidth(examples), seed
        )
        fold_grams = _build_normal_equations(examples, feature_map)
        total_gram = fold_grams.sum(axis=0)
        out_of_fold_weights = np.array(
            [_solve_ridge(total_gram - gram, ridge) for gram in fold_grams]
        )
        knots, probabilities = _fit_calibration(
            examples, feature_map, out_of_fold_weights
        )
        return QualityModel(
            feature_map,
            _solve_ridge(total_gram, ridge),
            knots,
            probabilities,
            examples.count(),
        )


def isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to weighted values using pool adjacent violators (PAVA)."""
    block_means = []
    block_weights = []
    block_sizes = []
    for mean, weight in zip(values, weights):
        size = 1
        while block_means and block_means[-1] > mean:
            mean = (block_means.pop() * block_weights[-1] + mean * weight) / (
                block_weights[-1] + weight
            )
            weight = weight + block_weights.pop()
            size = size + block_sizes.pop()
        block_means.append(mean)
        block_weights.append(weight)
        block_sizes.append(size)
    return np.repeat(block_means, block_sizes)


def _estimate_bandwidth(examples: DataFrame) -> float:
    variance_sql = " + ".join(
        f"var_pop(statistics[{i}])" for i in range(len(STATISTIC_NAMES))
    )
    rms_distance = examples.selectExpr(f"round(sqrt(2 * ({variance_sql})), 6)").first()[
        0
    ]
    return max(rms_distance or 0.0, _MIN_BANDWIDTH)


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> np.ndarray:
    """Compute each fold's Gram matrix of the features, with the target as an extra column."""
    dim = 2 * feature_map.frequencies.shape[1] + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim, _NUM_FOLDS, dim))
        for batch in batches:
            rows = np.column_stack(
                [feature_map(_lists_to_matrix(batch["statistics"])), batch["target"]]
            )
            for fold in range(_NUM_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[:, fold] += fold_rows.T @ fold_rows
        yield pa.record_batch(
            {"line": np.arange(dim), "sums": _matrix_to_lists(sums.reshape(dim, -1))}
        )

    def sum_gram_row(partials: pa.Table) -> pa.Table:
        sums = _lists_to_matrix(partials["sums"].combine_chunks()).sum(axis=0)
        return pa.table({"line": partials["line"][:1], "sums": [sums.tobytes()]})

    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    partial_sums = examples.coalesce(num_partitions).mapInArrow(
        sum_partition, "line long, sums array<double>"
    )
    gram_rows = partial_sums.groupBy("line").applyInArrow(
        sum_gram_row, "line long, sums binary"
    )
    sums = np.zeros((dim, _NUM_FOLDS * dim))
    for row_idx, row_bytes in gram_rows.collect():
        sums[row_idx] = np.frombuffer(row_bytes)
    return sums.reshape(dim, _NUM_FOLDS, dim).swapaxes(0, 1)


def _solve_ridge(gram: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        gram[:-1, :-1] + ridge * np.eye(len(gram) - 1), gram[:-1, -1]
    )


def _fit_calibration(
    examples: DataFrame, feature_map: FourierFeatures, out_of_fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    @arrow_udf("double")
    def compute_score_bin(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        scores = (
            feature_map(_lists_to_matrix(statistics))
            * out_of_fold_weights[fold.to_numpy()]
        ).sum(axis=1)
        return pa.array(np.round(scores.clip(-1, 2) * _BINS_PER_UNIT) / _BINS_PER_UNIT)

    bins = examples.groupBy(compute_score_bin("statistics", "fold")).agg(
        avg("target"), count("*")
    )
    knots, positive_rates, counts = np.array(
        sorted(bins.collect()) or [(0.0, 0.5, 1)]
    ).T
    return knots, isotonic_regression(positive_rates, counts)


def _lists_to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
