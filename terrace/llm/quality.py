"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel, so training
reduces to a fixed-size linear system whose terms are summed per partition. Training uses every
labelled document and shuffles only their statistics. Scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, stddev_pop, zeroifnull

from terrace.llm.tasks import sum_over_partitions, make_text_udf
from terrace.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from terrace.session import cut_lineage

ROWS_PER_MATMUL = 2048
# Ridge scores are rounded and clipped to bound the size of the table collected for calibration.
SCORE_STEP = 0.001
SCORE_RANGE = (-1.0, 2.0)


@dataclass(frozen=True)
class RandomFourierFeatures:
    """Features whose inner products approximate a Gaussian kernel on standardised statistics."""

    mean: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        stddev: np.ndarray,
        num_features: int,
        bandwidth: float,
        seed: int,
    ) -> RandomFourierFeatures:
        samples = np.random.default_rng(seed).standard_normal(
            (len(mean), num_features // 2)
        )
        # Floor the standard deviation so that a near-constant statistic can't dominate the others.
        return cls(mean, samples / (bandwidth * np.maximum(stddev, 0.02))[:, None])

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = ((statistics - self.mean) @ self.frequencies).astype(np.float32)
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(self.size / 2)


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with the positive-class `prior` as its intercept, plus a calibration curve."""

    features: RandomFourierFeatures
    prior: float
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        # Sum row by row, because rounding in a matrix product depends on a row's position in the batch.
        ridge_scores = self.prior + (
            self.features(compute_text_statistics(texts)) * self.weights
        ).sum(axis=1)
        return pa.array(np.interp(ridge_scores, self.knots, self.chances))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    num_features: int = 512,
    bandwidth: float = 5.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on the `text` of the documents whose `doc_id` has a `label` of 1 (good) or 0.

    Other labels and null ids are ignored, and rows are not deduplicated. If only one class is
    present, every text scores as that class; with no labelled documents, every text scores 0.5.
    Calibration is fitted on leave-one-out scores, so it needs no holdout set.
    """
    valid_labels = labels.filter(col("label").isin(0, 1)).select(
        "doc_id", col("label").cast("double")
    )
    statistics = make_text_udf(_compute_statistics_array, "array<double>")(
        "text"
    ).alias("statistics")
    examples = cut_lineage(
        documents.select("doc_id", statistics).join(valid_labels, "doc_id")
    )

    statistic_columns = [
        col("statistics")[index] for index in range(len(STATISTIC_NAMES))
    ]
    prior, mean, stddev = examples.agg(
        coalesce(avg("label"), lit(0.5)),
        array(*(zeroifnull(avg(column)) for column in statistic_columns)),
        array(*(zeroifnull(stddev_pop(column)) for column in statistic_columns)),
    ).first()
    feature_map = RandomFourierFeatures.draw(
        np.array(mean), np.array(stddev), num_features, bandwidth, seed
    )

    def accumulate_normal_equations(
        acc: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for features, label in _iter_feature_batches(batches, feature_map):
            acc += features.T @ np.column_stack([features, label - prior])

    equations = sum_over_partitions(
        examples, accumulate_normal_equations, (feature_map.size, feature_map.size + 1)
    )
    # Avoid `inv`: the threaded LU of some OpenBLAS builds hangs once the process has forked a JVM.
    inverse = np.linalg.pinv(
        equations[:, :-1] + l2_penalty * np.eye(feature_map.size), hermitian=True
    )
    weights = inverse @ equations[:, -1]

    def compute_leave_one_out_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for features, label in _iter_feature_batches(batches, feature_map):
            leverage = ((features @ inverse) * features).sum(axis=1)
            score = label - (label - prior - features @ weights) / (1 - leverage)
            rounded = np.rint(score.clip(*SCORE_RANGE) / SCORE_STEP) * SCORE_STEP
            yield pa.record_batch({"score": rounded, "label": label})

    scores = examples.mapInArrow(
        compute_leave_one_out_scores, "score double, label double"
    )
    levels = scores.groupBy("score").agg(F.sum("label"), F.count("*")).collect()
    return QualityModel(
        feature_map, prior, weights, *fit_isotonic_curve(levels or [(0.0, prior, 1)])
    )


def score_quality(
    documents: DataFrame, model: QualityModel, output_column: str = "score"
) -> DataFrame:
    """Add or replace `output_column` with the probability that each full `text` is high quality.

    Every row is kept, and its score depends only on its text. A null text is scored as empty.
    """
    return documents.withColumn(
        output_column, make_text_udf(model.score, "double")("text")
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that `score_quality` scores at or above `threshold`, unchanged."""
    return documents.filter(make_text_udf(model.score, "double")("text") >= threshold)


def fit_isotonic_curve(
    levels: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to (score, label sum, count) rows by pooling adjacent violators."""
    levels = sorted(levels)
    pools: list[np.ndarray] = []
    for _, positives, count in levels:
        pool = np.array([positives, count, 1.0])
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    positives, count, pool_sizes = np.array(pools).T
    return np.array([level[0] for level in levels]), np.repeat(
        positives / count, pool_sizes.astype(int)
    )


def _compute_statistics_array(texts: pa.Array) -> pa.Array:
    statistics = compute_text_statistics(texts)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTIC_NAMES)
    return pa.ListArray.from_arrays(offsets, statistics.ravel())


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch], feature_map: RandomFourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_MATMUL):
            rows = batch.slice(start, ROWS_PER_MATMUL)
            statistics = rows["statistics"].flatten().to_numpy().reshape(len(rows), -1)
            yield feature_map(statistics), rows["label"].to_numpy()
