"""A calibrated quality classifier: kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel with a fixed-size linear model. Its
normal equations are sums over rows, so tasks compute partial sums and only one small matrix per fold is collected,
regardless of the number of labels. Isotonic regression on out-of-fold scores calibrates them into probabilities.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from scoreloom.llm.batches import filter_by_text, num_partitions_for
from scoreloom.llm.text_statistics import (
    STATISTICS,
    build_statistics_matrix,
    compute_text_statistics,
    compute_text_statistics_for_ids,
)
from scoreloom.sources.files import checkpoint_to_shared_storage

FOLDS = 4
DEFAULT_SCORE = 0.5

_MIN_SPREAD = 0.05
_CALIBRATION_STEPS = 1000
_MIN_TASK_ROWS = 20_000


class FourierFeatures(NamedTuple):
    """A feature map whose inner products approximate a Gaussian kernel, plus a constant 1 for the intercept."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        centre: np.ndarray,
        length_scales: np.ndarray,
        num_frequencies: int,
        seed: int,
    ) -> "FourierFeatures":
        """Sample frequencies for a kernel with one length scale per statistic. Each yields a sine and a cosine."""
        return cls(
            centre,
            np.random.default_rng(seed).standard_normal((len(centre), num_frequencies))
            / length_scales[:, None],
        )

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Transform each row of statistics into a feature vector."""
        angles = (statistics - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


class QualityModel(NamedTuple):
    """Ridge `weights` on Fourier features, and the isotonic calibration curve from ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_chances: np.ndarray

    def chances(self, statistics: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of statistics."""
        return np.interp(
            self.features.of(statistics) @ self.weights,
            self.curve_scores,
            self.curve_chances,
        )


def compute_quality_scores(
    docs: DataFrame, labels: DataFrame, **fit_params: float
) -> DataFrame:
    """Train on the labelled documents and return `doc_id` and `score` for every row, scanning the texts once.

    `labels` and `fit_params` are passed to `fit_quality_model`. Scores depend only on the text, so identical texts
    get the same score. Null text is scored as empty text, and duplicate rows are preserved.
    """
    statistics = checkpoint_to_shared_storage(compute_text_statistics(docs))
    return apply_quality_model(
        statistics, fit_quality_model(statistics, labels, **fit_params)
    )


def remove_low_quality(
    docs: DataFrame, labels: DataFrame, min_score: float
) -> DataFrame:
    """Keep the documents that score at least `min_score` in `compute_quality_scores`, with all their columns.

    Each row is scored on its own text, even if its id is null or duplicated. Filtering is map-side, so no text is
    shuffled regardless of how many rows are dropped.
    """
    model = fit_quality_model(compute_text_statistics_for_ids(docs, labels), labels)
    return filter_by_text(
        docs, lambda texts: model.chances(build_statistics_matrix(texts)) >= min_score
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    frequencies: int = 128,
    bandwidth: float = 1.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit on the `compute_text_statistics` rows whose `doc_id` has a `label` of 0 or 1 (high quality) in `labels`.

    The kernel width is `bandwidth` times the root mean square distance of a standardised row from the centre.
    Other label values and labels with no matching document are ignored, and duplicate labels count once. With no
    usable labels, every score is `DEFAULT_SCORE`. With only one class, every score equals that class's label.
    """
    valid_labels = labels.select("doc_id", col("label").cast("double")).filter(
        col("label").isin(0, 1)
    )
    fold = pmod(xxhash64("statistics"), lit(FOLDS)).alias("fold")
    # An id has at most two distinct labels, which bounds the join fan-out when it is duplicated on both sides.
    examples = checkpoint_to_shared_storage(
        statistics.join(valid_labels.distinct(), "doc_id").select(
            "statistics", "label", fold
        )
    )
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    num_examples, means, stddevs = examples.agg(
        count("*"), array(*map(avg, columns)), array(*map(stddev_pop, columns))
    ).first()
    if not num_examples:
        features = FourierFeatures.draw(
            np.zeros(len(columns)), np.ones(len(columns)), frequencies, seed
        )
        return QualityModel(
            features,
            np.zeros(2 * frequencies + 1),
            np.zeros(1),
            np.full(1, DEFAULT_SCORE),
        )

    length_scales = np.maximum(stddevs, _MIN_SPREAD) * bandwidth * np.sqrt(len(columns))
    features = FourierFeatures.draw(np.array(means), length_scales, frequencies, seed)
    # Each task emits full matrices, so cap the partition count based on the row count and available cores.
    num_partitions = min(
        num_partitions_for(num_examples, _MIN_TASK_ROWS),
        statistics.sparkSession.sparkContext.defaultParallelism,
    )
    examples = examples.coalesce(num_partitions)
    equations_by_fold = _build_normal_equations(examples, features)
    total_equations = equations_by_fold.sum(axis=0)
    out_of_fold_weights = np.array(
        [
            _solve_ridge(total_equations - held_out, penalty)
            for held_out in equations_by_fold
        ]
    )
    return QualityModel(
        features,
        _solve_ridge(total_equations, penalty),
        *_fit_calibration(examples, features, out_of_fold_weights),
    )


def apply_quality_model(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score` (probability of label 1) per `compute_text_statistics` row, without a shuffle."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.chances(_matrix(batch))}
            )

    return statistics.select("doc_id", "statistics").mapInArrow(
        score_batches, "doc_id long, score double"
    )


def fit_isotonic_curve(
    scores: np.ndarray, row_counts: np.ndarray, positive_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending scores and return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * row_counts, positive_counts, row_counts]):
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positive_sums, sizes = np.array(pools).T
    return score_sums / sizes, positive_sums / sizes


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute the matrix Z'[Z y] for each fold from its features Z and labels y."""
    num_features = 2 * features.frequencies.shape[1] + 1
    shape = (FOLDS, num_features, num_features + 1)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [features.of(_matrix(batch)), batch["label"].to_numpy()]
            )
            for fold in range(FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += (fold_rows.T @ fold_rows)[:-1]
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = (
        examples.mapInArrow(compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return cells.toArrow().sort_by("cell")["value"].to_numpy().reshape(shape)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    """Solve the ridge normal equations with a negligible penalty on the intercept."""
    penalties = np.append(np.full(len(equations) - 1, penalty), 1e-6)
    return np.linalg.solve(equations[:, :-1] + np.diag(penalties), equations[:, -1])


def _fit_calibration(
    examples: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute out-of-fold scores, bin them on a fine grid and fit the calibration curve to the bin counts."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw_scores = (features.of(_matrix(batch)) @ out_of_fold_weights.T)[
                np.arange(len(batch)), batch["fold"].to_numpy()
            ]
            yield pa.record_batch(
                {
                    "step": np.rint(raw_scores.clip(-1, 2) * _CALIBRATION_STEPS),
                    "label": batch["label"],
                }
            )

    histogram = (
        examples.mapInArrow(score_batches, "step double, label double")
        .groupBy("step")
        .agg(count("*"), F.sum("label"))
    )
    bins, row_counts, positive_counts = np.array(sorted(histogram.collect())).T
    return fit_isotonic_curve(bins / _CALIBRATION_STEPS, row_counts, positive_counts)
