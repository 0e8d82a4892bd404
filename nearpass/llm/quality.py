"""A quality classifier: kernel ridge regression over text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting reduces to a fixed-size
linear system whose terms Spark sums over partitions. The calibration is fitted to leave-one-out scores, which
ridge regression gives in closed form, so no holdout set is needed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from nearpass.llm.batches import Columns, sum_over_partitions, with_text_results
from nearpass.llm.corpus import MAX_LABELS, labelled_texts
from nearpass.llm.text_statistics import STATISTICS, text_statistics
from nearpass.sources.scratch import materialize_to_parquet

# Ridge scores scatter around the labels 0 and 1. They are binned on this grid, with outliers going to the end bins.
_SCORE_GRID = np.linspace(-0.5, 1.5, 1001)
_MIN_SPREAD = 0.05
_BATCH_ROWS = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Random feature map whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. ``knots`` and ``levels`` define the calibration curve from ridge score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that the document is high quality, based only on its text.

        Null and empty texts are scored from all-zero statistics, and long texts are scored in full. Identical
        texts get identical scores, and empty input returns no rows.
        """
        features = self.features
        weights = self.weights
        knots = self.knots
        levels = self.levels

        def predict_probabilities(texts: pa.Array) -> Columns:
            # Round off floating-point noise in the matrix product, which can depend on a row's position in its batch.
            return [
                np.interp(
                    features(text_statistics(texts)) @ weights, knots, levels
                ).round(9)
            ]

        return with_text_results(
            documents, pa.schema({"score": pa.float64()}), predict_probabilities
        )

    def keep_good(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score at least ``threshold``, with all columns unchanged."""
        packed = documents.select("text", struct("*").alias("document"))
        return self.score(packed).filter(col("score") >= threshold).select("document.*")


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    dimensions: int = 384,
    l2_penalty: float = 0.01,
    seed: int = 0,
    max_labels: int = MAX_LABELS,
) -> QualityModel:
    """Fit a classifier on the ``documents`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Labels are sampled if they exceed ``max_labels``, and conflicts are resolved by majority vote. With no labels
    every score is 0.5, and with a single class every score equals that class's label.
    """
    labelled = labelled_texts(documents, labels, "quality", max_labels).filter(
        col("label").isNotNull()
    )
    schema = pa.schema(dict.fromkeys(STATISTICS, pa.float64()))
    with_statistics = with_text_results(
        labelled, schema, lambda texts: text_statistics(texts).T
    )
    examples, n_examples = materialize_to_parquet(with_statistics.drop("text"))

    mean, mean_square = _sum_over_examples(
        examples, (2, len(STATISTICS)), lambda x, _: [x.sum(0), (x * x).sum(0)]
    ) / max(n_examples, 1)
    bandwidths = np.sqrt(
        len(STATISTICS) * np.maximum(mean_square - mean**2, _MIN_SPREAD**2)
    )
    rng = np.random.default_rng(seed)
    frequencies = (
        rng.standard_normal((len(STATISTICS), dimensions)) / bandwidths[:, None]
    )
    feature_map = FourierFeatures(frequencies, rng.uniform(0, 2 * np.pi, dimensions))

    def build_normal_equations(statistics: np.ndarray, label: np.ndarray) -> np.ndarray:
        features = feature_map(statistics)
        return features.T @ np.column_stack([features, label])

    system = _sum_over_examples(
        examples, (dimensions, dimensions + 1), build_normal_equations
    )
    inverse = np.linalg.inv(system[:, :-1] + l2_penalty * np.eye(dimensions))
    weights = inverse @ system[:, -1]

    def bin_leave_one_out_scores(
        statistics: np.ndarray, label: np.ndarray
    ) -> list[np.ndarray]:
        features = feature_map(statistics)
        leverage = ((features @ inverse) * features).sum(axis=1)
        bin_indices = _SCORE_GRID[:-1].searchsorted(
            (features @ weights - leverage * label) / (1 - leverage)
        )
        return [
            np.bincount(bin_indices, sample_weights, len(_SCORE_GRID))
            for sample_weights in (None, label)
        ]

    counts, positives = _sum_over_examples(
        examples, (2, len(_SCORE_GRID)), bin_leave_one_out_scores
    )
    return QualityModel(
        feature_map, weights, *fit_isotonic_curve(_SCORE_GRID, counts, positives)
    )


def fit_isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve to the positive rate by pooling adjacent violators, and return its knots and levels."""
    pools: list[tuple[float, float, float, float]] = []
    for score, count, n_positive in zip(
        *(column[counts > 0] for column in (scores, counts, positives))
    ):
        min_score = score
        while pools and pools[-1][3] * count >= n_positive * pools[-1][2]:
            min_score, _, pooled_count, pooled_positive = pools.pop()
            count = count + pooled_count
            n_positive = n_positive + pooled_positive
        pools.append((min_score, score, count, n_positive))
    table = np.array(pools or [(0.0, 0.0, 2.0, 1.0)])
    return table[:, :2].ravel(), np.repeat(table[:, 3] / table[:, 2], 2)


def _sum_over_examples(
    examples: DataFrame,
    shape: tuple[int, int],
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray | list],
) -> np.ndarray:
    """Sum ``batch_fn(statistics, labels)`` over all batches of examples."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            matrix = np.column_stack([batch[name] for name in (*STATISTICS, "label")])
            for rows in np.split(matrix, range(_BATCH_ROWS, len(matrix), _BATCH_ROWS)):
                total += batch_fn(rows[:, :-1], rows[:, -1])
        return total

    return sum_over_partitions(examples, shape[0] * shape[1], sum_partition).reshape(
        shape
    )
