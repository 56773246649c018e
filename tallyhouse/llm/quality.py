"""A supervised document quality classifier that uses only text statistics as features.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel over the statistics,
reducing kernel ridge regression to a fixed-size linear problem. The normal equations are sums over
examples, so they are aggregated per partition and training needs no sampling. Isotonic regression
then calibrates the ridge scores into probabilities. It is fitted on leave-one-out scores, which
ridge regression provides in closed form without refitting.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from tallyhouse.llm.arrays import as_lists, as_matrix
from tallyhouse.llm.frames import apply_text_kernel, summed
from tallyhouse.llm.text_statistics import STATISTICS, compute_text_statistics
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.sources.scratch import materialize

# Number of steps across the unit-wide score range when binning ridge scores for calibration.
_SCORE_STEPS = 1000


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose inner products approximate a Gaussian kernel on standardised statistics."""

    means: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        # Use einsum because matmul rounds a row differently depending on its position in the batch.
        angles = np.einsum("ij,jk->ik", statistics - self.means, self.frequencies)
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a calibration curve from sorted ``ridge_scores`` to ``probabilities``.

    Labels are centred to -1/2 and 1/2, so an out-of-distribution text has a ridge score near 0.
    """

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full ``text`` is high quality, treating null as empty."""
        return apply_text_kernel(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        ridge_scores = (
            self.features(compute_text_statistics(texts)) * self.weights
        ).sum(axis=1)
        return pa.array(np.interp(ridge_scores, self.ridge_scores, self.probabilities))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 512,
    bandwidth: float = 5.0,
    l2_penalty: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Train on all documents with a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    ``bandwidth`` is the kernel bandwidth in standard deviations. Labels with a null id or quality
    are ignored, and multiple labels for one id are averaged. Documents are not deduplicated.
    With no examples every text scores 0.5; with a single class, every text scores as that class.
    """
    examples = materialize(_build_training_examples(docs, labels))
    n_statistics = len(STATISTICS)
    count, sums, sum_squares = summed(examples, _compute_moments, (3, n_statistics))
    means = sums / np.maximum(count, 1)
    variances = np.maximum(sum_squares / np.maximum(count, 1) - means**2, 0)
    # Floor the standard deviation so that a near-constant statistic cannot dominate the others.
    scales = bandwidth * np.maximum(np.sqrt(variances), 0.05)
    directions = np.random.default_rng(seed).standard_normal(
        (n_statistics, n_features // 2)
    )
    feature_map = FourierFeatures(means, directions / scales[:, None])
    feature_dim = 2 * directions.shape[1]

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        features = feature_map(_statistics_matrix(batch))
        return np.vstack(
            [features.T @ features, (batch["label"].to_numpy() - 0.5) @ features]
        )

    *gram, moment = summed(
        examples, compute_normal_equations, (feature_dim + 1, feature_dim)
    )
    inverse = np.linalg.pinv(gram + l2_penalty * np.eye(feature_dim), hermitian=True)
    weights = inverse @ moment

    def compute_score_histogram(batch: pa.RecordBatch) -> np.ndarray:
        features = feature_map(_statistics_matrix(batch))
        label = batch["label"].to_numpy()
        leverage = np.einsum("ij,ij->i", features @ inverse, features)
        loo_scores = (features @ weights - leverage * (label - 0.5)) / (1 - leverage)
        bins = np.rint(np.clip(loo_scores + 0.5, 0, 1) * _SCORE_STEPS).astype(np.int64)
        return np.array(
            [np.bincount(bins, weight, _SCORE_STEPS + 1) for weight in (None, label)]
        )

    counts, positives = summed(examples, compute_score_histogram, (2, _SCORE_STEPS + 1))
    bin_centres = np.linspace(-0.5, 0.5, _SCORE_STEPS + 1)
    return QualityModel(
        feature_map, weights, *fit_isotonic_regression(bin_centres, counts, positives)
    )


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` column, between 0 and 1, to ``docs``."""
    return docs.withColumn("score", model.score(col("text")))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` with a quality score of at least ``min_score``."""
    return docs.filter(model.score(col("text")) >= min_score)


def fit_isotonic_regression(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an increasing curve to the positive rate at ascending ``scores`` and return its knots.

    Uses the pool adjacent violators algorithm (PAVA); each pool becomes one knot.
    """
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, counts * scores, positives])[counts > 0]:
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, score_sums, positive_sums = np.transpose(pools or [[1, 0, 0.5]])
    return score_sums / sizes, positive_sums / sizes


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``statistics`` and ``label`` for each labelled document, without shuffling text."""

    def extract_statistics(texts: pa.Array) -> pa.Array:
        return as_lists(
            compute_text_statistics(texts).ravel(), np.full(len(texts), len(STATISTICS))
        )

    statistics = apply_text_kernel(extract_statistics, "array<double>", col("text"))
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    doc_statistics = docs.select("doc_id", statistics.alias("statistics"))
    return skew_safe_join(doc_statistics, mean_labels, ["doc_id"]).drop("doc_id")


def _statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return as_matrix(batch["statistics"], len(STATISTICS))


def _compute_moments(batch: pa.RecordBatch) -> np.ndarray:
    statistics = _statistics_matrix(batch)
    return np.array([(statistics**power).sum(axis=0) for power in range(3)])
