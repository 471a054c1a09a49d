"""A quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel, so fitting reduces to one set of normal
equations, summed across partitions. Isotonic regression on the leave-one-out scores then maps each ridge score to the
fraction of documents with that score that are high quality.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.llm.distributed import sum_over_partitions
from wattmart.llm.documents import labelled_sample
from wattmart.llm.text_statistics import STATISTICS, text_statistics
from wattmart.llm.texts import apply_text_udf
from wattmart.runtime import checkpoint_dataframe

_ROWS_PER_TASK = 20_000
# Bin centres for the ridge score histogram; out-of-range scores fall into the first or last bin.
_SCORE_BINS = np.linspace(-0.5, 1.5, 1001)


@dataclass(frozen=True)
class RandomFourierFeatures:
    """Random features whose inner products approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return a cosine and a sine feature per frequency, plus a final column of ones for the intercept."""
        angles = (statistics - self.centre) / self.scale @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            self.frequencies.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights on Fourier features, and the monotonic calibration curve that maps scores to probabilities."""

    features: RandomFourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def probability(self, text: Column) -> Column:
        """Return the probability, from 0 to 1, that the full text is high quality; null text is treated as empty."""

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            scores = self.features(text_statistics(texts)) @ self.weights
            return pa.array(
                np.interp(scores, self.knots, self.probabilities).clip(0, 1)
            )

        return apply_text_udf(predict_probabilities, text, "double")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for every row, including rows with null or duplicate ids."""
        return docs.select("doc_id", self.probability(F.col("text")).alias("score"))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns; requires no shuffle."""
        return docs.filter(self.probability(F.col("text")) >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    n_frequencies: int = 256,
    bandwidth: float = 1.0,
    ridge_penalty: float = 0.1,
    max_labelled: int = 200_000,
    seed: int = 42,
) -> QualityModel:
    """Fit a text-only classifier for the 0/1 ``label_col`` of ``labels``, on at most ``max_labelled`` documents.

    ``bandwidth`` is the kernel width, in standard deviations per statistic. Null labels are ignored, and an id with
    multiple labels takes the maximum. If all labels are equal, so are all scores; with no labelled documents, every
    text scores 0.5.
    """
    n_statistics = len(STATISTICS)
    sample = labelled_sample(docs, labels, [label_col], max_labelled, seed)
    statistics = apply_text_udf(
        lambda texts: pa.array(list(text_statistics(texts))),
        F.col("text"),
        "array<double>",
    )
    train_df = checkpoint_dataframe(
        sample.select(
            F.concat(statistics, F.col("labels").cast("array<double>")).alias("row")
        )
    )
    n_samples = train_df.count()
    train_df = train_df.coalesce(max(math.ceil(n_samples / _ROWS_PER_TASK), 1))

    def unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        values = batch["row"].flatten().to_numpy().reshape(-1, n_statistics + 1)
        return values[:, :-1], values[:, -1]

    def compute_moment_sums(batch: pa.RecordBatch) -> np.ndarray:
        return np.stack(
            [(unpack_batch(batch)[0] ** power).sum(axis=0) for power in (1, 2)]
        )

    mean, mean_square = sum_over_partitions(
        train_df, compute_moment_sums, (2, n_statistics)
    ) / max(n_samples, 1)
    frequencies = np.random.default_rng(seed).normal(
        size=(n_statistics, n_frequencies)
    ) / (bandwidth * math.sqrt(n_statistics))
    # Floor the variance so that a statistic that is nearly constant in the training set cannot dominate the kernel.
    features = RandomFourierFeatures(
        mean, np.sqrt((mean_square - mean**2).clip(min=0.05**2)), frequencies
    )
    n_features = 2 * n_frequencies + 1
    if not n_samples:
        return QualityModel(
            features, np.zeros(n_features), np.zeros(1), np.full(1, 0.5)
        )

    def build_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        inputs, targets = unpack_batch(batch)
        design = features(inputs)
        return design.T @ np.column_stack([design, targets])

    equations = sum_over_partitions(
        train_df, build_normal_equations, (n_features, n_features + 1)
    )
    # Avoid ``inv``: OpenBLAS's threaded LU can hang after a fork, and this process has forked to launch the JVM.
    inverse = np.linalg.pinv(
        equations[:, :-1] + ridge_penalty * np.eye(n_features), hermitian=True
    )
    weights = inverse @ equations[:, -1]

    def build_score_histograms(batch: pa.RecordBatch) -> np.ndarray:
        inputs, targets = unpack_batch(batch)
        design = features(inputs)
        leverage = (design @ inverse * design).sum(axis=1)
        leave_one_out_scores = (design @ weights - leverage * targets) / (1 - leverage)
        bins = np.searchsorted(
            (_SCORE_BINS[1:] + _SCORE_BINS[:-1]) / 2, leave_one_out_scores
        )
        return np.stack(
            [
                np.bincount(bins, sample_weights, len(_SCORE_BINS))
                for sample_weights in (None, targets)
            ]
        )

    totals, positives = sum_over_partitions(
        train_df, build_score_histograms, (2, len(_SCORE_BINS))
    )
    return QualityModel(
        features, weights, *fit_isotonic_curve(_SCORE_BINS, totals, positives)
    )


def fit_isotonic_curve(
    scores: np.ndarray, totals: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an increasing curve by pooling adjacent violators (PAVA); return each pool's mean score and positive rate."""
    pools = []
    for pool in np.column_stack([totals, positives, scores * totals])[totals > 0]:
        pools.append(pool)
        while (
            len(pools) > 1
            and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]
        ):
            pools.append(pools.pop() + pools.pop())
    pool_sizes, positive_counts, score_sums = np.transpose(pools)
    return score_sums / pool_sizes, positive_counts / pool_sizes
