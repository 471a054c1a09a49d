"""Gradient-boosted regression trees on MLlib, with best-iteration selection and out-of-fold scoring."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmart.operators.encoding import (
    FeatureSpec,
    Encoder,
    OneHotFeatureEncoder,
    MeanTargetEncoder,
)
from wattmart.operators.reshape import union_all
from wattmart.operators.sampling import assign_fold
from wattmart.runtime import checkpoint_dataframe, run_concurrently

# For each level of each tree, every task deserializes the latest trees and sends a histogram per node. Smaller
# partitions do not justify that overhead.
_MIN_ROWS_PER_TASK = 100_000


class Scorer(Protocol):
    """A fitted model."""

    n_trees: int

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``score`` column, on the same scale as the label."""


@dataclass(frozen=True)
class BoostedModel:
    """A fitted tree ensemble and the feature encoder used to train it."""

    encoder: Encoder
    trees: GBTRegressionModel

    @property
    def n_trees(self) -> int:
        return self.trees.getNumTrees

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``score`` column."""
        return self.trees.transform(self.encoder.encode(df)).drop("features")


class _EmptyEnsemble:
    """Predicts zero. Used when there is no training data, as when a tiny dataset falls entirely in the held-out fold."""

    n_trees = 0

    def score(self, df: DataFrame) -> DataFrame:
        return df.withColumn("score", F.lit(0.0))


@dataclass(frozen=True)
class Booster:
    """Hyperparameters for gradient boosting with squared loss.

    The first tree is the initial estimate. Each later tree is fitted to the residuals of the preceding trees and
    scaled by ``learning_rate``. Every level of every tree takes a pass over the data, so training time is linear in
    ``rounds``. Categorical features are one-hot encoded if ``indicators`` is set, and mean target encoded otherwise.

    If ``validation_parts`` is set, ``1 / validation_parts`` of the training rows are held out to find the round with
    the lowest error. The model is then refitted on all training rows for that many rounds.
    """

    name: str
    depth: int
    indicators: bool
    validation_parts: int | None = None
    rounds: int = 20
    learning_rate: float = 0.05
    min_leaf_rows: int = 10
    bins: int = 64

    def fit(
        self,
        train_df: DataFrame,
        design: FeatureSpec,
        seed: int,
        n_trees: int | None = None,
    ) -> Scorer:
        """Fit the encoder and the trees on ``train_df`` only; ``n_trees`` overrides the number of rounds."""
        if not (n_rows := train_df.count()):
            return _EmptyEnsemble()
        return self._boost(
            train_df,
            n_rows,
            design,
            seed,
            n_trees or self._best_round(train_df, n_rows, design, seed),
        )

    def _best_round(
        self, train_df: DataFrame, n_rows: int, design: FeatureSpec, seed: int
    ) -> int:
        """Select the number of trees, falling back to ``rounds`` if validation is disabled or either split is empty."""
        if not self.validation_parts:
            return self.rounds
        is_holdout = assign_fold(design.key, self.validation_parts, seed + 1) == 0
        if not 0 < (n_holdout := train_df.filter(is_holdout).count()) < n_rows:
            return self.rounds
        model = self._boost(
            train_df.filter(~is_holdout), n_rows - n_holdout, design, seed, self.rounds
        )
        errors = model.trees.evaluateEachIteration(
            model.encoder.encode(train_df.filter(is_holdout)), "squared"
        )
        return int(np.argmin(errors)) + 1

    def _boost(
        self,
        train_df: DataFrame,
        n_rows: int,
        design: FeatureSpec,
        seed: int,
        rounds: int,
    ) -> BoostedModel:
        if self.indicators:
            # A tree cannot split on a one-hot category that has fewer rows than the minimum leaf size.
            encoder = OneHotFeatureEncoder(train_df, design, self.min_leaf_rows)
        else:
            encoder = MeanTargetEncoder(train_df, design)
        encoded_df = encoder.encode(train_df, is_training=True).select(
            "features", design.label
        )
        regressor = GBTRegressor(
            labelCol=design.label,
            predictionCol="score",
            maxIter=rounds,
            maxDepth=self.depth,
            # MLlib fits each tree to the gradient of the squared error, which is twice the residual.
            stepSize=self.learning_rate / 2,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            seed=seed,
        )
        # Checkpoint before coalescing so that encoding still runs at full parallelism.
        return BoostedModel(
            encoder,
            regressor.fit(
                checkpoint_dataframe(encoded_df).coalesce(
                    math.ceil(n_rows / _MIN_ROWS_PER_TASK)
                )
            ),
        )


def cross_validate(
    df: DataFrame, n_folds: int, fit: Callable[[DataFrame], Scorer]
) -> tuple[DataFrame, list[Scorer]]:
    """Score each ``fold`` with a model fitted on the other folds, and return the scored rows and the models."""

    def fit_and_score_fold(fold: int) -> tuple[DataFrame, Scorer]:
        model = fit(df.filter(df.fold != fold))
        # Checkpoint each fold so that downstream tasks are not serialized with the trees of all folds.
        return checkpoint_dataframe(model.score(df.filter(df.fold == fold))), model

    scored, models = zip(
        *run_concurrently(
            df.sparkSession,
            *(partial(fit_and_score_fold, fold) for fold in range(n_folds)),
        )
    )
    return union_all(scored), list(models)
