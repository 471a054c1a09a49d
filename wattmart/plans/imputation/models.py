"""Select between two gradient-boosted tree models of facility MW by cross-validation and publish the best one."""

import logging
import statistics
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.errors import ModelError
from wattmart.operators.boosting import Booster, cross_validate
from wattmart.operators.scoring import regression_metrics
from wattmart.plans.imputation import estimates
from wattmart.plans.imputation.features import (
    DESIGN,
    FOLDS,
    landed_features,
    training_rows,
)
from wattmart.plans.imputation.registry import publish_run
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import (
    checkpoint_dataframe,
    run_concurrently,
    create_local_dataframe,
)

log = logging.getLogger(__name__)

CATEGORICAL = Booster(
    "boost_categorical", depth=8, indicators=False, validation_parts=5
)
ONE_HOT = Booster("boost_one_hot", depth=6, indicators=True)

# Ties are broken in favor of the earlier candidate.
CANDIDATES = (CATEGORICAL, ONE_HOT)


class CandidateResult(NamedTuple):
    """A candidate's out-of-fold metrics on the MW scale, pooled over all folds, and its median tree count.

    The metrics and tree count are None if fitting failed.
    """

    algorithm: str
    n: int
    rmse: float | None = None
    mae: float | None = None
    r2: float | None = None
    n_trees: int | None = None


def candidates_with_rounds(rounds: int) -> list[Booster]:
    """Return copies of both candidates with the given number of boosting rounds."""
    return [replace(candidate, rounds=rounds) for candidate in CANDIDATES]


def predict_out_of_fold_mw(
    features: DataFrame, booster: Booster, seed: int
) -> tuple[DataFrame, int]:
    """Return out-of-fold MW predictions for the training facilities and the median tree count across folds."""
    fit = partial(booster.fit, design=DESIGN, seed=seed)
    scored, models = cross_validate(training_rows(features, seed), FOLDS, fit)
    predictions = scored.select(
        "facility_id", "fold", "mw_high", F.expm1("score").alias("mw_pred")
    )
    return predictions, statistics.median_high(model.n_trees for model in models)


def compare_candidates(
    features: DataFrame, candidates: Sequence[Booster], seed: int
) -> tuple[list[CandidateResult], CandidateResult]:
    """Cross-validate the candidates on the same folds; return all results and the one with the lowest RMSE."""
    n_train = _require_training_size(features)

    def evaluate_candidate(booster: Booster) -> CandidateResult:
        try:
            predictions, n_trees = predict_out_of_fold_mw(features, booster, seed)
        except (Py4JJavaError, PySparkException):
            log.exception("%s could not be fitted and is passed over", booster.name)
            return CandidateResult(booster.name, n_train)
        tagged_df = predictions.withColumn("algorithm", F.lit(booster.name))
        return CandidateResult(
            *regression_metrics(tagged_df, "algorithm", "mw_high", "mw_pred").first(),
            n_trees,
        )

    results = run_concurrently(
        features.sparkSession,
        *(partial(evaluate_candidate, booster) for booster in candidates),
    )
    successful = [result for result in results if result.rmse is not None]
    if not successful:
        raise ModelError("no candidate model could be fitted")
    return results, min(successful, key=lambda result: result.rmse)


def train_and_publish(
    workspace: Workspace,
    features: DataFrame,
    candidates: Sequence[Booster] = CANDIDATES,
) -> DataFrame:
    """Refit the best candidate on all training rows, predict MW for every facility and publish the run."""
    seed, features = workspace.run.seed, checkpoint_dataframe(features)
    (results, best_result), cap = workspace.together(
        lambda: compare_candidates(features, candidates, seed),
        lambda: estimates.mw_cap(features),
    )
    best_booster = candidates[results.index(best_result)]
    predictions = best_booster.fit(
        features.filter("is_train"), DESIGN, seed, best_result.n_trees
    ).score(features)
    predictions = predictions.select(
        *estimates.SIZE_COLUMNS, F.expm1("score").alias("raw_pred")
    )
    banded_df = checkpoint_dataframe(
        estimates.with_size_bands(estimates.cap_and_fill_predictions(predictions, cap))
    )
    imputed_df = estimates.with_median_fallback(banded_df)

    params = {
        "random_seed": seed,
        "depth": best_booster.depth,
        "learning_rate": best_booster.learning_rate,
        "n_trees": best_result.n_trees,
        "numeric_features": DESIGN.numeric,
        "categorical_features": DESIGN.categorical,
        "label": "ln(1 + mw_high)",
        "mw_cap": cap,
    }
    metrics = {"rmse": best_result.rmse, "mae": best_result.mae, "r2": best_result.r2}
    workspace.note(
        "imputation_trials", {result.algorithm: result._asdict() for result in results}
    )
    publish_run(
        workspace, imputed_df.filter("NOT is_train"), best_booster.name, params, metrics
    )
    return imputed_df


def boost_categorical_out_of_fold(
    spark: SparkSession,
    source_dir: str,
    run: Run | None = None,
    rounds: int = Booster.rounds,
) -> DataFrame:
    """Cross-validate boosted trees that use categories without one-hot encoding, for at most ``rounds`` rounds."""
    return _predict_landed_out_of_fold(
        Workspace(spark, source_dir, run), replace(CATEGORICAL, rounds=rounds)
    )


def boost_one_hot_out_of_fold(
    spark: SparkSession,
    source_dir: str,
    run: Run | None = None,
    rounds: int = Booster.rounds,
) -> DataFrame:
    """Cross-validate ``rounds`` rounds of boosted trees on median-imputed numeric and one-hot encoded features."""
    return _predict_landed_out_of_fold(
        Workspace(spark, source_dir, run), replace(ONE_HOT, rounds=rounds)
    )


def select_imputation_model(
    spark: SparkSession,
    source_dir: str,
    run: Run | None = None,
    rounds: int = Booster.rounds,
) -> DataFrame:
    """Compare both candidates on the same folds and flag the one with the lowest RMSE in MW."""
    workspace = Workspace(spark, source_dir, run)
    results, best_result = compare_candidates(
        checkpoint_dataframe(landed_features(workspace)),
        candidates_with_rounds(rounds),
        workspace.run.seed,
    )
    rows = (
        (
            result.algorithm,
            result.n,
            result.rmse,
            result.mae,
            result.r2,
            result is best_result,
        )
        for result in results
    )
    return create_local_dataframe(
        spark,
        rows,
        "algorithm string, n bigint, rmse double, mae double, r2 double, is_best boolean",
    )


def impute_facility_mw(
    spark: SparkSession,
    source_dir: str,
    run: Run | None = None,
    rounds: int = Booster.rounds,
) -> DataFrame:
    """Impute missing facility MW with the best model and publish the estimates as the current run.

    Increasing ``rounds`` improves the estimates somewhat, at a proportional cost in runtime.
    """
    workspace = Workspace(spark, source_dir, run)
    return train_and_publish(
        workspace, landed_features(workspace), candidates_with_rounds(rounds)
    ).select(
        "facility_id",
        "mw_high",
        (~F.col("is_train")).alias("was_imputed"),
        "mw_cap",
        "mw_pred",
        "mw_final",
        "sizerank_final",
        "sizerank_numeric_final",
    )


def _predict_landed_out_of_fold(workspace: Workspace, booster: Booster) -> DataFrame:
    features = checkpoint_dataframe(landed_features(workspace).filter("is_train"))
    _require_training_size(features)
    predictions, _ = predict_out_of_fold_mw(features, booster, workspace.run.seed)
    return predictions


def _require_training_size(features: DataFrame) -> int:
    """Return the training row count, raising ``ModelError`` if there are fewer rows than folds."""
    n_train = features.filter("is_train").count()
    if n_train < FOLDS:
        raise ModelError(
            f"only {n_train} facilities report their MW; training needs at least {FOLDS}"
        )
    return n_train
