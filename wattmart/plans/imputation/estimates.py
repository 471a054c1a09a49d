"""Post-processing of raw MW predictions: capping, size banding and median fallback for unscored facilities."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.errors import ModelError
from wattmart.functions.columns import double_literal, first_match
from wattmart.functions.numbers import clipped, finite
from wattmart.operators.joins import join_lookup
from wattmart.operators.quantiles import group_medians, summarize_column
from wattmart.plans.imputation.features import landed_features
from wattmart.plans.imputation.registry import current_run, publish_run
from wattmart.plans.layout import IMPUTATION_RESULTS, IMPUTATION_RUNS
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import checkpoint_dataframe, run_concurrently

# Predictions are capped at CAP_MULTIPLIER times the CAP_QUANTILE quantile of reported MW.
CAP_MULTIPLIER = 1.5
CAP_QUANTILE = 0.995

# (label, inclusive upper bound in MW) for each size band, in rank order starting at 1.
SIZE_BANDS = (
    ("Unknown", 0),
    ("Small (0–10 MW)", 10),
    ("Medium (11–50 MW)", 50),
    ("Large (51–100 MW)", 100),
    ("Hyperscale (101–999 MW)", 999),
    ("Mega campus (>1,000 MW)", None),
)

SIZE_COLUMNS = ("facility_id", "is_train", "mw_high", "sizerank", "sizerank_numeric")

# Default run ID and timestamp for registering band-median estimates when the caller does not supply a run.
BASELINE_RUN = Run(
    run_id="00000000-0000-4000-8000-000000000001", clock=dt.datetime(2026, 8, 1)
)


def mw_cap(features_df: DataFrame) -> float | None:
    """Return the upper bound for predictions, or None if there are no training rows."""
    (upper_quantile,) = summarize_column(
        features_df.filter("is_train"), "mw_high", [CAP_QUANTILE]
    ).quantiles
    return None if upper_quantile is None else CAP_MULTIPLIER * upper_quantile


def cap_and_fill_predictions(predictions_df: DataFrame, cap: float | None) -> DataFrame:
    """Clip ``raw_pred`` to produce ``mw_pred``, and use it as ``mw_final`` only where no valid MW is reported."""
    capped_df = predictions_df.withColumns(
        {"mw_cap": double_literal(cap), "mw_pred": clipped("raw_pred", 0, cap)}
    )
    return capped_df.withColumn(
        "mw_final",
        F.when(capped_df.is_train, capped_df.mw_high).otherwise(capped_df.mw_pred),
    )


def with_size_bands(df: DataFrame) -> DataFrame:
    """Infer a size band from ``mw_final`` and use it to fill unknown source labels and ranks independently."""
    labels, upper_bounds = zip(*SIZE_BANDS)
    mw = F.zeroifnull("mw_final")
    rank = first_match(
        (mw <= max_mw, rank) for rank, max_mw in enumerate(upper_bounds[:-1], start=1)
    ).otherwise(len(upper_bounds))
    label = F.element_at(F.lit(list(labels)), rank)
    return df.withColumns(
        {
            "sizerank_inferred": label,
            "sizerank_numeric_inferred": rank,
            "sizerank_final": F.when(
                ~df.sizerank.ilike("%unknown%"), df.sizerank
            ).otherwise(label),
            "sizerank_numeric_final": F.when(
                df.sizerank_numeric != 1, df.sizerank_numeric
            ).otherwise(rank),
        }
    )


def with_median_fallback(banded_df: DataFrame) -> DataFrame:
    """Fill null ``mw_final`` with the size band's median reported MW, falling back to the overall median.

    Adds ``filled_by``. ``banded_df`` is scanned several times, so it should be cached or checkpointed.
    """
    if banded_df.filter("mw_final IS NULL").isEmpty():
        return banded_df.withColumn("filled_by", F.lit("model"))
    (overall_median,), band_medians_df = run_concurrently(
        banded_df.sparkSession,
        lambda: summarize_column(banded_df, "mw_high", [0.5]).quantiles,
        lambda: checkpoint_dataframe(
            group_medians(banded_df, "sizerank_final", "mw_high", "facility_id")
        ),
    )
    if overall_median is None:
        raise ModelError(
            "some facilities have no estimate, and none reports MW to take a median from"
        )
    is_scored = F.isnotnull("mw_final")
    fallback = F.coalesce("median", F.lit(overall_median))
    imputed_cols = {
        "mw_pred": F.when(is_scored, F.col("mw_pred")).otherwise(fallback),
        "mw_final": F.coalesce("mw_final", fallback),
        "filled_by": F.when(is_scored, "model")
        .when(F.isnotnull("median"), "band_median")
        .otherwise("overall_median"),
    }
    return (
        join_lookup(
            banded_df, band_medians_df, "sizerank_final", band_medians_df.count()
        )
        .withColumns(imputed_cols)
        .drop("median")
    )


def current_run_mw(workspace: Workspace) -> DataFrame:
    """Cap the current run's stored predictions and use them to fill missing MW for the landed facilities."""
    features_df, (run_id, _) = workspace.together(
        lambda: checkpoint_dataframe(landed_features(workspace).select(*SIZE_COLUMNS)),
        lambda: current_run(workspace),
    )
    predictions_df = workspace.read(IMPUTATION_RESULTS).filter(
        F.col("run_id") == run_id
    )
    predictions_df = predictions_df.select(
        "facility_id", finite("mw_pred").alias("raw_pred")
    )
    return cap_and_fill_predictions(
        features_df.join(predictions_df, "facility_id", "left"), mw_cap(features_df)
    )


def cap_and_fill_mw(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Cap outlier predictions based on an upper quantile of reported MW, and use them only where MW is missing."""
    return current_run_mw(Workspace(spark, source_dir, run)).drop(
        "sizerank", "sizerank_numeric"
    )


def reconcile_size_bands(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Assign size bands from final MW and fill the size labels and ranks that are unknown in the source."""
    facilities_df = current_run_mw(Workspace(spark, source_dir, run))
    sizes_df = facilities_df.select(
        "facility_id", "mw_final", "sizerank", "sizerank_numeric"
    )
    return with_size_bands(sizes_df)


def band_median_fallback(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Impute MW for unscored facilities with their size band's median, falling back to the overall median."""
    estimates_df = _estimates_with_fallback(Workspace(spark, source_dir, run))
    return estimates_df.select("facility_id", "sizerank_final", "mw_final", "filled_by")


def register_imputation_run(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Publish estimates with median fallback as the only current run, and return all runs with their result counts."""
    run = run or BASELINE_RUN
    workspace = Workspace(spark, source_dir, run)
    publish_run(
        workspace,
        _estimates_with_fallback(workspace).filter("mw_final >= 0"),
        "band_median",
        {"random_seed": run.seed},
        {},
    )
    result_counts_df = (
        workspace.read(IMPUTATION_RESULTS)
        .groupBy("run_id")
        .agg(F.count("*").alias("n_results"))
    )
    return (
        workspace.read(IMPUTATION_RUNS)
        .join(result_counts_df, "run_id", "left")
        .fillna({"n_results": 0})
    )


def _estimates_with_fallback(workspace: Workspace) -> DataFrame:
    return with_median_fallback(
        checkpoint_dataframe(with_size_bands(current_run_mw(workspace)))
    ).filter("NOT is_train")
