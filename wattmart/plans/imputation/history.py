"""Reports on stored imputation runs: prediction accuracy and reliance on imputed MW."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import alias_columns, sum_or_zero
from wattmart.operators.numbering import number_rows
from wattmart.operators.quantiles import summarize
from wattmart.operators.scoring import regression_metrics
from wattmart.plans.imputation.estimates import current_run_mw
from wattmart.plans.imputation.features import landed_features
from wattmart.plans.imputation.registry import valid_estimates
from wattmart.plans.layout import IMPUTATION_RUNS
from wattmart.plans.staging.operating import operating_facilities
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import (
    broadcast_if_small,
    checkpoint_dataframe,
    create_local_dataframe,
)


def score_stored_runs(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Evaluate each registered run against subsequently reported MW and flag the run with the lowest RMSE."""
    workspace = Workspace(spark, source_dir, run)
    reported_df = (
        landed_features(workspace).filter("is_train").select("facility_id", "mw_high")
    )
    evaluation_df = valid_estimates(workspace).join(reported_df, "facility_id")
    metrics_df = regression_metrics(
        evaluation_df, "run_id", actual="mw_high", predicted="mw_imputed"
    )
    scores_df = checkpoint_dataframe(
        workspace.read(IMPUTATION_RUNS)
        .select("run_id", "run_ts")
        .join(metrics_df, "run_id", "left")
    )
    # Round RMSE to 12 significant digits so that floating-point summation order cannot break a tie.
    sort_key = F.struct(
        F.format_string("%.11e", "rmse").cast("double"), "run_ts", "run_id"
    )
    best_run_id = (
        scores_df.filter("rmse IS NOT NULL").agg(F.min_by("run_id", sort_key)).scalar()
    )
    flagged_df = scores_df.fillna({"n": 0}).withColumn(
        "is_best", F.equal_null("run_id", best_run_id)
    )
    return flagged_df.select("run_id", "n", "rmse", "mae", "r2", "is_best")


def exposure_by_imputation_run(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Compute the imputed share of each area's data-center MW for every registered run."""
    workspace = Workspace(spark, source_dir, run)
    operating_df = operating_facilities(workspace.input("facility_rows"))
    facilities_df, (runs_df, n_runs) = workspace.together(
        lambda: checkpoint_dataframe(
            operating_df.select("facility_id", "area_id", "mw_high")
        ),
        lambda: number_rows(
            workspace.read(IMPUTATION_RUNS).select("run_id"), ["run_id"], "run_no"
        ),
    )
    reported_df = facilities_df.groupBy("area_id").agg(
        *alias_columns(
            facilities=F.count("*"),
            reported_count=F.count("mw_high"),
            reported_mw=sum_or_zero("mw_high"),
        )
    )
    imputed_df = (
        facilities_df.filter("mw_high IS NULL")
        .join(valid_estimates(workspace), "facility_id")
        .groupBy("run_id", "area_id")
        .agg(*alias_columns(imputed_count=F.count("*"), imputed_mw=F.sum("mw_imputed")))
    )
    # Explode each area's totals by run number instead of cross joining, so neither side has to be small.
    area_runs_df = (
        reported_df.withColumn(
            "run_no", F.explode(F.sequence(F.lit(1), F.lit(max(n_runs, 1))))
        )
        .join(broadcast_if_small(runs_df), "run_no")
        .join(imputed_df, ["run_id", "area_id"], "left")
        .fillna(0, ["imputed_count", "imputed_mw"])
    )
    total_mw = area_runs_df.reported_mw + area_runs_df.imputed_mw
    return area_runs_df.select(
        "run_id",
        "area_id",
        "reported_count",
        "reported_mw",
        "imputed_count",
        "imputed_mw",
        (
            area_runs_df.facilities
            - area_runs_df.reported_count
            - area_runs_df.imputed_count
        ).alias("unresolved_count"),
        total_mw.alias("total_mw"),
        F.try_divide(area_runs_df.imputed_mw, total_mw).alias("imputed_share"),
    )


def describe_imputed_mw(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Return summary statistics for reported, predicted and final MW in the current run."""
    workspace = Workspace(spark, source_dir, run)
    facilities_df = checkpoint_dataframe(
        current_run_mw(workspace).select("mw_high", "mw_pred", "mw_final")
    )
    summaries = summarize(
        facilities_df,
        {name: name for name in facilities_df.columns},
        [0.5, 0.9, 0.95, 0.99],
    )
    return create_local_dataframe(
        spark,
        (
            (name, summary.n, *summary.distribution)
            for name, summary in summaries.items()
        ),
        """measure string, n bigint, mean double, std double, min_value double,
           p50 double, p90 double, p95 double, p99 double, max_value double""",
    )
