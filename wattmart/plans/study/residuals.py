"""Residual diagnostics for the price regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import double_literal, alias_columns
from wattmart.operators import diagnostics
from wattmart.operators.quantiles import summarize_column
from wattmart.plans.layout import AREA_MONTH_KEY
from wattmart.plans.study.inference import fit_panel_snapshot
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import checkpoint_dataframe

HISTOGRAM_BINS = 40
MAX_MONTHLY_LAG = 24


def monthly_means(residuals: DataFrame) -> DataFrame:
    """Average the residuals, fitted values and prices by month."""
    mean_exprs = {f"mean_{name}": F.avg(name) for name in ("resid", "fitted", "actual")}
    return residuals.groupBy("month_date").agg(
        *alias_columns(n_rows=F.count("*"), **mean_exprs)
    )


def monthly_acf(means: DataFrame) -> DataFrame:
    """Compute the autocorrelation of monthly means; it is null for residuals, as month effects zero their means."""
    return diagnostics.autocorrelation(
        means, "month_date", ["mean_resid", "mean_actual"], MAX_MONTHLY_LAG
    )


def spread_by_fitted(residuals: DataFrame) -> DataFrame:
    """Compute the residual mean and standard deviation in equal-width bins of the fitted value."""
    agg_exprs = {"resid_mean": F.avg("resid"), "resid_std": F.stddev_samp("resid")}
    return diagnostics.histogram(residuals, "fitted", HISTOGRAM_BINS, **agg_exprs)


def save_summary(space: Workspace, residuals: DataFrame) -> DataFrame:
    """Save the residual mean and standard deviation, with a summary of the per-area lag-1 autocorrelations."""
    agg_exprs = {
        "n_rows": F.count("*"),
        "total": F.sum("resid"),
        "squares": F.sum(F.col("resid") ** 2),
    }
    area_stats = checkpoint_dataframe(
        diagnostics.entity_lag_correlation(
            residuals, *AREA_MONTH_KEY, "resid", **agg_exprs
        )
    )
    lag1_summary = summarize_column(area_stats, "lag1_corr", [0.5])
    # Residuals have zero mean, so the one-pass variance formula loses no precision to cancellation.
    n, total, sum_of_squares = map(F.sum, agg_exprs)
    summary = area_stats.agg(
        (total / n).alias("resid_mean"),
        F.sqrt(F.try_divide(F.abs(sum_of_squares - total * total / n), n - 1)).alias(
            "resid_std"
        ),
        double_literal(lag1_summary.mean).alias("lag1_corr_mean"),
        double_literal(lag1_summary.quantiles[0]).alias("lag1_corr_median"),
        F.count("lag1_corr").alias("n_areas_with_corr"),
    )
    return space.note_row("residual_summary", summary)


def save_diagnostics(space: Workspace, residuals: DataFrame) -> None:
    """Snapshot the residuals, and save their summary and the data for each diagnostic plot."""
    snapshot = space.snapshot("residuals", residuals)
    space.together(
        lambda: save_summary(space, snapshot),
        lambda: space.report(
            "residual_histogram",
            diagnostics.histogram(snapshot, "resid", HISTOGRAM_BINS),
            "bin_no",
        ),
        lambda: space.report(
            "residuals_by_fitted", spread_by_fitted(snapshot), "bin_no"
        ),
        lambda: space.snapshot(
            "residual_normal_quantiles",
            diagnostics.normal_quantile_points(snapshot, "resid", AREA_MONTH_KEY),
        ),
        lambda: space.report(
            "monthly_autocorrelation",
            monthly_acf(
                space.report("monthly_means", monthly_means(snapshot), "month_date")
            ),
        ),
    )


def fitted_residuals(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Return the observed price, fitted value, fixed effects and residual for each sample row."""
    space = Workspace(spark, source_dir, run)
    return space.snapshot("residuals", fit_panel_snapshot(space).residuals())


def residual_summary(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Summarize residual dispersion and within-area lag-1 autocorrelation."""
    space = Workspace(spark, source_dir, run)
    return save_summary(space, fit_panel_snapshot(space).residuals())


def residual_histogram(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Count the residuals in equal-width bins."""
    residuals = checkpoint_dataframe(
        _compute_residuals(spark, source_dir, run).select("resid")
    )
    return diagnostics.histogram(residuals, "resid", HISTOGRAM_BINS)


def residuals_by_fitted(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Bin residuals by fitted value to show trends or heteroskedasticity without a scatter plot's overplotting."""
    return spread_by_fitted(
        checkpoint_dataframe(
            _compute_residuals(spark, source_dir, run).select("fitted", "resid")
        )
    )


def residual_normal_quantiles(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Return Q-Q plot points for all residuals, with a fitted line, to assess normality."""
    return diagnostics.normal_quantile_points(
        _compute_residuals(spark, source_dir, run), "resid", AREA_MONTH_KEY
    )


def monthly_residual_means(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Return monthly mean residuals and prices; as a sanity check on the fit, mean residuals should be zero."""
    return monthly_means(_compute_residuals(spark, source_dir, run))


def monthly_autocorrelation(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Compute the autocorrelation of monthly mean residuals and prices up to lag 24, with 95% confidence bands."""
    return monthly_acf(monthly_means(_compute_residuals(spark, source_dir, run)))


def area_residual_autocorrelation(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Compute the lag-1 residual autocorrelation for each area."""
    return diagnostics.entity_lag_correlation(
        _compute_residuals(spark, source_dir, run), *AREA_MONTH_KEY, "resid"
    )


def _compute_residuals(
    spark: SparkSession, source_dir: str, run: Run | None
) -> DataFrame:
    return fit_panel_snapshot(Workspace(spark, source_dir, run)).residuals()
