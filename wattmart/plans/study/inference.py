"""Estimation and inference for the price regression with area and month fixed effects."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.errors import ModelError
from wattmart.operators.covariance import SandwichCovariance
from wattmart.operators.fixed_effects import Panel, estimate_effects
from wattmart.operators.quantiles import summarize_column
from wattmart.operators.regression import Estimator, PanelFit, fit_panel
from wattmart.plans.layout import AREA_MONTH_KEY
from wattmart.plans.study.sample import (
    WINSORIZED_EXPOSURE,
    PRICE,
    REGRESSORS,
    check_model_inputs,
    check_sample,
    regression_sample,
    save_sample,
)
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import create_local_dataframe, records_to_dataframe

ALPHA = 0.05
HYPOTHESIS = "More data-center load goes with higher prices (beta > 0), against the null of beta <= 0"

SANDWICH_ESTIMATORS: dict[str, Estimator] = {
    "robust": SandwichCovariance.robust,
    "cluster_area": SandwichCovariance.clustered_by_entity,
    "cluster_area_month": SandwichCovariance.clustered_two_ways,
}
KERNEL_ESTIMATOR = partial(SandwichCovariance.kernel, bandwidth=6)

_COVARIANCE_COLUMNS = "param_a string, param_b string, covariance double"


class HypothesisTest(NamedTuple):
    """Test result for the exposure coefficient, with the implied price change over exposure's interquartile range."""

    param: str
    alpha: float
    beta: float
    std_error: float | None
    t_stat: float | None
    p_two_sided: float | None
    p_one_sided: float | None
    reject_h0: bool
    nobs: int
    areas: int
    months: int
    exposure_p25: float
    exposure_p75: float
    exposure_delta: float
    delta_price: float
    delta_price_low: float | None
    delta_price_high: float | None


class SensitivityResult(NamedTuple):
    """Exposure coefficient test under one covariance estimator; ``error`` holds the reason if it could not be run."""

    spec: str
    beta: float | None
    std_err: float | None
    p_value_two_sided: float | None
    nobs: int
    error: str | None


def fit_prices(sample: DataFrame) -> PanelFit:
    """Regress the residential price on exposure and the supply controls, with area and month fixed effects."""
    return fit_panel(Panel(sample, *AREA_MONTH_KEY), PRICE, REGRESSORS)


def fit_panel_snapshot(space: Workspace) -> PanelFit:
    """Fit the price model to the study panel snapshot."""
    return fit_prices(regression_sample(space.input("study_panel")))


def coefficient_table(spark: SparkSession, fit: PanelFit) -> DataFrame:
    """Return the coefficient estimates, with inference based on standard errors clustered by area and month."""
    return records_to_dataframe(spark, list(fit.coefficients().values()))


def fit_with_evidence(space: Workspace, panel: DataFrame) -> tuple[PanelFit, DataFrame]:
    """Validate the panel and its sample, snapshot and fit the sample, and return the fit and saved coefficients.

    Validation runs concurrently with the fit. In strict mode, a failure aborts the job before coefficients are saved.
    """

    def fit_and_infer(sample: Panel) -> tuple[PanelFit, DataFrame]:
        fit = fit_panel(sample, PRICE, REGRESSORS)
        return fit, coefficient_table(space.spark, fit)

    def snapshot_and_fit() -> tuple[PanelFit, DataFrame]:
        sample = Panel(regression_sample(panel), *AREA_MONTH_KEY).stored()
        return space.together(
            lambda: check_sample(space, panel, sample.rows),
            lambda: save_sample(space, sample.rows),
            lambda: fit_and_infer(sample),
        )[-1]

    _, (fit, coefficients) = space.together(
        lambda: check_model_inputs(space, panel), snapshot_and_fit
    )
    space.note(
        "design",
        {
            "regressors": fit.regressors,
            "dropped_as_absorbed": fit.dropped,
            "df": fit.df,
        },
    )
    return fit, space.report("coefficients", coefficients)


def hypothesis_test(space: Workspace, fit: PanelFit) -> HypothesisTest:
    """Run a one-sided test of the exposure coefficient, and scale the estimate by exposure's interquartile range."""
    if WINSORIZED_EXPOSURE in fit.dropped:
        raise ModelError(
            "the area and month effects absorb the exposure, so there is nothing to test"
        )
    coefficients, (p25, p75) = space.together(
        fit.coefficients,
        lambda: summarize_column(
            fit.effects.panel.rows, WINSORIZED_EXPOSURE, [0.25, 0.75]
        ).quantiles,
    )
    beta = coefficients[WINSORIZED_EXPOSURE]
    iqr = p75 - p25
    has_std_err = beta.std_err is not None
    return HypothesisTest(
        param=beta.param,
        alpha=ALPHA,
        beta=beta.coef,
        std_error=beta.std_err,
        t_stat=beta.t_stat,
        p_two_sided=beta.p_value,
        p_one_sided=beta.p_above_zero,
        reject_h0=has_std_err and beta.coef > 0 and beta.p_above_zero < ALPHA,
        nobs=fit.effects.n_rows,
        areas=fit.effects.n_entities,
        months=fit.effects.n_periods,
        exposure_p25=p25,
        exposure_p75=p75,
        exposure_delta=iqr,
        delta_price=beta.coef * iqr,
        delta_price_low=beta.ci_95_low * iqr if has_std_err else None,
        delta_price_high=beta.ci_95_high * iqr if has_std_err else None,
    )


def save_hypothesis_test(space: Workspace, fit: PanelFit) -> HypothesisTest:
    """Test the exposure coefficient, and save the result with the hypothesis."""
    test = hypothesis_test(space, fit)
    space.note("hypothesis_test", {"hypothesis": HYPOTHESIS, **test._asdict()})
    return test


def save_sensitivity(space: Workspace, fit: PanelFit) -> DataFrame:
    """Save one exposure coefficient test per covariance estimator, recording any failure reason in ``error``."""

    def evaluate_estimator(spec: str, estimator: Estimator) -> SensitivityResult:
        if WINSORIZED_EXPOSURE in fit.dropped:
            return SensitivityResult(
                spec,
                None,
                None,
                None,
                fit.effects.n_rows,
                "the effects absorb the exposure",
            )
        beta = fit.coefficients(estimator)[WINSORIZED_EXPOSURE]
        error = None
        if beta.std_err is None:
            error = (
                "the variance is not positive"
                if fit.df > 0
                else "no degrees of freedom are left"
            )
        return SensitivityResult(
            spec, beta.coef, beta.std_err, beta.p_value, fit.effects.n_rows, error
        )

    rows = [
        evaluate_estimator(spec, estimator)
        for spec, estimator in {
            **SANDWICH_ESTIMATORS,
            "kernel_bartlett_bw6": KERNEL_ESTIMATOR,
        }.items()
    ]
    return space.report(
        "covariance_sensitivity", records_to_dataframe(space.spark, rows)
    )


def fit_statistics(spark: SparkSession, fit: PanelFit) -> DataFrame:
    """Return a single row with the panel dimensions and goodness-of-fit statistics."""
    statistics = records_to_dataframe(spark, [fit.statistics()])
    renames = {"entities": "areas", "periods": "months"}
    for stat in ("min", "mean", "max"):
        renames |= {
            f"entity_rows_{stat}": f"area_rows_{stat}",
            f"period_rows_{stat}": f"month_rows_{stat}",
        }
    return statistics.withColumnsRenamed(renames)


def fit_price_regression(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Regress price on data-center load and supply controls, with standard errors clustered by area and month."""
    space = Workspace(spark, source_dir, run)
    panel = space.input("study_panel")
    (_, coefficients), _ = space.together(
        lambda: fit_with_evidence(space, panel),
        lambda: space.snapshot("study_panel", panel),
    )
    return coefficients


def exposure_hypothesis_test(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Test whether data-center load is associated with higher prices, and report the interquartile effect size."""
    space = Workspace(spark, source_dir, run)
    return records_to_dataframe(
        spark, [save_hypothesis_test(space, fit_panel_snapshot(space))]
    )


def covariance_sensitivity(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Compare inference on the exposure coefficient across four covariance estimators."""
    space = Workspace(spark, source_dir, run)
    return save_sensitivity(space, fit_panel_snapshot(space))


def sandwich_covariances(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Estimate the robust, area-clustered and two-way (area and month) clustered coefficient covariances."""
    fit = fit_panel_snapshot(Workspace(spark, source_dir, run))
    rows = (
        (spec, *entry)
        for spec, estimator in SANDWICH_ESTIMATORS.items()
        for entry in _covariance_entries(fit, estimator)
    )
    return create_local_dataframe(spark, rows, f"spec string, {_COVARIANCE_COLUMNS}")


def kernel_covariance(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Estimate a coefficient covariance that is robust to cross-sectional and serial correlation in the errors."""
    fit = fit_panel_snapshot(Workspace(spark, source_dir, run))
    return create_local_dataframe(
        spark, _covariance_entries(fit, KERNEL_ESTIMATOR), _COVARIANCE_COLUMNS
    )


def regression_fit_statistics(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Return the panel dimensions and the within-area, between-area and overall goodness of fit."""
    return fit_statistics(spark, fit_panel_snapshot(Workspace(spark, source_dir, run)))


def regression_joint_tests(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Test the joint significance of the slopes, and of the area and month fixed effects."""
    return records_to_dataframe(
        spark, fit_panel_snapshot(Workspace(spark, source_dir, run)).joint_tests()
    )


def absorb_two_way_effects(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Remove area and month fixed effects from every model variable, preserving its grand mean."""
    sample = regression_sample(
        Workspace(spark, source_dir, run).input("study_panel")
    ).select(*AREA_MONTH_KEY, PRICE, *REGRESSORS)
    effects = estimate_effects(Panel(sample, *AREA_MONTH_KEY), [PRICE, *REGRESSORS])
    return effects.absorbed() if effects else sample


def find_absorbed_regressors(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Flag the candidate regressors fully absorbed by the fixed effects, and check the rest for collinearity."""
    space = Workspace(spark, source_dir, run)
    extra_columns = {
        "total_mw": F.zeroifnull("total_mw"),
        "dc_count": F.zeroifnull("dc_count"),
        "year": F.year("month_date"),
    }
    candidates = [*REGRESSORS, *extra_columns]
    sample = regression_sample(space.input("study_panel"), **extra_columns)
    effects = estimate_effects(Panel(sample, *AREA_MONTH_KEY), candidates)
    sums_of_squares = {
        name: effects.sums_of_squares(name) if effects else (0.0, 0.0)
        for name in candidates
    }

    remaining = [name for name, (_, rss) in sums_of_squares.items() if rss]
    are_collinear = bool(remaining) and effects.are_collinear(remaining)
    space.note(
        "candidate_regressors", {"remaining": remaining, "collinear": are_collinear}
    )
    if are_collinear and space.run.strict:
        raise ModelError(
            f"the candidates that are not absorbed are collinear: {', '.join(remaining)}"
        )
    schema = "regressor string, total_ss double, residual_ss double, absorbed boolean"
    return create_local_dataframe(
        spark,
        ((name, tss, rss, not rss) for name, (tss, rss) in sums_of_squares.items()),
        schema,
    )


def _covariance_entries(
    fit: PanelFit, estimator: Estimator
) -> Iterator[tuple[str, str, float | None]]:
    matrix = fit.covariance(estimator)
    for i, param_a in enumerate(fit.params):
        for j, param_b in enumerate(fit.params):
            yield param_a, param_b, None if matrix is None else float(matrix[i, j])
