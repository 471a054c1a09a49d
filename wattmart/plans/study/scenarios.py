"""Sensitivity of the price regression results to imputed MW values."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.errors import ModelError
from wattmart.functions.columns import alias_columns, sum_or_zero
from wattmart.operators.fixed_effects import Panel
from wattmart.operators.regression import fit_panel
from wattmart.operators.reshape import union_all
from wattmart.plans.imputation.registry import valid_estimates
from wattmart.plans.layout import ANALYSIS_PANEL, AREA_MONTH_KEY, IMPUTATION_RUNS
from wattmart.plans.mart.panel import ensure_mart
from wattmart.plans.staging.operating import operating_facilities
from wattmart.plans.study.inference import hypothesis_test
from wattmart.plans.study.sample import (
    PRICE,
    REGRESSORS,
    SUPPLY_COLUMNS,
    compute_exposure_bounds,
    filter_priced_rows,
    regression_sample,
)
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import checkpoint_dataframe, records_to_dataframe

_SCENARIOS_AT_ONCE = 8


class ScenarioResult(NamedTuple):
    """Exposure coefficient test for one MW scenario; ``error`` holds the reason if it could not be run."""

    scenario: str
    scenario_mw: float
    nobs: int
    beta: float | None = None
    std_error: float | None = None
    p_one_sided: float | None = None
    reject_h0: bool = False
    delta_price: float | None = None
    error: str | None = None


def aggregate_mw_by_run(space: Workspace) -> DataFrame:
    """Sum MW by imputation ``run_id`` and area; reported MW has a null ``run_id``."""
    facilities = operating_facilities(space.input("facility_rows"))
    facilities = checkpoint_dataframe(
        facilities.select("facility_id", "area_id", "mw_high")
    )
    imputed_df = facilities.filter("mw_high IS NULL").join(
        valid_estimates(space), "facility_id"
    )
    grouped = union_all([facilities, imputed_df]).groupBy("run_id", "area_id")
    return checkpoint_dataframe(
        grouped.agg(F.sum(F.coalesce("mw_high", "mw_imputed")).alias("mw"))
    )


def compute_scenario_totals(
    mw_by_run: DataFrame, run_ids: Sequence[str | None]
) -> dict[str | None, float]:
    """Return total reported MW (keyed by None) and reported plus imputed MW for each given run with estimates."""
    filtered_df = mw_by_run.filter(
        mw_by_run.run_id.isNull() | mw_by_run.run_id.isin(*run_ids)
    )
    run_totals = dict(filtered_df.groupBy("run_id").agg(sum_or_zero("mw")).collect())
    reported_mw = run_totals.pop(None, 0.0)
    return {None: reported_mw} | {
        run_id: reported_mw + mw for run_id, mw in sorted(run_totals.items())
    }


def materialize_scenario_panel(
    panel: DataFrame, mw_by_run: DataFrame, columns: Mapping[str | None, str]
) -> DataFrame:
    """Materialize the priced rows partitioned by area, with one total MW column per run, named by ``columns``."""
    agg_exprs = {
        name: F.sum(
            F.when(
                mw_by_run.run_id.isNull() | (mw_by_run.run_id == run_id), mw_by_run.mw
            )
        )
        for run_id, name in columns.items()
    }
    # The fit needs the rows sorted by area anyway, and a sort-merge join sorts them before these columns are added.
    area_totals = (
        mw_by_run.groupBy("area_id").agg(*alias_columns(**agg_exprs)).hint("merge")
    )
    priced_df = (
        filter_priced_rows(panel)
        .select(*AREA_MONTH_KEY, PRICE, "res_sales_mkwh", *SUPPLY_COLUMNS)
        .drop("share_renew")
    )
    return (
        Panel(priced_df.join(area_totals, "area_id", "left"), *AREA_MONTH_KEY)
        .stored()
        .rows
    )


def run_scenario(
    space: Workspace, sample: Panel, name: str, scenario_mw: float
) -> ScenarioResult:
    """Fit the price model and run the hypothesis test for one scenario."""
    try:
        test = hypothesis_test(space, fit_panel(sample, PRICE, REGRESSORS))
    except ModelError as exc:
        return ScenarioResult(name, scenario_mw, sample.rows.count(), error=str(exc))
    test_fields = (
        test.nobs,
        test.beta,
        test.std_error,
        test.p_one_sided,
        test.reject_h0,
        test.delta_price,
    )
    return ScenarioResult(name, scenario_mw, *test_fields)


def run_scenarios(
    space: Workspace,
    panel: DataFrame,
    mw_by_run: DataFrame,
    totals: Mapping[str | None, float],
) -> dict[str | None, ScenarioResult]:
    """Prepare, fit and test a batch of scenarios, sharing a single scan and shuffle of the panel."""
    columns = {run_id: f"total_mw_{index}" for index, run_id in enumerate(totals)}
    scenario_panel = materialize_scenario_panel(panel, mw_by_run, columns)
    bounds = compute_exposure_bounds(scenario_panel, columns.values())

    def evaluate_run(
        run_id: str | None, column: str
    ) -> tuple[str | None, ScenarioResult]:
        # Building the sample needs no shuffle, so the partitioning by area is preserved.
        sample = checkpoint_dataframe(
            regression_sample(
                scenario_panel.withColumnRenamed(column, "total_mw"), bounds[column]
            )
        )
        return run_id, run_scenario(
            space,
            Panel(sample, *AREA_MONTH_KEY, is_arranged=True),
            _name(run_id),
            totals[run_id],
        )

    return dict(
        space.together(*(partial(evaluate_run, *entry) for entry in columns.items()))
    )


def imputation_sensitivity(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Run the hypothesis test for every registered imputation run, and for reported MW only.

    The registry is not modified. If the warehouse has no mart yet, it is built from the inputs first.
    """
    space = Workspace(spark, source_dir, run)
    mw_by_run, _ = space.together(
        lambda: aggregate_mw_by_run(space), lambda: ensure_mart(space)
    )
    run_ids = [
        None,
        *sorted(
            run_id
            for (run_id,) in space.read(IMPUTATION_RUNS).select("run_id").collect()
        ),
    ]
    panel, results = space.read(ANALYSIS_PANEL), {}
    for batch in batched(
        compute_scenario_totals(mw_by_run, run_ids).items(), _SCENARIOS_AT_ONCE
    ):
        results |= run_scenarios(space, panel, mw_by_run, dict(batch))
    # A run with no estimates has the same panel as the reported-only scenario, so reuse that result.
    scenarios = [
        results.get(run_id, results[None])._replace(scenario=_name(run_id))
        for run_id in run_ids
    ]
    return space.report(
        "imputation_sensitivity", records_to_dataframe(spark, scenarios)
    )


def _name(run_id: str | None) -> str:
    return "reported_only" if run_id is None else f"run:{run_id}"
