"""End-to-end study pipeline, from source ingestion to the final report.

Each completed stage writes a marker to the run directory. A job restarted with the same output directory and run
id skips the completed stages and reruns the interrupted one. Every stage is safe to rerun.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.errors import WattmartError
from wattmart.operators.boosting import Booster
from wattmart.operators.regression import PanelFit
from wattmart.plans import layout
from wattmart.plans.imputation.features import facility_features
from wattmart.plans.imputation.models import candidates_with_rounds, train_and_publish
from wattmart.plans.imputation.registry import current_estimates
from wattmart.plans.ingest.checked import ingest_sources
from wattmart.plans.ingest.raw import SOURCES
from wattmart.plans.mart.gate import check_mart
from wattmart.plans.mart.panel import refresh_from_inputs, refresh_mart
from wattmart.plans.study import inference
from wattmart.plans.study.report import render_study_report
from wattmart.plans.study.residuals import save_diagnostics
from wattmart.plans.study.sample import save_descriptive_stats
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import records_to_dataframe

STAGES = ("ingest", "impute", "mart", "models")


class StudyResult(NamedTuple):
    """Record counts and hypothesis test results for a study run."""

    imputed_facilities: int
    panel_rows: int
    nobs: int
    areas: int
    months: int
    beta: float
    std_error: float | None
    p_one_sided: float | None
    reject_h0: bool


def validate_and_fit(space: Workspace) -> tuple[PanelFit, DataFrame]:
    """Validate the mart and fit the price model, sequentially in strict mode and concurrently otherwise."""
    fit_model = partial(
        inference.fit_with_evidence, space, space.read(layout.ANALYSIS_PANEL)
    )
    if space.run.strict:
        check_mart(space)
        return fit_model()
    return space.together(fit_model, lambda: check_mart(space))[0]


def run_model_stages(space: Workspace) -> inference.HypothesisTest:
    """Validate the warehouse panel, fit and test the model, and save the statistics, diagnostics and report."""
    fit, _ = validate_and_fit(space)
    test, *_ = space.together(
        lambda: inference.save_hypothesis_test(space, fit),
        lambda: inference.save_sensitivity(space, fit),
        lambda: space.report(
            "fit_statistics", inference.fit_statistics(space.spark, fit)
        ),
        lambda: space.report(
            "joint_tests", records_to_dataframe(space.spark, fit.joint_tests())
        ),
        lambda: save_descriptive_stats(space, space.read(layout.ANALYSIS_PANEL)),
        lambda: save_diagnostics(space, fit.residuals()),
    )
    space.save_text(
        "report", ".md", render_study_report(space.run, test, space.reports)
    )
    return test


def run_full_study(
    spark: SparkSession,
    source_dir: str,
    run: Run | None = None,
    start_at: str = "ingest",
    rounds: int = Booster.rounds,
) -> DataFrame:
    """Run the full pipeline: ingest sources, train the imputation models, build the mart and test the hypothesis.

    Set ``start_at`` to a later stage to reuse existing warehouse data: ``impute`` and ``mart`` read the raw
    tables, and ``models`` reads the mart. ``rounds`` is the number of boosting rounds for the MW models.
    """
    if start_at not in STAGES:
        raise WattmartError(f"start_at must be one of: {', '.join(STAGES)}")
    space = Workspace(spark, source_dir, run)
    stages = STAGES[STAGES.index(start_at) :]
    space.save_manifest()
    if "ingest" in stages:
        space.once("ingest", lambda: ingest_sources(space))
    if "impute" in stages:
        features = facility_features(space.read(layout.RAW_FACILITIES))
        space.once(
            "impute",
            lambda: train_and_publish(space, features, candidates_with_rounds(rounds)),
        )
    if "mart" in stages:
        space.once(
            "mart",
            lambda: refresh_mart(
                space, *(space.read(source.table) for source in SOURCES)
            ),
        )
    test, imputed_count, panel_row_count = space.together(
        lambda: run_model_stages(space),
        lambda: current_estimates(space).count(),
        space.read(layout.ANALYSIS_PANEL).count,
    )
    test_fields = {
        name: value
        for name, value in test._asdict().items()
        if name in StudyResult._fields
    }
    return records_to_dataframe(
        spark,
        [
            StudyResult(
                imputed_facilities=imputed_count,
                panel_rows=panel_row_count,
                **test_fields,
            )
        ],
    )


def refresh_and_refit(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Refresh the mart and refit the price model, reusing the current imputation run without retraining."""
    space = Workspace(spark, source_dir, run)
    space.save_manifest()
    space.once("refresh", lambda: refresh_from_inputs(space))
    fit, coefficients = validate_and_fit(space)
    return coefficients.withColumn("nobs", F.lit(fit.effects.n_rows).cast("bigint"))
