"""Tests for empty inputs: jobs that fit a model raise ModelError; all others return a fixed row count or no rows."""

import pytest

from tests.support import jobs_run_ahead, write_tables
from wattmart.errors import ModelError
from wattmart.jobs import JOBS

FIXED_ROW_COUNTS = {
    "approx_column_cardinality": 72,
    "approx_measure_quantiles": 40,
    "check_feed_scope": 3_468,
    "check_stage_constraints": 10,
    "describe_feed_measures": 8,
    "describe_imputed_mw": 3,
    "describe_model_variables": 21,
    "find_absorbed_regressors": 9,
    "imputation_sensitivity": 1,
    "ingest_checked_sources": 3,
    "load_mart_dimensions": 5,
    "mart_quality_gate": 21,
    "model_input_gate": 14,
    "panel_coverage": 1,
    "panel_null_rates": 14,
    "profile_raw_facilities": 41,
    "profile_raw_feeds": 34,
    "profile_raw_sources": 72,
    "register_imputation_run": 1,
    "source_key_overview": 3,
    "source_overview": 3,
    "summarize_fuel_shares": 4,
}
MODEL_MODULES = ("models", "inference", "residuals", "states", "end_to_end")
JOBS_WITHOUT_MODEL_FIT = (
    "absorb_two_way_effects",
    "find_absorbed_regressors",
    "state_month_panel",
)
JOBS_WITHOUT_INPUT_TABLES = ("fetch_live_feed", "load_facility_file")


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    with jobs_run_ahead(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    ) as futures:
        yield futures


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITHOUT_INPUT_TABLES]
)
def test_job_on_empty_tables(results, name):
    if (
        JOBS[name].__module__.endswith(MODEL_MODULES)
        and name not in JOBS_WITHOUT_MODEL_FIT
    ):
        assert isinstance(results[name].exception(), ModelError)
    else:
        assert len(results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
