"""Tests for imputation scenarios, which share scans of the panel. All runs and facilities are synthetic."""

import datetime as dt
import random

from tests.support import (
    assert_same_rows,
    rows_of,
    rows_read,
    collect_sorted_tuples,
    write_tables,
)
from wattmart.plans.layout import ANALYSIS_PANEL
from wattmart.plans.study import scenarios
from wattmart.plans.study.inference import fit_prices, hypothesis_test
from wattmart.plans.study.sample import PRICE, SUPPLY_COLUMNS, regression_sample
from wattmart.plans.workspace import Workspace
from wattmart.runtime import create_local_dataframe

AREAS, MONTHS = 40, 12


def make_panel(spark, mw_by_area):
    """Build a panel with the given MW per area and some null, zero and non-finite values."""
    rng, rows = random.Random(5), []
    for area in range(AREAS):
        for month in range(1, MONTHS + 1):
            row = {
                "area_id": area,
                "month_date": dt.date(2024, month, 1),
                "total_mw": mw_by_area.get(area),
            }
            for column in (PRICE, "res_sales_mkwh", *SUPPLY_COLUMNS):
                is_edge_case = rng.random() < 0.03
                row[column] = (
                    rng.choice([None, 0.0, float("nan"), float("inf")])
                    if is_edge_case
                    else rng.uniform(1, 9)
                )
            rows.append([row.get(column) for column in ANALYSIS_PANEL.columns])
    return create_local_dataframe(spark, rows, ANALYSIS_PANEL.columns)


def make_warehouse(spark, source_dir, run, reported_mw, estimates, run_ids):
    """Create a workspace with one facility per area, publishing a panel directly to avoid building the mart."""
    defaults = {"state": "QA", "status": "Operating"}
    facility_rows = [
        defaults
        | {
            "line_no": area,
            "facility_id": f"F{area}",
            "area_id": area,
            "mw_high": str(reported_mw.get(area, "")),
        }
        for area in range(AREAS)
    ]
    results = [
        {"run_id": run_id, "facility_id": f"F{area}", "mw_imputed": mw}
        for run_id, area, mw in estimates
    ]
    runs = [{"run_id": run_id} for run_id in run_ids]
    workspace = Workspace(
        spark,
        write_tables(
            source_dir,
            facility_rows=facility_rows,
            impute_results=results,
            impute_runs=runs,
        ),
        run,
    )
    workspace.table(ANALYSIS_PANEL).replace(make_panel(spark, {0: 1e6}))
    return workspace


def test_panel_is_scanned_once_for_multiple_scenarios(spark, tmp_path, run):
    workspace = make_warehouse(
        spark,
        tmp_path,
        run,
        {0: 5.0, 1: 8.0},
        [("a", 2, 3.0), ("b", 3, 4.0)],
        ["a", "b", "none"],
    )
    num_rows_read = rows_read(
        spark,
        lambda: scenarios.imputation_sensitivity(spark, workspace.source_dir, run),
    )
    assert AREAS * MONTHS <= num_rows_read < 2 * AREAS * MONTHS


def test_duplicate_empty_orphaned_and_null_runs_match_separate_fits(
    spark, tmp_path, run, monkeypatch
):
    monkeypatch.setattr(scenarios, "_SCENARIOS_AT_ONCE", 2)
    estimates = [
        ("a", 2, 30.0),
        ("a", 2, 30.0),
        ("b", 3, 4.0),
        ("late", 0, 7.0),
        ("gone", 4, 9.0),
        (None, 5, 2.0),
    ]
    workspace = make_warehouse(
        spark,
        tmp_path,
        run,
        {0: 5.0, 1: 8.0},
        estimates,
        ["a", "a", "b", "late", "none"],
    )
    actual = rows_of(scenarios.imputation_sensitivity(spark, workspace.source_dir, run))

    def fit_scenario(imputed_mw):
        mw_by_area = {0: 5.0, 1: 8.0, 5: 2.0} | imputed_mw
        result = hypothesis_test(
            workspace, fit_prices(regression_sample(make_panel(spark, mw_by_area)))
        )
        stats = {
            name: getattr(result, name, None)
            for name in scenarios.ScenarioResult._fields
        }
        return stats | {"scenario_mw": sum(mw_by_area.values())}

    reported_stats, run_a_stats, run_b_stats = map(
        fit_scenario, [{}, {2: 60.0}, {3: 4.0}]
    )
    expected = [("run:a", run_a_stats), ("run:a", run_a_stats), ("run:b", run_b_stats)]
    expected += [
        (name, reported_stats) for name in ("reported_only", "run:late", "run:none")
    ]
    assert_same_rows(actual, [stats | {"scenario": name} for name, stats in expected])


def test_scenario_without_mw_reports_sample_size_and_does_not_fail_others(
    spark, tmp_path, run
):
    workspace = make_warehouse(
        spark, tmp_path, run, {}, [("a", 2, 3.0), ("a", 3, 6.0)], ["a", "none"]
    )
    result_df = scenarios.imputation_sensitivity(spark, workspace.source_dir, run)
    sample_size = regression_sample(make_panel(spark, {})).count()
    assert collect_sorted_tuples(
        result_df.selectExpr(
            "scenario", "scenario_mw", "nobs", "error IS NULL", "beta IS NULL"
        )
    ) == [
        ("reported_only", 0, sample_size, False, True),
        ("run:a", 9, sample_size, True, False),
        ("run:none", 0, sample_size, False, True),
    ]
