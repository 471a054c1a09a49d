"""Data quality checks that validate the mart before it is used for modeling."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.months import month_index
from wattmart.operators.checks import (
    Check,
    measure,
    expect_values_between,
    expect_null_percent,
    check_unique_keys,
    expect_row_count,
)
from wattmart.operators.reshape import union_all
from wattmart.plans import layout
from wattmart.plans.mart.dimensions import union_area_months, landed_date_ranges
from wattmart.plans.mart.panel import IS_PANEL_ROW, ensure_mart
from wattmart.plans.staging.controls import share_summary
from wattmart.plans.staging.feeds import RETAIL
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import materialize_summary

# Tables that must have unique keys, indexed by the target name used in check results.
DIMENSIONS = {
    "area": layout.DIM_AREA,
    "month": layout.DIM_MONTH,
    "sector": layout.DIM_SECTOR,
    "fuel": layout.DIM_FUEL,
}
FACTS = {"retail": layout.FACT_RETAIL, "exposure": layout.FACT_EXPOSURE}
KEYED_TABLES = {**DIMENSIONS, **FACTS, "panel": layout.ANALYSIS_PANEL}


def build_expectations() -> dict[str, list[Check]]:
    """Return the data quality checks for each table, other than key uniqueness."""
    return {
        "month": [expect_row_count(12, 120)],
        "sector": [expect_row_count(3, 10)],
        "fuel": [expect_row_count(4, 20)],
        "retail": [
            expect_row_count(500),
            expect_values_between("negatives", layout.RETAIL_MEASURES, 0),
            expect_null_percent("price_null_pct", "price_cents_kwh", 20),
            expect_null_percent("sales_null_pct", "sales_mkwh", 20),
        ],
        "exposure": [
            expect_row_count(1),
            expect_values_between(
                "negatives", ["dc_count", "total_mw", "total_sqft"], 0
            ),
        ],
        "controls": [
            expect_row_count(500),
            expect_values_between("shares_out_of_range", layout.SHARES, 0, 1),
        ],
        "panel": [
            expect_row_count(200),
            Check("states", F.count_distinct("state_code"), 40, 60, "state_code"),
            expect_null_percent("price_null_pct", "res_price_cents_kwh", 5),
        ],
    }


def compute_coverage(panel_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Compare the panel's distinct area-months with the grid of all areas in ``members_df`` over its full month range."""
    first_month = F.trunc(F.min("month_date"), "month")
    last_month = F.trunc(F.max("month_date"), "month")
    months_spanned = F.zeroifnull(
        month_index(last_month) - month_index(first_month) + 1
    )
    actual_df = panel_df.agg(
        F.count("*").alias("actual_rows"),
        F.count_distinct("area_id").alias("areas_present"),
        F.count_distinct("month_date").alias("months_present"),
    )
    expected_df = members_df.agg(
        (F.count_distinct("area_id") * months_spanned).alias("expected_cells"),
        first_month.alias("min_month"),
        last_month.alias("max_month"),
    )
    combined_df = union_all([actual_df, expected_df])
    metrics_df = combined_df.agg(*map(F.max, combined_df.columns)).toDF(
        *combined_df.columns
    )
    coverage_pct = F.try_divide(
        100.0 * metrics_df.actual_rows, metrics_df.expected_cells
    )
    return metrics_df.select(
        *actual_df.columns,
        "expected_cells",
        coverage_pct.alias("coverage_pct"),
        "min_month",
        "max_month",
    )


def check_mart(workspace: Workspace) -> DataFrame:
    """Run the mart's quality checks and save the results with dimension, fact, fuel share and coverage summaries."""
    expectations = build_expectations()
    controls_df = workspace.read(layout.STAGE_CONTROLS)
    members_df = union_area_months(
        workspace.read(layout.DIM_AREA), workspace.read(layout.DIM_MONTH)
    )

    def check_table(target: str) -> DataFrame:
        df = workspace.read(KEYED_TABLES[target])
        key_check_df = check_unique_keys(
            df, target, "duplicate_keys", KEYED_TABLES[target].key
        )
        return materialize_summary(
            measure(df, target, expectations[target]).union(key_check_df)
            if target in expectations
            else key_check_df
        )

    *results, _, _ = workspace.together(
        *(partial(check_table, target) for target in KEYED_TABLES),
        lambda: materialize_summary(
            measure(controls_df, "controls", expectations["controls"])
        ),
        lambda: workspace.report("share_summary", share_summary(controls_df)),
        lambda: _save_coverage(
            workspace,
            compute_coverage(workspace.read(layout.ANALYSIS_PANEL), members_df),
        ),
    )
    results_by_target = dict(zip(KEYED_TABLES, results))
    workspace.together(
        lambda: workspace.report(
            "dimension_summary",
            union_all(results_by_target[target] for target in DIMENSIONS),
        ),
        lambda: workspace.report(
            "fact_summary", union_all(results_by_target[target] for target in FACTS)
        ),
    )
    return workspace.gate("mart_checks", union_all(results))


def mart_quality_gate(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Check row counts, keys, signs, ranges and null rates across the mart, building it first if it does not exist."""
    workspace = Workspace(spark, source_dir, run)
    ensure_mart(workspace)
    return check_mart(workspace).select("target", "check_name", "observed", "passed")


def panel_coverage(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Compute the panel's coverage of the area-by-month grid from keys alone, without building the panel."""
    workspace = Workspace(spark, source_dir, run)
    panel_keys_df = (
        RETAIL.candidates(workspace)
        .filter(IS_PANEL_ROW)
        .select(*layout.AREA_MONTH_KEY)
        .distinct()
    )
    return _save_coverage(
        workspace,
        compute_coverage(
            panel_keys_df,
            union_area_months(
                landed_date_ranges(workspace), workspace.read(layout.DIM_AREA)
            ),
        ),
    )


def _save_coverage(workspace: Workspace, metrics_df: DataFrame) -> DataFrame:
    report_df = workspace.report("panel_coverage", metrics_df)
    workspace.report("month_bounds", report_df.select("min_month", "max_month"))
    return report_df
