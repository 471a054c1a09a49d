"""Constraint checks for the staging tables, reported as counts of violating rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import sum_or_zero
from wattmart.functions.months import VALID_PERIOD_PATTERN, PERIOD_FORMAT_PATTERN
from wattmart.functions.text import is_state_code, matches_fully, trim_to_null
from wattmart.operators.checks import (
    Check,
    check_foreign_keys,
    measure,
    expect_no_rows_where,
    surplus_rows,
)
from wattmart.operators.conform import empty_strings_to_null
from wattmart.operators.reshape import union_all
from wattmart.plans import layout
from wattmart.plans.ingest.raw import OPERATIONS, RETAIL, RawSource
from wattmart.plans.workspace import Run, Workspace

MW_SOURCES = ("reported", "imputed")
MANDATORY_SITE_COLUMNS = (
    "facility_id",
    "area_id",
    "state_code",
    "mw_final",
    "mw_source",
    "updated_at",
)


def is_well_formed(source: RawSource, code_column: str) -> Column:
    """Check that a record has a two-letter state, a non-blank code and a period in year-month format."""
    return (
        is_state_code(F.trim(source.state))
        & matches_fully(F.trim("period"), PERIOD_FORMAT_PATTERN)
        & (F.trim(code_column) != "")
    )


def retail_constraints(feed: DataFrame) -> DataFrame:
    """Count well-formed retail records with an invalid month or a duplicate key after normalization."""
    key_counts_df = (
        _well_formed_keys(feed, RETAIL, "sectorid")
        .groupBy("area_id", "period", F.upper("sectorid"))
        .count()
    )
    return measure(key_counts_df, "retail", _key_checks())


def operations_constraints(feed: DataFrame) -> DataFrame:
    """Count well-formed generation records with an invalid month, a duplicate normalized key or a null sector."""
    keys_df = _well_formed_keys(feed, OPERATIONS, "fueltypeid")
    key_counts_df = keys_df.groupBy(
        "area_id", "period", "sectorid", "fueltypeid"
    ).count()
    return measure(
        key_counts_df,
        "operations",
        [
            *_key_checks(),
            _expect_no_keys_where("sector_not_null", F.isnull("sectorid")),
        ],
    )


def facility_constraints(facilities_df: DataFrame) -> DataFrame:
    """Validate the primary key, required columns and MW source of staged facilities."""
    not_null_checks = [
        expect_no_rows_where("not_null", F.isnull(column), column)
        for column in MANDATORY_SITE_COLUMNS
    ]
    duplicate_check_df = surplus_rows(
        facilities_df, "sites", "primary_key", layout.STAGE_FACILITIES.key
    )
    return measure(
        facilities_df, "sites", [*not_null_checks, _expect_known_mw_source()]
    ).union(duplicate_check_df)


def check_imputation_constraints(
    runs_df: DataFrame, results_df: DataFrame
) -> DataFrame:
    """Check that results have a non-negative estimate and an existing run, and that at most one run is current."""
    estimate_checks = [
        expect_no_rows_where("mw_not_null", F.isnull("mw_imputed")),
        expect_no_rows_where("mw_not_negative", F.col("mw_imputed") < 0),
    ]
    current_run_check = Check(
        "one_current", F.greatest(F.count_if("is_current") - 1, F.lit(0)), high=0
    )
    return (
        measure(results_df, "results", estimate_checks)
        .union(
            check_foreign_keys(results_df, "results", "run_exists", {"run_id": runs_df})
        )
        .union(measure(runs_df, "runs", [current_run_check]))
    )


def check_stage_constraints(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Count primary-key, not-null, check and foreign-key violations before they can fail a write."""
    workspace = Workspace(spark, source_dir, run)
    check_dfs = [
        retail_constraints(workspace.input("retail_feed")),
        operations_constraints(workspace.input("ops_feed")),
        check_imputation_constraints(
            workspace.read(layout.IMPUTATION_RUNS),
            workspace.read(layout.IMPUTATION_RESULTS),
        ),
        measure(
            workspace.read(layout.STAGE_FACILITIES),
            "sites",
            [_expect_known_mw_source()],
        ),
    ]
    results_df = workspace.gate("stage_constraints", union_all(check_dfs))
    return results_df.select(
        "target",
        results_df.check_name.alias("constraint_name"),
        results_df.observed.cast("bigint").alias("violations"),
        "passed",
    )


def _expect_known_mw_source() -> Check:
    return expect_no_rows_where(
        "mw_source_known", ~F.col("mw_source").isin(*MW_SOURCES)
    )


def _key_checks() -> list[Check]:
    """Return the checks shared by both feeds, which expect one row per staged key with its raw row ``count``."""
    return [
        _expect_no_keys_where(
            "month_valid", ~matches_fully("period", VALID_PERIOD_PATTERN)
        ),
        Check("primary_key", sum_or_zero(F.col("count") - 1), high=0),
    ]


def _expect_no_keys_where(name: str, condition: Column) -> Check:
    return Check(name, sum_or_zero(F.when(condition, F.col("count"))), high=0)


def _well_formed_keys(
    feed: DataFrame, source: RawSource, code_column: str
) -> DataFrame:
    """Return the trimmed key of each well-formed raw row."""
    area_column, *string_columns = source.table.key
    raw_keys_df = empty_strings_to_null(
        feed.filter(is_well_formed(source, code_column)).select(
            area_column, *string_columns
        )
    ).distinct()
    return raw_keys_df.withColumns(
        {name: trim_to_null(name) for name in string_columns}
    )
