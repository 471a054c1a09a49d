"""Identify operating facilities from either facility file lines or raw table rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.text import is_state_code, trim_to_null
from wattmart.plans.ingest.raw import FACILITIES
from wattmart.plans.layout import STAGE_FACILITIES
from wattmart.plans.workspace import Run, Workspace
from wattmart.schema import get_columns_by_type

SITE_COLUMNS = (
    "facility_id",
    "area_id",
    "name",
    "state",
    "county",
    "city",
    "lat",
    "long",
    "status",
    "status_detail",
    "facility_size_sqft",
    "sizerank",
    "sizerank_numeric",
    "mw_high",
)


def is_operating() -> Column:
    """Check that the cleaned ``status`` is ``operating`` (case-insensitive)."""
    return F.lower("status") == "operating"


def is_stageable() -> Column:
    """Check that a facility is operating and has a two-letter state and a non-null area."""
    return is_operating() & is_state_code("state") & F.isnotnull("area_id")


def clean_lines(lines_df: DataFrame) -> DataFrame:
    """Drop lines without a facility ID, parse numeric columns and trim strings."""
    typed_df = FACILITIES.typed(lines_df.filter(F.trim("facility_id") != "")).select(
        "line_no", *SITE_COLUMNS
    )
    return typed_df.withColumns(
        {name: trim_to_null(name) for name in get_columns_by_type(typed_df, "string")}
    )


def get_latest_lines(lines_df: DataFrame) -> DataFrame:
    """Return each facility's latest line, which supersedes earlier lines regardless of its content."""
    return FACILITIES.table.one_per_key(clean_lines(lines_df))


def operating_facilities(lines_df: DataFrame) -> DataFrame:
    """Return facilities whose latest line has an operating status and a valid state and area."""
    operating_df = (
        get_latest_lines(lines_df).filter(is_stageable()).select(*SITE_COLUMNS)
    )
    return operating_df.withColumn("state", F.upper("state")).withColumnRenamed(
        "state", "state_code"
    )


def select_operating_facilities(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Return operating facilities with valid keys, cleaned for staging."""
    return operating_facilities(
        Workspace(spark, source_dir, run).input("facility_rows")
    )


def find_stale_facilities(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """List stored facilities that still count toward exposure after upserts but that a full rebuild would drop."""
    workspace = Workspace(spark, source_dir, run)
    source_status = (
        F.when(is_stageable(), "current")
        .when(is_operating(), "invalid")
        .otherwise("not_operating")
    )
    source_df = get_latest_lines(workspace.input("facility_rows")).select(
        "facility_id", source_status.alias("reason")
    )
    stored_df = workspace.read(STAGE_FACILITIES).select(
        "facility_id", "area_id", "state_code", "mw_final", "mw_source"
    )
    return (
        stored_df.join(source_df, "facility_id", "left")
        .fillna({"reason": "missing"})
        .filter("reason != 'current'")
    )
