"""Stage operating facilities, preferring reported MW over imputed MW, and aggregate them by area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import sum_or_zero
from wattmart.operators.merge import coalesce_with_stored, new, old, upsert
from wattmart.operators.numbering import top_k
from wattmart.plans.imputation.registry import current_estimates
from wattmart.plans.ingest.raw import FACILITIES
from wattmart.plans.layout import IMPUTATION_RESULTS, STAGE_EXPOSURE, STAGE_FACILITIES
from wattmart.plans.staging.constraints import facility_constraints
from wattmart.plans.staging.operating import operating_facilities
from wattmart.plans.workspace import Run, Workspace

IMPUTATION_NOTE = (
    f"Estimated by the current imputation run; see {IMPUTATION_RESULTS.name}"
)


def preview_facility_merge(workspace: Workspace, lines_df: DataFrame) -> DataFrame:
    """Return the result of upserting ``lines_df`` into the facility table, without writing it.

    A facility with reported MW overwrites its stored row but retains any previous ``mw_imputed``. One without
    reported MW uses the current run's estimate, unless a reported value is already stored. No rows are deleted.
    """
    is_imputed = F.isnull("mw_reported")
    provenance_columns = {
        "mw_imputed": F.when(is_imputed, F.col("mw_imputed")),
        "mw_source": F.when(is_imputed, "imputed").otherwise("reported"),
        "imputation_model": F.when(is_imputed, F.col("imputation_model")),
        "imputation_notes": F.when(is_imputed, IMPUTATION_NOTE),
        "updated_at": workspace.clock,
    }
    updates_df = (
        operating_facilities(lines_df)
        .withColumnRenamed("mw_high", "mw_reported")
        .join(current_estimates(workspace), "facility_id", "left")
        .withColumn("mw_final", F.coalesce("mw_reported", "mw_imputed"))
        .filter("mw_final IS NOT NULL")
        .withColumns(provenance_columns)
    )
    update_condition = (new("mw_source") == "reported") | (
        old("mw_source") != "reported"
    )
    return upsert(
        workspace.read(STAGE_FACILITIES),
        updates_df,
        STAGE_FACILITIES.key,
        coalesce_with_stored("mw_imputed"),
        update_condition,
    )


def stage_facilities(workspace: Workspace, lines_df: DataFrame) -> DataFrame:
    """Upsert ``lines_df`` into the facility table, validating constraints before the write is committed."""
    return workspace.table(STAGE_FACILITIES).replace(
        preview_facility_merge(workspace, lines_df),
        lambda df: workspace.gate("facility_constraints", facility_constraints(df)),
    )


def area_exposure(facilities_df: DataFrame, mw_column: str = "mw_final") -> DataFrame:
    """Aggregate facilities by area; those with unknown floor area still contribute MW to ``mw_per_100k_sqft``."""
    totals_df = facilities_df.groupBy("area_id").agg(
        F.count("*").alias("dc_count"),
        F.sum(mw_column).alias("total_mw"),
        F.sum("facility_size_sqft").alias("total_sqft"),
        F.avg(mw_column).alias("avg_mw"),
    )
    return totals_df.withColumn(
        "mw_per_100k_sqft",
        F.try_divide(100_000 * totals_df.total_mw, totals_df.total_sqft),
    )


def replace_exposure(workspace: Workspace, facilities_df: DataFrame) -> DataFrame:
    """Rebuild the exposure table from staged facilities."""
    exposure_df = area_exposure(facilities_df).withColumn("updated_at", workspace.clock)
    return workspace.table(STAGE_EXPOSURE).replace(exposure_df).drop("updated_at")


def stage_operating_facilities(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Upsert operating facilities into the staging table, always preferring reported MW over imputed MW."""
    workspace = Workspace(spark, source_dir, run)
    return stage_facilities(workspace, FACILITIES.read(workspace)).drop(
        "imputation_notes", "updated_at"
    )


def rebuild_area_exposure(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Rebuild the table of data-center count, MW and floor area per service area."""
    workspace = Workspace(spark, source_dir, run)
    return replace_exposure(
        workspace, preview_facility_merge(workspace, FACILITIES.read(workspace))
    )


def top_states_by_mw(
    spark: SparkSession, source_dir: str, run: Run | None = None, top_n: int = 10
) -> DataFrame:
    """List the states with the most operating data-center MW, as a sanity check on staging."""
    workspace = Workspace(spark, source_dir, run)
    facilities_df = preview_facility_merge(workspace, workspace.input("facility_rows"))
    mw = F.nanvl("mw_final", F.lit(None))
    totals_df = facilities_df.groupBy("state_code").agg(
        F.count("*").alias("facilities"),
        F.count_if(mw.isNull()).alias("mw_final_nulls"),
        sum_or_zero(mw).alias("total_mw"),
    )
    return top_k(totals_df, "total_mw", "state_code", top_n)
