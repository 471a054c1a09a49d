"""Load the four dimensions. Loads only insert or relabel members, so assigned surrogate keys never change.

Each load returns its dimension ready to join. Months (bounded by the calendar) and fuels (a fixed list) always get a
broadcast hint; sectors get one if their row count is small. Areas grow with the data, so Spark picks the join strategy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import lookup, alias_columns
from wattmart.functions.text import empty_to_null
from wattmart.operators.conform import select_existing
from wattmart.operators.dedupe import deduplicate_by_key
from wattmart.operators.merge import (
    assign_surrogate_keys,
    insert_if_absent,
    coalesce_with_stored,
    old,
    upsert,
)
from wattmart.operators.reshape import month_spine, union_all
from wattmart.plans.ingest import raw
from wattmart.plans.layout import (
    AREA_MONTH_KEY,
    DIM_AREA,
    DIM_FUEL,
    DIM_MONTH,
    DIM_SECTOR,
)
from wattmart.plans.staging.controls import utility_fuel_rows
from wattmart.plans.staging.facilities import preview_facility_merge
from wattmart.plans.staging.feeds import OPERATIONS, RETAIL
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import (
    broadcast_if_small,
    checkpoint_dataframe,
    create_local_dataframe,
)
from wattmart.sources.tables import StagedWrite

# Fallback names for the standard retail sectors, used when the feed has none.
SECTOR_NAMES = {
    "RES": "Residential",
    "COM": "Commercial",
    "IND": "Industrial",
    "TRA": "Transportation",
    "OTH": "Other",
}

# Fuel dimension members, in surrogate key order.
FUEL_NAMES = {
    "TOTAL": "Total generation",
    "COAL": "Coal generation",
    "GAS": "Natural gas generation",
    "NUCLEAR": "Nuclear generation",
    "RENEW": "Renewable generation",
}


def stored_areas(workspace: Workspace) -> DataFrame:
    """Read the area dimension, keeping the lowest surrogate key for any area duplicated by a previous load."""
    return (
        workspace.read(DIM_AREA)
        .groupBy("area_id")
        .agg(F.min("area_sk").alias("area_sk"))
    )


def stored_sectors(workspace: Workspace) -> DataFrame:
    """Read the sector dimension, keeping the lowest surrogate key for any code duplicated by a previous load."""
    return deduplicate_by_key(workspace.read(DIM_SECTOR), DIM_SECTOR.key, "sector_sk")


def draft_areas(workspace: Workspace, source_df: DataFrame) -> StagedWrite:
    """Write an unpublished version of the area dimension, adding new ``area_id`` values from ``source_df``."""
    members_df = insert_if_absent(
        stored_areas(workspace), source_df.select("area_id").distinct(), DIM_AREA.key
    )
    table = workspace.table(DIM_AREA)
    return table.draft(
        assign_surrogate_keys(members_df, table.read(), "area_id", "area_sk")
    )


def draft_months(workspace: Workspace, source_df: DataFrame) -> StagedWrite:
    """Write an unpublished version of the month dimension (YYYYMM keys), extended to cover ``source_df`` without gaps."""
    table = workspace.table(DIM_MONTH)
    spine_df = month_spine(
        source_df.select("month_date").union(table.read().select("month_date")),
        "month_date",
    )
    return table.draft(
        spine_df.withColumn("month_sk", spine_df.year * 100 + spine_df.month)
    )


def load_areas(workspace: Workspace, source_df: DataFrame) -> DataFrame:
    """Insert new ``area_id`` values from ``source_df`` into the area dimension."""
    return workspace.table(DIM_AREA).publish(draft_areas(workspace, source_df))


def load_months(workspace: Workspace, source_df: DataFrame) -> DataFrame:
    """Extend the month dimension to cover the ``month_date`` values in ``source_df``."""
    return F.broadcast(
        workspace.table(DIM_MONTH).publish(draft_months(workspace, source_df))
    )


def resolve_sector_names(staged_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return the maximum ``sector_name``, if any, among the deduplicated feed records of each staged ``sector_code``.

    A code's latest record is never superseded, so if it has the maximum name across all of that code's records, a
    small aggregation resolves the name. Only records for the remaining codes need to be deduplicated.
    """
    records_df = feed_df.select(
        "record_no",
        *raw.RETAIL.table.key,
        *alias_columns(
            sector_code=F.upper(F.trim("sectorid")),
            sector_name=empty_to_null("sectorname"),
        ),
    )
    max_name = F.max("sector_name")
    candidate_names_df = (
        records_df.groupBy("sector_code", "sector_name")
        .agg(F.max("record_no").alias("record_no"))
        .groupBy("sector_code")
        .agg(
            *alias_columns(
                sector_name=max_name,
                is_settled=F.equal_null(max_name, F.max_by("sector_name", "record_no")),
            )
        )
    )
    # Blank and malformed codes map to many names; restricting to staged codes avoids deduplicating their records.
    staged_codes_df = staged_df.select("sector_code").distinct()
    codes_df = checkpoint_dataframe(
        staged_codes_df.join(candidate_names_df, "sector_code", "left").fillna(
            {"is_settled": True}
        )
    )
    resolved_df = codes_df.filter("is_settled").drop("is_settled")
    unresolved_df = codes_df.filter("NOT is_settled")
    if unresolved_df.isEmpty():
        return resolved_df
    latest_df = raw.RETAIL.newest(
        records_df.join(broadcast_if_small(unresolved_df), "sector_code", "left_semi")
    )
    names_df = latest_df.groupBy("sector_code").agg(max_name)
    return resolved_df.union(
        unresolved_df.select("sector_code").join(names_df, "sector_code", "left")
    )


def draft_sectors(
    workspace: Workspace, staged_df: DataFrame, feed_df: DataFrame, relabel: bool = True
) -> StagedWrite:
    """Write an unpublished version of the sector dimension, upserting the sectors of staged retail rows.

    Names come from the latest feed records, and a null never overwrites an existing name. With ``relabel=False``,
    existing names are never updated, which is appropriate for a partial feed.
    """
    sector_name = F.coalesce("sector_name", lookup(SECTOR_NAMES, "sector_code"))
    incoming_df = resolve_sector_names(staged_df, feed_df).withColumn(
        "sector_name", sector_name
    )
    update_condition = relabel or old("sector_name").isNull()
    members_df = upsert(
        stored_sectors(workspace),
        incoming_df,
        DIM_SECTOR.key,
        coalesce_with_stored("sector_name"),
        update_condition,
    )
    table = workspace.table(DIM_SECTOR)
    return table.draft(
        assign_surrogate_keys(members_df, table.read(), "sector_code", "sector_sk")
    )


def load_sectors(
    workspace: Workspace, staged_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Upsert the sectors of staged retail rows into the sector dimension."""
    return broadcast_if_small(
        workspace.table(DIM_SECTOR).publish(
            draft_sectors(workspace, staged_df, feed_df)
        )
    )


def load_fuels(workspace: Workspace) -> DataFrame:
    """Upsert the fixed members of the fuel dimension."""
    members = [
        (key, code, name, code.lower())
        for key, (code, name) in enumerate(FUEL_NAMES.items(), start=1)
    ]
    table = workspace.table(DIM_FUEL)
    fuels_df = upsert(
        table.read(),
        create_local_dataframe(workspace.spark, members, DIM_FUEL.columns),
        DIM_FUEL.key,
    )
    return F.broadcast(table.replace(fuels_df))


def union_area_months(*dfs: DataFrame) -> DataFrame:
    """Union the area and month columns of ``dfs``; a DataFrame with no month column contributes only its areas."""
    return union_all(select_existing(df, AREA_MONTH_KEY) for df in dfs)


def area_date_ranges(*dfs: DataFrame) -> DataFrame:
    """Return each area's first and last month across ``dfs``, which is enough to load the area and month dimensions."""
    return _date_ranges(union_area_months(*dfs), "area_id")


def sector_date_ranges(staged_df: DataFrame) -> DataFrame:
    """Return the first and last month per area and sector, which is all the dimensions need from retail rows."""
    return _date_ranges(staged_df, "area_id", "sector_code")


def landed_date_ranges(workspace: Workspace) -> DataFrame:
    """Return the ``area_date_ranges`` of the data the stage tables would contain, without writing those tables."""
    return area_date_ranges(
        RETAIL.candidates(workspace),
        utility_fuel_rows(OPERATIONS.preview(workspace)),
        preview_facility_merge(workspace, workspace.input("facility_rows")),
    )


def load_mart_dimensions(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Load all four dimensions and return their members with previous and current surrogate keys."""
    workspace = Workspace(spark, source_dir, run)
    previous_areas_df = stored_areas(workspace).select(
        "area_id", F.col("area_sk").alias("stored_sk")
    )
    previous_sectors_df = stored_sectors(workspace).select(
        "sector_code", F.col("sector_sk").alias("stored_sk")
    )

    def load_areas_and_months() -> list[DataFrame]:
        ranges_df = landed_date_ranges(workspace)
        return workspace.together(
            lambda: load_areas(workspace, ranges_df),
            lambda: load_months(workspace, ranges_df),
        )

    (areas_df, months_df), sectors_df, fuels_df = workspace.together(
        load_areas_and_months,
        lambda: _load_landed_sectors(workspace),
        lambda: load_fuels(workspace),
    )
    member_dfs = [
        _select_dimension_members(
            areas_df.join(previous_areas_df, "area_id", "left"), "area", code="area_id"
        ),
        _select_dimension_members(months_df, "month", code="ym"),
        _select_dimension_members(
            sectors_df.join(previous_sectors_df, "sector_code", "left"),
            "sector",
            code="sector_code",
        ),
        _select_dimension_members(fuels_df, "fuel", code="fuel_code"),
    ]
    return union_all(member_dfs).select(
        "dimension", "code", "label", "stored_sk", "member_sk"
    )


def upsert_sector_labels(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Label the retail sectors and upsert them into the sector dimension, without clearing names or changing keys."""
    workspace = Workspace(spark, source_dir, run)
    previous_df = workspace.read(DIM_SECTOR).select(
        "sector_sk", F.lit(True).alias("was_stored")
    )
    sectors_df = _load_landed_sectors(workspace).join(previous_df, "sector_sk", "left")
    return sectors_df.select(
        "sector_code",
        "sector_name",
        F.isnull("was_stored").alias("is_new"),
        "sector_sk",
    )


def _date_ranges(df: DataFrame, *keys: str) -> DataFrame:
    ranges_df = df.groupBy(*keys).agg(
        F.array(F.min("month_date"), F.max("month_date")).alias("ends")
    )
    return checkpoint_dataframe(
        ranges_df.select(*keys, F.explode("ends").alias("month_date"))
    )


def _select_dimension_members(df: DataFrame, dimension: str, code: str) -> DataFrame:
    """Map a dimension's columns to the common names used to union all four dimensions."""
    renamed_df = df.withColumnsRenamed(
        {f"{dimension}_sk": "member_sk", f"{dimension}_name": "label"}
    )
    return renamed_df.withColumns(
        {"dimension": F.lit(dimension), "code": F.col(code).cast("string")}
    )


def _load_landed_sectors(workspace: Workspace) -> DataFrame:
    return load_sectors(
        workspace, RETAIL.candidates(workspace), workspace.input("retail_feed")
    )
