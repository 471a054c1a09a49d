"""Refresh the mart and its analysis panel of residential prices, data-center load and supply controls."""

import datetime as dt
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import (
    ColumnOrName,
    timestamp_ntz_literal,
    alias_columns,
)
from wattmart.functions.months import format_period
from wattmart.plans.ingest.raw import FACILITIES
from wattmart.plans.layout import (
    ANALYSIS_PANEL,
    AREA_MONTH_KEY,
    DIM_AREA,
    DIM_MONTH,
    DIM_SECTOR,
    LAYERS,
    STAGE_EXPOSURE,
    STAGE_RETAIL,
)
from wattmart.plans.mart import facts
from wattmart.plans.mart.dimensions import (
    area_date_ranges,
    draft_areas,
    draft_months,
    draft_sectors,
    load_fuels,
    sector_date_ranges,
)
from wattmart.plans.staging.controls import (
    apply_generation_batch,
    replace_controls,
    build_full_fuel_mix,
)
from wattmart.plans.staging.facilities import replace_exposure, stage_facilities
from wattmart.plans.staging.feeds import OPERATIONS, RETAIL
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import broadcast_if_small
from wattmart.sources import files
from wattmart.sources.tables import StagedWrite

IS_PANEL_ROW = "sector_code = 'RES' AND day(month_date) = 1"

_RESIDENTIAL = {
    "res_price_cents_kwh": "price_cents_kwh",
    "res_sales_mkwh": "sales_mkwh",
    "res_customers": "customers",
}


def exposure_ratio(mw: ColumnOrName = "total_mw") -> Column:
    """Return data-center MW per million kWh of residential sales, treating an area with no facilities as 0 MW."""
    return F.try_divide(F.zeroifnull(mw), "res_sales_mkwh")


def analysis_panel(
    retail_df: DataFrame, exposure_df: DataFrame, controls_df: DataFrame
) -> DataFrame:
    """Return one row per area-month with residential data, left-joined to exposure and supply controls.

    The stage tables hold the same measures as the facts under natural keys, so using them avoids joining
    every dimension. Each area has at most one row per month, so neither join can be skewed.
    """
    return (
        retail_df.filter(IS_PANEL_ROW)
        .select(
            *AREA_MONTH_KEY,
            "state_code",
            *alias_columns(ym=format_period("month_date"), **_RESIDENTIAL),
        )
        .join(controls_df, list(AREA_MONTH_KEY), "left")
        .join(exposure_df, "area_id", "left")
        .withColumn("dc_mw_per_res_mkwh", exposure_ratio())
        .select(*ANALYSIS_PANEL.columns)
    )


def refresh_mart(
    workspace: Workspace,
    facilities_df: DataFrame,
    retail_feed_df: DataFrame,
    ops_feed_df: DataFrame,
) -> DataFrame:
    """Merge the sources into the stage tables, load the dimensions, facts and panel, and return the panel.

    Every write is atomic and idempotent, so an interrupted refresh can safely be rerun.
    """
    for layer in LAYERS:
        files.make_directory(workspace.spark, f"{workspace.warehouse_dir}/{layer}")

    def stage_retail_and_sectors() -> tuple[DataFrame, StagedWrite]:
        RETAIL.merge(workspace, retail_feed_df)
        ranges_df = sector_date_ranges(workspace.read(STAGE_RETAIL))
        return ranges_df, draft_sectors(workspace, ranges_df, retail_feed_df)

    fuel_mix_df, (retail_ranges_df, sector_write), exposure_df, fuels_df = (
        workspace.together(
            lambda: build_full_fuel_mix(workspace, ops_feed_df),
            stage_retail_and_sectors,
            lambda: replace_exposure(
                workspace, stage_facilities(workspace, facilities_df)
            ),
            lambda: load_fuels(workspace),
        )
    )
    retail_df = workspace.read(STAGE_RETAIL)
    controls_df, staged_writes = workspace.together(
        lambda: replace_controls(workspace, fuel_mix_df),
        lambda: _draft_areas_and_months(
            workspace, retail_ranges_df, fuel_mix_df, exposure_df
        ),
    )
    dimensions = _publish_dimensions(workspace, *staged_writes, sector_write) | {
        "fuel_sk": fuels_df
    }
    return _replace_panel(
        workspace,
        analysis_panel(retail_df, exposure_df, controls_df),
        lambda: facts.load_retail(workspace, retail_df, dimensions),
        lambda: facts.load_generation(workspace, controls_df, dimensions),
        lambda: facts.load_exposure(workspace, exposure_df, dimensions),
    )


def refresh_from_inputs(workspace: Workspace) -> DataFrame:
    """Refresh the mart from the three landed sources."""
    return refresh_mart(workspace, *_read_landed_sources(workspace))


def ensure_mart(workspace: Workspace) -> None:
    """Build the mart from the landed sources if it does not already exist."""
    if not workspace.table(ANALYSIS_PANEL).exists():
        refresh_from_inputs(workspace)


def apply_incremental_batch(
    workspace: Workspace,
    retail_feed_df: DataFrame,
    ops_feed_df: DataFrame,
    batch_name: str = "delivery",
    retail_months: Collection[int] | None = None,
) -> DataFrame:
    """Apply new and revised feed records to an existing mart, and return the updated panel.

    For both staged feeds, the fuel mix and the retail fact, only the month partitions in the batch are rewritten.
    Tables containing the cost index are fully rewritten, because it changes in every row. Pass ``retail_months`` to
    avoid scanning the retail records for their months.
    """
    controls_df, retail_changes_df, sector_write, fuels_df = workspace.together(
        lambda: apply_generation_batch(workspace, ops_feed_df, batch_name),
        lambda: RETAIL.merge(workspace, retail_feed_df, batch_name, retail_months),
        lambda: draft_sectors(
            workspace,
            RETAIL.valid_records(retail_feed_df),
            retail_feed_df,
            relabel=False,
        ),
        lambda: load_fuels(workspace),
    )
    staged_writes = _draft_areas_and_months(workspace, retail_changes_df, controls_df)
    dimensions = _publish_dimensions(workspace, *staged_writes, sector_write) | {
        "fuel_sk": fuels_df
    }
    return _replace_panel(
        workspace,
        analysis_panel(
            workspace.read(STAGE_RETAIL), workspace.read(STAGE_EXPOSURE), controls_df
        ),
        lambda: facts.load_retail(workspace, retail_changes_df, dimensions),
        lambda: facts.load_generation(workspace, controls_df, dimensions),
    )


def refresh_analysis_panel(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Build the area-by-month analysis panel and the rest of the mart from the landed sources."""
    return refresh_from_inputs(Workspace(spark, source_dir, run))


def incremental_panel_refresh(
    spark: SparkSession,
    source_dir: str,
    run: Run | None = None,
    since: dt.datetime = dt.datetime(2025, 1, 1),
) -> DataFrame:
    """Apply feed records fetched at or after ``since``, and flag each panel row as new, revised or unchanged.

    If the mart does not exist, it is first built from the records fetched before ``since``.
    """
    workspace = Workspace(spark, source_dir, run)
    facilities_df, *feed_dfs = _read_landed_sources(workspace)
    is_incremental = F.col("fetched_at") >= timestamp_ntz_literal(since)
    if not workspace.table(ANALYSIS_PANEL).exists():
        refresh_mart(
            workspace, facilities_df, *(df.filter(~is_incremental) for df in feed_dfs)
        )
    # Array comparison is null-safe for elements and treats NaN as equal to NaN.
    measures = F.array(*_RESIDENTIAL)
    previous_df = workspace.read(ANALYSIS_PANEL).select(
        *AREA_MONTH_KEY, measures.alias("before")
    )
    updated_df = apply_incremental_batch(
        workspace, *(df.filter(is_incremental) for df in feed_dfs)
    )
    change_kind = (
        F.when(F.isnull("before"), "new")
        .when(F.col("before") == measures, "same")
        .otherwise("revised")
    )
    return updated_df.join(previous_df, list(AREA_MONTH_KEY), "left").select(
        *ANALYSIS_PANEL.columns, change_kind.alias("change_kind")
    )


def _read_landed_sources(workspace: Workspace) -> list[DataFrame]:
    return workspace.together(
        *(
            partial(read, workspace)
            for read in (FACILITIES.read, RETAIL.landed, OPERATIONS.landed)
        )
    )


def _draft_areas_and_months(workspace: Workspace, *dfs: DataFrame) -> list[StagedWrite]:
    ranges_df = area_date_ranges(*dfs)
    return workspace.together(
        lambda: draft_areas(workspace, ranges_df),
        lambda: draft_months(workspace, ranges_df),
    )


def _publish_dimensions(
    workspace: Workspace,
    area_write: StagedWrite,
    month_write: StagedWrite,
    sector_write: StagedWrite,
) -> dict[str, DataFrame]:
    return {
        "area_sk": workspace.table(DIM_AREA).publish(area_write),
        "month_sk": F.broadcast(workspace.table(DIM_MONTH).publish(month_write)),
        "sector_sk": broadcast_if_small(
            workspace.table(DIM_SECTOR).publish(sector_write)
        ),
    }


def _replace_panel(
    workspace: Workspace, panel_df: DataFrame, *fact_loaders: Callable[[], None]
) -> DataFrame:
    """Write the panel and its run snapshot concurrently with the fact loads, then publish the panel if all succeed."""
    table = workspace.table(ANALYSIS_PANEL)

    def snapshot_panel(written_df: DataFrame) -> None:
        workspace.snapshot("analysis_panel", written_df.orderBy(*AREA_MONTH_KEY))

    staged_write, *_ = workspace.together(
        lambda: table.draft(panel_df, snapshot_panel), *fact_loaders
    )
    return table.publish(staged_write)
