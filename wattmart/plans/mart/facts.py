"""Load the three fact tables. Every foreign key is validated against its dimension on write."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.operators.merge import resolve_keys, upsert
from wattmart.plans.ingest.raw import FACILITIES
from wattmart.plans.layout import (
    DIM_AREA,
    EXPOSURE_MEASURES,
    FACT_EXPOSURE,
    FACT_FUEL,
    FACT_RETAIL,
)
from wattmart.plans.mart.dimensions import (
    FUEL_NAMES,
    load_areas,
    load_fuels,
    load_months,
    load_sectors,
)
from wattmart.plans.staging.controls import apply_generation_batch
from wattmart.plans.staging.facilities import preview_facility_merge, replace_exposure
from wattmart.plans.staging.feeds import OPERATIONS, RETAIL, stage_landed
from wattmart.plans.workspace import Run, Workspace
from wattmart.sources.tables import TableSpec

NATURAL_KEYS = {
    "area_sk": "area_id",
    "month_sk": "month_date",
    "sector_sk": "sector_code",
    "fuel_sk": "fuel_code",
}

# Dimension DataFrames keyed by surrogate key column name.
type Dimensions = Mapping[str, DataFrame]


def load_retail(
    workspace: Workspace, staged_df: DataFrame, dimensions: Dimensions
) -> None:
    """Upsert staged retail rows into the retail fact, rewriting only the affected month partitions."""
    workspace.table(FACT_RETAIL).upsert(
        _with_surrogate_keys(staged_df, FACT_RETAIL.key, dimensions)
    )


def load_exposure(
    workspace: Workspace, exposure_df: DataFrame, dimensions: Dimensions
) -> None:
    """Upsert per-area exposure into the exposure fact."""
    table = workspace.table(FACT_EXPOSURE)
    incoming_df = _with_surrogate_keys(
        exposure_df, FACT_EXPOSURE.key, dimensions
    ).withColumn("updated_at", workspace.clock)
    table.replace(
        upsert(table.read(), incoming_df, FACT_EXPOSURE.key)
        if table.exists()
        else incoming_df
    )


def load_generation(
    workspace: Workspace, controls_df: DataFrame, dimensions: Dimensions
) -> None:
    """Overwrite the fuel fact with all controls unpivoted by fuel, since the cost index changes for every area-month."""
    wide_df = controls_df.withColumnsRenamed(
        {f"generation_mwh_{code.lower()}": code for code in FUEL_NAMES}
    )
    # Look up area and month keys before the unpivot expands each area-month to one row per fuel.
    unpivoted_df = (
        _with_surrogate_keys(wide_df, ["area_sk", "month_sk"], dimensions)
        .unpivot(
            ["area_sk", "month_sk", "fuel_cost_proxy"],
            list(FUEL_NAMES),
            "fuel_code",
            "generation_mwh",
        )
        .withColumn(
            "fuel_cost_proxy",
            F.when(F.col("fuel_code") == "TOTAL", F.col("fuel_cost_proxy")),
        )
    )
    workspace.table(FACT_FUEL).replace(
        _with_surrogate_keys(unpivoted_df, ["fuel_sk"], dimensions)
    )


def load_retail_fact(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Stage the retail feed, add missing dimension members and load the retail fact."""
    workspace = Workspace(spark, source_dir, run)
    keys_df = RETAIL.candidates(workspace)
    staged_df, *dimension_dfs = workspace.together(
        lambda: stage_landed(workspace, RETAIL),
        lambda: load_areas(workspace, keys_df),
        lambda: load_months(workspace, keys_df),
        lambda: load_sectors(workspace, keys_df, workspace.input("retail_feed")),
    )
    dimensions = dict(zip(FACT_RETAIL.key, dimension_dfs))
    load_retail(workspace, staged_df, dimensions)
    return _with_natural_keys(workspace, FACT_RETAIL, dimensions).drop("record_no")


def load_exposure_fact(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Rebuild per-area exposure, add new areas to the area dimension and load the exposure fact."""
    workspace = Workspace(spark, source_dir, run)
    previous_areas_df = workspace.read(DIM_AREA).select(
        "area_sk", F.lit(True).alias("was_stored")
    )
    exposure_df = replace_exposure(
        workspace, preview_facility_merge(workspace, FACILITIES.read(workspace))
    )
    dimensions = {"area_sk": load_areas(workspace, exposure_df)}
    load_exposure(workspace, exposure_df, dimensions)
    fact_df = _with_natural_keys(workspace, FACT_EXPOSURE, dimensions).join(
        previous_areas_df, "area_sk", "left"
    )
    return fact_df.select(
        "area_id",
        "area_sk",
        F.isnull("was_stored").alias("is_new_area"),
        *EXPOSURE_MEASURES,
    )


def load_fuel_fact(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Refresh the supply controls, add missing dimension members and load the fuel fact."""
    workspace = Workspace(spark, source_dir, run)
    controls_df = apply_generation_batch(workspace, OPERATIONS.landed(workspace))
    dimension_dfs = workspace.together(
        lambda: load_areas(workspace, controls_df),
        lambda: load_months(workspace, controls_df),
        lambda: load_fuels(workspace),
    )
    dimensions = dict(zip(FACT_FUEL.key, dimension_dfs))
    load_generation(workspace, controls_df, dimensions)
    return _with_natural_keys(workspace, FACT_FUEL, dimensions)


def _with_surrogate_keys(
    df: DataFrame, keys: Sequence[str], dimensions: Dimensions
) -> DataFrame:
    for key in keys:
        df = resolve_keys(df, dimensions[key], NATURAL_KEYS[key], key)
    return df


def _with_natural_keys(
    workspace: Workspace, fact_spec: TableSpec, dimensions: Dimensions
) -> DataFrame:
    df = workspace.read(fact_spec)
    for key in fact_spec.key:
        df = df.join(dimensions[key].select(key, NATURAL_KEYS[key]), key)
    return df.select(*(NATURAL_KEYS[key] for key in fact_spec.key), *fact_spec.columns)
