"""Supply controls: utility generation, fuel mix and fuel costs by area and month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import evaluate_once, first_match, alias_columns, sum_of
from wattmart.functions.text import contains_any
from wattmart.operators.checks import null_rate
from wattmart.operators.dedupe import deduplicate_by_key
from wattmart.operators.reshape import aggregate_into_rows
from wattmart.operators.scaling import with_z_scores
from wattmart.plans.layout import (
    AREA_MONTH_KEY,
    FUELS,
    SHARES,
    STAGE_CONTROLS,
    STAGE_FUEL_MIX,
)
from wattmart.plans.staging.feeds import OPERATIONS
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import checkpoint_dataframe

UTILITY_SECTOR = "1"

# Keywords that map a fuel name to a fuel group; the first match takes precedence.
FUEL_KEYWORDS = {
    "coal": ("coal",),
    "gas": ("natural gas",),
    "nuclear": ("nuclear",),
    "renew": ("renewable", "wind", "solar", "hydro", "geothermal", "biomass"),
}
PRICED_FUELS = ("gas", "coal")
COSTS = tuple(f"cost_{fuel}" for fuel in PRICED_FUELS)


def with_fuel_group(df: DataFrame) -> DataFrame:
    """Add ``fuel_group``: ``total`` for the all-fuels row, a group from ``FUEL_KEYWORDS``, or ``other``."""
    is_total = (F.lower("fuel_code") == "all") | F.col("_name").startswith("all fuels")
    keyword_rules = (
        (contains_any("_name", keywords), group)
        for group, keywords in FUEL_KEYWORDS.items()
    )
    group = evaluate_once(
        first_match([(is_total, "total"), *keyword_rules]).otherwise("other")
    )
    return (
        df.withColumn("_name", F.lower("fuel_name"))
        .withColumn("fuel_group", group)
        .drop("_name")
    )


def utility_fuel_rows(staged_df: DataFrame) -> DataFrame:
    """Return utility-sector rows for known fuel groups in MWh, treating negative or null generation as 0."""
    mwh = 1000 * F.greatest("generation_thousand_mwh", F.lit(0))
    return (
        with_fuel_group(staged_df.filter(F.col("ops_sector_id") == UTILITY_SECTOR))
        .filter("fuel_group != 'other'")
        .select(*AREA_MONTH_KEY, "fuel_group", mwh.alias("generation_mwh"), "cost")
    )


def fuel_mix(staged_df: DataFrame) -> DataFrame:
    """Compute generation and share by fuel group, plus gas and coal costs, for each area and month.

    Subtotals overlap their components, so each group uses its highest-generation row to avoid double counting.
    The total is the greater of the reported total and the sum of the groups.
    """

    def max_for_group(group: str, value: Column) -> Column:
        return F.max(F.when(utility_df.fuel_group == group, value))

    utility_df = utility_fuel_rows(staged_df)
    generation_aggs = {
        f"generation_mwh_{group}": max_for_group(group, utility_df.generation_mwh)
        for group in ("total", *FUELS)
    }
    cost_aggs = {
        f"cost_{fuel}": max_for_group(fuel, F.struct("generation_mwh", "cost"))["cost"]
        for fuel in PRICED_FUELS
    }
    mwh_by_fuel = {fuel: F.zeroifnull(f"generation_mwh_{fuel}") for fuel in FUELS}
    # Generation is non-negative and the total is at least the sum of the groups, so shares lie in [0, 1].
    return (
        utility_df.groupBy(*AREA_MONTH_KEY)
        .agg(*alias_columns(**generation_aggs, **cost_aggs))
        .withColumn(
            "generation_mwh_total",
            F.greatest("generation_mwh_total", sum_of(mwh_by_fuel.values())),
        )
        .withColumns(
            {
                f"share_{fuel}": F.try_divide(mwh, "generation_mwh_total")
                for fuel, mwh in mwh_by_fuel.items()
            }
        )
    )


def with_cost_scores(fuel_mix_df: DataFrame) -> DataFrame:
    """Add cost z-scores computed across all areas and months, and their share-weighted sum ``fuel_cost_proxy``."""
    cost_proxy = sum_of(
        F.zeroifnull(F.col(f"share_{fuel}") * F.col(f"z_cost_{fuel}"))
        for fuel in PRICED_FUELS
    )
    return with_z_scores(fuel_mix_df, {f"z_{cost}": cost for cost in COSTS}).withColumn(
        "fuel_cost_proxy", cost_proxy
    )


def write_scored_controls(workspace: Workspace, fuel_mix_df: DataFrame) -> DataFrame:
    """Overwrite the controls table from the full fuel mix; cost z-scores are global, so any row can change."""
    return workspace.table(STAGE_CONTROLS).replace(with_cost_scores(fuel_mix_df))


def build_full_fuel_mix(
    workspace: Workspace, feed_df: DataFrame, batch_label: str = "staging"
) -> DataFrame:
    """Stage generation records and compute the fuel mix from all staged rows."""
    OPERATIONS.merge(workspace, feed_df, batch_label)
    return checkpoint_dataframe(fuel_mix(workspace.read(OPERATIONS.table)))


def replace_controls(workspace: Workspace, fuel_mix_df: DataFrame) -> DataFrame:
    """Overwrite the fuel mix and controls tables, and return the controls."""
    return workspace.together(
        lambda: write_scored_controls(workspace, fuel_mix_df),
        lambda: workspace.table(STAGE_FUEL_MIX).replace(fuel_mix_df),
    )[0]


def update_fuel_mix(workspace: Workspace, feed_df: DataFrame, batch_label: str) -> None:
    """Stage generation records and recompute the fuel mix from all staged rows in the affected months.

    Revising one fuel therefore preserves the others, and an area-month left with no known fuel group is removed.
    """
    fuel_mix_table = workspace.table(STAGE_FUEL_MIX)
    months = OPERATIONS.months_of(feed_df) if fuel_mix_table.exists() else None
    OPERATIONS.merge(workspace, feed_df, batch_label, months)
    fuel_mix_table.replace(
        fuel_mix(workspace.table(OPERATIONS.table).read(months)), parts=months
    )


def apply_generation_batch(
    workspace: Workspace, feed_df: DataFrame, batch_label: str = "staging"
) -> DataFrame:
    """Apply generation records to the staging, fuel mix and controls tables, and return the controls."""
    if not workspace.table(STAGE_FUEL_MIX).exists():
        return replace_controls(
            workspace, build_full_fuel_mix(workspace, feed_df, batch_label)
        )
    update_fuel_mix(workspace, feed_df, batch_label)
    return write_scored_controls(workspace, workspace.read(STAGE_FUEL_MIX))


def share_summary(controls_df: DataFrame) -> DataFrame:
    """Return the null percentage, count of values outside [0, 1] and mean for each fuel share."""
    share_metrics = [
        (
            share,
            null_rate(share, whole=100),
            F.count_if(~controls_df[share].between(0, 1)),
            F.avg(share),
        )
        for share in SHARES
    ]
    schema = "share string, null_pct double, out_of_range bigint, mean_share double"
    return aggregate_into_rows(controls_df, schema, share_metrics)


def classify_fuels(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Assign each fuel code and name in the staged generation rows to a fuel group."""
    fuels_df = OPERATIONS.preview(Workspace(spark, source_dir, run)).fillna(
        {"fuel_name": ""}
    )
    counts_df = fuels_df.groupBy("fuel_code", "fuel_name").agg(
        F.count("*").alias("n_rows")
    )
    return with_fuel_group(counts_df).select(
        "fuel_code", "fuel_name", "fuel_group", "n_rows"
    )


def best_fuel_rows(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Keep the highest-generation row per area, month and fuel group, breaking ties by highest cost."""
    utility_df = utility_fuel_rows(
        OPERATIONS.preview(Workspace(spark, source_dir, run))
    )
    return deduplicate_by_key(
        utility_df,
        [*AREA_MONTH_KEY, "fuel_group"],
        F.desc("generation_mwh"),
        F.desc_nulls_last("cost"),
    )


def fuel_cost_zscores(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Compute z-scores for gas and coal costs across all areas and months."""
    costs_df = checkpoint_dataframe(
        fuel_mix(OPERATIONS.preview(Workspace(spark, source_dir, run))).select(
            *AREA_MONTH_KEY, *COSTS
        )
    )
    return with_z_scores(costs_df, {f"z_{cost}": cost for cost in COSTS})


def build_supply_controls(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Derive generation by fuel group, fuel shares and a fuel cost index per area and month."""
    workspace = Workspace(spark, source_dir, run)
    return apply_generation_batch(workspace, OPERATIONS.landed(workspace))


def summarize_fuel_shares(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Report the null percentage, out-of-range count and mean of each fuel share."""
    return share_summary(
        fuel_mix(OPERATIONS.preview(Workspace(spark, source_dir, run)))
    )
