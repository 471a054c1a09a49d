"""State-level robustness check of the service-area results, since prices are regulated at the state level."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import alias_columns
from wattmart.plans.layout import SHARES
from wattmart.plans.study.inference import coefficient_table, fit_prices
from wattmart.plans.study.sample import PRICE, regression_sample, with_exposure
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import checkpoint_dataframe

SUM_COLUMNS = (
    "res_sales_mkwh",
    "res_customers",
    "dc_count",
    "total_mw",
    "generation_mwh_total",
)

# Measures aggregated by weighted mean across a state's areas, mapped to their weight columns.
WEIGHT_BY_COLUMN = {
    PRICE: "res_sales_mkwh",
    **dict.fromkeys((*SHARES, "fuel_cost_proxy"), "generation_mwh_total"),
}


def aggregate_to_states(panel: DataFrame) -> DataFrame:
    """Aggregate the panel by state and month; weighted means only include rows with a positive weight."""

    def weighted_mean(measure: str, weight: str) -> Column:
        valid_weight = F.when((F.col(weight) > 0) & F.isnotnull(measure), F.col(weight))
        return F.try_divide(F.sum(F.col(measure) * valid_weight), F.sum(valid_weight))

    agg_exprs = alias_columns(
        areas=F.count("*"),
        **{measure: F.sum(measure) for measure in SUM_COLUMNS},
        **{
            measure: weighted_mean(measure, weight)
            for measure, weight in WEIGHT_BY_COLUMN.items()
        },
    )
    return with_exposure(
        with_exposure(panel).groupBy("state_code", "month_date").agg(*agg_exprs)
    )


def state_month_panel(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Aggregate the panel snapshot to one row per state and month."""
    return aggregate_to_states(Workspace(spark, source_dir, run).input("study_panel"))


def fit_state_regression(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Fit the price model with state and month fixed effects, and standard errors clustered by both."""
    space = Workspace(spark, source_dir, run)
    state_panel = checkpoint_dataframe(
        aggregate_to_states(space.input("study_panel")).withColumnRenamed(
            "state_code", "area_id"
        )
    )
    return space.report(
        "state_coefficients",
        coefficient_table(spark, fit_prices(regression_sample(state_panel))),
    )
