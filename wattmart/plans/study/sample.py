"""Build the regression sample from an analysis panel, with data quality checks and descriptive statistics."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import is_true, alias_columns
from wattmart.functions.numbers import finite
from wattmart.functions.text import matches_fully
from wattmart.operators import checks
from wattmart.operators.conform import add_missing_columns, require_columns
from wattmart.operators.profiling import null_rates
from wattmart.operators.quantiles import TAIL, summarize, winsorize
from wattmart.operators.reshape import entity_month_grid
from wattmart.plans.layout import AREA_MONTH_KEY, SHARES
from wattmart.plans.mart.panel import exposure_ratio
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import (
    checkpoint_dataframe,
    materialize_summary,
    create_local_dataframe,
)
from wattmart.schema import get_columns_by_type, quoted

PRICE = "res_price_cents_kwh"
EXPOSURE = "dc_mw_per_res_mkwh"
WINSORIZED_EXPOSURE = f"{EXPOSURE}_w"

# The renewables share is omitted as the reference category.
CONTROLS = (
    "ln_generation_mwh_total",
    "share_coal",
    "share_gas",
    "share_nuclear",
    "fuel_cost_proxy",
)
REGRESSORS = (WINSORIZED_EXPOSURE, *CONTROLS)

SUPPLY_COLUMNS = ("generation_mwh_total", *SHARES, "fuel_cost_proxy")
REQUIRED_COLUMNS = (
    *AREA_MONTH_KEY,
    "state_code",
    PRICE,
    "res_sales_mkwh",
    "total_mw",
    *SUPPLY_COLUMNS,
)

# Maximum allowed null rate for each model input.
NULL_RATE_THRESHOLDS = {
    PRICE: 0.05,
    "generation_mwh_total": 0.10,
    **dict.fromkeys(
        (EXPOSURE, "fuel_cost_proxy", "share_coal", "share_gas", "share_nuclear"), 0.25
    ),
}


def with_exposure(panel: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, then derive the exposure column."""
    measures = [
        name for name in get_columns_by_type(panel, "double") if name != EXPOSURE
    ]
    return panel.withColumns({name: finite(name) for name in measures}).withColumn(
        EXPOSURE, finite(exposure_ratio())
    )


def with_model_variables(panel: DataFrame) -> DataFrame:
    """Add the exposure and log generation columns; the logarithm is null where undefined."""
    return with_exposure(panel).withColumn(
        "ln_generation_mwh_total", F.log1p("generation_mwh_total")
    )


def filter_priced_rows(panel: DataFrame) -> DataFrame:
    """Add the model variables and keep only rows with a non-null price."""
    return with_model_variables(panel).filter(F.isnotnull(PRICE))


def compute_exposure_bounds(
    priced_df: DataFrame, mw_columns: Iterable[str]
) -> dict[str, Sequence[float | None]]:
    """Compute exposure winsorization bounds per MW column, sharing scans of the ``filter_priced_rows`` output."""
    exposures = {name: finite(exposure_ratio(finite(name))) for name in mw_columns}
    return {
        name: summary.quantiles
        for name, summary in summarize(priced_df, exposures, [TAIL, 1 - TAIL]).items()
    }


def regression_sample(
    panel: DataFrame,
    bounds: Sequence[float | None] | None = None,
    **extra_columns: Column,
) -> DataFrame:
    """Winsorize exposure over all priced rows before dropping incomplete cases, and add any ``extra_columns``.

    ``bounds`` optionally supplies the panel's precomputed bounds from ``compute_exposure_bounds``.
    """
    winsorized_df = winsorize(
        filter_priced_rows(panel), EXPOSURE, WINSORIZED_EXPOSURE, bounds=bounds
    )
    return winsorized_df.dropna(subset=list(REGRESSORS)).select(
        *AREA_MONTH_KEY, PRICE, EXPOSURE, *REGRESSORS, *alias_columns(**extra_columns)
    )


def save_sample(space: Workspace, sample: DataFrame) -> DataFrame:
    """Write a snapshot of the sample to the run directory, sorted by area and month."""
    return space.snapshot("regression_sample", sample.orderBy(*AREA_MONTH_KEY))


def check_sample(space: Workspace, panel: DataFrame, sample: DataFrame) -> int:
    """Record the sample size and the panel's priced row count, and check that exposure varies within some area.

    Returns the number of areas with varying exposure.
    """
    variation = checks.check_within_variation(
        sample, "sample", "area_id", WINSORIZED_EXPOSURE
    )
    sample_count, priced_count, variation = space.together(
        sample.count,
        filter_priced_rows(panel).count,
        lambda: materialize_summary(variation),
    )
    space.note(
        "sample_size", {"rows_kept": sample_count, "rows_with_price": priced_count}
    )
    return int(space.gate("exposure_variation", variation).first().observed)


def check_model_inputs(space: Workspace, panel: DataFrame) -> DataFrame:
    """Validate a panel's columns, key uniqueness, value domains and null rates in one scan, and save the results."""
    df = with_exposure(require_columns(panel, REQUIRED_COLUMNS, "the panel"))
    expectations = [
        *(
            checks.null_fraction(column, threshold)
            for column, threshold in NULL_RATE_THRESHOLDS.items()
        ),
        *(
            checks.expect_values_between("out_of_range", [share], 0, 1)
            for share in SHARES
        ),
        checks.expect_no_rows_where("not_positive", F.col(PRICE) <= 0, PRICE),
        checks.expect_no_rows_where(
            "bad_code", ~is_true(matches_fully("state_code", "[A-Z]{2}")), "state_code"
        ),
        checks.Check(
            "duplicate_keys",
            F.count("*") - F.count_distinct(F.struct(*AREA_MONTH_KEY)),
            high=0,
            column=AREA_MONTH_KEY[0],
        ),
    ]
    count_exprs = {
        "rows": F.count("*"),
        "areas": F.count_distinct("area_id"),
        "months": F.count_distinct("month_date"),
    }
    # Metrics without thresholds share the same scan, but are saved to the summary instead of the quality gate.
    metrics = [
        *(checks.Check(name, expr) for name, expr in count_exprs.items()),
        *(
            checks.Check("nulls", F.count_if(F.isnull(quoted(name))), column=name)
            for name in df.columns
        ),
    ]
    results = materialize_summary(checks.measure(df, "panel", expectations + metrics))
    observed = {
        (row.check_name, row.column_name): row.observed for row in results.collect()
    }
    shape = {name: int(observed[name, None]) for name in count_exprs} | {
        "columns": len(df.columns)
    }
    _save_input_summary(
        space, shape, {name: int(observed["nulls", name]) for name in df.columns}
    )
    return space.gate("model_input_checks", results.filter(F.isnotnull("high")))


def save_descriptive_stats(space: Workspace, panel: DataFrame) -> DataFrame:
    """Save statistics for the unwinsorized model variables, overall and for areas with and without data centers."""
    df = with_model_variables(add_missing_columns(panel, {"dc_count": "bigint"}))
    has_dc = is_true(df.dc_count > 0)
    groups = {
        "Overall": F.lit(True),
        "Has DC in area": has_dc,
        "No DC in area": ~has_dc,
    }
    value_exprs = {
        (variable, group): F.when(in_group, df[variable])
        for variable in (PRICE, EXPOSURE, *CONTROLS)
        for group, in_group in groups.items()
    }
    summaries, group_sizes = space.together(
        lambda: summarize(df, value_exprs, [0.25, 0.5, 0.75]),
        df.agg(
            *(F.count_if(in_group).alias(group) for group, in_group in groups.items())
        ).first,
    )
    rows = (
        (
            variable,
            group,
            s.n,
            (
                100 * (group_sizes[group] - s.n) / group_sizes[group]
                if group_sizes[group]
                else None
            ),
            *s.distribution,
        )
        for (variable, group), s in summaries.items()
    )
    schema = """variable string, group_name string, n bigint, pct_missing double, mean double, std double,
                 min_value double, p25 double, median double, p75 double, max_value double"""
    return space.report(
        "model_variables", create_local_dataframe(space.spark, rows, schema)
    )


def model_input_gate(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Validate the panel snapshot's columns, keys, value domains and null rates before fitting."""
    space = Workspace(spark, source_dir, run)
    results = check_model_inputs(space, space.landed("study_panel"))
    return results.select(
        "check_name",
        "column_name",
        "observed",
        results.high.alias("threshold"),
        "passed",
    )


def describe_model_variables(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Summarize the panel snapshot's model variables, overall and by whether an area has data centers."""
    space = Workspace(spark, source_dir, run)
    return save_descriptive_stats(space, space.input("study_panel"))


def prepare_regression_sample(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Build the regression sample from the panel snapshot, and check that exposure varies within some area."""
    space = Workspace(spark, source_dir, run)
    panel = space.input("study_panel")
    sample = save_sample(space, regression_sample(panel))
    check_sample(space, panel, sample)
    return sample


def check_exposure_variation(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Check that winsorized exposure varies within areas, and return the variation for each area."""
    space = Workspace(spark, source_dir, run)
    panel = space.input("study_panel")
    sample = checkpoint_dataframe(
        regression_sample(panel).select("area_id", WINSORIZED_EXPOSURE)
    )
    varying_area_count = check_sample(space, panel, sample)
    n_rows = F.count("*")
    varies = F.min(WINSORIZED_EXPOSURE) < F.max(WINSORIZED_EXPOSURE)
    within_sd = F.when(varies, F.stddev_samp(WINSORIZED_EXPOSURE)).when(n_rows > 1, 0.0)
    area_stats = sample.groupBy("area_id").agg(
        *alias_columns(n_rows=n_rows, within_sd=within_sd, varies=varies)
    )
    return area_stats.withColumns(
        {
            "areas_varying": F.lit(varying_area_count).cast("bigint"),
            "passed": F.lit(varying_area_count > 0),
        }
    )


def approx_winsorize_exposure(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Winsorize exposure using single-pass approximate quantiles, for very large panels."""
    priced_df = filter_priced_rows(
        Workspace(spark, source_dir, run).input("study_panel")
    )
    winsorized_df = winsorize(priced_df, EXPOSURE, WINSORIZED_EXPOSURE, exact=False)
    return winsorized_df.select(
        *AREA_MONTH_KEY, EXPOSURE, "low_bound", "high_bound", WINSORIZED_EXPOSURE
    )


def panel_null_rates(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Rank the panel snapshot's columns by null rate."""
    space = Workspace(spark, source_dir, run)
    return space.report("panel_null_rates", null_rates(space.input("study_panel")))


def dense_area_month_grid(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Build a dense area-month grid, flagging the combinations that have a row or price in the panel snapshot."""
    flags = {"has_row": F.lit(True), "has_price": finite(PRICE).isNotNull()}
    return entity_month_grid(
        Workspace(spark, source_dir, run).input("study_panel"), *AREA_MONTH_KEY, flags
    )


def _save_input_summary(
    space: Workspace, shape: dict[str, int], null_counts: dict[str, int]
) -> None:
    sorted_columns = sorted(null_counts, key=lambda name: (-null_counts[name], name))
    rates = {name: null_counts[name] / max(shape["rows"], 1) for name in sorted_columns}
    ranked_rows = (
        (name, null_counts[name], rate, rank)
        for rank, (name, rate) in enumerate(rates.items(), start=1)
    )
    schema = (
        "column_name string, n_missing bigint, missing_fraction double, rank_no int"
    )
    space.report(
        "model_input_null_rates",
        create_local_dataframe(space.spark, ranked_rows, schema),
    )
    space.note(
        "model_input_summary",
        {**shape, "null_thresholds": NULL_RATE_THRESHOLDS, "null_rates": rates},
    )
