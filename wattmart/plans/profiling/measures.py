"""Profile numeric distributions and audit number parsing and revisions in the sources."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import is_true, alias_columns
from wattmart.functions.numbers import (
    feature_number,
    lenient_number,
    strict_number,
    round_to_integer,
)
from wattmart.functions.text import row_hash
from wattmart.operators.conform import empty_strings_to_null
from wattmart.operators.profiling import value_counts
from wattmart.operators.quantiles import Summary, sketch, summarize
from wattmart.operators.revisions import version_history
from wattmart.plans.ingest.raw import OPERATIONS
from wattmart.plans.profiling.columns import Counted
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import create_local_dataframe

MAIN_MEASURES = {
    "retail_feed": ("price", "sales", "revenue", "customers"),
    "ops_feed": (
        "generation",
        "cost",
        "consumption_for_eg_btu",
        "total_consumption_btu",
    ),
}
PERCENTILES = (1, 5, 50, 95, 99)

FACILITY_NUMBERS = (
    "lat",
    "long",
    "mw_high",
    "sizerank_numeric",
    "facility_size_sq_ft",
    "property_size_acres",
    "number_of_generators",
    "number_of_buildings",
)


def describe_feed_measures(
    spark: SparkSession,
    source_dir: str,
    run: Run | None = None,
    counted: Counted | None = None,
) -> DataFrame:
    """Compute summary statistics and exact percentiles for the feeds' main measures."""
    summaries = _measure_summaries(
        Workspace(spark, source_dir, run), exact=True, counted=counted
    )
    return create_local_dataframe(
        spark,
        (
            (dataset, measure, summary.n, *summary.distribution)
            for dataset, measure, summary in summaries
        ),
        """dataset string, measure string, n bigint, mean double, std double, min_value double,
           p01 double, p05 double, p50 double, p95 double, p99 double, max_value double""",
    )


def approx_measure_quantiles(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Approximate the main measures' percentiles in a single pass, for when exact ones are too expensive."""
    summaries = _measure_summaries(Workspace(spark, source_dir, run), exact=False)
    return create_local_dataframe(
        spark,
        (
            (dataset, measure, pct, summary.n, estimate)
            for dataset, measure, summary in summaries
            for pct, estimate in zip(PERCENTILES, summary.quantiles)
        ),
        "dataset string, measure string, pct int, n bigint, estimate double",
    )


def audit_number_parsing(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Return the result of every parsing rule for each distinct numeric string in the facility file."""
    counts_df = value_counts(
        Workspace(spark, source_dir, run).input("facility_rows"), FACILITY_NUMBERS
    )
    parsed_columns = alias_columns(
        lenient_value=lenient_number("value"),
        strict_value=strict_number("value"),
        feature_value=feature_number("value"),
    )
    return (
        counts_df.filter("value IS NOT NULL")
        .select(
            "column_name",
            *alias_columns(raw_text="value", n_cells="n_rows"),
            *parsed_columns,
        )
        .withColumn("integer_value", round_to_integer("strict_value"))
        .withColumn(
            "was_rounded",
            is_true(F.abs(F.col("strict_value") - F.col("integer_value")) > 1e-9),
        )
    )


def audit_feed_revisions(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Compare row hashes to distinguish revised generation records from resent duplicates."""
    key_columns = OPERATIONS.table.key
    records_df = empty_strings_to_null(
        Workspace(spark, source_dir, run).input("ops_feed")
    )
    hashed_df = records_df.withColumn("row_hash", F.unhex(row_hash(OPERATIONS.hashed)))
    history_df = version_history(
        hashed_df, key_columns, "record_no", "row_hash", "generation"
    ).filter("n_versions > 1")
    return history_df.select(
        history_df.last_version.alias("last_record_no"),
        *key_columns,
        "n_versions",
        "n_changes",
        lenient_number("first_value").alias("first_generation"),
        lenient_number("last_value").alias("last_generation"),
    )


def _measure_summaries(
    workspace: Workspace, exact: bool, counted: Counted | None = None
) -> list[tuple[str, str, Summary]]:
    probabilities = [pct / 100 for pct in PERCENTILES]

    def summarize_feed(
        dataset: str, measures: Sequence[str]
    ) -> list[tuple[str, str, Summary]]:
        feed_df = workspace.input(dataset)
        if exact and counted:
            counts_df = value_counts(
                feed_df, measures, counted.get(dataset)
            ).withColumn("number", lenient_number("value"))
            measure_exprs = {
                name: F.when(counts_df.column_name == name, counts_df.number)
                for name in measures
            }
            summary_by_measure = summarize(
                counts_df, measure_exprs, probabilities, weight="n_rows"
            )
        else:
            measure_exprs = {name: lenient_number(name) for name in measures}
            summary_by_measure = (summarize if exact else sketch)(
                feed_df, measure_exprs, probabilities
            )
        return [(dataset, name, summary_by_measure[name]) for name in measures]

    feed_summaries = workspace.together(
        *(partial(summarize_feed, *entry) for entry in MAIN_MEASURES.items())
    )
    return [summary for summaries in feed_summaries for summary in summaries]
