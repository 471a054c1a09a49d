"""End-to-end ingestion: validate, profile, snapshot and load the three sources."""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from wattmart.operators.profiling import StoredCounts
from wattmart.plans.ingest.raw import FACILITIES, SOURCES, RawSource, load_landed
from wattmart.plans.profiling.columns import (
    count_feed_values,
    frequent_codes,
    invalid_state_codes,
    save_overview,
    save_profile,
)
from wattmart.plans.profiling.measures import describe_feed_measures
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import checkpoint_dataframe, create_local_dataframe

_SUMMARY_SCHEMA = """dataset string, rows_read bigint, rows_loaded bigint, duplicate_rows bigint, missing_cells bigint,
              listed_codes bigint, invalid_state_rows bigint, measure_values bigint"""


def ingest_sources(space: Workspace) -> DataFrame:
    """Save profiling reports for each source, overwrite its raw table and return one summary row per source.

    Data quality issues do not block a load, but a required column missing from any source fails the job
    before anything is modified.
    """
    space.together(*(partial(source.read, space) for source in SOURCES))
    value_counts = count_feed_values(space)
    profiling_args = space.spark, space.source_dir, space.run, value_counts

    def report_frequent_codes() -> Counter:
        sort_order = [
            (column, "ascending") for column in ("dataset", "column_name", "rank_no")
        ]
        codes = space.report(
            "frequent_codes", frequent_codes(*profiling_args), sort_order
        )
        return Counter(row.dataset for row in codes.collect())

    def report_invalid_states() -> Counter:
        # There can be as many invalid codes as rows, so write them from the executors.
        codes = checkpoint_dataframe(invalid_state_codes(*profiling_args))
        space.listing("invalid_state_codes", codes)
        return _totals(codes, "n_rows")

    code_counts, invalid_counts, measure_counts, *load_stats = space.together(
        report_frequent_codes,
        report_invalid_states,
        lambda: _totals(
            space.report("feed_measures", describe_feed_measures(*profiling_args)), "n"
        ),
        *(
            partial(_profile_and_load, space, source, value_counts.get(source.name))
            for source in SOURCES
        ),
    )

    def build_summary_row(name: str, stats: tuple[int, ...]) -> tuple:
        feed_stats = (
            (None, None)
            if name == FACILITIES.name
            else (invalid_counts[name], measure_counts[name])
        )
        return name, *stats, code_counts[name], *feed_stats

    rows = [
        build_summary_row(source.name, stats)
        for source, stats in zip(SOURCES, load_stats, strict=True)
    ]
    return space.report(
        "ingestion", create_local_dataframe(space.spark, rows, _SUMMARY_SCHEMA)
    )


def ingest_checked_sources(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Validate, profile, snapshot and load the three sources, saving code frequencies and measure statistics."""
    return ingest_sources(Workspace(spark, source_dir, run))


def _profile_and_load(
    space: Workspace, source: RawSource, stored: StoredCounts | None
) -> tuple[int, ...]:
    observation = Observation()
    _, overview, *_ = space.together(
        lambda: load_landed(space, source, tally=observation),
        lambda: save_overview(space, source.name).first(),
        lambda: space.snapshot(source.name, space.landed(source.name)),
        lambda: save_profile(space, source.name, stored),
    )
    rows_loaded = observation.get["rows_loaded"] if overview.n_rows else 0
    return overview.n_rows, rows_loaded, overview.duplicate_rows, overview.missing_cells


def _totals(report_df: DataFrame, column: str) -> Counter:
    return Counter(dict(report_df.groupBy("dataset").sum(column).collect()))
