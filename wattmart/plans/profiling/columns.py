"""Profile row counts, keys, nulls and value frequencies in the three sources."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.text import is_state_code
from wattmart.operators import profiling
from wattmart.operators.reshape import union_all
from wattmart.operators.sampling import capped_sample
from wattmart.plans.ingest.raw import FACILITIES, FEEDS, OPERATIONS, SOURCES, RawSource
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import checkpoint_dataframe
from wattmart.schema import get_columns_by_type

NATURAL_KEYS = {source.name: source.table.key for source in SOURCES}

# Metadata columns added by the landing process rather than supplied by the source.
LANDING_COLUMNS = ("line_no", "record_no", "fetched_at")

# Code columns monitored for drift, with the number of top values to report for each.
CODE_COLUMN_LIMITS = {
    "facility_rows": {"status": 25},
    "retail_feed": {"sectorid": 15},
    "ops_feed": {"sectorid": 20, "fueltypeid": 20},
}
STATE_COLUMNS = {source.name: source.state for source in FEEDS.values()}

# Value counts already stored by a run, keyed by source name.
type Counted = Mapping[str, profiling.StoredCounts]


def count_feed_values(space: Workspace) -> Counted:
    """Precompute each feed's string value counts for reuse in column, code and measure profiling.

    The facility file is excluded because most of its values are unique and only one short column is reused.
    """

    def count_values(dataset: str) -> tuple[str, profiling.StoredCounts]:
        return dataset, profiling.StoredCounts.of(space.landed(dataset))

    return dict(
        space.together(
            *(partial(count_values, source.name) for source in FEEDS.values())
        )
    )


def save_profile(
    space: Workspace, dataset: str, stored: profiling.StoredCounts | None = None
) -> DataFrame:
    """Save a profile of a source's string columns, sorted by descending missing rate and cardinality."""
    landed_df = space.landed(dataset)
    profile_df = _with_dataset_name(
        profiling.column_profile(
            landed_df, get_columns_by_type(landed_df, "string"), stored
        ),
        dataset,
    )
    sort_order = [
        ("missing_fraction", "descending"),
        ("n_unique", "descending"),
        ("column_name", "ascending"),
    ]
    report_df = profile_df.withColumn("data_type", F.lit("string"))
    return space.report(f"{dataset}_profile", report_df, sort_order).drop("data_type")


def save_overview(space: Workspace, dataset: str) -> DataFrame:
    """Compute and save a source's row, duplicate and missing-value counts."""
    overview_df = profiling.dataset_overview(
        space.landed(dataset).drop(*LANDING_COLUMNS)
    )
    return space.note_row(
        f"{dataset}_overview", _with_dataset_name(overview_df, dataset)
    )


def typed_profile(space: Workspace, source: RawSource) -> DataFrame:
    """Profile a source in its raw table form: deduplicated by key, with numeric columns parsed and summarized."""
    raw_df = source.raw_rows(space.input(source.name))
    return profiling.table_profile(
        checkpoint_dataframe(raw_df.select(*source.columns).drop(*LANDING_COLUMNS))
    )


def profile_raw_sources(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Profile every string column in the sources and save the profiles as an ingestion audit trail."""
    workspace = Workspace(spark, source_dir, run)
    return union_all(
        workspace.together(
            *(partial(save_profile, workspace, dataset) for dataset in NATURAL_KEYS)
        )
    )


def profile_raw_facilities(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Profile every column of the typed raw facilities, including numeric distributions."""
    return typed_profile(Workspace(spark, source_dir, run), FACILITIES)


def profile_raw_feeds(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Profile every column of both typed raw feeds, including measure distributions."""
    workspace = Workspace(spark, source_dir, run)
    profile_dfs = workspace.together(
        *(partial(typed_profile, workspace, source) for source in FEEDS.values())
    )
    return union_all(
        _with_dataset_name(profile_df, source.name)
        for profile_df, source in zip(profile_dfs, FEEDS.values())
    )


def source_overview(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Count rows, duplicate rows and missing values in each source."""
    workspace = Workspace(spark, source_dir, run)
    return union_all(
        workspace.together(
            *(partial(save_overview, workspace, dataset) for dataset in NATURAL_KEYS)
        )
    )


def source_key_overview(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Check each source's natural key for duplicates and nulls, and list the columns with the most missing values."""
    workspace = Workspace(spark, source_dir, run)
    return _profile_datasets(
        NATURAL_KEYS,
        lambda dataset: profiling.key_overview(
            workspace.input(dataset), NATURAL_KEYS[dataset]
        ),
    )


def frequent_codes(
    spark: SparkSession,
    source_dir: str,
    run: Run | None = None,
    stored_counts: Counted | None = None,
) -> DataFrame:
    """List the most frequent status, sector and fuel codes to detect drift in the sources."""
    workspace, stored_counts = Workspace(spark, source_dir, run), stored_counts or {}

    def get_top_codes(dataset: str) -> DataFrame:
        return profiling.frequent_values(
            workspace.input(dataset),
            CODE_COLUMN_LIMITS[dataset],
            stored_counts.get(dataset),
        )

    codes_df = _profile_datasets(CODE_COLUMN_LIMITS, get_top_codes)
    return codes_df.select(
        "dataset", "column_name", "rank_no", codes_df.value.alias("code"), "n_rows"
    )


def invalid_state_codes(
    spark: SparkSession,
    source_dir: str,
    run: Run | None = None,
    stored_counts: Counted | None = None,
) -> DataFrame:
    """Report state codes in the feeds that are not two letters, without failing any load."""
    workspace, stored_counts = Workspace(spark, source_dir, run), stored_counts or {}

    def find_invalid_codes(dataset: str) -> DataFrame:
        column = STATE_COLUMNS[dataset]
        return profiling.invalid_codes(
            workspace.input(dataset),
            column,
            is_state_code(column),
            stored_counts.get(dataset),
        )

    return _profile_datasets(STATE_COLUMNS, find_invalid_codes)


def approx_column_cardinality(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Profile very large sources cheaply, with exact missing counts and approximate distinct counts."""
    workspace = Workspace(spark, source_dir, run)

    def estimate_cardinality(dataset: str) -> DataFrame:
        source_df = workspace.input(dataset)
        return profiling.approximate_cardinality(
            source_df, get_columns_by_type(source_df, "string")
        )

    return _profile_datasets(NATURAL_KEYS, estimate_cardinality)


def capped_feed_sample(
    spark: SparkSession, source_dir: str, run: Run | None = None, size: int = 200_000
) -> DataFrame:
    """Return a reproducible, size-limited sample of distinct generation records for inspection."""
    workspace = Workspace(spark, source_dir, run)
    records_df = workspace.input("ops_feed").select(
        "record_no", *OPERATIONS.table.key, "generation", "cost"
    )
    return capped_sample(records_df, "record_no", size, workspace.run.seed)


def _with_dataset_name(df: DataFrame, dataset: str) -> DataFrame:
    return df.select(F.lit(dataset).alias("dataset"), "*")


def _profile_datasets(
    datasets: Iterable[str], profile_fn: Callable[[str], DataFrame]
) -> DataFrame:
    return union_all(
        _with_dataset_name(profile_fn(dataset), dataset) for dataset in datasets
    )
