"""Jobs that read subsets of the landed feeds, snapshots and warehouse tables."""

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import alias_columns
from wattmart.functions.months import VALID_PERIOD_PATTERN
from wattmart.functions.text import matches_fully
from wattmart.operators.reshape import union_all
from wattmart.plans.layout import RAW_OPERATIONS, RAW_RETAIL
from wattmart.plans.workspace import Run, Workspace
from wattmart.sources.snapshots import (
    find_snapshot,
    infer_format,
    read_snapshot,
    write_snapshot,
)
from wattmart.sources.stored_queries import run_query

# Snapshot formats to write to each folder of the restore test.
RESTORE_TEST_FORMATS = {
    "all": ("parquet", "csv", "json"),
    "text": ("csv", "json"),
    "json": ("json",),
    "none": (),
}

# Spark orders NaN above infinity, so a single comparison filters out both.
SECTOR_TOTALS_SQL = """
    SELECT state_code, month_date, count(*) AS areas,
           sum(customers) FILTER (WHERE abs(customers) < double('inf')) AS customers,
           sum(revenue_musd) FILTER (WHERE abs(revenue_musd) < double('inf')) AS revenue_musd,
           sum(sales_mkwh) FILTER (WHERE abs(sales_mkwh) < double('inf')) AS sales_mkwh
    FROM {stage_retail}
    WHERE sector_code = :sector AND month_date BETWEEN :first_month AND :last_month
    GROUP BY state_code, month_date
"""


def faceted_feed_scan(
    spark: SparkSession,
    source_dir: str,
    run: Run | None = None,
    measures: Sequence[str] = ("generation", "cost"),
    locations: Sequence[str] = ("QA", "QB", "QC", "QD", "XA", "ZA"),
    start: str = "2023-01",
    end: str = "2025-10",
) -> DataFrame:
    """Read selected measures, states and months of the generation feed, pushing all three down to the Parquet scan."""
    return (
        Workspace(spark, source_dir, run)
        .input("ops_feed")
        .filter(
            F.col("location").isin(list(locations))
            & F.col("period").between(start, end)
        )
        .filter(matches_fully("period", VALID_PERIOD_PATTERN))
        .select("record_no", *RAW_OPERATIONS.key, *measures)
    )


def restore_retail_snapshot(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Test a restore: snapshot the retail feed, then read each folder back in its highest-priority available format."""
    workspace = Workspace(spark, source_dir, run)
    retail_df = workspace.input("retail_feed").select(
        "record_no", *RAW_RETAIL.key, "price", "sales"
    )
    root = workspace.new_path("retail_snapshots")
    paths = [
        f"{root}/{folder}/retail.{suffix}"
        for folder, formats in RESTORE_TEST_FORMATS.items()
        for suffix in formats
    ]
    written_paths = workspace.together(
        *(partial(write_snapshot, retail_df, path) for path in paths)
    )
    workspace.note("retail_snapshots", {"paths": written_paths})
    restored_dfs = []
    for folder in RESTORE_TEST_FORMATS:
        if path := find_snapshot(spark, f"{root}/{folder}", "retail"):
            df = read_snapshot(spark, path, dict(retail_df.dtypes))
            restored_dfs.append(
                df.select(
                    *alias_columns(
                        folder=F.lit(folder), file_format=F.lit(infer_format(path))
                    ),
                    "*",
                )
            )
    return union_all(restored_dfs)


def query_stored_retail(
    spark: SparkSession,
    source_dir: str,
    run: Run | None = None,
    sector: str = "RES",
    first_month: dt.date = dt.date(2023, 1, 1),
    last_month: dt.date = dt.date(2025, 10, 1),
    query: str = SECTOR_TOTALS_SQL,
) -> DataFrame:
    """Aggregate one sector of the stored retail table by state and month.

    A custom ``query`` can reference any warehouse table, e.g. ``{mart_analysis_panel}``, and use the same parameters.
    """
    parameters = {
        "sector": sector,
        "first_month": first_month,
        "last_month": last_month,
    }
    return run_query(
        spark,
        query,
        Workspace(spark, source_dir, run).tables_named_in(query),
        parameters,
    )
