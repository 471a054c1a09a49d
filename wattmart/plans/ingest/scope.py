"""Reconcile received feed records against the requested states and months."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import alias_columns
from wattmart.functions.months import period_start
from wattmart.operators.partitioning import reduce_by_key
from wattmart.operators.reshape import union_all
from wattmart.plans.ingest.live import FIRST_MONTH, LAST_MONTH, STATES
from wattmart.plans.staging.feeds import OPERATIONS, RETAIL
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import create_local_dataframe

_STATE_MONTH_KEY = ("dataset", "state_code", "month_date")
_AREA_MONTH_KEY = (*_STATE_MONTH_KEY, "area_id")


def check_feed_scope(
    spark: SparkSession,
    source_dir: str,
    run: Run | None = None,
    states: Sequence[str] = STATES,
    start: str = FIRST_MONTH,
    end: str = LAST_MONTH,
) -> DataFrame:
    """Flag requested state-months missing from each feed, and out-of-scope records such as national totals."""
    workspace, states = Workspace(spark, source_dir, run), [
        state.strip().upper() for state in states
    ]
    feeds = {feed.source.name: feed for feed in (RETAIL, OPERATIONS)}
    first_month = period_start(F.lit(start))
    last_month = period_start(F.lit(end))
    months = F.when(
        first_month <= last_month,
        F.sequence(first_month, last_month, F.make_ym_interval(months=F.lit(1))),
    )
    requested_df = create_local_dataframe(
        spark, product(feeds, states), "dataset string, state_code string"
    )
    received_dfs = [
        feeds[name]
        .valid_records(workspace.input(name))
        .withColumn("dataset", F.lit(name))
        for name in feeds
    ]
    # Add a placeholder row per requested state-month so a single aggregation also covers those with no records.
    combined_df = union_all(
        [*received_dfs, requested_df.withColumn("month_date", F.explode(months))]
    )
    area_counts_df = reduce_by_key(combined_df, _AREA_MONTH_KEY, _count_records)
    counts_df = area_counts_df.groupBy(*_STATE_MONTH_KEY).agg(
        *alias_columns(n_records=F.sum("records"), n_areas=F.count("area_id"))
    )
    status = (
        F.when(~counts_df.state_code.isin(states), "unlisted_state")
        .when(~counts_df.month_date.between(first_month, last_month), "outside_months")
        .when(counts_df.n_records == 0, "missing")
        .otherwise("ok")
    )
    return counts_df.withColumn("status", status)


def _count_records(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*_AREA_MONTH_KEY).agg(
        F.count_distinct("record_no").alias("records")
    )
