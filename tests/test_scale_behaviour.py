"""Tests for cluster-scale behaviour: query plans, shared storage and task retries."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from tests.support import (
    assert_same_rows,
    expected_rows,
    get_query_plan,
    rows_of,
    read_run_json,
    session_settings,
    collect_sorted_tuples,
)
from wattmart.errors import WattmartError
from wattmart.jobs import JOBS
from wattmart.operators.numbering import number_rows
from wattmart.plans.staging.feeds import RETAIL
from wattmart.plans.workspace import Workspace
from wattmart.runtime import (
    broadcast_if_small,
    checkpoint_dataframe,
    get_checkpoint_dir,
)

# Jobs that return their main work as an unexecuted plan.
LAZY_JOBS = [
    "area_residual_autocorrelation",
    "audit_feed_revisions",
    "best_fuel_rows",
    "current_run_estimates",
    "dense_area_month_grid",
    "exposure_by_imputation_run",
    "frequent_codes",
    "map_feed_fields",
    "source_key_overview",
    "top_states_by_mw",
]


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor was lost")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(
    spark, tiny_dir, name
):
    plan = get_query_plan(JOBS[name](spark, tiny_dir))
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|EvalPython|Sort .*\n.*Exchange SinglePartition",
        plan,
    )


def test_faceted_scan_pushes_down_filters_and_prunes_columns(spark, tiny_dir):
    plan = get_query_plan(JOBS["faceted_feed_scan"](spark, tiny_dir), "formatted")
    assert re.search(r"PushedFilters: .*In\(location.*GreaterThanOrEqual\(period", plan)
    assert "consumption" not in plan


def test_current_run_filter_is_pushed_down(spark, tiny_dir):
    assert re.search(
        r"PushedFilters: .*EqualTo\(run_id",
        get_query_plan(JOBS["current_run_estimates"](spark, tiny_dir), "formatted"),
    )


def test_superseded_records_and_other_sectors_are_filtered_before_shuffle(
    spark, tiny_dir
):
    pre_shuffle_plan = get_query_plan(
        JOBS["best_fuel_rows"](spark, tiny_dir)
    ).rpartition("Exchange")[2]
    assert re.search(r"WindowGroupLimit .*Partial", pre_shuffle_plan)
    assert re.search(r"Filter .*trim\(sectorid#\d+, None\) = 1", pre_shuffle_plan)


def test_lookup_is_broadcast_only_within_row_limit(spark):
    def is_broadcast(max_rows):
        return "Broadcast" in get_query_plan(
            spark.range(100).join(broadcast_if_small(spark.range(10), max_rows), "id")
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert is_broadcast(max_rows=10)
        assert not is_broadcast(max_rows=9)


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, odd_dir, run):
    workspace = Workspace(spark, odd_dir, run)
    feed_df = workspace.input("retail_feed")
    staged_df = RETAIL.merge(workspace, fail_first_task_attempt(feed_df))
    assert_same_rows(rows_of(staged_df), expected_rows("stream_retail_upsert", odd_dir))
    assert read_run_json(run, "retail_feed_staging")["records"] == feed_df.count()
    assert (
        workspace.table(RETAIL.table)
        .replace(fail_first_task_attempt(staged_df))
        .count()
        == staged_df.count()
    )

    numbered_df, _ = number_rows(
        fail_first_task_attempt(spark.range(50, numPartitions=2)), ["id"], "number"
    )
    assert collect_sorted_tuples(numbered_df) == [(n, n + 1) for n in range(50)]


def test_checkpoints_are_written_to_shared_directory(spark):
    checkpoint_dataframe(spark.range(3))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    assert checkpoint_dir.is_relative_to(
        get_checkpoint_dir(spark).removeprefix("file:")
    ) and any(checkpoint_dir.glob("rdd-*/part-*"))


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(WattmartError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
