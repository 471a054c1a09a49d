"""Tests for rows per task and shuffle volume. All feed records are synthetic."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    expected_rows,
    get_query_plan,
    rows_of,
    session_settings,
    collect_sorted_tuples,
    write_tables,
)
from wattmart.errors import QualityError
from wattmart.operators import partitioning, profiling
from wattmart.operators.joins import bitmap_filtered_join
from wattmart.plans.ingest.checked import ingest_checked_sources
from wattmart.plans.ingest.raw import load_raw_operations
from wattmart.plans.ingest.scope import check_feed_scope
from wattmart.plans.layout import RAW_OPERATIONS, RAW_RETAIL
from wattmart.plans.profiling.columns import profile_raw_feeds
from wattmart.plans.staging.deliveries import commit_checked_deliveries
from wattmart.plans.workspace import Workspace
from wattmart.sources.tables import Table, TableSpec

ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture(scope="module")
def feeds_dir(tmp_path_factory):
    """Write feeds with revisions, duplicates, some null sectors and a hot key holding a fifth of the records."""

    def make_record(record_no):
        key = record_no % 2_000 if record_no < 2_400 else 1
        return {
            "record_no": record_no,
            "fetched_at": dt.datetime(2025, 1, 1)
            + dt.timedelta(days=record_no // 1_200),
            "area_id": key // 10,
            "period": f"2024-{key % 10 + 1:02d}",
            "sectorid": "1" if key % 500 else None,
            **dict.fromkeys(["location", "stateid"], "QA"),
            **dict.fromkeys(["generation", "price"], str(record_no)),
            "fueltypeid": "ALL",
        }

    records = [
        make_record(record_no) for record_no in (*range(3_000), *range(0, 3_000, 100))
    ]
    facility_rows = [{"line_no": 1, "facility_id": "F1"}]
    return write_tables(
        tmp_path_factory.mktemp("feeds"),
        ops_feed=records,
        retail_feed=records,
        facility_rows=facility_rows,
    )


def measure_shuffle_bytes(spark, action):
    """Run an action and return the number of shuffle bytes written by its tasks."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def rows_in_largest_file(df):
    return max(
        row_count
        for _, row_count in df.select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .collect()
    )


def test_uniqueness_check_shuffles_keys_only_if_duplicates_are_suspected(
    spark, tmp_path
):
    table = Table(
        spark, str(tmp_path), TableSpec("long_keys", {"name": "string"}, key=("name",))
    )
    df = spark.range(5_000).select(
        F.sha2(F.col("id").cast("string"), 512).alias("name")
    )
    assert 0 < measure_shuffle_bytes(spark, lambda: table.replace(df)) < 5_000 * 32
    with pytest.raises(QualityError, match="double a key"):
        table.replace(df.union(df.limit(1)))


@pytest.mark.parametrize("words", [1, 1_000])
def test_bitmap_filtered_join_matches_left_join_regardless_of_saturation(spark, words):
    df = spark.range(600).selectExpr("id", "nullif(id % 300, 7) AS key")
    lookup_df = spark.range(0, 400, 7).selectExpr(
        "nullif(id, 14) AS key", "-id AS value"
    )
    assert collect_sorted_tuples(
        bitmap_filtered_join(df, lookup_df, "key", words)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", "left"))


def test_bitmap_filtered_join_avoids_shuffling_unmatched_rows(spark):
    df = spark.range(5_000).selectExpr("id AS key", "sha2(string(id), 512) AS text")
    lookup_df = spark.range(0, 5_000, 100).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        baseline_bytes = measure_shuffle_bytes(
            spark, df.join(lookup_df, "key", "left").collect
        )
        assert (
            measure_shuffle_bytes(
                spark, lambda: bitmap_filtered_join(df, lookup_df, "key").collect()
            )
            < baseline_bytes / 10
        )


def test_delivery_validation_matches_reference_with_small_tasks(spark, feeds_dir, run):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        validation_results = rows_of(commit_checked_deliveries(spark, feeds_dir, run))
    assert_same_rows(
        validation_results, expected_rows("commit_checked_deliveries", feeds_dir)
    )


def test_ingestion_limits_rows_per_task_for_both_feeds(spark, feeds_dir, run):
    summary = rows_of(ingest_checked_sources(spark, feeds_dir, run))
    assert_same_rows(summary, expected_rows("ingest_checked_sources", feeds_dir))
    for spec in (RAW_RETAIL, RAW_OPERATIONS):
        assert (
            rows_in_largest_file(Workspace(spark, feeds_dir, run).read(spec))
            <= ROWS_PER_TASK
        )


def test_raw_load_limits_rows_per_task_on_replace_and_append(spark, feeds_dir, run):
    for append in (False, True):
        loaded_df = load_raw_operations(spark, feeds_dir, run, append)
        assert_same_rows(
            rows_of(loaded_df), expected_rows("load_raw_operations", feeds_dir)
        )
        assert rows_in_largest_file(loaded_df) <= ROWS_PER_TASK


def test_scope_check_scales_task_count_with_record_count(spark, feeds_dir):
    scope_df = check_feed_scope(spark, feeds_dir)
    expected = expected_rows("check_feed_scope", feeds_dir)
    (num_tasks,) = re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_query_plan(scope_df))
    assert int(num_tasks) * ROWS_PER_TASK >= sum(row["n_records"] for row in expected)
    assert_same_rows(rows_of(scope_df), expected)


def test_typed_feed_profiling_limits_rows_per_task(spark, feeds_dir, monkeypatch):
    partition_sizes = []
    original_table_profile = profiling.table_profile

    def table_profile_spy(df):
        partition_sizes.extend(
            row_count
            for _, row_count in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_table_profile(df)

    monkeypatch.setattr(profiling, "table_profile", table_profile_spy)
    sector_profile_df = profile_raw_feeds(spark, feeds_dir).filter(
        "column_name = 'sectorid'"
    )
    assert (
        collect_sorted_tuples(sector_profile_df, "n_missing", "top_count")
        == [(4, 1_996)] * 2
    )
    assert max(partition_sizes) <= ROWS_PER_TASK


@pytest.mark.parametrize(("splits", "is_streamed"), [(2, True), (210, False)])
def test_shuffle_partitions_are_capped_only_for_large_input_splits(
    spark, splits, is_streamed
):
    df = spark.range(0, 210 * ROWS_PER_TASK, numPartitions=splits).selectExpr(
        "nullif(id % 1000, 7) AS key"
    )
    counts_df = partitioning.reduce_by_key(
        df, ["key"], lambda partitioned_df: partitioned_df.groupBy("key").count()
    )
    (num_tasks,) = re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_query_plan(counts_df))
    if is_streamed:
        assert int(num_tasks) == 200
        assert collect_sorted_tuples(counts_df) == collect_sorted_tuples(
            df.groupBy("key").count()
        )
    else:
        assert int(num_tasks) >= 210


def test_column_profile_does_not_sort_values(spark):
    df = spark.range(1_000).selectExpr(
        "string(999 - id) AS serial",
        "string(nullif(least(id % 10, 7), 0)) AS code",
        "string(null) AS blank",
    )
    profile_df = profiling.column_profile(df, df.columns)
    assert "Sort" not in get_query_plan(profile_df)
    assert collect_sorted_tuples(profile_df) == [
        ("blank", 1_000, 1.0, 0, None, 0),
        ("code", 100, 0.1, 7, "7", 300),
        ("serial", 0, 0.0, 1_000, "0", 1),
    ]
