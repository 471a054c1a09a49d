"""Tests that ingestion profiles a feed from one shared set of value counts. All feed records are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    expected_rows,
    rows_of,
    rows_read,
    write_tables,
)
from wattmart.operators.quantiles import summarize
from wattmart.plans.ingest.checked import ingest_sources
from wattmart.plans.ingest.raw import SOURCES
from wattmart.plans.workspace import Workspace
from wattmart.runtime import create_local_dataframe
from wattmart.schema import parse_schema
from wattmart.sources.snapshots import read_snapshot


def test_ingestion_scans_feed_and_raw_table_at_most_six_times_in_total(
    spark, tmp_path, run
):
    row_count = 20_000
    records = [
        {"record_no": n, "area_id": n, "price": str(n), "generation": str(n)}
        for n in range(row_count)
    ]
    workspace = Workspace(
        spark, write_tables(tmp_path, retail_feed=records, ops_feed=records), run
    )
    assert (
        2 * row_count
        <= rows_read(spark, lambda: ingest_sources(workspace))
        < 7 * 2 * row_count
    )


def test_reports_from_shared_counts_match_sql_for_nulls_duplicates_and_malformed_strings(
    spark, odd_dir, run
):
    workspace = Workspace(spark, odd_dir, run)
    assert_same_rows(
        rows_of(ingest_sources(workspace)),
        expected_rows("ingest_checked_sources", odd_dir),
    )
    for report, job in {
        "frequent_codes": "frequent_codes",
        "feed_measures": "describe_feed_measures",
    }.items():
        assert_same_rows(
            workspace.reports[report].to_pylist(), expected_rows(job, odd_dir)
        )

    profiles = [
        workspace.reports[f"{source.name}_profile"]
        .drop_columns("data_type")
        .to_pylist()
        for source in SOURCES
    ]
    assert_same_rows(
        [row for profile in profiles for row in profile],
        expected_rows("profile_raw_sources", odd_dir),
    )

    schema = parse_schema("dataset string, code string, n_rows bigint")
    actual_codes = rows_of(
        read_snapshot(spark, f"{workspace.run_dir}/invalid_state_codes.csv", schema)
    )
    expected_codes = expected_rows("invalid_state_codes", odd_dir)
    assert_same_rows(
        actual_codes, [row | {"code": row["code"] or None} for row in expected_codes]
    )


def test_optional_measure_column_may_be_missing_or_differ_in_case(spark, tmp_path, run):
    records = [{"record_no": n, "total_consumption_btu": "4"} for n in range(3)]
    feed_path = Path(write_tables(tmp_path, ops_feed=records), "ops_feed.parquet")
    feed_table = pq.read_table(feed_path).drop_columns("consumption_for_eg_btu")
    pq.write_table(
        feed_table.rename_columns({"total_consumption_btu": "Total_Consumption_BTU"}),
        feed_path,
    )
    workspace = Workspace(spark, str(tmp_path), run)
    assert [row.rows_loaded for row in ingest_sources(workspace).collect()] == [0, 0, 1]
    measures = workspace.reports["feed_measures"].to_pylist()
    assert [(row["measure"], row["n"], row["p50"]) for row in measures if row["n"]] == [
        ("total_consumption_btu", 3, 4)
    ]


@pytest.mark.parametrize(("centre", "scale"), [(0, 50), (1e9, 1), (0.1, 0)])
def test_weighted_summary_matches_repeated_rows(spark, centre, scale):
    rng = np.random.default_rng(3)
    probabilities = [0, 0.01, 0.5, 0.99, 1]
    values = rng.normal(centre, scale, 300)
    weights = rng.integers(1, 9, 300)
    weights[0] = 400
    df = create_local_dataframe(
        spark, zip(values.tolist(), weights.tolist()), "value double, n bigint"
    )
    summary = summarize(
        df, {"value": "value"}, probabilities, subdivisions=64, weight="n"
    )["value"]
    repeated = np.repeat(values, weights)
    assert summary.n == len(repeated)
    assert summary.quantiles == pytest.approx(
        np.quantile(repeated, probabilities), rel=1e-14
    )
    assert (summary.mean, summary.std) == pytest.approx(
        (repeated.mean(), repeated.std(ddof=1))
    )
