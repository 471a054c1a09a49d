"""Verify that streaming results match batch results regardless of arrival order or restarts."""

import itertools
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    expected_rows,
    rows_of,
    collect_sorted_tuples,
    write_rows,
    write_tables,
)
from wattmart.jobs import JOBS
from wattmart.plans.workspace import Workspace
from wattmart.sources import files
from wattmart.streaming.exposure import (
    CONTRIBUTIONS,
    REPORTED_EXPOSURE,
    SUBTOTALS,
    merge_facility_batch,
)

STREAMS = {
    "stream_page_landing": ("feed_pages", "response_id"),
    "stream_retail_upsert": ("retail_feed", "record_no"),
    "stream_supply_controls": ("ops_feed", "record_no"),
    "stream_area_exposure": ("facility_rows", "line_no"),
    "stream_feed_quality": ("ops_feed", "record_no"),
}


def make_file_writer(source_dir, table_name):
    """Return a function that appends rows to an input table as a new Parquet file."""
    file_counter = itertools.count()
    return lambda rows: write_rows(
        Path(source_dir, f"{table_name}.parquet", f"{next(file_counter)}.parquet"),
        table_name,
        rows,
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_late_data_replays_and_crash_recovery(
    spark, odd_dir, tmp_path, run, monkeypatch, name
):
    table_name, order_column = STREAMS[name]
    rows_desc = (
        pq.read_table(f"{odd_dir}/{table_name}.parquet")
        .sort_by([(order_column, "descending")])
        .to_pylist()
    )
    midpoint = len(rows_desc) // 2
    write_batch = make_file_writer(tmp_path, table_name)
    pq.write_table(
        pq.read_table(f"{odd_dir}/stored_retail.parquet"),
        tmp_path / "stored_retail.parquet",
    )
    write_batch(rows_desc[:midpoint])
    JOBS[name](spark, str(tmp_path), run)

    original_write = files.write_atomically

    def crash_after_publishing(*args):
        original_write(*args)
        raise RuntimeError("lost before the batch was recorded as done")

    write_batch(rows_desc[midpoint - 20 :])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "write_atomically", crash_after_publishing)
        JOBS[name](spark, str(tmp_path), run)
    assert_same_rows(
        rows_of(JOBS[name](spark, str(tmp_path), run)), expected_rows(name, odd_dir)
    )


def test_area_month_is_deleted_when_only_other_fuels_remain(spark, tmp_path, run):
    record = {
        "period": "2024-01",
        "location": "QA",
        "sectorid": "1",
        "fueltypeid": "X",
        "generation": "5",
    }
    write_batch = make_file_writer(tmp_path, "ops_feed")
    write_batch(
        [
            {
                **record,
                "record_no": area,
                "area_id": area,
                "fueltypedescription": "coal",
                "cost": str(area),
            }
            for area in (1, 2)
        ]
    )
    controls_df = JOBS["stream_supply_controls"](spark, str(tmp_path), run)
    assert collect_sorted_tuples(controls_df, "area_id", "fuel_cost_proxy") == [
        (1, -1),
        (2, 1),
    ]

    write_batch(
        [{**record, "record_no": 3, "area_id": 1, "fueltypedescription": "peat"}]
    )
    controls_df = JOBS["stream_supply_controls"](spark, str(tmp_path), run)
    assert collect_sorted_tuples(controls_df, "area_id", "fuel_cost_proxy") == [(2, 0)]


def test_moved_or_closed_facility_contribution_is_fully_retracted(spark, tmp_path, run):
    def make_row(line_no, facility_id, area_id, mw, status="Operating"):
        return {
            "line_no": line_no,
            "facility_id": facility_id,
            "area_id": area_id,
            "mw_high": mw,
            "state": "QA",
            "status": status,
        }

    write_batch = make_file_writer(tmp_path, "facility_rows")
    write_batch(
        [
            make_row(1, "huge", 1, "1e30"),
            make_row(2, "small", 1, "0.1"),
            make_row(3, "alone", 2, "5"),
            make_row(4, "idle", 4, "2"),
        ]
    )
    JOBS["stream_area_exposure"](spark, str(tmp_path), run)
    write_batch([make_row(5, "huge", 3, "7"), make_row(6, "alone", 2, "5", "Closed")])
    exposure_df = JOBS["stream_area_exposure"](spark, str(tmp_path), run)
    assert collect_sorted_tuples(exposure_df, "area_id", "total_mw") == [
        (1, 0.1),
        (3, 7),
        (4, 2),
    ]


def test_single_row_batch_reads_and_writes_only_affected_partitions(
    spark, tmp_path, run
):
    defaults = {"state": "QA", "status": "Operating", "mw_high": "1"}
    facility_rows = [
        defaults | {"line_no": i, "facility_id": str(i % 40), "area_id": i}
        for i in range(41)
    ]
    workspace = Workspace(
        spark, write_tables(tmp_path, facility_rows=facility_rows), run
    )
    merge_facility_batch(
        workspace, workspace.input("facility_rows").filter("line_no < 40")
    )

    moved_df = workspace.input("facility_rows").filter("facility_id = '0'")
    unaffected_files = {}
    for spec in (CONTRIBUTIONS, SUBTOTALS, REPORTED_EXPOSURE):
        affected_files = (
            workspace.table(spec).read(spec.parts_of(moved_df)).inputFiles()
        )
        paths = [
            Path(file.removeprefix("file:"))
            for file in workspace.read(spec).inputFiles()
            if file not in affected_files
        ]
        unaffected_files |= {path: path.read_bytes() for path in paths}
    # Temporarily corrupt the unaffected partitions so that the merge fails if it reads them.
    for path in unaffected_files:
        path.write_bytes(b"unreadable")
    merge_facility_batch(workspace, moved_df.filter("line_no = 40"))
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert len(unaffected_files) > 30
    assert collect_sorted_tuples(
        workspace.read(REPORTED_EXPOSURE), "area_id", "total_mw"
    ) == [(area, 1) for area in range(1, 41)]
