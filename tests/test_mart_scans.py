"""Tests for the number of scans in a mart load. All feed records and responses are synthetic."""

from tests.support import rows_read, collect_sorted_tuples, write_tables
from tests.test_later_inputs import FEBRUARY, JANUARY, landed, price, response
from wattmart.plans import layout
from wattmart.plans.mart.dimensions import draft_sectors
from wattmart.plans.mart.pulls import apply_pulls_to_mart
from wattmart.plans.workspace import Workspace
from wattmart.runtime import create_local_dataframe

ROW_COUNT = 5_000


def test_sector_name_lookup_does_not_rescan_for_unstaged_codes(spark, tmp_path, run):
    feed = [
        landed(n, n, price("2024-01", "1") | {"sectorname": "homes"})
        for n in range(ROW_COUNT)
    ]
    blank_code_records = [
        landed(ROW_COUNT + n, n, {"sectorid": " ", "sectorname": name})
        for n, name in enumerate("za")
    ]
    workspace = Workspace(
        spark, write_tables(tmp_path, retail_feed=feed + blank_code_records), run
    )
    staged_df = create_local_dataframe(spark, [("RES",)], "sector_code string")
    assert (
        ROW_COUNT
        <= rows_read(
            spark,
            lambda: draft_sectors(workspace, staged_df, workspace.input("retail_feed")),
        )
        < 2 * ROW_COUNT
    )


def test_month_without_pulls_is_scanned_at_most_eight_times(spark, tmp_path, run):
    feed = [
        landed(n, n % 100, price("2024-01", "1") | {"sectorid": f"S{n // 100}"})
        for n in range(ROW_COUNT)
    ]
    pages = [response(1, "retail", price("2024-02", "9") | {"areaid": 1})]
    input_dir = write_tables(
        tmp_path,
        retail_feed=[*feed, landed(ROW_COUNT, 1, price("2024-01", "1"))],
        feed_pages=pages,
    )

    def apply_pulls_and_verify():
        panel_df = apply_pulls_to_mart(spark, input_dir, run)
        assert collect_sorted_tuples(panel_df, "month_date", "from_pull") == [
            (JANUARY, False),
            (FEBRUARY, True),
        ]

    assert ROW_COUNT <= rows_read(spark, apply_pulls_and_verify) < 9 * ROW_COUNT


def test_dimensions_include_null_blank_and_stored_only_members_once_without_pulls(
    spark, tmp_path, run
):
    record = landed(1, 1, price("2024-02", "1") | {"sectorname": "homes"})
    blank_code_records = [
        landed(2 + n, 1, {"sectorid": "", "sectorname": name})
        for n, name in enumerate("za")
    ]
    invalid_record = landed(4, 9, price("2024-13", "1") | {"sectorid": "IND"})
    null_code_record = landed(5, 9, {"sectorname": "nameless"})
    stored_rows = [
        {"area_id": 2, "month_date": JANUARY, "sector_code": code}
        for code in ("COM", "COM", "", None)
    ]
    input_dir = write_tables(
        tmp_path,
        retail_feed=[
            record,
            record,
            *blank_code_records,
            invalid_record,
            null_code_record,
        ],
        stored_retail=stored_rows,
    )
    panel_df = apply_pulls_to_mart(spark, input_dir, run)
    workspace = Workspace(spark, input_dir, run)
    assert collect_sorted_tuples(panel_df, *layout.AREA_MONTH_KEY, "from_pull") == [
        (1, FEBRUARY, False)
    ]
    sectors = collect_sorted_tuples(
        workspace.read(layout.DIM_SECTOR), "sector_code", "sector_name"
    )
    assert sectors == [
        (None, None),
        ("", None),
        ("COM", "Commercial"),
        ("RES", "homes"),
    ]
    assert collect_sorted_tuples(workspace.read(layout.DIM_AREA), "area_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_tuples(workspace.read(layout.DIM_MONTH), "month_date") == [
        (JANUARY,),
        (FEBRUARY,),
    ]
