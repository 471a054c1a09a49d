"""Tests for incremental loads into an existing warehouse, with hand-calculated expected results."""

import datetime as dt
import json
import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.dense_model import DenseModel
from tests.support import (
    assert_same_rows,
    expected_rows,
    get_query_plan,
    rows_of,
    read_run_csv,
    collect_sorted_tuples,
    write_tables,
)
from wattmart.errors import QualityError
from wattmart.jobs import JOBS
from wattmart.plans import layout
from wattmart.plans.imputation.estimates import BASELINE_RUN
from wattmart.plans.ingest.live import STATES
from wattmart.plans.staging.feeds import RETAIL
from wattmart.plans.study.sample import PRICE, REGRESSORS, check_sample
from wattmart.plans.workspace import Workspace
from wattmart.sources.inputs import INPUT_SCHEMAS
from wattmart.sources.service import Client

JANUARY = dt.date(2024, 1, 1)
FEBRUARY = dt.date(2024, 2, 1)


def fuel(period, fuel_type, generation, cost=None):
    codes = {
        "period": period,
        "location": "QA",
        "sectorid": "1",
        "fueltypeid": fuel_type,
        "fueltypedescription": fuel_type,
    }
    return codes | {"generation": generation, "cost": cost}


def price(period, cents, state="QA"):
    measures = {"price": cents, "sales": "10", "customers": None, "revenue": None}
    return {"period": period, "stateid": state, "sectorid": "RES"} | measures


def landed(record_no, area_id, record):
    return record | {"record_no": record_no, "area_id": area_id}


def body(*records):
    return json.dumps({"response": {"total": min(len(records), 25), "data": records}})


def response(response_id, feed, *records):
    page_fields = {
        "page_offset": 0,
        "attempt": 1,
        "http_status": 200,
        "body": body(*records),
    }
    return {
        "response_id": response_id,
        "pull_id": response_id,
        "feed": feed,
    } | page_fields


def test_controls_keep_one_row_per_area_month_and_preserve_unrevised_fuels(
    spark, tmp_path, run
):
    first_batch = [
        landed(area, area, fuel("2024-01", "coal", "3", cost=str(area)))
        for area in (1, 2)
    ]
    first_dir = write_tables(tmp_path / "first", ops_feed=first_batch)
    JOBS["stage_operations"](spark, first_dir, run)
    JOBS["build_supply_controls"](spark, first_dir, run)

    second_dir = write_tables(
        tmp_path / "second",
        ops_feed=[landed(3, 1, fuel("2024-02", "coal", "3", cost="3"))],
    )
    controls_df = JOBS["build_supply_controls"](spark, second_dir, run)
    proxies = {
        (area, month): proxy
        for area, month, proxy in collect_sorted_tuples(
            controls_df, *layout.AREA_MONTH_KEY, "fuel_cost_proxy"
        )
    }
    assert controls_df.count() == 3
    assert proxies == pytest.approx(
        {(1, JANUARY): -(1.5**0.5), (2, JANUARY): 0, (1, FEBRUARY): 1.5**0.5}
    )
    assert JOBS["load_fuel_fact"](spark, second_dir, run).count() == 15

    third_dir = write_tables(
        tmp_path / "third", ops_feed=[landed(4, 1, fuel("2024-02", "natural gas", "1"))]
    )
    revised_df = JOBS["build_supply_controls"](spark, third_dir, run).filter(
        "month(month_date) = 2"
    )
    assert collect_sorted_tuples(revised_df, "share_coal", "share_gas") == [
        (0.75, 0.25)
    ]


def test_pulls_override_landed_records_and_rewrite_only_affected_partitions(
    spark, tmp_path, run
):
    prices = [
        price("2024-02", "9"),
        price("2024-02", "7", state="US"),
        price("2024-13", "7"),
    ]
    input_dir = write_tables(
        tmp_path,
        retail_feed=[
            landed(900, 1, price("2024-01", "1")),
            landed(901, 1, price("2024-02", "2")),
        ],
        ops_feed=[
            landed(900, 1, fuel("2024-01", "coal", "3")),
            landed(901, 1, fuel("2024-02", "coal", "3")),
        ],
        feed_pages=[
            response(
                1,
                "retail",
                *(record | {"areaid": "1"} for record in prices),
                price("2024-02", "7"),
            ),
            response(
                2, "operations", fuel("2024-02", "natural gas", "1") | {"areaId": 1}
            ),
        ],
    )
    workspace = Workspace(spark, input_dir, run)
    partitioned_tables = (
        layout.STAGE_RETAIL,
        layout.STAGE_OPERATIONS,
        layout.STAGE_FUEL_MIX,
        layout.FACT_RETAIL,
    )
    JOBS["refresh_analysis_panel"](spark, input_dir, run)
    files_before = {
        spec.name: set(workspace.read(spec).inputFiles()) for spec in partitioned_tables
    }

    panel_df = JOBS["apply_pulls_to_mart"](spark, input_dir, run)
    expected = [(JANUARY, 1, 1, False), (FEBRUARY, 9, 0.75, True)]
    assert (
        collect_sorted_tuples(
            panel_df, "month_date", "res_price_cents_kwh", "share_coal", "from_pull"
        )
        == expected
    )
    rejection_reasons = pq.read_table(
        f"{workspace.run_dir}/set_aside_retail_records.parquet"
    )["reason"].to_pylist()
    assert sorted(rejection_reasons) == ["invalid", "no_area", "unlisted_state"]
    for spec in partitioned_tables:
        changed_files = files_before[spec.name] ^ set(workspace.read(spec).inputFiles())
        assert {re.search(r"part=(\d+)", file)[1] for file in changed_files} == {
            "202402"
        }
        assert "Exchange" not in get_query_plan(workspace.read(spec))

    stored_rows = [rows_of(workspace.read(spec)) for spec in partitioned_tables]
    assert_same_rows(
        rows_of(JOBS["apply_pulls_to_mart"](spark, input_dir, run)), rows_of(panel_df)
    )
    for spec, rows in zip(partitioned_tables, stored_rows, strict=True):
        assert_same_rows(rows_of(workspace.read(spec)), rows)


def test_oversized_page_record_numbers_do_not_overlap_next_response(spark, tmp_path):
    old_records = [price("2024-01", "1") | {"areaid": area} for area in range(27)]
    pages = [
        response(1, "retail", *old_records),
        response(2, "retail", price("2024-01", "2") | {"areaid": 26}),
    ]
    loaded_df = JOBS["load_extracted_retail"](
        spark, write_tables(tmp_path, feed_pages=pages)
    )
    assert collect_sorted_tuples(loaded_df, "area_id", "price") == [
        *((area, 1) for area in range(26)),
        (26, 2),
    ]
    assert len(set(collect_sorted_tuples(loaded_df, "record_no"))) == 27


def test_fetched_price_replaces_staged_price_with_high_record_number(
    spark, tmp_path, run
):
    JOBS["stage_retail"](
        spark,
        write_tables(tmp_path, retail_feed=[landed(100_000, 1, price("2024-01", "1"))]),
        run,
    )
    page = body(price("2024-01", "9") | {"areaid": 1})
    client = Client("made-up key", lambda url, timeout: (200, page))
    JOBS["fetch_live_feed"](
        spark,
        "unused",
        run,
        retail_url="a",
        operations_url="b",
        client=client,
        load=True,
    )
    workspace = Workspace(spark, "unused", run)
    assert collect_sorted_tuples(
        RETAIL.merge(workspace, workspace.read(layout.RAW_RETAIL)), "price_cents_kwh"
    ) == [(9,)]


def test_uploads_update_facilities_in_received_order(spark, tmp_path, run):
    def make_upload(upload_id, day, *records):
        content = "\n".join(
            ["facility_id,status,mw_high,state,name,county,lat,long", *records]
        )
        metadata = {"upload_id": upload_id, "received_at": dt.datetime(2026, 1, day)}
        return metadata | {"file_name": f"{day}.csv", "content": content}

    facilities = [
        (1, "a", 1, "10"),
        (2, " b", 1, "20"),
        (3, "c", 2, "5"),
        (4, "d", 3, None),
    ]
    facility_rows = [
        dict(zip(("line_no", "facility_id", "area_id", "mw_high"), facility))
        for facility in facilities
    ]
    uploads = [
        make_upload(
            1,
            9,
            "a,Operating,12,QA",
            "b,Closed,99,QA",
            "c,Operating,,QA",
            "d,Operating,4,QA",
        ),
        make_upload(
            2, 3, "a,Operating,11,QA", "unknown,Operating,1,QA", " ,Operating,1,QA"
        ),
    ]
    operating_rows = [
        row | {"state": "QA", "status": "Operating"} for row in facility_rows
    ]
    input_dir = write_tables(
        tmp_path, facility_rows=operating_rows, facility_uploads=uploads
    )
    areas_df = JOBS["apply_facility_uploads"](spark, input_dir, run)
    workspace = Workspace(spark, input_dir, run)
    assert collect_sorted_tuples(
        areas_df, "area_id", "total_mw_before", "total_mw"
    ) == [(1, 30, 32), (2, 5, 5), (3, None, 4)]
    assert collect_sorted_tuples(
        workspace.read(layout.RAW_FACILITIES).filter("facility_id = 'a'"), "source_ref"
    ) == [("9.csv",)]
    rejection_reasons = pq.read_table(f"{workspace.run_dir}/set_aside_uploads.parquet")[
        "reason"
    ].to_pylist()
    assert sorted(rejection_reasons) == ["no_area", "no_facility_id"]

    staged_rows = rows_of(workspace.read(layout.STAGE_FACILITIES))
    JOBS["apply_facility_uploads"](spark, input_dir, run)
    assert_same_rows(rows_of(workspace.read(layout.STAGE_FACILITIES)), staged_rows)


def test_current_imputation_run_can_be_reregistered(spark, tmp_path):
    base_row = {"state": "QA", "status": "Operating"}
    rows = [
        base_row | {"line_no": 1, "facility_id": "a", "mw_high": "5"},
        base_row | {"line_no": 2, "facility_id": "b"},
    ]
    runs = [
        {"run_id": BASELINE_RUN.run_id, "algorithm": "old", "is_current": True},
        {"run_id": "older"},
    ]
    registry_df = JOBS["register_imputation_run"](
        spark, write_tables(tmp_path, facility_rows=rows, impute_runs=runs)
    )
    expected = [("band_median", True, 1), ("unknown", False, 0)]
    assert (
        collect_sorted_tuples(registry_df, "algorithm", "is_current", "n_results")
        == expected
    )


def test_strict_run_fails_without_within_area_exposure_variation(spark, tiny_dir, run):
    workspace = Workspace(spark, tiny_dir, replace(run, strict=True))
    sample_df = spark.range(6).selectExpr(
        "id % 2 AS area_id", f"double(id % 2) AS {REGRESSORS[0]}"
    )
    with pytest.raises(QualityError, match="entities_with_variation"):
        check_sample(workspace, workspace.input("study_panel"), sample_df)


def test_each_imputation_scenario_matches_dense_fit(spark, tiny_dir, tmp_path, run):
    actual = {
        row.scenario: row
        for row in JOBS["imputation_sensitivity"](spark, tiny_dir, run).collect()
    }
    panel = expected_rows("refresh_analysis_panel", tiny_dir)
    mw_by_scenario = {}
    for exposure in expected_rows("exposure_by_imputation_run", tiny_dir):
        mw_by_scenario.setdefault(f"run:{exposure['run_id']}", {})[
            exposure["area_id"]
        ] = exposure["total_mw"]
        mw_by_scenario.setdefault("reported_only", {})[exposure["area_id"]] = exposure[
            "reported_mw"
        ]
    assert (
        actual.keys()
        == mw_by_scenario.keys()
        == {row["scenario"] for row in read_run_csv(run, "imputation_sensitivity")}
    )
    for index, (scenario, mw_by_area) in enumerate(mw_by_scenario.items()):
        scenario_panel = [
            row | {"total_mw": mw_by_area.get(row["area_id"], 0.0)} for row in panel
        ]
        sample = expected_rows(
            "prepare_regression_sample",
            write_tables(tmp_path / str(index), study_panel=scenario_panel),
        )
        model, row = DenseModel(sample, PRICE, REGRESSORS), actual[scenario]
        assert (row.scenario_mw, row.nobs, row.beta) == pytest.approx(
            (sum(mw_by_area.values()), model.n, model.slopes[0])
        )


def read_extracted_as_landed(input_dir, feed, table):
    """Yield a feed's extracted records from their response bodies as landed records, numbered after all existing ones."""
    pages = {
        (page["pull_id"], page["page_offset"]): page
        for page in expected_rows("stream_page_landing", input_dir)
    }
    bodies = {
        row["response_id"]: row["body"]
        for row in pq.read_table(f"{input_dir}/feed_pages.parquet").to_pylist()
    }
    column_mapping = {name.replace("_", ""): name for name in INPUT_SCHEMAS[table]}
    for extracted in expected_rows(f"extract_{feed}_pages", input_dir):
        response_id = pages[extracted["pull_id"], extracted["page_offset"]][
            "response_id"
        ]
        fields = json.loads(bodies[response_id], parse_int=str)["response"]["data"][
            extracted["record_pos"]
        ]
        record = {
            column_mapping.get(re.sub("[^a-z]", "", name.lower())): value
            for name, value in fields.items()
        }
        state = (
            (record.get("stateid") or record.get("location") or "").strip(" ").upper()
        )
        if record.get("area_id") and state in STATES:
            yield landed(
                10**12 + 1000 * response_id + extracted["record_pos"],
                int(record["area_id"]),
                record,
            )


def test_applying_sample_pulls_matches_full_refresh_from_extended_feeds(
    spark, sample_dir, tmp_path
):
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in INPUT_SCHEMAS
    }
    tables["retail_feed"] += read_extracted_as_landed(
        sample_dir, "retail", "retail_feed"
    )
    tables["ops_feed"] += read_extracted_as_landed(sample_dir, "operations", "ops_feed")
    panel_df = JOBS["apply_pulls_to_mart"](spark, sample_dir)
    assert panel_df.filter("from_pull").count() > 0
    expected = expected_rows("refresh_analysis_panel", write_tables(tmp_path, **tables))
    assert_same_rows(rows_of(panel_df.drop("from_pull")), expected)
