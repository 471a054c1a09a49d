"""Tests for uploads, raw loads, extracts and the live fetch."""

import csv
import io
import json
import re
from dataclasses import replace
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    expected_rows,
    rows_of,
    read_run_csv,
    read_run_json,
    collect_sorted_tuples,
    write_tables,
)
from wattmart.errors import FetchError, MissingColumnsError, QualityError
from wattmart.plans.ingest import extracts, live, raw, uploads
from wattmart.plans.layout import RAW_RETAIL
from wattmart.plans.workspace import Workspace
from wattmart.sources import csv_files
from wattmart.sources.service import Client, http_get

# Dummy key used only in tests.
API_KEY = "made-up/secret key"


def parse_uploads(input_dir):
    """Yield each upload's ID, normalized header and records, parsed with the standard library CSV reader."""
    for upload in pq.read_table(f"{input_dir}/facility_uploads.parquet").to_pylist():
        content = (upload["content"] or "").removeprefix(
            "\N{ZERO WIDTH NO-BREAK SPACE}"
        )
        header, *records = [
            line for line in csv.reader(io.StringIO(content, newline="")) if line
        ] or [[]]
        normalized_header = [
            re.sub(r"\s+", "_", re.sub(r"[^\w\s]", "", name.strip().lower())).replace(
                "__", "_"
            )
            for name in header
        ]
        yield upload["upload_id"], normalized_header, records


@pytest.mark.parametrize("large_file_bytes", [csv_files.LARGE_FILE_BYTES, 300])
def test_upload_parsing_matches_stdlib_csv_reader(
    spark, any_dir, run, monkeypatch, large_file_bytes
):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", large_file_bytes)
    actual_df = uploads.read_facility_uploads(spark, any_dir, run)
    expected, rejected, record_counts = [], {}, {}
    for upload_id, header, records in parse_uploads(any_dir):
        record_counts[upload_id] = len(records)
        if missing := [name for name in raw.FACILITIES.required if name not in header]:
            rejected[upload_id] = ",".join(missing)
            continue
        for position, record in enumerate(records, start=1):
            fields = dict(reversed(list(zip(header, record))))
            expected.append(
                {"upload_id": upload_id, "record_pos": position}
                | {c: fields.get(c) or None for c in actual_df.columns[2:]}
            )
    assert expected and rejected
    assert_same_rows(rows_of(actual_df), expected)
    assert {
        int(row["upload_id"]): row["missing_columns"]
        for row in read_run_csv(run, "refused_uploads")
    } == rejected

    audit_df = uploads.audit_facility_uploads(spark, any_dir)
    assert collect_sorted_tuples(
        audit_df, "upload_id", "is_accepted", "n_records"
    ) == sorted((i, i not in rejected, n) for i, n in record_counts.items())


def test_raw_load_overwrites_or_appends_and_ignores_empty_input(spark, tiny_dir, run):
    workspace = Workspace(spark, tiny_dir, run)
    feed_df = workspace.input("retail_feed")
    row_count = raw.load_raw(
        workspace,
        raw.RETAIL,
        feed_df.drop("price_units"),
        "https://host.example/?api_key=made-up&page=1",
    ).count()
    assert collect_sorted_tuples(
        workspace.table(RAW_RETAIL)
        .read()
        .select("source_ref", "ingested_at")
        .distinct()
    ) == [("https://host.example/?api_key=REDACTED&page=1", run.clock)]
    report = read_run_json(run, "retail_feed_load")
    assert (report["dropped_columns"], report["null_filled_columns"]) == (
        ["fetched_at"],
        ["price_units"],
    )

    assert (
        raw.load_raw(workspace, raw.RETAIL, feed_df.limit(0), "empty").count()
        == row_count
    )
    assert (
        raw.load_raw(workspace, raw.RETAIL, feed_df, "again", append=True).count()
        == row_count
    )
    other_areas_df = feed_df.withColumn("area_id", -feed_df.area_id)
    assert (
        raw.load_raw(
            workspace, raw.RETAIL, other_areas_df, "other areas", append=True
        ).count()
        == 2 * row_count
    )
    assert raw.load_raw(workspace, raw.RETAIL, feed_df, "afresh").count() == row_count
    with pytest.raises(MissingColumnsError, match="price, sales"):
        raw.load_raw(workspace, raw.RETAIL, feed_df.drop("price", "sales"), "broken")


def test_csv_without_area_id_loads_statewide_and_blocks_area_level_loads(
    spark, tiny_dir, tmp_path, run
):
    lines = [
        "Facility ID,Name,State,Status,County,Lat,Long,Facility Size (sq. ft.),name,NAME!",
        'F1,old,QA,Proposed,,1,2,"1,000",second,third',
        'F2,"two\nlines, ""quoted""", qa ,Operating,,1,2,$5,second,third',
        'F1,new,QB,Operating,,1,2,"2,500",second,third',
    ]
    (tmp_path / "facilities.csv").write_text("\n".join(lines))
    with pytest.raises(MissingColumnsError, match="area_id"):
        raw.load_facility_file(spark, str(tmp_path), run)
    loaded_df = raw.load_facility_file(spark, str(tmp_path), run, statewide=True)
    assert collect_sorted_tuples(
        loaded_df, "facility_id", "name", "area_id", "facility_size_sqft"
    ) == [
        ("F1", "new", int("QB", 36), 2_500),
        ("F2", 'two\nlines, "quoted"', int("QA", 36), None),
    ]
    with pytest.raises(QualityError, match="areas of this warehouse are states"):
        raw.load_raw_retail(spark, tiny_dir, run)


@pytest.mark.parametrize("splittable", [False, True])
def test_csv_directory_load_uses_per_file_headers_and_keeps_latest_record(
    spark, tmp_path, splittable
):
    (csv_dir := tmp_path / "facilities.csv").mkdir()
    (csv_dir / "3.csv").write_text("")
    assert raw.load_facility_file(spark, str(tmp_path), splittable=splittable).isEmpty()

    other_columns = "county,lat,long"
    (csv_dir / "1.csv").write_text(
        f"facility_id,state,status,area_id,name,{other_columns}\nF1,QA,Proposed,1\nF2,QB,Closed,2"
    )
    (csv_dir / "2 b.csv").write_text(
        f"status,state,facility_id,name,area_id,{other_columns}\nOperating,QC,F1,{'x' * 999},3"
    )
    loaded_df = raw.load_facility_file(spark, str(tmp_path), splittable=splittable)
    expected = [("F1", "QC", "Operating", 3, 3), ("F2", "QB", "Closed", 2, 2)]
    assert (
        collect_sorted_tuples(
            loaded_df, "facility_id", "state", "status", "area_id", "line_no"
        )
        == expected
    )


def test_extraction_resumes_without_losing_or_duplicating_pages(spark, sample_dir, run):
    workspace = Workspace(spark, sample_dir, run)
    first_batch_df = workspace.input("feed_pages").filter("response_id < 90")
    assert (
        extracts.extract_records(
            workspace,
            first_batch_df,
            "retail",
            extracts.LOGGED_PAGE_SIZE,
            "raw/retail_extract",
        ).count()
        > 0
    )
    resumed_df = extracts.extract_retail_pages(spark, sample_dir, run)
    assert_same_rows(
        rows_of(resumed_df), expected_rows("extract_retail_pages", sample_dir)
    )
    assert {row["is_accepted"] for row in read_run_csv(run, "retail_pulls-2")} == {
        "true",
        "false",
    }


def test_extracted_field_name_variants_map_to_raw_columns(spark, tmp_path):
    record = {
        "period": "2024-01",
        "stateid": "QA",
        "sectorid": "RES",
        "customers": 3,
        "price": "$1.5",
        "revenue": None,
        "sales": "",
    }
    pages = [
        [
            {**record, "areaid": "7", "sectorName": "old"},
            {**record, "areaId": 8, "customers-units": "accounts"},
        ],
        [
            {
                **record,
                "areaid": "7",
                "sector-name": "respelled",
                "sectorname": "exact",
                "note": "dropped",
            }
        ],
    ]
    responses = [
        {
            "response_id": n,
            "pull_id": n,
            "feed": "retail",
            "page_offset": 0,
            "attempt": 1,
            "http_status": 200,
        }
        | {"body": json.dumps({"response": {"total": len(data), "data": data}})}
        for n, data in enumerate(pages)
    ]
    loaded_df = extracts.load_extracted_retail(
        spark, write_tables(tmp_path, feed_pages=responses)
    )
    assert collect_sorted_tuples(
        loaded_df, "area_id", "sectorname", "customerunits", "price", "sales"
    ) == [
        (7, "exact", None, 1.5, None),
        (8, None, "accounts", 1.5, None),
    ]


def test_extracted_generation_records_are_deduplicated_by_key(spark, sample_dir):
    key_columns = ("period", "location", "sectorid", "fueltypeid")
    records = expected_rows("extract_operations_pages", sample_dir)
    loaded_df = extracts.load_extracted_operations(spark, sample_dir)
    assert set(collect_sorted_tuples(loaded_df, *key_columns)) == {
        tuple(record[name] or None for name in key_columns) for record in records
    }
    assert (
        loaded_df.count()
        == loaded_df.select("area_id", *key_columns).distinct().count()
    )


def flaky_service(state_dir, total):
    """Return a client for a fake API that serves numbered records and echoes the request URL.

    The first request for each page times out. Later requests return 503 while that page's outage marker file exists.
    """
    required_columns = raw.RETAIL.required + raw.OPERATIONS.required

    def fake_get(url, _):
        url_parts = urlsplit(url)
        offset, length = (
            int(parse_qs(url_parts.query)[name][0]) for name in ("offset", "length")
        )
        call_log = Path(state_dir, f"calls{url_parts.path.replace('/', '-')}-{offset}")
        with call_log.open("a") as log_file:
            log_file.write("x")
        if call_log.read_text() == "x":
            raise TimeoutError
        if Path(state_dir, f"outage-{offset}").exists():
            return 503, "<html>busy</html>"
        fields = dict.fromkeys(["areaid", *required_columns], "1")
        data = [{**fields, "n": n} for n in range(offset, min(offset + length, total))]
        return 200, json.dumps(
            {"response": {"total": str(total), "data": data}, "request": url}
        )

    return Client(API_KEY, fake_get, sleep=abs)


def test_live_fetch_retries_resumes_and_redacts_api_key(spark, tmp_path, run):
    options = {
        "retail_url": "https://host.example/retail",
        "operations_url": "https://host.example/ops",
        "states": ["QA"],
    }
    client = flaky_service(str(tmp_path), total=10_001)
    (outage_marker := tmp_path / "outage-5000").touch()
    with pytest.raises(FetchError, match="offset 5000"):
        live.fetch_live_feed(spark, "unused", run, client=client, **options)
    outage_marker.unlink()

    records_df = live.fetch_live_feed(
        spark, "unused", run, client=client, load=True, **options
    )
    assert Workspace(spark, "unused", run).table(RAW_RETAIL).read().count() == 1
    record_numbers = collect_sorted_tuples(
        records_df.selectExpr("feed", "int(get_json_object(record, '$.n')) AS n")
    )
    assert record_numbers == [
        (feed, n) for feed in ("operations", "retail") for n in range(10_001)
    ]
    assert [
        len((tmp_path / f"calls-retail-{offset}").read_text())
        for offset in (0, 5_000, 10_000)
    ] == [2, 7, 2]
    stored_text = "".join(
        str(pq.read_table(part).to_pylist())
        for part in Path(run.output_dir).rglob("warehouse/**/part-*")
    )
    assert "api_key=REDACTED" in stored_text and "secret" not in stored_text


def test_missing_api_key_error_names_environment_variable(spark, run, monkeypatch):
    monkeypatch.delenv(live.API_KEY_VARIABLE, raising=False)
    with pytest.raises(FetchError, match=live.API_KEY_VARIABLE):
        live.fetch_live_feed(
            spark, "unused", run, retail_url="unused", operations_url="unused"
        )


def test_requests_include_facets_and_retry_with_exponential_backoff():
    request = live.build_feed_request(
        "retail", "https://host.example/retail", ["QA", "QB"], "2023-01", "2025-10"
    )
    query = parse_qs(urlsplit(request.address(5_000, API_KEY)).query)
    assert (query["facets[stateid][]"], query["length"], query["api_key"]) == (
        ["QA", "QB"],
        ["5000"],
        [API_KEY],
    )

    with pytest.raises(FetchError, match="name the states"):
        live.build_feed_request(
            "retail", "https://host.example/retail", [], "2023-01", "2025-10"
        )

    delays = []
    client = Client(
        API_KEY, lambda url, timeout: (200, '{"cut off'), sleep=delays.append
    )
    assert [
        attempt["attempt"]
        for attempt in client.attempts(replace(request, page_size=10), 0)
    ] == [1, 2, 3, 4, 5, 6]
    assert delays == [1, 2, 4, 8, 16] and API_KEY not in repr(client)


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down"))

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert http_get("https://host.example/", 1) == (429, "slow down")
