"""Compare every job expressible in SQL with its DuckDB reference query, on sample and edge-case tables."""

import pytest

from tests.support import assert_same_rows, expected_rows, jobs_run_ahead
from wattmart import crosscheck
from wattmart.jobs import JOBS

# Jobs that assign arbitrary surrogate keys: job -> (reference query for other columns, {surrogate key: natural key}).
KEYED_JOBS = {
    "load_mart_dimensions": ("dimension_members", {"member_sk": "code"}),
    "upsert_sector_labels": ("sector_members", {"sector_sk": "sector_code"}),
    "load_exposure_fact": ("exposure_fact_rows", {"area_sk": "area_id"}),
    "load_retail_fact": (
        "retail_fact_rows",
        {"area_sk": "area_id", "month_sk": "month_date", "sector_sk": "sector_code"},
    ),
    "load_fuel_fact": (
        "fuel_fact_rows",
        {"area_sk": "area_id", "month_sk": "month_date", "fuel_sk": "fuel_code"},
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, any_dir):
    with jobs_run_ahead(request, spark, any_dir) as futures:
        yield futures


@pytest.mark.parametrize("name", [name for name in JOBS if name in crosscheck.names()])
def test_job_matches_reference_query(results, any_dir, name):
    assert_same_rows(results[name].result(), expected_rows(name, any_dir))


@pytest.mark.parametrize("name", KEYED_JOBS)
def test_keyed_job_matches_reference_query_and_preserves_surrogate_keys(
    results, any_dir, name
):
    query_name, key_mapping = KEYED_JOBS[name]
    actual = results[name].result()
    compared_columns = [column for column in actual[0] if column not in key_mapping]
    assert_same_rows(
        [{column: row[column] for column in compared_columns} for row in actual],
        [
            {column: row[column] for column in compared_columns}
            for row in expected_rows(query_name, any_dir)
        ],
    )

    members = expected_rows("dimension_members", any_dir)
    assigned_keys = {
        (row["dimension"], row["code"], row["stored_sk"])
        for row in members
        if row["stored_sk"] is not None
    }
    for surrogate_col, natural_col in key_mapping.items():
        assigned_keys |= {
            (
                row.get("dimension", surrogate_col.removesuffix("_sk")),
                str(row[natural_col]),
                row[surrogate_col],
            )
            for row in actual
        }
    assert all(surrogate_key is not None for _, _, surrogate_key in assigned_keys)
    assert len({(dimension, code) for dimension, code, _ in assigned_keys}) == len(
        assigned_keys
    )
    assert len(
        {(dimension, surrogate_key) for dimension, _, surrogate_key in assigned_keys}
    ) == len(assigned_keys)
