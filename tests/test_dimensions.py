"""Tests for sector name resolution and surrogate key assignment."""

import pytest

from tests.support import collect_sorted_tuples, write_tables
from wattmart.operators.merge import assign_surrogate_keys
from wattmart.plans.mart.dimensions import upsert_sector_labels
from wattmart.runtime import create_local_dataframe


@pytest.mark.parametrize(
    ("records", "expected"),
    [
        pytest.param(
            [(1, "a"), (2, "z")], "z", id="the newest record has the greatest name"
        ),
        pytest.param(
            [(1, "z"), (2, "a")], "z", id="an older record that still stands has it"
        ),
        pytest.param(
            [(1, "z"), (2, "m"), (1, "a")],
            "m",
            id="the record that had it was superseded",
        ),
        pytest.param(
            [(1, "z"), (1, "")], "Residential", id="the only name was withdrawn"
        ),
    ],
)
def test_sector_uses_max_name_from_current_records(spark, tmp_path, records, expected):
    base = {"period": "2024-01", "stateid": "QA", "sectorid": "RES"}
    feed = [
        {**base, "record_no": n, "area_id": area, "sectorname": name}
        for n, (area, name) in enumerate(records)
    ]
    sectors_df = upsert_sector_labels(spark, write_tables(tmp_path, retail_feed=feed))
    assert collect_sorted_tuples(sectors_df, "sector_code", "sector_name") == [
        ("RES", expected)
    ]


def test_new_surrogate_keys_start_after_max_existing_key(spark):
    dim_df = create_local_dataframe(
        spark,
        [("d", None), ("c", -4), ("b", None), ("a", 2**40)],
        "code string, sk bigint",
    )
    keyed_df = assign_surrogate_keys(dim_df, dim_df.dropna(), "code", "sk")
    assert collect_sorted_tuples(keyed_df) == [
        ("a", 2**40),
        ("b", 2**40 + 1),
        ("c", -4),
        ("d", 2**40 + 2),
    ]
