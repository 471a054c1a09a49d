"""Tests that jobs with approximate results stay within their documented error bounds."""

import pytest

from tests.support import expected_rows, rows_of, collect_sorted_tuples
from wattmart.plans.profiling.columns import (
    approx_column_cardinality,
    capped_feed_sample,
)
from wattmart.plans.profiling.measures import approx_measure_quantiles
from wattmart.plans.study.sample import (
    WINSORIZED_EXPOSURE,
    EXPOSURE,
    PRICE,
    approx_winsorize_exposure,
)
from wattmart.sources.inputs import read_input


def assert_near_in_rank(estimate, values, probability):
    if not values:
        assert estimate is None
        return
    assert (
        sum(value < estimate for value in values)
        <= (probability + 0.001) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (probability - 0.001) * len(values) - 1
    )


def test_approx_distinct_counts_are_within_tolerance(spark, any_dir):
    exact = {
        (row["dataset"], row["column_name"]): row
        for row in expected_rows("profile_raw_sources", any_dir)
    }
    estimates = approx_column_cardinality(spark, any_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        expected = exact[row.dataset, row.column_name]
        assert row.n_missing == expected["n_missing"]
        assert row.approx_unique == pytest.approx(expected["n_unique"], rel=0.05)


def test_approx_quantiles_are_within_rank_tolerance(spark, any_dir):
    records = expected_rows("feed_measure_values", any_dir)
    estimates = approx_measure_quantiles(spark, any_dir).collect()
    assert len(estimates) == 40
    for row in estimates:
        values = [
            rec["amount"]
            for rec in records
            if rec["measure"] == row.measure and rec["amount"] is not None
        ]
        assert row.n == len(values)
        assert_near_in_rank(row.estimate, values, row.pct / 100)


def test_winsorizes_exposure_at_approx_percentiles(spark, any_dir):
    rows_with_price = [
        row
        for row in expected_rows("model_variables", any_dir)
        if row[PRICE] is not None
    ]
    values = [row[EXPOSURE] for row in rows_with_price if row[EXPOSURE] is not None]
    rows = rows_of(approx_winsorize_exposure(spark, any_dir))
    ((low, high),) = {(row["low_bound"], row["high_bound"]) for row in rows}
    assert len(rows) == len(rows_with_price)
    assert_near_in_rank(low, values, 0.01)
    assert_near_in_rank(high, values, 0.99)
    for row in rows:
        assert row[WINSORIZED_EXPOSURE] == (
            None if row[EXPOSURE] is None else min(max(row[EXPOSURE], low), high)
        )


def test_feed_sample_is_distinct_subset_of_source(spark, odd_dir):
    sample_df = capped_feed_sample(spark, odd_dir, size=500)
    sampled_rows = collect_sorted_tuples(sample_df)
    assert len(set(sampled_rows)) == len(sampled_rows) == 500
    assert set(sampled_rows) <= set(
        collect_sorted_tuples(
            read_input(spark, odd_dir, "ops_feed"), *sample_df.columns
        )
    )
