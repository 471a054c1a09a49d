"""Verify that job results are independent of the caller's Spark session configuration."""

import pytest

from tests.support import (
    assert_same_rows,
    expected_rows,
    jobs_run_ahead,
    session_settings,
)

NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.parser.escapedStringLiterals": "true",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    with session_settings(spark, NON_DEFAULT_SETTINGS), jobs_run_ahead(
        request, spark, odd_dir
    ) as futures:
        yield futures


@pytest.mark.parametrize(
    "name",
    [
        "audit_number_parsing",
        "dense_area_month_grid",
        "describe_model_variables",
        "extract_retail_pages",
        "load_raw_facilities",
        "panel_coverage",
        "refresh_analysis_panel",
        "register_imputation_run",
        "stream_feed_quality",
        "top_states_by_mw",
    ],
)
def test_job_matches_reference_query(results, odd_dir, name):
    assert_same_rows(results[name].result(), expected_rows(name, odd_dir))
