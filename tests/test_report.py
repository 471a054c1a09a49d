"""Tests for the study report's finding text and Markdown tables."""

import pyarrow as pa

from wattmart.plans.study.inference import HypothesisTest
from wattmart.plans.study.report import format_finding, render_markdown_table

UNTESTED_HYPOTHESIS = HypothesisTest(**dict.fromkeys(HypothesisTest._fields))._replace(
    alpha=0.05,
    beta=0.5,
    reject_h0=False,
    nobs=1_200,
    areas=40,
    months=30,
    delta_price=0.25,
)
TESTED_HYPOTHESIS = UNTESTED_HYPOTHESIS._replace(
    p_one_sided=0.0612, delta_price_low=-0.05, delta_price_high=0.55
)


def test_finding_reflects_hypothesis_test_result():
    assert (
        "0.0612, this is not sufficient evidence of higher prices at the 5% level"
        in format_finding(TESTED_HYPOTHESIS)
    )
    assert "this is evidence" in format_finding(
        TESTED_HYPOTHESIS._replace(p_one_sided=0.01, reject_h0=True)
    )
    assert "+0.25 cents per kWh (95% interval -0.05 to +0.55)" in format_finding(
        TESTED_HYPOTHESIS
    )


def test_estimate_without_standard_error_is_reported_as_untested():
    assert "could not be tested" in format_finding(UNTESTED_HYPOTHESIS)
    assert "evidence" not in format_finding(UNTESTED_HYPOTHESIS)


def test_markdown_table_rounds_floats_and_transposes_single_row():
    table = pa.table({"name": ["a", "b"], "size": [1 / 3, None]})
    assert render_markdown_table(table).splitlines() == [
        "| name | size |",
        "| --- | --- |",
        "| a | 0.33333 |",
        "| b |  |",
    ]
    assert render_markdown_table(table[:1]).splitlines()[2:] == [
        "| name | a |",
        "| size | 0.33333 |",
    ]
