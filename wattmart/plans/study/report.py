"""Render the study finding and its supporting tables as a Markdown report."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.compute as pc

from wattmart.plans.study.inference import HypothesisTest
from wattmart.plans.workspace import Run

# Saved tables to include in the report, mapped to their section headings.
SECTIONS = {
    "coefficients": "Coefficients, with errors clustered by area and by month",
    "covariance_sensitivity": "The exposure coefficient under other assumptions about the errors",
    "fit_statistics": "Panel and fit",
    "joint_tests": "Joint tests",
    "model_variables": "The model variables before clipping",
}
QUALITY_GATES = ("mart_checks", "model_input_checks")


def render_study_report(
    run: Run, test: HypothesisTest, reports: Mapping[str, pa.Table]
) -> str:
    """Render a run's Markdown report from its hypothesis test and saved summary tables."""
    checks = pa.concat_tables(
        [reports[name] for name in QUALITY_GATES], promote_options="default"
    )
    failed_checks = checks.filter(~pc.field("passed")).drop_columns("passed")
    blocks = [
        "# Data-center load and residential electricity prices",
        f"Run `{run.run_id}` of {run.clock:%Y-%m-%d %H:%M} UTC.",
        "## Finding",
        format_finding(test),
        "## Data quality",
        f"{len(failed_checks)} of {len(checks)} checks failed.",
    ]
    if len(failed_checks):
        blocks.append(render_markdown_table(failed_checks))
    for name, heading in SECTIONS.items():
        blocks += [f"## {heading}", render_markdown_table(reports[name])]
    return "\n\n".join(blocks) + "\n"


def format_finding(test: HypothesisTest) -> str:
    """Format the test conclusion and effect size as a paragraph."""
    estimate = (
        f"Across {test.nobs:,} rows from {test.areas:,} areas and {test.months:,} months, one more MW of data-center "
        f"load per million kWh of residential sales goes with a price change of {test.beta:+.4g} cents per kWh, "
        "net of area effects, month effects and the supply controls."
    )
    if test.p_one_sided is None:
        return f"{estimate} The sample leaves this estimate without a standard error, so it could not be tested."
    conclusion = "is evidence" if test.reject_h0 else "is not sufficient evidence"
    return (
        f"{estimate} With a one-sided p-value of {test.p_one_sided:.3g}, this {conclusion} of higher prices at the "
        f"{test.alpha:.0%} level. From the lower to the upper quartile of exposure, the price changes by "
        f"{test.delta_price:+.4g} cents per kWh (95% interval {test.delta_price_low:+.4g} to "
        f"{test.delta_price_high:+.4g}). This is an association, not a causal effect."
    )


def render_markdown_table(table: pa.Table) -> str:
    """Render a table as Markdown, transposing it if it has a single row."""
    header = table.column_names
    rows = [row.values() for row in table.to_pylist()]
    if len(rows) == 1:
        header, rows = ["figure", "value"], zip(header, rows[0])
    return "\n".join(map(_render_markdown_row, [header, ["---"] * len(header), *rows]))


def _render_markdown_row(cells: Iterable[object]) -> str:
    formatted = (
        "" if cell is None else f"{cell:.5g}" if isinstance(cell, float) else str(cell)
        for cell in cells
    )
    return f"| {' | '.join(formatted)} |"
