"""Tests for the command-line interface."""

import pyarrow.parquet as pq

from wattmart.cli import build_parser, main
from wattmart.jobs import JOBS


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_passes_options_to_job_and_writes_result(spark, tiny_dir, tmp_path):
    options = [
        "--locations",
        "QA",
        "--measures",
        "cost",
        "--start",
        "2024-02",
        "--end",
        "2024-03",
    ]
    assert (
        main(
            [
                "faceted_feed_scan",
                "--source-dir",
                tiny_dir,
                "--result",
                str(tmp_path / "result"),
                *options,
            ]
        )
        == 0
    )
    result = pq.read_table(tmp_path / "result")
    assert (
        set(result["period"].to_pylist()) == {"2024-02", "2024-03"}
        and "generation" not in result.column_names
    )


def test_strict_validation_failure_returns_exit_code_one(spark, odd_dir, tmp_path):
    options = [
        "--source-dir",
        odd_dir,
        "--output-dir",
        str(tmp_path),
        "--run-id",
        "r",
        "--strict",
    ]
    assert main(["model_input_gate", *options]) == 1
    assert (tmp_path / "runs" / "r" / "model_input_checks.csv").exists()
