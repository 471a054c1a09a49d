"""Tests for jobs that share a warehouse: reruns, restarts, incremental loads and strict mode."""

import datetime as dt
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.dense_model import DenseModel
from tests.support import (
    assert_same_rows,
    expected_rows,
    rows_of,
    read_run_csv,
    read_run_json,
    collect_sorted_tuples,
    write_tables,
)
from wattmart.errors import MissingColumnsError, QualityError
from wattmart.plans import layout
from wattmart.plans.ingest.scans import query_stored_retail
from wattmart.plans.mart.gate import mart_quality_gate
from wattmart.plans.mart.panel import incremental_panel_refresh, refresh_analysis_panel
from wattmart.plans.staging.facilities import stage_operating_facilities
from wattmart.plans.staging.feeds import stage_operations, stage_retail
from wattmart.plans.study import end_to_end
from wattmart.plans.study.sample import (
    PRICE,
    REGRESSORS,
    check_model_inputs,
    model_input_gate,
)
from wattmart.plans.workspace import Workspace


def snapshot_tables(workspace):
    return {
        spec.name: rows_of(workspace.read(spec))
        for spec in (*layout.STAGE_TABLES, *layout.MART_TABLES)
    }


def test_staging_reports_dropped_record_counts(spark, tmp_path, run):
    defaults = {"area_id": 1, "period": "2024-01", "stateid": "QA", "sectorid": "RES"}
    overrides = [
        {},
        {},
        {"sectorid": "res"},
        {"area_id": 2},
        {"area_id": 2},
        {"period": "2024-13"},
        {"stateid": "QAX"},
    ]
    records = [
        {**defaults, **override, "record_no": record_no}
        for record_no, override in enumerate(overrides)
    ]
    assert (
        stage_retail(spark, write_tables(tmp_path, retail_feed=records), run).count()
        == 2
    )
    expected_counts = {
        "records": 7,
        "invalid_records": 2,
        "superseded_records": 3,
        "colliding_keys": 1,
    }
    assert read_run_json(run, "retail_feed_staging") == expected_counts


def test_staging_reports_counts_when_all_records_are_invalid(spark, tmp_path, run):
    records = [{"record_no": 1, "area_id": 1, "period": "2024-13"}]
    assert stage_operations(
        spark, write_tables(tmp_path, ops_feed=records), run
    ).isEmpty()
    assert read_run_json(run, "ops_feed_staging")["invalid_records"] == 1


@pytest.mark.parametrize(
    ("job", "table", "failure"),
    [
        (stage_retail, layout.STAGE_RETAIL, "retail.month_valid"),
        (stage_operations, layout.STAGE_OPERATIONS, "operations.sector_not_null"),
        (stage_operating_facilities, layout.STAGE_FACILITIES, "sites.mw_source_known"),
    ],
)
def test_strict_mode_rejects_writes_that_violate_constraints(
    spark, odd_dir, run, job, table, failure
):
    with pytest.raises(QualityError, match=failure):
        job(spark, odd_dir, replace(run, strict=True))
    assert not Workspace(spark, odd_dir, run).table(table).exists()


@pytest.mark.parametrize("job", [stage_retail, refresh_analysis_panel])
def test_feed_missing_required_column_fails_before_writing(spark, tmp_path, run, job):
    feed_path = Path(write_tables(tmp_path), "retail_feed.parquet")
    pq.write_table(pq.read_table(feed_path).drop_columns("price"), feed_path)
    with pytest.raises(
        MissingColumnsError, match="retail_feed lacks the required columns: price"
    ):
        job(spark, str(tmp_path), run)
    assert not Workspace(spark, str(tmp_path), run).table(layout.STAGE_RETAIL).exists()


def test_model_input_gate_reports_failed_checks_and_missing_columns(
    spark, odd_dir, run
):
    with pytest.raises(QualityError, match="bad_code"):
        model_input_gate(spark, odd_dir, replace(run, strict=True))
    workspace = Workspace(spark, odd_dir, run)
    with pytest.raises(MissingColumnsError, match="state_code, share_gas"):
        check_model_inputs(
            workspace, workspace.input("study_panel").drop("share_gas", "state_code")
        )


def test_incremental_refresh_matches_full_refresh_and_is_idempotent(
    spark, odd_dir, run
):
    workspace = Workspace(spark, odd_dir, run)
    incremental_panel_refresh(spark, odd_dir, run)
    incremental_tables = snapshot_tables(workspace)

    rerun_df = incremental_panel_refresh(spark, odd_dir, replace(run, run_id="again"))
    assert set(collect_sorted_tuples(rerun_df, "change_kind")) == {("same",)}
    rerun_tables = snapshot_tables(workspace)
    refresh_analysis_panel(spark, odd_dir, replace(run, run_id="full"))
    for name, rows in snapshot_tables(workspace).items():
        assert_same_rows(incremental_tables[name], rows)
        assert_same_rows(rerun_tables[name], rows)

    snapshot = pq.read_table(
        Path(run.output_dir, "runs", "full", "analysis_panel.parquet"),
        columns=list(layout.AREA_MONTH_KEY),
    )
    assert snapshot == snapshot.sort_by(
        [(column, "ascending") for column in layout.AREA_MONTH_KEY]
    )
    with pytest.raises(QualityError, match=r"panel\.states"):
        mart_quality_gate(spark, odd_dir, replace(run, strict=True))
    assert read_run_csv(run, "month_bounds") == [
        {"min_month": "2023-09-01", "max_month": "2024-09-01"}
    ]

    query = """SELECT count(*) FROM {mart_fact_retail} JOIN {mart_dim_sector} USING (sector_sk)
               WHERE sector_code = :sector"""
    assert collect_sorted_tuples(
        query_stored_retail(spark, odd_dir, run, query=query)
    ) == [(len(snapshot),)]


def test_interrupted_study_resumes_after_completed_stages(
    spark, tiny_dir, run, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("wattmart.plans.mart.facts.load_exposure", interrupt)
        end_to_end.run_full_study(spark, tiny_dir, run)
    monkeypatch.setattr(end_to_end, "train_and_publish", interrupt)
    result = end_to_end.run_full_study(spark, tiny_dir, run).first()

    workspace = Workspace(spark, tiny_dir, run)
    assert collect_sorted_tuples(
        workspace.read(layout.IMPUTATION_RUNS).filter("is_current"), "run_id"
    ) == [(run.run_id,)]
    assert result.imputed_facilities == sum(
        not row["is_train"] for row in expected_rows("imputation_features", tiny_dir)
    )
    assert result.panel_rows == len(expected_rows("refresh_analysis_panel", tiny_dir))

    frozen_dir = write_tables(
        tmp_path / "frozen", study_panel=rows_of(workspace.read(layout.ANALYSIS_PANEL))
    )
    model = DenseModel(
        expected_rows("prepare_regression_sample", frozen_dir), PRICE, REGRESSORS
    )
    assert (result.nobs, result.beta) == (model.n, pytest.approx(model.slopes[0]))
    assert (
        len(read_run_csv(run, "covariance_sensitivity")) == 4
        and len(read_run_csv(run, "model_variables")) == 21
    )
    assert len(read_run_csv(run, "frequent_codes")) == len(
        expected_rows("frequent_codes", tiny_dir)
    )
    assert (
        len(read_run_csv(run, "feed_measures")) == 8
        and read_run_csv(run, "exposure_variation")[0]["passed"] == "true"
    )
    assert read_run_json(run, "sample_size")["rows_kept"] == result.nobs
    assert read_run_json(run, "manifest")["source_dir"] == tiny_dir
    report = Path(workspace.run_dir, "report.md").read_text()
    assert (
        f"{result.beta:+.4g} cents per kWh" in report and "| panel | states |" in report
    )

    models_run = replace(run, run_id="models", clock=run.clock + dt.timedelta(days=1))
    rerun_result = end_to_end.run_full_study(
        spark, "no sources", models_run, start_at="models"
    ).first()
    assert tuple(rerun_result) == pytest.approx(tuple(result))
