"""Tests for MW imputation: held-out accuracy, target leakage and the run registry."""

import json
import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.support import (
    expected_rows,
    get_query_plan,
    collect_sorted_tuples,
    write_tables,
)
from wattmart.errors import ModelError
from wattmart.operators.boosting import cross_validate
from wattmart.operators.encoding import (
    FeatureSpec,
    OneHotFeatureEncoder,
    MeanTargetEncoder,
)
from wattmart.plans.imputation import estimates, features, models, registry
from wattmart.plans.layout import IMPUTATION_RESULTS, IMPUTATION_RUNS
from wattmart.plans.workspace import Workspace
from wattmart.runtime import MAX_BROADCAST_ROWS, create_local_dataframe
from wattmart.sources.tables import Table


def make_synthetic_facilities(count, reporting=0.8):
    """Generate synthetic facility rows whose MW depends on floor area and purpose."""
    rng = random.Random(3)
    for index in range(count):
        floor_area = math.exp(rng.uniform(9, 14))
        purpose = rng.choice(["Cloud", "Mining", None, f"unique {index}"])
        mw = (
            floor_area
            / 5_000
            * (4 if purpose == "Mining" else 1)
            * math.exp(rng.gauss(0, 0.3))
        )
        yield {
            "line_no": index,
            "area_id": index % 9,
            "facility_id": f"F{index}",
            "state": rng.choice(["QA", "QB"]),
            "status": "Operating",
            "purpose": purpose,
            "facility_size_sq_ft": f"{floor_area:,.0f}" if rng.random() < 0.9 else None,
            "mw_high": (
                f"{mw:.2f}" if rng.random() < reporting else rng.choice([None, "0"])
            ),
        }


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    previous_run = {"run_id": "earlier", "is_current": True}
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        facility_rows=list(make_synthetic_facilities(1_400)),
        impute_runs=[previous_run],
    )


def relative_log_error(rows):
    actual, predicted = np.log1p([(row.mw_high, row.mw_pred) for row in rows]).T
    return np.sqrt(np.mean((predicted - actual) ** 2)) / actual.std()


def inject_write_failure(monkeypatch, spec):
    """Patch ``Table.replace`` to raise InterruptedError before overwriting the table with the given spec."""
    original_replace = Table.replace

    def replace_or_fail(table, *args, **kwargs):
        if table.spec is spec:
            raise InterruptedError
        return original_replace(table, *args, **kwargs)

    monkeypatch.setattr(Table, "replace", replace_or_fail)


def test_folds_are_balanced_and_independent_of_row_order(spark, planted_dir, tmp_path):
    folds = collect_sorted_tuples(features.assign_training_folds(spark, planted_dir))
    fold_sizes = Counter(fold for _, fold in folds)
    assert sorted(fold_sizes) == [0, 1, 2, 3, 4]
    assert all(
        abs(size - len(folds) / 5) <= 2 * math.sqrt(len(folds))
        for size in fold_sizes.values()
    )
    reversed_dir = write_tables(
        tmp_path, facility_rows=list(make_synthetic_facilities(1_400))[::-1]
    )
    assert (
        collect_sorted_tuples(features.assign_training_folds(spark, reversed_dir))
        == folds
    )


def test_cross_validation_excludes_scored_fold_from_training(spark):
    class FoldTrackingModel:
        def __init__(self, train_df):
            self.seen = sum(
                2**fold for (fold,) in train_df.select("fold").distinct().collect()
            )

        def score(self, df):
            return df.selectExpr("*", f"{self.seen} AS score")

    scored_df, _ = cross_validate(
        spark.range(9).selectExpr("id", "id % 3 AS fold"), 3, FoldTrackingModel
    )
    assert collect_sorted_tuples(scored_df) == [
        (n, n % 3, 7 - 2 ** (n % 3)) for n in range(9)
    ]


def test_target_encoding_does_not_leak_rare_category_labels(spark):
    samples = [("common", 1.0)] * 30 + [
        ("rare low", 0.0),
        ("rare high", 9.0),
        ("unseen", None),
    ]
    df = create_local_dataframe(
        spark,
        [(n, *sample) for n, sample in enumerate(samples)],
        "id int, kind string, label double",
    )
    encoder = MeanTargetEncoder(df.dropna(), FeatureSpec("id", "label", [], ["kind"]))
    train_values = {
        row.kind: row.features[0]
        for row in encoder.encode(df, is_training=True).collect()
    }
    inference_values = {
        row.kind: row.features[0] for row in encoder.encode(df).collect()
    }
    assert (
        train_values["rare low"]
        == train_values["rare high"]
        == train_values["unseen"]
        > train_values["common"]
    )
    assert (
        inference_values["rare low"]
        < inference_values["unseen"]
        < inference_values["rare high"]
    )


def test_one_hot_encodes_high_cardinality_column_without_collecting(spark):
    cardinality = MAX_BROADCAST_ROWS + 10_000
    df = spark.range(cardinality + 1, numPartitions=4).selectExpr(
        "id", "0d AS x", "format_string('%06d', id) AS kind"
    )
    encoder = OneHotFeatureEncoder(
        df.filter(df.id < cardinality), FeatureSpec("id", "x", ["x"], ["kind"])
    )
    encoded_df = encoder.encode(df.filter(df.id >= cardinality - 1))
    assert "LocalTableScan" not in get_query_plan(encoded_df)
    vectors = [
        (row.features.size, row.features.indices.tolist())
        for row in encoded_df.orderBy("id").collect()
    ]
    assert vectors == [(cardinality + 1, [0, cardinality]), (cardinality + 1, [0])]


@pytest.mark.parametrize(
    "job", [models.boost_categorical_out_of_fold, models.boost_one_hot_out_of_fold]
)
def test_out_of_fold_predictions_recover_synthetic_signal(spark, planted_dir, job):
    predictions_df = job(spark, planted_dir)
    assert collect_sorted_tuples(
        predictions_df, "facility_id", "fold"
    ) == collect_sorted_tuples(features.assign_training_folds(spark, planted_dir))
    assert relative_log_error(predictions_df.collect()) < 0.5


def test_model_selection_skips_failed_candidate(spark, planted_dir):
    features_df = features.landed_features(Workspace(spark, planted_dir))
    invalid_booster = replace(models.CATEGORICAL, min_leaf_rows=0)
    valid_booster = replace(models.ONE_HOT, rounds=2)
    (failed, fitted), best = models.compare_candidates(
        features_df, [invalid_booster, valid_booster], seed=42
    )
    assert (failed.rmse, failed.n, best) == (None, fitted.n, fitted)

    actual, predicted = np.array(
        collect_sorted_tuples(
            models.predict_out_of_fold_mw(features_df, valid_booster, 42)[0],
            "mw_high",
            "mw_pred",
        )
    ).T
    mse = np.mean((predicted - actual) ** 2)
    assert (fitted.rmse, fitted.mae, fitted.r2) == pytest.approx(
        (math.sqrt(mse), np.mean(abs(predicted - actual)), 1 - mse / actual.var())
    )


def test_model_selection_requires_at_least_five_training_rows(spark, tmp_path):
    facilities = list(make_synthetic_facilities(5, reporting=1))
    five_row_dir = write_tables(tmp_path / "five", facility_rows=facilities)
    trials = models.select_imputation_model(spark, five_row_dir).collect()
    assert [
        trial.is_best for trial in sorted(trials, key=lambda trial: trial.rmse)
    ] == [True, False]
    with pytest.raises(ModelError, match="at least 5"):
        models.select_imputation_model(
            spark, write_tables(tmp_path / "four", facility_rows=facilities[:4])
        )


def test_imputation_preserves_reported_mw_and_publishes_imputed_values(
    spark, planted_dir, run
):
    rows = models.impute_facility_mw(spark, planted_dir, run).collect()
    reported = [row for row in rows if not row.was_imputed]
    imputed = [row for row in rows if row.was_imputed]
    cap = 1.5 * np.quantile([row.mw_high for row in reported], 0.995)
    assert len(rows) == 1_400 and relative_log_error(reported) < 0.5
    assert all(row.mw_final == row.mw_high for row in reported)
    assert all(
        0 <= row.mw_final == row.mw_pred <= row.mw_cap == pytest.approx(cap)
        for row in imputed
    )

    workspace = Workspace(spark, planted_dir, run)
    results_df = workspace.read(IMPUTATION_RESULTS)
    assert collect_sorted_tuples(
        workspace.read(IMPUTATION_RUNS), "run_id", "is_current"
    ) == [("earlier", False), (run.run_id, True)]
    assert collect_sorted_tuples(results_df, "facility_id", "mw_imputed") == sorted(
        (row.facility_id, row.mw_final) for row in imputed
    )
    assert (
        tuple(json.loads(results_df.first().diagnostics)) == registry.DIAGNOSTIC_COLUMNS
    )


def test_interrupted_registration_keeps_previous_run_current(
    spark, odd_dir, run, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, IMPUTATION_RUNS)
        estimates.register_imputation_run(spark, odd_dir, run)
    assert registry.current_run(Workspace(spark, odd_dir, run)).run_id == "b"

    expected_count = sum(
        row["mw_final"] >= 0 for row in expected_rows("band_median_fallback", odd_dir)
    )
    for _ in range(2):
        runs_df = estimates.register_imputation_run(spark, odd_dir, run)
        assert collect_sorted_tuples(
            runs_df.filter("is_current"), "run_id", "n_results"
        ) == [(run.run_id, expected_count)]

    runs_df = estimates.register_imputation_run(
        spark, odd_dir, replace(run, run_id="second")
    )
    assert collect_sorted_tuples(
        runs_df.filter("algorithm = 'band_median'"), "is_current", "n_results"
    ) == [
        (False, expected_count),
        (True, expected_count),
    ]


def test_interrupted_purge_does_not_orphan_results(spark, odd_dir, run, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, IMPUTATION_RUNS)
        registry.purge_imputation_runs(spark, odd_dir, run)
    remaining_df = registry.purge_imputation_runs(spark, odd_dir, run)
    assert set(collect_sorted_tuples(remaining_df, "run_id", "is_orphan")) == {
        ("a", False),
        ("b", False),
        ("x", True),
    }


def test_median_fallback_raises_when_no_facility_reports_mw(spark, tmp_path):
    facilities = [
        {**facility, "mw_high": None} for facility in make_synthetic_facilities(3)
    ]
    with pytest.raises(ModelError, match="none reports MW"):
        estimates.band_median_fallback(
            spark, write_tables(tmp_path, facility_rows=facilities)
        )
