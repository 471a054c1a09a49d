"""Tests for the panel estimators on edge cases that the study panel does not cover."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests.dense_model import DenseModel
from tests.support import session_settings
from wattmart.errors import ModelError
from wattmart.operators import diagnostics
from wattmart.operators.fixed_effects import Panel, estimate_effects
from wattmart.operators.regression import fit_panel
from wattmart.runtime import create_local_dataframe

COLUMNS = {
    "area_id": "string",
    "month_date": "int",
    "y": "double",
    "x1": "double",
    "x2": "double",
    "static": "double",
}


def make_synthetic_rows(entities=12, periods=20, noise=1.0):
    """Generate an unbalanced panel with two disconnected components that share no periods."""
    rng = np.random.default_rng(5)
    entity_periods = [
        (e, t + periods * (e % 2))
        for e in range(entities)
        for t in range(periods)
        if rng.random() < 0.8
    ]
    return [
        dict(
            zip(
                COLUMNS,
                (
                    f"e{e}",
                    t,
                    2 * x1 - x2 + e + np.sin(t) + noise * error,
                    x1,
                    x2,
                    float(e),
                ),
            )
        )
        for (e, t), (x1, x2, error) in zip(
            entity_periods, rng.normal([1e5, 0, 0], size=(len(entity_periods), 3))
        )
    ]


def make_panel(spark, rows):
    return Panel(
        create_local_dataframe(spark, (row.values() for row in rows), COLUMNS),
        "area_id",
        "month_date",
    )


def test_entities_spanning_arrow_batches_are_counted_once(spark):
    rows = make_synthetic_rows()
    model = DenseModel(rows, "y", ["x1", "x2"])
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        fit = fit_panel(make_panel(spark, rows), "y", ["x1", "static", "x2"])
        covariance = fit.covariance()
    assert (fit.dropped, fit.df) == (["static"], model.df)
    assert_allclose(fit.slopes, model.slopes)
    assert_allclose(covariance, model.covariances()["cluster_area_month"], rtol=1e-5)


def test_iterative_solver_matches_direct_solver(spark):
    panel = make_panel(spark, make_synthetic_rows(periods=8))
    direct = estimate_effects(panel, ["y", "x1", "static"])
    iterative = estimate_effects(panel, ["y", "x1", "static"], max_dense_periods=3)
    assert_allclose(iterative.remaining, direct.remaining, atol=1e-7)


def test_fit_rejects_collinear_regressors_and_empty_sample(spark):
    rows = [
        {**row, "x2": 3 * row["x1"] + row["static"]} for row in make_synthetic_rows()
    ]
    with pytest.raises(ModelError, match="collinear"):
        fit_panel(make_panel(spark, rows), "y", ["x1", "x2"])
    with pytest.raises(ModelError, match="no rows"):
        fit_panel(make_panel(spark, []), "y", ["x1"])


def test_perfect_fit_has_zero_residuals_and_no_inference(spark):
    fit = fit_panel(make_panel(spark, make_synthetic_rows(noise=0)), "y", ["x1", "x2"])
    assert fit.ssr == 0 and fit.statistics().log_likelihood is None
    assert all(
        coefficient.std_err is None for coefficient in fit.coefficients().values()
    )
    assert all(test.f_stat is None for test in fit.joint_tests())
    bins = (
        diagnostics.histogram(fit.residuals(), "resid", 4).orderBy("bin_no").collect()
    )
    assert [(row.bin_low, row.n_rows) for row in bins] == [
        (-0.5, 0),
        (-0.25, 0),
        (0, fit.effects.n_rows),
        (0.25, 0),
    ]


def test_single_row_fits_intercept_only(spark):
    rows = make_synthetic_rows()[:1]
    fit = fit_panel(make_panel(spark, rows), "y", ["x1", "x2"])
    assert [tuple(c[:3]) for c in fit.coefficients().values()] == [
        ("Intercept", rows[0]["y"], None)
    ]
    assert fit.covariance() is None and set(fit.statistics()[-5:]) == {None}
    assert all(test.p_value is None for test in fit.joint_tests())
    qq_points_df = diagnostics.normal_quantile_points(
        fit.residuals(), "resid", ["area_id"]
    )
    assert [tuple(row) for row in qq_points_df.collect()] == [(1, 0.0, 0.0, None)]
