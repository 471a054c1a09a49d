"""Validate the study's regression jobs against a dense dummy-variable reference model."""

import math
from functools import cache
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tests.dense_model import DenseModel, ols_residuals
from tests.support import (
    expected_rows,
    rows_of,
    read_run_csv,
    read_run_json,
    write_tables,
)
from wattmart.errors import ModelError
from wattmart.functions.distributions import f_upper_tail, t_critical, t_two_sided
from wattmart.plans.study import inference, residuals
from wattmart.plans.study.end_to_end import refresh_and_refit
from wattmart.plans.study.sample import WINSORIZED_EXPOSURE, PRICE, REGRESSORS
from wattmart.plans.study.states import fit_state_regression


@cache
def dense(folder):
    model = DenseModel(
        expected_rows("prepare_regression_sample", folder), PRICE, REGRESSORS
    )
    return model, model.covariances()


def table(df, *sort_columns):
    return pd.DataFrame(rows_of(df)).sort_values(list(sort_columns), ignore_index=True)


def assert_coefficients(coefficients_df, model, covariances):
    actual = {row.param: row for row in coefficients_df.collect()}
    assert sorted(actual) == sorted(model.params)
    for param, coef, variance in zip(
        model.params, model.coefs, np.diag(covariances["cluster_area_month"])
    ):
        row = actual[param]
        assert row.coef == pytest.approx(coef, abs=1e-8)
        if variance <= 0:
            assert row.std_err is row.p_value is row.ci_95_low is None
            continue
        assert row.std_err == pytest.approx(math.sqrt(variance), abs=1e-8)
        assert row.p_value == pytest.approx(
            t_two_sided(coef / math.sqrt(variance), model.df), abs=1e-8
        )
        assert row.ci_95_high == pytest.approx(
            coef + t_critical(0.05, model.df) * row.std_err, abs=1e-8
        )


def lag_correlations(model):
    def lag1_autocorrelation(resid):
        lagged = resid.to_numpy()[:-1]
        current = resid.to_numpy()[1:]
        return (
            np.corrcoef(lagged, current)[0, 1]
            if len(current) >= 3 and min(lagged.std(), current.std()) > 1e-6
            else np.nan
        )

    return (
        pd.Series(model.resid).groupby(model.frame.area_id).apply(lag1_autocorrelation)
    )


def test_coefficients(spark, any_dir, run):
    assert_coefficients(
        inference.fit_price_regression(spark, any_dir, run), *dense(any_dir)
    )
    assert len(read_run_csv(run, "coefficients")) == 7
    assert len(read_run_csv(run, "model_input_checks")) == 14
    assert read_run_json(run, "design")["dropped_as_absorbed"] == []


def test_refit_uses_refreshed_panel_and_is_idempotent(spark, odd_dir, run, tmp_path):
    frozen_dir = write_tables(
        tmp_path / "frozen",
        study_panel=expected_rows("refresh_analysis_panel", odd_dir),
    )
    for _ in range(2):
        assert_coefficients(refresh_and_refit(spark, odd_dir, run), *dense(frozen_dir))


def test_state_regression_treats_each_state_as_an_area(spark, sample_dir, tmp_path):
    state_rows = [
        {**row, "area_id": int(row["state_code"], 36)}
        for row in expected_rows("state_month_panel", sample_dir)
    ]
    assert_coefficients(
        fit_state_regression(spark, sample_dir),
        *dense(write_tables(tmp_path, study_panel=state_rows))
    )


def test_covariances(spark, any_dir):
    model, expected = dense(any_dir)
    entries = rows_of(inference.sandwich_covariances(spark, any_dir))
    entries += [
        {"spec": "kernel_bartlett_bw6", **row}
        for row in rows_of(inference.kernel_covariance(spark, any_dir))
    ]
    assert len(entries) == 4 * 49
    for entry in entries:
        matrix = expected[entry["spec"]]
        i = model.params.index(entry["param_a"])
        j = model.params.index(entry["param_b"])
        assert entry["covariance"] == pytest.approx(
            matrix[i, j], abs=1e-8 * math.sqrt(abs(matrix[i, i] * matrix[j, j]))
        )


def test_covariance_sensitivity(spark, any_dir):
    model, covariances = dense(any_dir)
    rows = inference.covariance_sensitivity(spark, any_dir).collect()
    assert [row.spec for row in rows] == list(covariances)
    for row in rows:
        assert (row.beta, row.nobs, row.error) == (
            pytest.approx(model.slopes[0]),
            model.n,
            None,
        )
        assert row.std_err == pytest.approx(math.sqrt(covariances[row.spec][1, 1]))


def test_hypothesis_test(spark, any_dir, run):
    model, covariances = dense(any_dir)
    result = inference.exposure_hypothesis_test(spark, any_dir, run).first()
    p25, p75 = model.frame[WINSORIZED_EXPOSURE].quantile([0.25, 0.75])
    t_stat = model.slopes[0] / math.sqrt(covariances["cluster_area_month"][1, 1])
    tail_probability = t_two_sided(t_stat, model.df) / 2
    assert (result.nobs, result.areas, result.months) == (
        model.n,
        model.areas.shape[1],
        model.months.shape[1],
    )
    assert (result.t_stat, result.delta_price) == pytest.approx(
        (t_stat, model.slopes[0] * (p75 - p25))
    )
    assert result.p_one_sided == pytest.approx(
        tail_probability if t_stat >= 0 else 1 - tail_probability
    )
    assert result.reject_h0 == (result.p_one_sided < 0.05)
    assert read_run_json(run, "hypothesis_test")["beta"] == result.beta


def test_absorbs_two_way_fixed_effects(spark, any_dir):
    model, _ = dense(any_dir)
    values = model.frame[[PRICE, *REGRESSORS]].to_numpy()
    actual = table(
        inference.absorb_two_way_effects(spark, any_dir), "area_id", "month_date"
    )
    assert_allclose(
        actual[[PRICE, *REGRESSORS]], model.net(values) + values.mean(axis=0), atol=1e-9
    )


def test_regressors_constant_within_area_or_month_are_absorbed(spark, any_dir):
    model, _ = dense(any_dir)
    actual = {
        row.regressor: row
        for row in inference.find_absorbed_regressors(spark, any_dir).collect()
    }
    assert {name: row.residual_ss for name, row in actual.items() if row.absorbed} == {
        "total_mw": 0,
        "dc_count": 0,
        "year": 0,
    }
    assert_allclose(
        [actual[name].residual_ss for name in REGRESSORS],
        (model.net(model.x) ** 2).sum(axis=0),
    )
    assert_allclose(
        [actual[name].total_ss for name in REGRESSORS], model.x.var(axis=0) * model.n
    )


def test_fit_statistics(spark, any_dir):
    model, _ = dense(any_dir)
    actual = inference.regression_fit_statistics(spark, any_dir).first()
    ssr = model.resid @ model.resid
    area_counts = model.areas.sum(axis=0)
    errors_and_y = np.column_stack([model.y - model.fitted, model.y])
    within = ols_residuals(model.areas, errors_and_y)
    between = model.areas.T @ errors_and_y / area_counts[:, None]
    assert (actual.df_resid, actual.area_rows_min, actual.area_rows_max) == (
        model.df,
        area_counts.min(),
        area_counts.max(),
    )
    assert actual.month_rows_mean == pytest.approx(model.months.sum(axis=0).mean())
    assert actual.r2 == pytest.approx(1 - ssr / (model.net(model.y) ** 2).sum())
    assert actual.r2_overall == pytest.approx(
        1 - (errors_and_y[:, 0] ** 2).mean() / model.y.var()
    )
    assert actual.r2_within == pytest.approx(
        1 - within[:, 0].var() / within[:, 1].var()
    )
    assert actual.r2_between == pytest.approx(
        1 - (between[:, 0] ** 2).mean() / between[:, 1].var()
    )
    assert actual.log_likelihood == pytest.approx(
        -model.n / 2 * (math.log(2 * math.pi * ssr / model.n) + 1)
    )


def test_joint_tests(spark, any_dir):
    model, covariances = dense(any_dir)
    ssr = model.resid @ model.resid
    num_effects = model.areas.shape[1] + model.months.shape[1] - 2
    pooled_resid = ols_residuals(np.column_stack([np.ones(model.n), model.x]), model.y)
    expected = {
        "classical": (
            ((model.net(model.y) ** 2).sum() / ssr - 1) * model.df / model.k,
            model.k,
        ),
        "poolability": (
            (pooled_resid @ pooled_resid / ssr - 1) * model.df / num_effects,
            num_effects,
        ),
        "robust": (
            model.slopes
            @ np.linalg.inv(covariances["cluster_area_month"][1:, 1:])
            @ model.slopes
            / model.k,
            model.k,
        ),
    }
    actual = {
        row.test_name: row[1:]
        for row in inference.regression_joint_tests(spark, any_dir).collect()
    }
    assert actual == {
        name: pytest.approx(
            (f_stat, df_num, model.df, f_upper_tail(f_stat, df_num, model.df))
        )
        for name, (f_stat, df_num) in expected.items()
    }


def test_residuals(spark, any_dir):
    model, _ = dense(any_dir)
    actual = table(residuals.fitted_residuals(spark, any_dir), "area_id", "month_date")
    expected = [
        model.y,
        model.fitted,
        model.y - model.fitted - model.resid,
        model.resid,
    ]
    assert_allclose(
        actual[["actual", "fitted", "effects", "resid"]].T, expected, atol=1e-8
    )


def test_residual_autocorrelation_and_summary(spark, any_dir):
    model, _ = dense(any_dir)
    expected = lag_correlations(model)
    actual = table(residuals.area_residual_autocorrelation(spark, any_dir), "area_id")
    assert_allclose(actual.lag1_corr.astype(float), expected, atol=1e-7)
    assert_allclose(actual.n_pairs, model.areas.sum(axis=0) - 1)
    expected_summary = (
        0,
        model.resid.std(ddof=1),
        expected.mean(),
        expected.median(),
        expected.count(),
    )
    assert tuple(residuals.residual_summary(spark, any_dir).first()) == pytest.approx(
        expected_summary, abs=1e-7
    )


def test_histogram(spark, any_dir):
    counts, edges = np.histogram(dense(any_dir)[0].resid, bins=40)
    actual = table(residuals.residual_histogram(spark, any_dir), "bin_no")
    assert actual.n_rows.tolist() == counts.tolist()
    assert_allclose(
        [actual.bin_low, actual.bin_high], [edges[:-1], edges[1:]], atol=1e-8
    )


def test_residuals_by_fitted_value(spark, odd_dir):
    model, _ = dense(odd_dir)
    actual = table(residuals.residuals_by_fitted(spark, odd_dir), "bin_no")
    assert actual.n_rows.tolist() == np.histogram(model.fitted, bins=40)[0].tolist()
    resid_sums = np.histogram(model.fitted, bins=40, weights=model.resid)[0]
    assert_allclose(actual.resid_mean.fillna(0) * actual.n_rows, resid_sums, atol=1e-8)


def test_normal_quantiles(spark, any_dir):
    model, _ = dense(any_dir)
    positions = (np.arange(1, model.n + 1) - 0.3175) / (model.n + 0.365)
    positions[[0, -1]] = 1 - 0.5 ** (1 / model.n), 0.5 ** (1 / model.n)
    quantiles = [NormalDist().inv_cdf(position) for position in positions]
    sorted_resid = np.sort(model.resid)
    qq_line = np.polyval(np.polyfit(quantiles, sorted_resid, 1), quantiles)
    actual = table(residuals.residual_normal_quantiles(spark, any_dir), "rank_no")
    assert_allclose(
        actual.T,
        [np.arange(1, model.n + 1), sorted_resid, quantiles, qq_line],
        atol=1e-7,
        rtol=0,
    )


def test_monthly_means_and_autocorrelation(spark, any_dir):
    model, _ = dense(any_dir)
    month_counts = model.months.sum(axis=0)
    means = (
        model.months.T
        @ np.column_stack([model.resid, model.fitted, model.y])
        / month_counts[:, None]
    )
    actual = table(residuals.monthly_residual_means(spark, any_dir), "month_date")
    assert_allclose(
        actual[["mean_resid", "mean_fitted", "mean_actual"]], means, atol=1e-8
    )

    centred = means[:, 2] - means[:, 2].mean()
    acf = np.correlate(centred, centred, "full")[len(month_counts) :][:24] / (
        centred @ centred
    )
    band = 1.959964 * np.sqrt(
        (1 + 2 * (np.cumsum(acf**2) - acf**2)) / len(month_counts)
    )
    actual = table(residuals.monthly_autocorrelation(spark, any_dir), "lag_no").groupby(
        "series"
    )[["acf", "band"]]
    assert_allclose(actual.get_group("mean_actual").T, [acf, band], atol=1e-9)
    assert actual.get_group("mean_resid").isna().all(axis=None)


def test_absorbed_exposure_is_dropped_reported_and_not_tested(spark, odd_dir, tmp_path):
    panel_rows = [
        {**row, "total_mw": None} for row in expected_rows("model_variables", odd_dir)
    ]
    source_dir = write_tables(tmp_path, study_panel=panel_rows)
    assert WINSORIZED_EXPOSURE not in [
        row.param for row in inference.fit_price_regression(spark, source_dir).collect()
    ]
    assert all(
        row.error and row.beta is None
        for row in inference.covariance_sensitivity(spark, source_dir).collect()
    )
    with pytest.raises(ModelError, match="absorb the exposure"):
        inference.exposure_hypothesis_test(spark, source_dir)
