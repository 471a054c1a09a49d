"""Least squares regression with entity and period fixed effects, and related hypothesis tests."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wattmart.errors import ModelError
from wattmart.functions.columns import alias_columns
from wattmart.functions.distributions import f_upper_tail, t_critical, t_two_sided
from wattmart.operators.covariance import SandwichCovariance, build_sandwich
from wattmart.operators.fixed_effects import (
    Panel,
    TwoWayEffects,
    estimate_effects,
    is_singular,
)

INTERCEPT = "Intercept"

# Relative tolerance below which a sum of squares obtained by subtraction is treated as floating-point noise.
_NOISE_TOLERANCE = 1e-13

type Estimator = Callable[[SandwichCovariance], np.ndarray]


class Coefficient(NamedTuple):
    """A coefficient estimate. Inference fields are None unless the variance and degrees of freedom are positive."""

    param: str
    coef: float
    std_err: float | None = None
    t_stat: float | None = None
    p_value: float | None = None
    ci_95_low: float | None = None
    ci_95_high: float | None = None

    @classmethod
    def tested(
        cls, param: str, coef: float, variance: float, dof: int
    ) -> "Coefficient":
        """Build a coefficient with a two-sided t-test against zero and a 95% confidence interval."""
        if not (variance > 0 and dof > 0):
            return cls(param, coef)
        std_err = math.sqrt(variance)
        margin = t_critical(0.05, dof) * std_err
        return cls(
            param,
            coef,
            std_err,
            coef / std_err,
            t_two_sided(coef / std_err, dof),
            coef - margin,
            coef + margin,
        )

    @property
    def p_above_zero(self) -> float | None:
        """Return the one-sided p-value for the null hypothesis that the true coefficient is at most zero."""
        if self.p_value is None:
            return None
        return self.p_value / 2 if self.coef >= 0 else 1 - self.p_value / 2


class FitStatistics(NamedTuple):
    """Panel dimensions, R-squared net of the fixed effects, and the Gaussian log-likelihood.

    The overall, within and between R-squared apply the same slopes to the raw data, entity-demeaned data and entity
    means respectively, and may be negative. A statistic is None if computing it would divide by zero.
    """

    nobs: int
    entities: int
    periods: int
    df_resid: int
    entity_rows_min: int
    entity_rows_mean: float
    entity_rows_max: int
    period_rows_min: int
    period_rows_mean: float
    period_rows_max: int
    r2: float | None
    r2_overall: float | None
    r2_within: float | None
    r2_between: float | None
    log_likelihood: float | None


class JointTest(NamedTuple):
    """The result of an F-test of joint restrictions."""

    test_name: str
    f_stat: float | None
    df_num: int
    df_den: int
    p_value: float | None


@dataclass(frozen=True)
class PanelFit:
    """A fitted panel model. The outcome is the first variable in ``effects``; ``regressors`` excludes absorbed ones."""

    effects: TwoWayEffects
    regressors: list[str]
    dropped: list[str]
    slopes: np.ndarray

    @property
    def params(self) -> list[str]:
        return [INTERCEPT, *self.regressors]

    @property
    def df(self) -> int:
        """Return the residual degrees of freedom."""
        return (
            self.effects.n_rows
            - len(self.regressors)
            - self.effects.n_entities
            - self.effects.n_periods
            + 1
        )

    @cached_property
    def ssr(self) -> float:
        """Return the sum of squared residuals, which is exactly 0 for a perfect fit."""
        raw_ssr = self._unexplained(self.effects.remaining)
        return (
            raw_ssr
            if raw_ssr
            > _NOISE_TOLERANCE
            * max(
                self.effects.within[0, 0], _NOISE_TOLERANCE * self.effects.total[0, 0]
            )
            else 0.0
        )

    def covariance(
        self, estimator: Estimator = SandwichCovariance.clustered_two_ways
    ) -> np.ndarray | None:
        """Return the parameter covariance matrix scaled by ``n_rows / df``, or None if no degrees of freedom remain."""
        return estimator(self._sandwich) if self.df > 0 else None

    def coefficients(
        self, estimator: Estimator = SandwichCovariance.clustered_two_ways
    ) -> dict[str, Coefficient]:
        """Return the estimate and inference statistics for each parameter."""
        covariance = self.covariance(estimator)
        estimates = [self.effects.means @ self._weights, *self.slopes]
        variances = (
            np.zeros(len(estimates)) if covariance is None else np.diag(covariance)
        )
        return {
            param: Coefficient.tested(param, float(estimate), float(variance), self.df)
            for param, estimate, variance in zip(self.params, estimates, variances)
        }

    def residuals(self) -> DataFrame:
        """Decompose each ``actual`` outcome into ``fitted`` (excluding fixed effects), ``effects`` and ``resid``."""
        effects = self.effects
        residuals_df = effects.net_of_effects({"_resid": self._residual_weights})
        actual = residuals_df[effects.variables[0]]
        resid = residuals_df["_resid"]
        fitted = effects.combination(np.append(0.0, -self._weights[1:])) + float(
            effects.means[0]
        )
        components = alias_columns(
            actual=actual, fitted=fitted, effects=actual - fitted - resid, resid=resid
        )
        return residuals_df.select(
            effects.panel.entity, effects.panel.time, *components
        )

    def statistics(self) -> FitStatistics:
        """Return panel dimensions and goodness-of-fit statistics, reusing the aggregates computed during fitting."""
        effects, n = self.effects, self.effects.n_rows
        entity_row_counts = np.flatnonzero(effects.entity_sizes)

        def compute_r2(cross_products: np.ndarray, tss: float) -> float | None:
            return (
                1 - self._unexplained(cross_products) / float(tss)
                if tss > _NOISE_TOLERANCE * effects.total[0, 0]
                else None
            )

        return FitStatistics(
            nobs=n,
            entities=effects.n_entities,
            periods=effects.n_periods,
            df_resid=self.df,
            entity_rows_min=int(entity_row_counts.min()),
            entity_rows_mean=n / effects.n_entities,
            entity_rows_max=int(entity_row_counts.max()),
            period_rows_min=int(effects.period_sizes.min()),
            period_rows_mean=n / effects.n_periods,
            period_rows_max=int(effects.period_sizes.max()),
            r2=compute_r2(effects.remaining, effects.remaining[0, 0]),
            r2_overall=compute_r2(effects.total, effects.total[0, 0]),
            r2_within=compute_r2(effects.within, effects.within[0, 0]),
            r2_between=compute_r2(effects.between, effects.entity_spread[0]),
            log_likelihood=(
                -n / 2 * (math.log(2 * math.pi * self.ssr / n) + 1)
                if self.ssr
                else None
            ),
        )

    def joint_tests(self) -> list[JointTest]:
        """Run classical and two-way cluster-robust F-tests on all slopes, and a poolability test on the effects."""
        effects, k = self.effects, len(self.regressors)

        def run_f_test(
            name: str, df_num: int, compute_chi2: Callable[[], float | None]
        ) -> JointTest:
            chi2 = (
                compute_chi2() if df_num > 0 and self.df > 0 and self.ssr > 0 else None
            )
            if chi2 is None:
                return JointTest(name, None, df_num, self.df, None)
            return JointTest(
                name,
                chi2 / df_num,
                df_num,
                self.df,
                f_upper_tail(chi2 / df_num, df_num, self.df),
            )

        def chi2_from_ssr(restricted_ssr: float) -> float:
            return float(restricted_ssr - self.ssr) * self.df / self.ssr

        def compute_pooled_ssr() -> float:
            return effects.total[0, 0] - effects.total[0, self._places] @ _solve_slopes(
                effects.total, self._places
            )

        def compute_wald_statistic() -> float | None:
            slope_cov = self.covariance()[1:, 1:]
            return (
                None
                if is_singular(slope_cov)
                else float(self.slopes @ np.linalg.solve(slope_cov, self.slopes))
            )

        return [
            run_f_test("classical", k, lambda: chi2_from_ssr(effects.remaining[0, 0])),
            run_f_test(
                "poolability",
                effects.n_entities + effects.n_periods - 2,
                lambda: chi2_from_ssr(compute_pooled_ssr()),
            ),
            run_f_test("robust", k, compute_wald_statistic),
        ]

    @property
    def _places(self) -> list[int]:
        return [self.effects.variables.index(name) for name in self.regressors]

    @property
    def _weights(self) -> np.ndarray:
        """Return the variable weights for the linear combination ``y - X @ slopes``."""
        weights = np.zeros(len(self.effects.variables))
        weights[0], weights[self._places] = 1.0, -self.slopes
        return weights

    @property
    def _residual_weights(self) -> np.ndarray:
        return self._weights * bool(self.ssr)

    @cached_property
    def _sandwich(self) -> SandwichCovariance:
        return build_sandwich(
            self.effects,
            self._places,
            self._residual_weights,
            self.effects.n_rows / self.df,
        )

    def _unexplained(self, cross_products: np.ndarray) -> float:
        return float(self._weights @ cross_products @ self._weights)


def fit_panel(panel: Panel, outcome: str, regressors: Sequence[str]) -> PanelFit:
    """Regress ``outcome`` on the regressors not absorbed by the fixed effects. Raise ``ModelError`` if collinear."""
    effects = estimate_effects(panel, [outcome, *regressors])
    if effects is None:
        raise ModelError("the sample has no rows")
    dropped = [name for name in regressors if effects.absorbs(name)]
    retained = [name for name in regressors if name not in dropped]
    if effects.are_collinear(retained):
        raise ModelError(f"the regressors are collinear: {', '.join(retained)}")
    indices = [effects.variables.index(name) for name in retained]
    return PanelFit(
        effects, retained, dropped, _solve_slopes(effects.remaining, indices)
    )


def _solve_slopes(cross_products: np.ndarray, indices: list[int]) -> np.ndarray:
    """Regress the first variable on those at ``indices`` by solving the normal equations, scaled to a unit diagonal."""
    scale = np.sqrt(np.diag(cross_products)[indices])
    scaled_gram = cross_products[np.ix_(indices, indices)] / np.outer(scale, scale)
    return np.linalg.solve(scaled_gram, cross_products[indices, 0] / scale) / scale
