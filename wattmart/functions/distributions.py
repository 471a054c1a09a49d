"""Tail probabilities and quantiles for regression inference.

The t and F functions are evaluated for only a few statistics per model, so they are plain Python. The normal
quantile is needed once per residual, so it is a column expression.
"""

import math
from collections.abc import Callable, Sequence
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmart.functions.columns import ColumnOrName, as_column

# Above this ratio of denominator to numerator degrees of freedom, the chi-squared limit is more accurate than the
# incomplete beta function, which loses precision to rounding error.
_LIMIT_DF_RATIO = 1e8
_MAX_TERMS = 1_000_000
_ALMOST_ZERO = 1e-300

# Coefficients of Acklam's rational approximation of the normal quantile, highest power first.
_CENTRAL_NUMERATOR = (
    -3.969683028665376e01,
    2.209460984245205e02,
    -2.759285104469687e02,
    1.383577518672690e02,
    -3.066479806614716e01,
    2.506628277459239e00,
)
_CENTRAL_DENOMINATOR = (
    -5.447609879822406e01,
    1.615858368580409e02,
    -1.556989798598866e02,
    6.680131188771972e01,
    -1.328068155288572e01,
    1.0,
)
_TAIL_NUMERATOR = (
    -7.784894002430293e-03,
    -3.223964580411365e-01,
    -2.400758277161838e00,
    -2.549732539343734e00,
    4.374664141464968e00,
    2.938163982698783e00,
)
_TAIL_DENOMINATOR = (
    7.784695709041462e-03,
    3.224671290700398e-01,
    2.445134137142996e00,
    3.754408661907416e00,
    1.0,
)
_TAIL_PROBABILITY = 0.02425


def f_upper_tail(statistic: float, df_num: float, df_den: float) -> float:
    """Return the probability that an F-distributed variable exceeds ``statistic``."""
    if statistic <= 0:
        return 1.0
    if math.isinf(statistic):
        return 0.0
    if df_den > _LIMIT_DF_RATIO * df_num:
        return _upper_gamma(df_num / 2, df_num * statistic / 2)
    odds = df_num * statistic / df_den
    a, b = df_den / 2, df_num / 2
    if odds > (b + 1) / (a + 1):
        return _incomplete_beta(a, b, odds)
    return 1.0 - _incomplete_beta(b, a, 1 / odds)


def t_two_sided(statistic: float, df: float) -> float:
    """Return the two-sided p-value of ``statistic`` under Student's t distribution."""
    return f_upper_tail(statistic * statistic, 1, df)


@cache
def t_critical(alpha: float, df: float) -> float:
    """Find the positive two-sided critical t value at significance level ``alpha`` by bisection."""
    low, high = 0.0, 2.0
    while t_two_sided(high, df) > alpha:
        low, high = high, 2 * high
    while high - low > 1e-14 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if t_two_sided(middle, df) > alpha else (low, middle)
    return (low + high) / 2


def normal_quantile(probability: ColumnOrName) -> Column:
    """Return the standard normal quantile (inverse CDF) of a probability, with a relative error below 1.2e-9."""
    probability = as_column(probability)
    centred = probability - 0.5
    tail_prob = F.least(probability, 1 - probability)
    central_z = centred * _evaluate_rational(
        _CENTRAL_NUMERATOR, _CENTRAL_DENOMINATOR, centred * centred
    )
    tail_z = -F.signum(centred) * _evaluate_rational(
        _TAIL_NUMERATOR, _TAIL_DENOMINATOR, F.sqrt(-2 * F.ln(tail_prob))
    )
    return F.when(tail_prob < _TAIL_PROBABILITY, tail_z).otherwise(central_z)


def _evaluate_rational(
    numerator: Sequence[float], denominator: Sequence[float], x: Column
) -> Column:
    def evaluate_polynomial(coefficients: Sequence[float]) -> Column:
        return reduce(lambda acc, coefficient: x * acc + coefficient, coefficients)

    return evaluate_polynomial(numerator) / evaluate_polynomial(denominator)


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < 1e4:
        return math.lgamma(small) + math.lgamma(large) - math.lgamma(small + large)
    # Use Stirling's series to avoid catastrophic cancellation between two large, nearly equal log-gamma values.
    log_gamma_ratio = small * (math.log(large + small) - 1) + (
        large - 0.5
    ) * math.log1p(small / large)
    return math.lgamma(small) - log_gamma_ratio + small / (12 * large * (large + small))


def _incomplete_beta(a: float, b: float, odds: float) -> float:
    """Evaluate I_x(a, b) at x = 1 / (1 + odds) by the continued fraction DLMF 8.17.22."""
    x = 1 / (1 + odds)

    def numerators(m: int) -> tuple[float, float]:
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        return odd_term, (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))

    prefactor = math.exp(
        -a * math.log1p(odds) - b * math.log1p(1 / odds) - _log_beta(a, b)
    )
    return prefactor / (a * _continued_fraction(numerators))


def _upper_gamma(a: float, x: float) -> float:
    """Evaluate Q(a, x) by whichever of the continued fractions DLMF 8.9.1 and 8.9.2 converges quickly."""

    def lower_numerators(m: int) -> tuple[float, float]:
        return -(a + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), (m + 1) * x / (
            (a + 2 * m + 1) * (a + 2 * m + 2)
        )

    prefactor = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x > a + 1:
        return prefactor / (
            x * _continued_fraction(lambda m: ((m + 1 - a) / x, (m + 1) / x))
        )
    return 1 - prefactor / (a * _continued_fraction(lower_numerators))


def _continued_fraction(numerators: Callable[[int], tuple[float, float]]) -> float:
    """Evaluate 1 + d1 / (1 + d2 / (1 + ...)) by Lentz's method, taking the numerators in pairs."""
    fraction, lentz_c, lentz_d = 1.0, 1.0, 0.0
    for m in range(_MAX_TERMS):
        previous = fraction
        for numerator in numerators(m):
            lentz_d = 1 / (1 + numerator * lentz_d or _ALMOST_ZERO)
            lentz_c = 1 + numerator / lentz_c or _ALMOST_ZERO
            fraction *= lentz_c * lentz_d
        if math.isclose(fraction, previous, rel_tol=1e-15):
            return fraction
    raise ArithmeticError("a tail area did not converge")
