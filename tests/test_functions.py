"""Tests for scalar functions against hand-computed values."""

import datetime as dt
import hashlib
import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from wattmart.functions import (
    columns,
    distributions,
    json_text,
    months,
    names,
    numbers,
    text,
)
from wattmart.operators.regression import Coefficient
from wattmart.runtime import create_local_dataframe


def evaluate_expression(spark, expression, inputs, data_type="string"):
    df = create_local_dataframe(spark, ([value] for value in inputs), {"x": data_type})
    return dict(df.select("x", expression).collect())


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            numbers.lenient_number,
            {
                "$1,200": 1200,
                "1e5": 15,
                ".5": 0.5,
                "5.": 5,
                "N/A": None,
                "10-20": None,
                "9" * 400: None,
            },
        ),
        (
            numbers.strict_number,
            {
                "1,200": 1200,
                "1 200": 1200,
                "1e5": 1e5,
                "$5": None,
                "5d": None,
                "inf": None,
                "1e999": None,
            },
        ),
        (
            numbers.feature_number,
            {" 1,200\t": 1200, "1 200": None, "unknown": None, "-.5E1": -5, None: None},
        ),
        (
            months.period_start,
            {
                "2024-02": dt.date(2024, 2, 1),
                "2024-13": None,
                "0000-01": None,
                "2024-02\n": None,
            },
        ),
        (
            text.is_state_code,
            {
                "VA": True,
                "zz": True,
                "V1": False,
                "USA": False,
                "VA\n": False,
                None: None,
            },
        ),
        (
            json_text.is_json_object,
            {
                " {} ": True,
                '{"end": 2}': True,
                "{} x": False,
                "{},{}": False,
                "[]": False,
                None: False,
            },
        ),
        (
            json_text.is_json_object,
            {'{"a":1},{"end":1}] junk': False, '{"a":1},{"end":"1"}]': False},
        ),
    ],
)
def test_scalar_function_returns_expected_values(spark, rule, expected):
    assert evaluate_expression(spark, rule("x"), expected) == expected


def test_rounds_half_to_even_and_returns_null_on_overflow(spark):
    expected = {6.2: 6, 2.5: 2, 3.5: 4, -(2.0**63): -(2**63), 2.0**63: None}
    assert (
        evaluate_expression(spark, numbers.round_to_integer("x"), expected, "double")
        == expected
    )


def test_redacts_only_api_keys(spark):
    # These API keys are fake test values.
    expected = {
        "x?api_key=abc&b=1": "x?api_key=REDACTED&b=1",
        "x?old_api_key=a&api_key=": "x?old_api_key=a&api_key=",
    }
    assert (
        evaluate_expression(
            spark, text.redact_api_key(text.redact_api_key("x")), expected
        )
        == expected
    )


def test_row_hash_trims_whitespace_and_treats_null_as_empty(spark):
    expected = dict.fromkeys(
        ["a", " a\t", "\N{NO-BREAK SPACE}a"], hashlib.sha256(b"a||1").hexdigest()
    )
    assert (
        evaluate_expression(
            spark, text.row_hash(["x", F.lit(None), F.lit(1)]), expected
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            names.normalize_header,
            {
                " Facility Size (sq. ft.) ": "facility_size_sq_ft",
                "a_ _b": "a__b",
                "Größe!": "größe",
            },
        ),
        (
            names.normalize_field,
            {
                "stateDescription": "state_description",
                "HTTPCode2X": "http_code2_x",
                "a - B": "a_b",
            },
        ),
    ],
)
def test_name_normalization_matches_for_strings_and_columns(spark, rule, expected):
    assert (
        {name: rule(name) for name in expected}
        == evaluate_expression(spark, rule.of_column("x"), expected)
        == expected
    )


def test_literals_round_trip(spark):
    doubles = [None, 0.1 + 0.2, -math.inf, 5e-324]
    timestamp = dt.datetime(2025, 3, 30, 2, 30, 0, 1)
    literals_df = spark.range(1).select(
        *map(columns.double_literal, doubles), columns.timestamp_ntz_literal(timestamp)
    )
    assert list(literals_df.first()) == [*doubles, timestamp]
    assert {data_type for _, data_type in literals_df.dtypes} == {
        "double",
        "timestamp_ntz",
    }


def test_lookup_returns_null_for_unknown_key(spark):
    expected = {"it's \\ 5%": 1, "other": None, None: None}
    assert (
        evaluate_expression(spark, columns.lookup({"it's \\ 5%": 1}, "x"), expected)
        == expected
    )


def test_student_t_inference_matches_reference_values():
    coefficient = Coefficient.tested(
        "x", 0.8675269341103441, 0.5408426001594229**2, 1_581
    )
    expected = (
        1.604028480475882,
        0.1089075064893541,
        -0.1933172223048777,
        1.928371090525566,
    )
    assert coefficient[3:] == pytest.approx(expected, abs=1e-10)
    assert coefficient.p_above_zero == pytest.approx(0.05445375324467705, abs=1e-10)


@pytest.mark.parametrize("value", [0.0, 1e-9, 0.3, 1.0, 1.96, 4.0, 30.0])
def test_tail_probabilities_match_closed_forms_across_degrees_of_freedom(value):
    assert distributions.t_two_sided(value, 1) == pytest.approx(
        1 - 2 * math.atan(value) / math.pi, abs=1e-12
    )
    assert distributions.t_two_sided(value, 1e12) == pytest.approx(
        math.erfc(value / math.sqrt(2)), abs=1e-12
    )
    for dof in (3, 5e4, 1e12):
        expected = math.exp(-dof / 2 * math.log1p(2 * value / dof))
        assert distributions.f_upper_tail(value, 2, dof) == pytest.approx(
            expected, abs=2e-8
        )


def test_f_distribution_with_equal_degrees_of_freedom_has_median_one():
    assert distributions.f_upper_tail(1, 1e6, 1e6) == pytest.approx(0.5, abs=1e-8)


def test_tail_probability_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(distributions, "_MAX_TERMS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        distributions.f_upper_tail(1, 1e6, 1e6)


def test_normal_quantile(spark):
    expected = {
        p: NormalDist().inv_cdf(p)
        for p in (1e-12, 0.001, 0.02425, 0.3, 0.5, 0.97, 0.98, 1 - 1e-9)
    }
    assert evaluate_expression(
        spark, distributions.normal_quantile("x"), expected, "double"
    ) == pytest.approx(expected, abs=1e-8)
