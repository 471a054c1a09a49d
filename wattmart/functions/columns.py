"""Helpers for building literals and combining column expressions."""

import datetime as dt
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Convert ``name=column`` pairs to aliased columns for ``select`` or ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def typed_null(data_type: str) -> Column:
    """Return a null literal of the given SQL type."""
    return F.lit(None).cast(data_type)


def double_literal(value: float | None) -> Column:
    """Return a literal of type double, even if the value is ``None``."""
    return typed_null("double") if value is None else F.lit(float(value))


def timestamp_ntz_literal(timestamp: dt.datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def lookup(mapping: Mapping[str, object], key: ColumnOrName) -> Column:
    """Look up a key in a small literal map, returning null if the key is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def first_match(rules: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` rules; ``otherwise`` can be chained."""
    first, *rest = rules
    return reduce(lambda acc, rule: acc.when(*rule), rest, F.when(*first))


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(operator.and_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or 0 if none are given."""
    return reduce(operator.add, list(terms) or [F.lit(0.0)])


def sum_or_zero(column: ColumnOrName) -> Column:
    """Aggregate with ``sum``, returning 0 if there are no non-null values."""
    return F.zeroifnull(F.sum(column))


def evaluate_once(value: Column) -> Column:
    """Wrap a costly expression in a one-row generator so Catalyst does not inline it into later filters and lambdas."""
    return F.explode_outer(F.array(value))
