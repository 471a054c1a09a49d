"""Data quality checks expressed as aggregates, so that all checks on a table share one scan.

A failed check does not raise when measured. Results have one row per check with ``target``, ``check_name``,
``column_name``, ``observed``, ``low``, ``high`` and ``passed``; ``enforce_checks`` raises if any of them failed.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.errors import QualityError
from wattmart.functions.columns import is_true, alias_columns, sum_of, sum_or_zero
from wattmart.operators.reshape import aggregate_into_rows, union_all


@dataclass(frozen=True)
class Check:
    """An aggregate metric and the inclusive bounds within which it passes."""

    name: str
    figure: Column
    low: float | None = None
    high: float | None = None
    column: str | None = None


def expect_row_count(low: int, high: int | None = None) -> Check:
    """Expect the row count to be within inclusive bounds."""
    return Check("rows", F.count("*"), low, high)


def expect_no_rows_where(
    name: str, condition: Column, column: str | None = None
) -> Check:
    """Expect no rows to match ``condition``; rows where it evaluates to null pass."""
    return Check(name, F.count_if(condition), high=0, column=column)


def null_fraction(column: str, high: float) -> Check:
    """Expect the null fraction (0 to 1) to be at most ``high``; it is 0 for an empty table."""
    return Check("null_fraction", null_rate(column), high=high, column=column)


def expect_null_percent(name: str, column: str, high: float) -> Check:
    """Expect the null percentage to be at most ``high``; it is 0 for an empty table."""
    return Check(name, null_rate(column, whole=100), high=high, column=column)


def expect_values_between(
    name: str, columns: Sequence[str], low: float, high: float | None = None
) -> Check:
    """Expect all non-null values in ``columns`` to be within inclusive bounds; ``high=None`` means no upper bound."""
    n_out_of_range = sum_of(
        F.count_if(~F.col(column).between(low, high)) for column in columns
    )
    return Check(name, n_out_of_range, high=0, column=",".join(columns))


def null_rate(column: str, whole: float = 1) -> Column:
    """Return an aggregate for a column's null rate, scaled by ``whole`` (100 for a percentage)."""
    return F.zeroifnull(
        F.try_divide(F.count_if(F.isnull(column)) * float(whole), F.count("*"))
    )


def measure(df: DataFrame, target: str, checks: Iterable[Check]) -> DataFrame:
    """Evaluate checks on a table in a single aggregation."""
    results = aggregate_into_rows(
        df,
        "target string, check_name string, column_name string, observed double, low double, high double",
        [
            (target, check.name, check.column, check.figure, check.low, check.high)
            for check in checks
        ],
    )
    is_out_of_range = (results.observed < results.low) | (
        results.observed > results.high
    )
    return results.withColumn("passed", ~is_true(is_out_of_range))


def check_unique_keys(
    df: DataFrame, target: str, name: str, keys: Sequence[str]
) -> DataFrame:
    """Count the keys that occur more than once, treating nulls as equal."""
    return measure(
        df.groupBy(*keys).count(),
        target,
        [expect_no_rows_where(name, F.col("count") > 1, keys[0])],
    )


def surplus_rows(
    df: DataFrame, target: str, name: str, keys: Sequence[str]
) -> DataFrame:
    """Count the duplicate rows beyond the first for each key, treating nulls as equal."""
    duplicate_check = Check(
        name, sum_or_zero(F.col("count") - 1), high=0, column=keys[0]
    )
    return measure(df.groupBy(*keys).count(), target, [duplicate_check])


def check_foreign_keys(
    df: DataFrame, target: str, name: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the foreign key references with no match in their parent table; null keys pass.

    All columns are checked in one scan without a join, by unioning child and parent keys and grouping by value.
    """
    child_keys = df.select(
        F.posexplode(F.array(*parents)).alias("parent", "value"),
        F.lit(False).alias("is_defined"),
    )
    parent_keys = (
        parent_df.select(
            *alias_columns(parent=F.lit(index), value=column, is_defined=F.lit(True))
        )
        for index, (column, parent_df) in enumerate(parents.items())
    )
    orphaned_keys = (
        union_all([child_keys, *parent_keys])
        .dropna(subset="value")
        .groupBy("parent", "value")
        .agg(*alias_columns(cells=F.count("*"), is_defined=F.bool_or("is_defined")))
        .filter("NOT is_defined")
    )
    return measure(
        orphaned_keys,
        target,
        [Check(name, sum_or_zero("cells"), high=0, column=",".join(parents))],
    )


def check_within_variation(
    df: DataFrame, target: str, entity_col: str, column: str
) -> DataFrame:
    """Count the entities within which a column varies; the check passes if there is at least one."""
    variation_df = df.groupBy(entity_col).agg(
        (F.min(column) < F.max(column)).alias("varies")
    )
    return measure(
        variation_df,
        target,
        [Check("entities_with_variation", F.count_if("varies"), low=1, column=column)],
    )


def enforce_checks(results: DataFrame) -> None:
    """Raise ``QualityError`` if any checks failed, listing their names and observed values."""
    failures = []
    for row in results.filter("NOT passed").collect():
        column_suffix = f" ({row.column_name})" if row.column_name else ""
        failures.append(
            f"{row.target}.{row.check_name}{column_suffix} = {row.observed:g}"
        )
    if failures:
        raise QualityError("failed checks: " + "; ".join(sorted(failures)))
