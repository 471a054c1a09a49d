"""Helpers to union DataFrames, unpivot aggregates into rows and build monthly date spines."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.functions.columns import alias_columns
from wattmart.functions.months import calendar_fields, month_index, month_start


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_into_rows(
    df: DataFrame, schema: str, row_specs: Iterable[Sequence[object]]
) -> DataFrame:
    """Return one row of ``schema`` per sequence of literals and aggregate expressions, in a single scan of ``df``."""
    records = (
        F.struct(*map(F.lit, row_spec)).cast(f"struct<{schema}>")
        for row_spec in row_specs
    )
    return df.agg(F.array(*records).alias("records")).select(F.inline("records"))


def month_range(df: DataFrame, date_col: str) -> range:
    """Return the month indexes from the earliest to the latest date, or an empty range if there are no dates."""
    first, last = df.agg(
        month_index(F.min(date_col)), month_index(F.max(date_col))
    ).first()
    return range(0) if first is None else range(first, last + 1)


def month_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per month from the earliest to the latest date, with ``year``, ``month`` and ``ym``."""
    months = month_range(df, date_col)
    spine_df = df.sparkSession.range(months.start, months.stop, numPartitions=1)
    return spine_df.select(month_start("id").alias(date_col)).withColumns(
        calendar_fields(date_col)
    )


def entity_month_grid(
    df: DataFrame, entity_col: str, date_col: str, flags: Mapping[str, Column]
) -> DataFrame:
    """Return one row per entity and month over the table's full date range.

    A flag is true if any row for that entity and month meets its condition. Months are exploded per entity to
    avoid a join, and each collected set holds at most one integer per month regardless of row count.
    """
    months = month_range(df, date_col)
    flagged_months = {
        name: F.collect_set(F.when(condition, month_index(date_col)))
        for name, condition in flags.items()
    }
    flag_cols = {name: F.array_contains(name, F.col("_month")) for name in flags}
    return (
        df.groupBy(entity_col)
        .agg(*alias_columns(**flagged_months))
        .withColumn(
            "_month", F.explode(F.sequence(F.lit(months.start), F.lit(months.stop - 1)))
        )
        .withColumn(date_col, month_start("_month"))
        .select(
            entity_col,
            date_col,
            *alias_columns(**calendar_fields(date_col), **flag_cols),
        )
    )
