"""Z-score standardization of numeric columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.functions.columns import double_literal


def with_z_scores(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Add population z-scores over all rows. ``column_mapping`` maps each output column to its input column.

    Means and standard deviations are collected first and inlined as literals, because an unpartitioned window would
    run in a single task. This scans ``df`` twice. Columns with fewer than two distinct values get null scores.
    """
    moments = df.agg(*map(_mean_and_std, column_mapping.values())).first()
    return df.withColumns(
        {
            output_col: F.try_divide(
                F.col(input_col) - double_literal(mean), double_literal(std)
            )
            for (output_col, input_col), (mean, std) in zip(
                column_mapping.items(), moments
            )
        }
    )


def _mean_and_std(column: str) -> Column:
    return F.array(
        F.avg(column), F.when(F.min(column) < F.max(column), F.stddev_pop(column))
    )
