"""Exact quantiles for columns too large to fit in a single task.

Spark's ``percentile`` keeps every distinct value of a group in one task. This module uses histograms instead:
the first pass uses log-scale bins, which need no prior knowledge of the value range, and later passes subdivide
the bins containing a target rank until each has a single distinct value. Every pass is a regular aggregation
with a bounded result size, and heavily repeated values add no extra cost.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmart.functions.columns import ColumnOrName, double_literal, alias_columns
from wattmart.functions.numbers import clipped, integer_divide
from wattmart.operators.numbering import number_rows
from wattmart.runtime import create_local_dataframe

# Bins per power of two in the first pass, and sub-bins per bin in each refinement pass.
BINS_PER_OCTAVE = 64
SUBDIVISIONS = 131_072

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000

# Fraction of values clipped from each tail when winsorizing.
TAIL = 0.01


@dataclass(frozen=True)
class Summary:
    """Summary statistics for a numeric series. A statistic is None if there are too few values to compute it."""

    n: int
    mean: float | None
    std: float | None
    minimum: float | None
    maximum: float | None
    quantiles: Sequence[float | None]

    @classmethod
    def empty(cls, probabilities: Sequence[float]) -> "Summary":
        """Return the summary of an empty series."""
        return cls(0, None, None, None, None, [None] * len(probabilities))

    @property
    def distribution(self) -> tuple[float | None, ...]:
        """Return the mean, standard deviation, minimum, quantiles and maximum, in output column order."""
        return self.mean, self.std, self.minimum, *self.quantiles, self.maximum


class _Bin(NamedTuple):
    """A histogram bin of ``n`` values from ``low`` to ``high``; ``before`` counts the smaller values in the series."""

    series: int
    low: float
    high: float
    n: int
    before: int

    def holds(self, rank: int) -> bool:
        return self.before <= rank < self.before + self.n


def summarize[Label](
    rows: DataFrame,
    series: Mapping[Label, ColumnOrName],
    probabilities: Sequence[float],
    subdivisions: int = SUBDIVISIONS,
    weight: str | None = None,
) -> dict[Label, Summary]:
    """Compute summary statistics for each labelled column. Values must be finite or null.

    Quantiles are exact and linearly interpolated. All series share the same scans of ``rows``: usually two, three
    for billions of distinct values, and at most four with the default ``subdivisions``. ``weight`` optionally names
    a column of frequency weights, which must be positive counts.
    """
    values_df = _explode_series(rows, series, weight)
    histograms = _log_histograms(values_df, is_weighted=weight is not None)
    positions = {
        index: [p * (int(bins.n.sum()) - 1) for p in probabilities]
        for index, bins in histograms.items()
    }
    ranks = {
        index: [*map(math.floor, pos), *map(math.ceil, pos)]
        for index, pos in positions.items()
    }
    order_stats = _order_statistics(values_df, histograms, ranks, subdivisions)

    def interpolate(index: int, position: float) -> float:
        lower = order_stats[index, math.floor(position)]
        upper = order_stats[index, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    def build_summary(index: int) -> Summary:
        if index not in histograms:
            return Summary.empty(probabilities)
        return _summarize_bins(
            histograms[index],
            [interpolate(index, position) for position in positions[index]],
        )

    return {label: build_summary(index) for index, label in enumerate(series)}


def sketch[Label](
    rows: DataFrame,
    series: Mapping[Label, ColumnOrName],
    probabilities: Sequence[float],
) -> dict[Label, Summary]:
    """Compute the ``summarize`` statistics in one pass, using approximate quantiles with at most 0.05% rank error."""
    moments = (
        agg_func("value") for agg_func in (F.count, F.avg, F.stddev_samp, F.min, F.max)
    )
    quantiles = F.percentile_approx(
        "value", [float(p) for p in probabilities], SKETCH_ACCURACY
    )
    stats_df = _explode_series(rows, series).groupBy("series").agg(*moments, quantiles)
    summaries = {index: Summary(*stats) for index, *stats in stats_df.collect()}
    return {
        label: summaries.get(index, Summary.empty(probabilities))
        for index, label in enumerate(series)
    }


def summarize_column(
    rows: DataFrame, column: str, probabilities: Sequence[float], exact: bool = True
) -> Summary:
    """Compute summary statistics for a single column."""
    return (summarize if exact else sketch)(rows, {column: column}, probabilities)[
        column
    ]


def winsorize(
    rows: DataFrame,
    column: str,
    output_col: str,
    tail_fraction: float = TAIL,
    exact: bool = True,
    bounds: Sequence[float | None] | None = None,
) -> DataFrame:
    """Add a column's tail quantiles as ``low_bound`` and ``high_bound``, and its clipped values as ``output_col``.

    Pass ``bounds`` to reuse precomputed quantiles.
    """
    low, high = (
        bounds
        or summarize_column(
            rows, column, [tail_fraction, 1 - tail_fraction], exact
        ).quantiles
    )
    return rows.withColumns(
        {
            "low_bound": double_literal(low),
            "high_bound": double_literal(high),
            output_col: clipped(column, low, high),
        }
    )


def group_medians(
    rows: DataFrame, group_col: str, value_col: str, unique_key: str
) -> DataFrame:
    """Compute the exact ``median`` of each group, regardless of the number or size of the groups.

    After a global sort, each group has a contiguous range of row numbers whose middle rows determine its median.
    """
    non_null_df = rows.where(F.isnotnull(value_col)).select(
        group_col, value_col, unique_key
    )
    numbered_df, _ = number_rows(non_null_df, non_null_df.columns, "_number")
    ranges_df = numbered_df.groupBy(group_col).agg(
        (F.min("_number") + F.max("_number")).alias("ends")
    )
    midpoints_df = ranges_df.select(
        F.explode(
            F.array(integer_divide("ends", 2), integer_divide(ranges_df.ends + 1, 2))
        )
    ).toDF("_number")
    return (
        numbered_df.join(midpoints_df, "_number", "left_semi")
        .groupBy(group_col)
        .agg(F.avg(value_col).alias("median"))
    )


def _explode_series(
    rows: DataFrame, series: Mapping[object, ColumnOrName], weight: str | None = None
) -> DataFrame:
    entries = F.array(*series.values()).cast("array<double>")
    return (
        rows.select(*alias_columns(entries=entries, weight=weight or F.lit(1)))
        .select(F.posexplode_outer("entries").alias("series", "value"), "weight")
        .where("value IS NOT NULL")
    )


def _log_histograms(values_df: DataFrame, is_weighted: bool) -> dict[int, pd.DataFrame]:
    """Build a sorted histogram per series with bins about 1% wide. Bin count depends on value range, not row count."""
    bin_keys = alias_columns(
        side=F.signum("value"),
        magnitude=F.floor(F.log2(F.abs("value")) * BINS_PER_OCTAVE),
    )
    agg_exprs = alias_columns(**_bin_aggregates(), **_moments(is_weighted))
    bins = (
        values_df.groupBy("series", *bin_keys)
        .agg(*agg_exprs)
        .toArrow()
        .to_pandas()
        .sort_values("low")
    )
    return {
        int(index): group.assign(before=group.n.cumsum() - group.n)
        for index, group in bins.groupby("series")
    }


def _moments(is_weighted: bool) -> dict[str, Column]:
    """Return aggregate expressions for the mean (``centre``) and population variance (``spread``)."""
    value, weight = F.col("value"), F.col("weight")
    if not is_weighted:
        return {"centre": F.avg(value), "spread": F.var_pop(value)}
    mean = F.sum(weight * value) / F.sum(weight)
    # Spark has no weighted variance. Deriving it from covariances avoids the precision loss of a sum of squares.
    variance = (
        F.covar_pop(weight * value, value) - mean * F.covar_pop(weight, value)
    ) / F.avg(weight)
    return {"centre": mean, "spread": F.greatest(variance, F.lit(0.0))}


def _bin_aggregates() -> dict[str, Column]:
    return {"low": F.min("value"), "high": F.max("value"), "n": F.sum("weight")}


def _order_statistics(
    values_df: DataFrame,
    histograms: Mapping[int, pd.DataFrame],
    ranks: dict[int, list[int]],
    subdivisions: int,
) -> dict[tuple[int, int], float]:
    """Find each series' values at the given zero-based ranks by iteratively refining the bins that contain them."""
    fields = list(_Bin._fields)
    coarse_bins = (
        _Bin(*row)
        for bins in histograms.values()
        for row in bins[fields].itertuples(index=False)
    )
    target_bins = [b for b in coarse_bins if any(map(b.holds, ranks[b.series]))]
    while unresolved := [b for b in target_bins if b.low < b.high]:
        target_bins = [b for b in target_bins if b not in unresolved] + _refine_bins(
            values_df, unresolved, ranks, subdivisions
        )
    return {
        (b.series, rank): b.low
        for b in target_bins
        for rank in ranks[b.series]
        if b.holds(rank)
    }


def _refine_bins(
    values_df: DataFrame,
    bins: Sequence[_Bin],
    ranks: dict[int, list[int]],
    subdivisions: int,
) -> list[_Bin]:
    """Split bins into equal-width sub-bins (by distinct value for small bins) and return those with a target rank."""
    # Small enough to broadcast: at most two bins per requested quantile.
    bins_df = create_local_dataframe(
        values_df.sparkSession,
        bins,
        "series int, start double, stop double, size bigint, base bigint",
    )
    value = F.col("value")
    n = F.col("n")
    before = F.col("before")
    sub_bin_index = F.floor(
        (value - bins_df.start) / (bins_df.stop - bins_df.start) * subdivisions
    )
    running_count = F.sum(n).over(Window.partitionBy("series", "base").orderBy("part"))
    target_ranks = F.get(
        F.lit([ranks.get(index, [0]) for index in range(max(ranks) + 1)]), "series"
    )
    target_bins_df = (
        values_df.join(F.broadcast(bins_df), "series")
        .where(value.between(bins_df.start, bins_df.stop))
        .groupBy(
            "series",
            "base",
            F.when(bins_df.size > subdivisions, sub_bin_index)
            .otherwise(value)
            .alias("part"),
        )
        .agg(*alias_columns(**_bin_aggregates()))
        .withColumn("before", F.col("base") + running_count - n)
        .where(
            F.exists(target_ranks, lambda rank: (rank >= before) & (rank < before + n))
        )
    )
    return [_Bin(*row) for row in target_bins_df.select(*_Bin._fields).collect()]


def _summarize_bins(bins: pd.DataFrame, quantiles: Sequence[float]) -> Summary:
    n = int(bins.n.sum())
    mean = float(np.average(bins.centre, weights=bins.n))
    sum_of_squares = (bins.n * (bins.spread + (bins.centre - mean) ** 2)).sum()
    std = math.sqrt(sum_of_squares / (n - 1)) if n > 1 else None
    return Summary(
        n, mean, std, float(bins.low.min()), float(bins.high.max()), quantiles
    )
