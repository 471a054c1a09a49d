"""Data for standard residual diagnostic plots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmart.functions.columns import double_literal, alias_columns
from wattmart.functions.distributions import normal_quantile
from wattmart.functions.numbers import clipped
from wattmart.operators.numbering import number_rows
from wattmart.operators.reshape import union_all

# A standard deviation at or below this is floating-point noise, so the series' correlation is undefined.
NEGLIGIBLE_STD = 1e-6

_Z_CRITICAL_95 = 1.959964


def histogram(
    rows: DataFrame, column: str, bins: int, **extra_aggs: Column
) -> DataFrame:
    """Count values in equal-width bins over their range. Empty bins are kept and the last includes its upper edge.

    ``extra_aggs`` are additional aggregates to compute per bin.
    """
    low, high = (
        float(bound or 0) for bound in rows.agg(F.min(column), F.max(column)).first()
    )
    if low == high:
        low, high = low - 0.5, high + 0.5

    def get_bin_edge(index: Column) -> Column:
        return F.when(index == bins, high).otherwise(
            low + index * ((high - low) / bins)
        )

    bin_no = F.least(F.width_bucket(column, F.lit(low), F.lit(high), bins), F.lit(bins))
    empty_bins = rows.sparkSession.range(1, bins + 1, numPartitions=1).toDF("bin_no")
    bin_counts = (
        union_all(
            [rows.filter(F.isnotnull(column)).withColumn("bin_no", bin_no), empty_bins]
        )
        .groupBy(F.col("bin_no").cast("int").alias("bin_no"))
        .agg(*alias_columns(n_rows=F.count(column), **extra_aggs))
    )
    edges = alias_columns(
        bin_low=get_bin_edge(bin_counts.bin_no - 1),
        bin_high=get_bin_edge(bin_counts.bin_no),
    )
    return bin_counts.select("bin_no", *edges, "n_rows", *extra_aggs)


def normal_quantile_points(
    rows: DataFrame, column: str, unique_key: Sequence[str]
) -> DataFrame:
    """Compute normal Q-Q plot points using Filliben (1975) plotting positions, and fit a reference line to them."""
    ranked, n = number_rows(
        rows.select(column, *unique_key), [column, *unique_key], "rank_no"
    )
    rank = ranked.rank_no
    max_position = 0.5 ** (1 / max(n, 1))
    position = (
        F.when(rank == n, max_position)
        .when(rank == 1, 1 - max_position)
        .otherwise((rank - 0.3175) / (n + 0.365))
    )
    points = ranked.withColumn("_position", position).select(
        "rank_no", column, normal_quantile("_position").alias("normal_quantile")
    )
    line_fit = points.agg(
        F.regr_intercept(column, "normal_quantile"),
        F.regr_slope(column, "normal_quantile"),
    )
    intercept, slope = map(double_literal, line_fit.first())
    return points.withColumn("line_value", intercept + slope * points.normal_quantile)


def autocorrelation(
    period_df: DataFrame, time_col: str, columns: Sequence[str], max_lag: int
) -> DataFrame:
    """Return each column's ``acf`` and the half-width of Bartlett's 95% ``band`` for lags 1 to ``max_lag``.

    ``period_df`` has one row per period, so series length is bounded by the number of periods. Gaps are ignored.
    Returns no rows if there are fewer than three periods.
    """
    series_window = Window.partitionBy("series")
    ordered_window = series_window.orderBy(time_col)
    centred = period_df.unpivot(
        [time_col], list(columns), "series", "value"
    ).withColumns(
        {
            "n": F.count("*").over(series_window),
            "variance": F.var_pop("value").over(series_window),
            "deviation": F.col("value") - F.avg("value").over(series_window),
        }
    )
    lagged_deviations = F.array(
        *(F.lag("deviation", lag).over(ordered_window) for lag in range(1, max_lag + 1))
    )
    n, variance = F.col("n"), F.col("variance")
    acf = F.try_divide(F.sum(F.col("deviation") * F.col("lagged")), n * variance)
    acf_df = (
        centred.withColumn("earlier", lagged_deviations)
        .select("*", F.posexplode("earlier").alias("place", "lagged"))
        .withColumn("lag_no", F.col("place") + 1)
        .filter("n >= 3 AND lag_no < n")
        .groupBy("series", "lag_no", "n", "variance")
        .agg(F.when(F.sqrt(variance) > NEGLIGIBLE_STD, acf).alias("acf"))
    )
    preceding_lags_window = series_window.orderBy("lag_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sum_of_squares = F.zeroifnull(F.sum(F.col("acf") ** 2).over(preceding_lags_window))
    band = F.when(
        F.isnotnull("acf"), _Z_CRITICAL_95 * F.sqrt((1 + 2 * sum_of_squares) / n)
    )
    return acf_df.select("series", "lag_no", "acf", band.alias("band"))


def entity_lag_correlation(
    rows: DataFrame, entity_col: str, time_col: str, column: str, **extra_aggs: Column
) -> DataFrame:
    """Compute the lag-1 autocorrelation per entity, pairing consecutive rows even across time gaps.

    ``lag1_corr`` is null if there are fewer than three pairs or either side is constant. ``extra_aggs`` are
    additional aggregates to compute per entity.
    """
    pairs = rows.withColumn(
        "_earlier", F.lag(column).over(Window.partitionBy(entity_col).orderBy(time_col))
    )
    pairs = pairs.withColumn("_later", F.when(F.isnotnull("_earlier"), F.col(column)))
    n_pairs = F.count("_later")
    std_lagged = F.stddev_pop("_earlier")
    std_current = F.stddev_pop("_later")
    is_defined = (n_pairs >= 3) & (F.least(std_lagged, std_current) > NEGLIGIBLE_STD)
    correlation = clipped(
        F.try_divide(F.covar_pop("_earlier", "_later"), std_lagged * std_current), -1, 1
    )
    return pairs.groupBy(entity_col).agg(
        *alias_columns(
            n_pairs=n_pairs, lag1_corr=F.when(is_defined, correlation), **extra_aggs
        )
    )
