"""Data profiling. Every result has one row per table, per column or per reported value."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.functions.columns import any_of, lookup, alias_columns, sum_or_zero
from wattmart.functions.numbers import INTEGER_BITS, finite
from wattmart.operators.numbering import top_k_per_group
from wattmart.operators.quantiles import Summary, summarize
from wattmart.operators.reshape import union_all
from wattmart.runtime import checkpoint_dataframe, create_local_dataframe
from wattmart.schema import get_columns_by_type, quoted

# HyperLogLog with 2 ** 14 registers estimates distinct counts with a relative standard error of 0.8%.
_SKETCH_BITS = 14

_QUARTILES = (0.25, 0.5, 0.75)


@dataclass(frozen=True)
class StoredCounts:
    """Precomputed ``value_counts`` for a table's string ``columns``, shared across profiles to avoid rescanning."""

    columns: Sequence[str]
    counts: DataFrame

    @classmethod
    def of(cls, rows: DataFrame) -> "StoredCounts":
        """Compute value counts for all string columns and checkpoint them to shared storage."""
        columns = get_columns_by_type(rows, "string")
        return cls(columns, checkpoint_dataframe(value_counts(rows, columns)))

    def cover(self, *columns: str) -> bool:
        """Return whether counts are available for all the given columns."""
        return set(columns) <= set(self.columns)


def dataset_overview(rows: DataFrame) -> DataFrame:
    """Count rows, columns, duplicate rows and null cells.

    Rows are compared by a 128-bit fingerprint, so only a few bytes per row are shuffled regardless of row width.
    The probability of any hash collision among a trillion rows is about 1e-15.
    """
    names = [quoted(name) for name in rows.columns]
    # Spark's hash functions skip nulls, so hash the null mask along with the values.
    row_hashes = (F.xxhash64(F.lit(salt), "_gaps", *names) for salt in (1, 2))
    group_size = F.col("_copies")
    null_count = F.col("_nulls")
    totals = (
        rows.withColumn("_gaps", F.array(*map(F.isnull, names)))
        .groupBy(*row_hashes, F.size(F.array_remove("_gaps", False)).alias("_nulls"))
        .agg(F.count("*").alias("_copies"))
        .agg(
            sum_or_zero(group_size).alias("n_rows"),
            F.lit(len(names)).cast("bigint").alias("n_cols"),
            sum_or_zero(group_size - 1).alias("duplicate_rows"),
            sum_or_zero(group_size * null_count).alias("missing_cells"),
        )
    )
    return totals.withColumn(
        "missing_fraction",
        _safe_divide(totals.missing_cells, totals.n_rows * totals.n_cols),
    )


def null_rates(rows: DataFrame) -> DataFrame:
    """Rank columns by missing value count, breaking ties by name. NaN and infinities count as missing."""
    ranked_df = _non_null_counts(rows).select(
        "n_rows", F.posexplode("columns").alias("place", "column")
    )
    n_missing = ranked_df.n_rows - F.col("column.filled")
    return ranked_df.select(
        F.col("column.name").alias("column_name"),
        n_missing.alias("n_missing"),
        _safe_divide(n_missing, ranked_df.n_rows).alias("missing_fraction"),
        (ranked_df.place + 1).alias("rank_no"),
    )


def key_overview(rows: DataFrame, keys: Sequence[str], top_n: int = 15) -> DataFrame:
    """Count duplicate keys and keys containing nulls, and list the ``top_n`` columns with the most missing values."""
    key_counts = (
        rows.groupBy(*keys)
        .count()
        .select(*alias_columns(copies="count", has_null=any_of(map(F.isnull, keys))))
    )
    most_missing = _non_null_counts(rows).select(
        F.array_join(F.slice("columns.name", 1, top_n), ",").alias("names")
    )
    group_size = F.col("copies")
    return union_all([key_counts, most_missing]).agg(
        sum_or_zero(group_size).alias("n_rows"),
        F.count_if(group_size > 1).alias("duplicate_groups"),
        sum_or_zero(group_size - 1).alias("surplus_rows"),
        sum_or_zero(F.when(F.col("has_null"), group_size)).alias("null_key_rows"),
        F.max("names").alias("most_missing"),
    )


def value_counts(
    rows: DataFrame, columns: Sequence[str], cache: StoredCounts | None = None
) -> DataFrame:
    """Count ``n_rows`` per ``column_name`` and ``value`` in one scan. Values are cast to string and include null.

    The scan is skipped if ``cache`` has counts for all the columns.
    """
    if cache and cache.cover(*columns):
        return cache.counts.filter(F.col("column_name").isin(*columns))
    dtypes = dict(rows.dtypes)
    strings = (
        quoted(name) if dtypes[name] == "string" else F.col(quoted(name)).cast("string")
        for name in columns
    )
    return (
        rows.select(F.posexplode(F.array(*strings)).alias("place", "value"))
        .groupBy("place", "value")
        .agg(F.count("*").alias("n_rows"))
        .select(_column_name_at_index(columns), "value", "n_rows")
    )


def frequent_values(
    rows: DataFrame, limits: Mapping[str, int], cache: StoredCounts | None = None
) -> DataFrame:
    """Return each column's most frequent values up to its limit, breaking ties by ascending value, nulls last."""
    order_by = [F.desc("n_rows"), F.asc_nulls_last("value")]
    ranked_df = top_k_per_group(
        value_counts(rows, list(limits), cache),
        ["column_name"],
        order_by,
        max(limits.values()),
    )
    return ranked_df.filter(ranked_df.rank_no <= lookup(limits, "column_name"))


def column_profile(
    rows: DataFrame, columns: Sequence[str], cache: StoredCounts | None = None
) -> DataFrame:
    """Return the null count, exact distinct count and most frequent value of each column."""
    # Add a zero count for each column so that empty tables still produce a profile.
    zeros_df = create_local_dataframe(
        rows.sparkSession,
        ((name, 0) for name in columns),
        "column_name string, n_rows bigint",
    )
    n_rows = F.col("n_rows")
    is_missing = F.isnull("value")
    # Each column has at most one null count besides the zero. ``collect_list`` makes Spark use ObjectHashAggregate;
    # with a plain sum, it would sort the counts of all values just to compute ``mode``.
    n_missing = F.array_max(F.collect_list(F.when(is_missing, n_rows)))
    mode = F.min(F.when(~is_missing, F.struct((-n_rows).alias("rarity"), "value")))
    return (
        union_all([value_counts(rows, columns, cache), zeros_df])
        .groupBy("column_name")
        .agg(
            n_missing.alias("n_missing"),
            _safe_divide(n_missing, F.sum(n_rows)).alias("missing_fraction"),
            F.count("value").alias("n_unique"),
            mode["value"].alias("top_value"),
            F.zeroifnull(-mode["rarity"]).alias("top_count"),
        )
    )


def table_profile(rows: DataFrame) -> DataFrame:
    """Profile every column of a typed table, with the mode for strings and summary statistics for numeric columns."""
    numeric_columns = {
        name: finite(quoted(name))
        for name in get_columns_by_type(rows, "double", "float", *INTEGER_BITS)
    }
    # Adding zero normalizes -0.0 to 0.0.
    normalized_df = rows.withColumns(
        {name: value + 0 for name, value in numeric_columns.items()}
    )
    summaries = summarize(rows, numeric_columns, _QUARTILES)
    distributions_df = create_local_dataframe(
        rows.sparkSession,
        (
            (name, dtype, *summaries.get(name, Summary.empty(_QUARTILES)).distribution)
            for name, dtype in rows.dtypes
        ),
        """column_name string, data_type string, mean double, std double,
           min_value double, p25 double, median double, p75 double, max_value double""",
    )
    profile_df = column_profile(normalized_df, rows.columns).join(
        distributions_df, "column_name"
    )
    return profile_df.withColumn(
        "top_value", F.when(profile_df.data_type == "string", profile_df.top_value)
    )


def approximate_cardinality(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact null count and approximate distinct count. Only sketches are shuffled."""
    names = [quoted(name) for name in columns]
    # Hash the values first because the HLL sketch ignores empty strings.
    hashed_df = rows.select(
        *(F.when(F.isnotnull(name), F.xxhash64(name)) for name in names)
    ).toDF(*columns)
    totals = hashed_df.agg(
        F.count("*").alias("n_rows"),
        F.array(*map(F.count, names)).alias("filled"),
        F.array(
            *(
                F.hll_sketch_estimate(F.hll_sketch_agg(name, _SKETCH_BITS))
                for name in names
            )
        ).alias("estimates"),
    )
    n_missing = totals.n_rows - F.get("filled", "place")
    return totals.select(
        "*", F.posexplode("estimates").alias("place", "approx_unique")
    ).select(
        _column_name_at_index(columns),
        "n_rows",
        n_missing.alias("n_missing"),
        "approx_unique",
    )


def invalid_codes(
    rows: DataFrame, column: str, is_valid: Column, cache: StoredCounts | None = None
) -> DataFrame:
    """Count ``n_rows`` per non-null ``code`` for which ``is_valid`` is false.

    When using ``cache``, ``is_valid`` must reference only ``column``, and must do so by name.
    """
    if cache and cache.cover(column):
        code_counts = value_counts(rows, [column], cache).select(
            F.col("value").alias(column), "n_rows"
        )
        return code_counts.filter(~is_valid).toDF("code", "n_rows")
    return (
        rows.filter(~is_valid)
        .groupBy(F.col(column).alias("code"))
        .agg(F.count("*").alias("n_rows"))
    )


def _safe_divide(part: Column, whole: Column) -> Column:
    return F.zeroifnull(F.try_divide(part, whole))


def _column_name_at_index(columns: Sequence[str]) -> Column:
    return F.get(F.lit(list(columns)), "place").alias("column_name")


def _non_null_counts(rows: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and ``columns``, an ascending array of non-null counts (``filled``) and names."""
    values = (
        finite(quoted(name)) if dtype in ("double", "float") else quoted(name)
        for name, dtype in rows.dtypes
    )
    counts = rows.agg(
        *alias_columns(
            n_rows=F.count("*"),
            filled=F.array(*map(F.count, values)),
            name=F.lit(rows.columns),
        )
    )
    return counts.select(
        "n_rows", F.sort_array(F.arrays_zip("filled", "name")).alias("columns")
    )
