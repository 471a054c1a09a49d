"""Change tracking across record versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmart.functions.columns import alias_columns

# The default hot key threshold is this fraction of the total row count, clamped to these bounds.
_HOT_KEY_FRACTION = 0.005
_HOT_KEY_ROW_BOUNDS = (1_000, 1_000_000)

_SAMPLED_ROWS_PER_HOT_KEY = 50


def version_history(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    fingerprint_col: str,
    value_col: str,
    max_rows_per_key: int | None = None,
    max_hot_keys: int = 10_000,
) -> DataFrame:
    """Summarize each key's history in version order. Rows with the same version are duplicates and count once.

    The result has ``n_versions``, ``n_changes`` (versions whose fingerprint differs from the previous one),
    ``last_version``, and the ``first_value`` and ``last_value`` of ``value_col``.

    Most keys are processed in a single window partition. To handle skew, hot keys (more than ``max_rows_per_key``
    rows) are range-partitioned by version, aggregated per range and then merged. If more than ``max_hot_keys`` are
    hot, all keys are range-partitioned. Hot keys are detected by sampling, which does not affect the result.
    """
    versions_df = df.select(
        *keys,
        *alias_columns(
            last_version=version_col,
            last_fingerprint=fingerprint_col,
            last_value=value_col,
        ),
    )
    hot_key_hashes = [
        key_hash
        for (key_hash,) in _find_hot_keys(df, keys, max_rows_per_key).take(
            max_hot_keys + 1
        )
    ]
    if len(hot_key_hashes) > max_hot_keys:
        history_df = _build_spans_by_range(versions_df, keys)
    elif hot_key_hashes:
        is_hot = F.xxhash64(*keys).isin(hot_key_hashes)
        history_df = _build_spans(versions_df.filter(~is_hot), keys).unionByName(
            _build_spans_by_range(versions_df.filter(is_hot), keys)
        )
    else:
        history_df = _build_spans(versions_df, keys)
    return history_df.drop("first_fingerprint", "last_fingerprint")


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows_per_key: int | None
) -> DataFrame:
    """Detect hot keys from a sample and return their hashes."""
    lower_bound, upper_bound = _HOT_KEY_ROW_BOUNDS
    max_rows_per_key = max_rows_per_key or min(
        max(_HOT_KEY_FRACTION * df.count(), lower_bound), upper_bound
    )
    fraction = min(_SAMPLED_ROWS_PER_HOT_KEY / max_rows_per_key, 1.0)
    key_counts_df = df.sample(fraction, seed=0).groupBy(F.xxhash64(*keys)).count()
    return key_counts_df.filter(F.col("count") > fraction * max_rows_per_key).drop(
        "count"
    )


def _build_spans(versions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build one span per group. Each row starts as a single-version span, with its columns added after the shuffle."""
    initial_span_cols = alias_columns(
        first_fingerprint="last_fingerprint",
        first_value="last_value",
        n_versions=F.lit(1),
        n_changes=F.lit(0),
    )
    return _merge_spans(
        versions_df.repartition(*group_cols).select("*", *initial_span_cols), group_cols
    )


def _build_spans_by_range(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one span per key by aggregating each range partition of its versions and merging the results."""
    partitioned_df = (
        versions_df.distinct()
        .repartitionByRange(*keys, "last_version")
        .withColumn("_range", F.spark_partition_id())
    )
    return _merge_spans(_build_spans(partitioned_df, [*keys, "_range"]), keys)


def _merge_spans(spans_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's consecutive version spans into one, counting changes at span boundaries."""
    version_window = Window.partitionBy(*group_cols).orderBy("last_version")
    flag_cols = {
        "is_copy": F.equal_null(
            F.lag("last_version").over(version_window), "last_version"
        ),
        "is_change": F.lag("last_fingerprint").over(version_window)
        != F.col("first_fingerprint"),
    }
    return (
        spans_df.withColumns(flag_cols)
        .filter("NOT is_copy")
        .groupBy(*group_cols)
        .agg(
            F.sum("n_versions").alias("n_versions"),
            (F.sum("n_changes") + F.count_if("is_change")).alias("n_changes"),
            F.min_by("first_fingerprint", "last_version").alias("first_fingerprint"),
            F.min_by("first_value", "last_version").alias("first_value"),
            F.max_by("last_fingerprint", "last_version").alias("last_fingerprint"),
            F.max_by("last_value", "last_version").alias("last_value"),
            F.max("last_version").alias("last_version"),
        )
    )
