"""Lookup joins for data with skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmart.functions.columns import is_true
from wattmart.runtime import (
    MAX_BROADCAST_ROWS,
    checkpoint_dataframe,
    materialize_summary,
)

# A key is hot above this row count. Any key outside the top MAX_HOT_KEYS accounts for under 0.1% of all rows.
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1_000


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Left-join a lookup table with unique keys. Both sides are read repeatedly, so they should be cheap to compute.

    Up to ``MAX_HOT_KEYS`` hot keys, which may include null, use a broadcast join so that their rows are not shuffled.
    """
    top_keys = (
        df.groupBy(key)
        .count()
        .filter(F.col("count") > hot_rows)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(
        materialize_summary(top_keys.select(F.col(key).alias("_hot_key")))
    )
    if hot_keys.isEmpty():
        return df.join(lookup_df, key, "left")
    is_hot = F.col(key).eqNullSafe(F.col("_hot_key"))
    hot_df, hot_lookup_df = (
        side.join(hot_keys, is_hot, "left_semi") for side in (df, lookup_df)
    )
    shuffle_joined_df = df.join(hot_keys, is_hot, "left_anti").join(
        lookup_df, key, "left"
    )
    return shuffle_joined_df.unionByName(
        hot_df.join(F.broadcast(hot_lookup_df), key, "left")
    )


def bitmap_filtered_join(
    df: DataFrame, lookup_df: DataFrame, key: str, max_words: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Left-join like ``skew_join``, but shuffle only the rows that may have a match.

    Each lookup key hashes to one bit in a broadcast bitmap of at most ``max_words`` 64-bit words. Rows whose bit is
    unset cannot match and skip the shuffle. The rest are joined by key, so false positives only affect performance.
    """
    key_hash = F.xxhash64(key)
    word = F.pmod(F.shiftright(key_hash, 6), F.lit(max_words))
    bit = F.pmod(key_hash, F.lit(64)).cast("int")
    bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
    bitmap_df = checkpoint_dataframe(
        lookup_df.groupBy(word.alias("_word")).agg(bitmask.alias("_marks"))
    )
    joined_df = df.join(F.broadcast(bitmap_df), word == F.col("_word"), "left")
    may_match = is_true(F.getbit("_marks", bit) == 1)
    candidates_df, unmatched_df = (
        joined_df.filter(cond).drop("_word", "_marks")
        for cond in (may_match, ~may_match)
    )
    return skew_join(candidates_df, lookup_df, key).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    size: int,
    threshold: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a materialized lookup of ``size`` narrow rows: broadcast up to ``threshold``, else ``skew_join``."""
    return (
        df.join(F.broadcast(lookup_df), key, "left")
        if size <= threshold
        else skew_join(df, lookup_df, key)
    )
