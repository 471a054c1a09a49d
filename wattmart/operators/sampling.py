"""Deterministic sampling and fold assignment, independent of row order and file layout."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.operators.numbering import number_rows

_LOWEST_DRAW, _HIGHEST_DRAW = -(2**63), 2**63 - 1


def capped_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Uniformly sample ``size`` rows, or all if there are fewer. Rows sharing a key must be duplicates and count once.

    Selects the keys with the lowest seeded hashes. A hash threshold based on the approximate distinct key count
    filters rows during the scan, so only slightly more than ``size`` rows are shuffled regardless of input size.
    If too few rows pass the filter, the sampling fraction is doubled and the scan is retried.
    """
    hashed_df = df.withColumn("_draw", _draw(key, seed))
    (approx_key_count,) = df.agg(F.approx_count_distinct(key)).first()
    fraction = (1.25 * size + 10 * math.sqrt(size) + 1) / max(approx_key_count, 1)
    while True:
        threshold = min(_LOWEST_DRAW + int(fraction * 2**64), _HIGHEST_DRAW)
        candidates_df, n_candidates = number_rows(
            hashed_df.filter(F.col("_draw") <= threshold).distinct(),
            ["_draw", key],
            "_number",
        )
        if n_candidates >= size or threshold == _HIGHEST_DRAW:
            return candidates_df.filter(F.col("_number") <= size).drop(
                "_draw", "_number"
            )
        fraction *= 2


def assign_fold(key: str, n_folds: int, seed: int) -> Column:
    """Return a zero-based fold number that depends only on the key and the seed."""
    return F.pmod(_draw(key, seed), n_folds).cast("int")


def _draw(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), key)
