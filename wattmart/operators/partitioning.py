"""Run per-key operations on partitions sized by row count.

Spark sizes input splits and shuffle partitions by compressed bytes. Data with repetitive codes and labels expands
about 20x in memory, so a task that sorts or groups a whole split can use gigabytes.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000

# Number of hash buckets for counting rows, which bounds the collected result regardless of key cardinality.
_SLOTS = 4_096


def reduce_by_key(
    rows: DataFrame, keys: Sequence[str], reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``reduce(rows)`` in tasks of about ``ROWS_PER_TASK`` rows. ``reduce`` must handle keys independently.

    Rows are repartitioned by key before any sort or aggregation. Hash buckets skewed by a hot key skip the
    repartition, so that they are reduced map-side before the shuffle. The keys are scanned once up front, so they
    should be cheap to compute. Tasks exceed the target size when adding partitions would use more memory than it
    saves.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_SLOTS))
    buckets_df = rows.select(
        bucket.alias("slot"), F.spark_partition_id().alias("split")
    )
    counts = (
        buckets_df.groupingSets([["slot"], ["split"]], "slot", "split")
        .count()
        .collect()
    )
    bucket_sizes = {
        bucket_id: size for bucket_id, split, size in counts if split is None
    }
    if (total := sum(bucket_sizes.values())) <= ROWS_PER_TASK:
        return reduce(rows)
    n_partitions = _choose_partition_count(
        rows.sparkSession,
        total,
        max(size for _, split, size in counts if split is not None),
    )
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > 2 * total / _SLOTS + ROWS_PER_TASK / 4
    ]
    if not hot_buckets:
        return reduce(rows.repartition(n_partitions, *keys))
    repartitioned_df = rows.filter(~bucket.isin(hot_buckets)).repartition(
        n_partitions, *keys
    )
    return reduce(repartitioned_df).unionByName(
        reduce(rows.filter(bucket.isin(hot_buckets)))
    )


def _choose_partition_count(spark: SparkSession, total: int, largest_split: int) -> int:
    """Choose a partition count for ``total`` rows that limits memory use on both sides of the shuffle.

    Spark streams shuffle output for partition counts up to the bypass merge threshold. Above it, each input split is
    buffered in memory first, which only pays off if the splits are smaller than the partitions at that threshold.
    """
    sc = spark.sparkContext
    n_partitions = sc.defaultParallelism * math.ceil(
        total / ROWS_PER_TASK / sc.defaultParallelism
    )
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return (
        min(n_partitions, bypass_threshold)
        if total < bypass_threshold * largest_split
        else n_partitions
    )
