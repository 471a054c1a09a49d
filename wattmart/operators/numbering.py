"""Number and rank rows without shuffling them all into a single partition."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmart.functions.columns import ColumnOrName
from wattmart.runtime import checkpoint_dataframe


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> tuple[DataFrame, int]:
    """Number all rows from 1, sorted ascending by ``order_by``. Return the numbered DataFrame and its row count.

    Rows are range-partitioned, sorted and checkpointed with their position in the partition, so recomputation
    cannot reorder them. Only one count per partition is collected. End ``order_by`` with a unique key so that
    a long run of equal values can span multiple partitions.
    """
    sorted_df = checkpoint_dataframe(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = np.zeros(partition_stats[-1][0] + 1 if partition_stats else 1, np.int64)
    total = 0
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = total + 1 - first_row_id
        total += row_count
    row_number = F.col("_place") + F.get(F.lit(offsets), "_range")
    return (
        sorted_df.withColumn(output_column, row_number).drop("_range", "_place"),
        total,
    )


def top_k(df: DataFrame, measure: str, tie_breaker: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by descending ``measure``, nulls last, with a 1-based ``rank_no``."""
    # Each partition sends only its local top k. These are sorted into a single partition, whose row IDs start at 0.
    top_df = df.orderBy(F.desc_nulls_last(measure), tie_breaker).limit(k)
    return top_df.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("rank_no"), "*"
    )


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return each group's first ``k`` rows with their ``rank_no``. The limit is also applied before the shuffle."""
    ranked_df = df.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked_df.filter(ranked_df.rank_no <= k)
