"""Helpers for distributed sums, running totals and checkpointing."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wattmart.runtime import checkpoint_dataframe

_MERGING_TASKS = 8
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already has a limit configured.

    Each batch is copied several times outside the JVM heap, where Spark's memory manager cannot spill it.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


def sum_over_partitions(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_fn`` over all batches by tree aggregation: per partition, then in a few tasks, then on the driver."""

    def sum_arrays(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(arrays, np.zeros(shape))
        if total.any():
            yield pa.record_batch({"total": [total.tobytes()]})

    def deserialize(total: bytes) -> np.ndarray:
        return np.frombuffer(total).reshape(shape)

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return sum_arrays(
            deserialize(total.as_py()) for batch in batches for total in batch["total"]
        )

    partial_sums = df.mapInArrow(
        lambda batches: sum_arrays(map(batch_fn, batches)), "total binary"
    )
    totals = (
        partial_sums.repartition(_MERGING_TASKS)
        .mapInArrow(merge_partial_sums, "total binary")
        .collect()
    )
    return sum((deserialize(row.total) for row in totals), np.zeros(shape))


def running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the inclusive cumulative sum of ``value_col`` in ascending ``order_by`` order.

    Rows are range-partitioned, sorted, summed within each partition and checkpointed; only one total per partition is
    collected. Range partitioning evaluates ``df`` twice, so it should be cheap to compute.
    """

    def accumulate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtotal = 0
        for batch in batches:
            values = batch[value_col].to_numpy()
            yield batch.append_column(
                output_col, pa.array(subtotal + np.cumsum(values, dtype=np.int64))
            )
            subtotal += int(values.sum())

    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    local_sums = checkpoint_dataframe(
        sorted_df.mapInArrow(
            accumulate,
            StructType([*sorted_df.schema, StructField(output_col, LongType())]),
        )
    )
    totals = dict(local_sums.groupBy("_range").agg(F.sum(value_col)).collect())
    offsets = np.cumsum(
        [
            0,
            *(
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0))
            ),
        ]
    )
    return local_sums.withColumn(
        output_col, F.col(output_col) + F.get(F.lit(offsets), "_range")
    ).drop("_range")


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint a small result of large shuffles, letting Spark clean up the shuffle files immediately."""
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        # A DataFrame captures this setting at creation, so create a new one with select("*").
        return checkpoint_dataframe(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP, original_value)
