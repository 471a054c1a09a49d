"""Deduplication by key.

Every operator here deduplicates within each input partition before the shuffle, so even a heavily skewed key
sends only one row per partition to its reducer.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from wattmart.functions.columns import ColumnOrName, alias_columns, sum_or_zero

# A deduplication strategy: takes a DataFrame and its key columns and returns one row per key.
type Reconcile = Callable[[DataFrame, Sequence[str]], DataFrame]


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Keep the first row per key in the given sort order, treating null keys as equal."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def keep_max_version(version: str) -> Reconcile:
    """Return a strategy that keeps the row with the highest ``version`` per key; null versions rank last."""
    return lambda rows, keys: deduplicate_by_key(rows, keys, F.desc_nulls_last(version))


def keep_min_version(version: str) -> Reconcile:
    """Return a strategy that keeps the row with the lowest ``version`` per key; null versions rank last."""
    return lambda rows, keys: deduplicate_by_key(rows, keys, F.asc_nulls_last(version))


def copies_count_once(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop exact duplicates. Assumes that rows with the same key are identical in every column."""
    return rows.distinct()


class RecordDeduplicator:
    """Selects the latest valid record per key and counts the discarded records in the same pass.

    Records must have ``is_valid`` and ``spelling``, a hash of the raw key before normalization.
    Existing table rows can be included with both set to null; they take part in deduplication but are not counted.
    """

    def __init__(self, version: str) -> None:
        self._version = version
        self._observation = Observation()

    def winners(self, records: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the valid row with the highest version per key; null versions rank last."""
        control_cols = {*keys, self._version, "is_valid", "spelling"}
        value_cols = [name for name in records.columns if name not in control_cols]
        per_key = (
            records.fillna({"is_valid": True})
            .groupBy(*keys, "is_valid")
            .agg(
                F.max(F.struct(self._version, *value_cols)).alias("newest"),
                F.count("spelling").alias("received"),
                (F.min("spelling") != F.max("spelling")).alias("is_respelled"),
            )
        )
        is_valid = per_key.is_valid
        received = per_key.received
        metrics = alias_columns(
            records=sum_or_zero(received),
            invalid_records=sum_or_zero(F.when(~is_valid, received)),
            superseded_records=sum_or_zero(
                F.when(is_valid & (received > 0), received - 1)
            ),
            colliding_keys=F.count(F.when(is_valid & per_key.is_respelled, True)),
        )
        return (
            per_key.observe(self._observation, *metrics)
            .filter("is_valid")
            .select(*keys, "newest.*")
        )

    def counts(self) -> dict[str, int]:
        """Return the observed counts, available once an action has run on the result of ``winners``.

        A key collision occurs when different raw keys normalize to the same value, such as ``res`` and ``RES``.
        """
        return self._observation.get
