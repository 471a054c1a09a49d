"""Parquet-backed warehouse tables with atomic writes.

Plain Parquet cannot be overwritten while it is being read, and a failed overwrite loses the table. Each write
therefore goes to a new directory and is committed by publishing a new manifest of the table's data directories::

    stage/retail/data/<write id>/part=202401/*.parquet
    stage/retail/published/00000002

Readers use only the latest manifest. Nothing is overwritten or deleted, so a DataFrame read before a write
remains valid. Concurrent writes to the same table are not supported.
"""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.errors import QualityError
from wattmart.operators.conform import add_missing_columns, require_columns
from wattmart.operators.dedupe import Reconcile
from wattmart.operators.reshape import union_all
from wattmart.runtime import run_concurrently
from wattmart.schema import Columns, to_ddl, quoted
from wattmart.sources import files

# Called with the staged rows before they are published. Raising an exception aborts the commit.
type Hook = Callable[[DataFrame], object]

# Derives a row's partition ID from its key columns. Cardinality must be bounded by the calendar or a constant.
type Partitioning = Callable[[], Column]


def partition_by_month(date_col: str) -> Partitioning:
    """Partition by the month of a date column, encoded as YYYYMM."""
    return lambda: F.year(date_col) * 100 + F.month(date_col)


def partition_by_hash(*columns: str, buckets: int = 16) -> Partitioning:
    """Partition by a hash of the given columns."""
    return lambda: F.pmod(F.xxhash64(*columns), F.lit(buckets))


@dataclass(frozen=True)
class TableSpec:
    """A table's relative path in the warehouse, schema, primary key and partitioning.

    For tables that receive updates, ``reconcile`` deduplicates each key's revisions into one row. Its result must
    not depend on input order or duplicates.
    """

    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    reconcile: Reconcile | None = None
    partitioning: Partitioning | None = None

    def one_per_key(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by key using the table's ``reconcile`` function."""
        return self.reconcile(df, self.key)

    def part(self) -> Column:
        """Return the partition ID expression, with nulls mapped to 0."""
        return F.zeroifnull(self.partitioning())

    def parts_of(self, df: DataFrame) -> list[int] | None:
        """Return the distinct partition IDs in ``df``, or None (the whole table) if the table is unpartitioned."""
        return (
            [part for (part,) in df.select(self.part()).distinct().collect()]
            if self.partitioning
            else None
        )


class StagedWrite(NamedTuple):
    """An uncommitted write: the staged ``rows`` and the ``folders`` to list in the next manifest."""

    rows: DataFrame
    folders: list[str]


class Table:
    """A versioned table that enforces key uniqueness. Until the first write, reads return ``seed()`` or no rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        seed: Callable[[], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{folder}/{spec.name}"
        self._seed = seed

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return bool(self._versions())

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the partitions in ``parts``."""
        if self._seed and not self.exists():
            seed_df = self._in_table_order(
                add_missing_columns(self._seed(), self.spec.columns)
            )
            return (
                seed_df
                if parts is None
                else seed_df.filter(self.spec.part().isin(*parts))
            )
        return self._stored(
            [
                folder
                for folder in self._folders()
                if parts is None or _parse_partition_id(folder) in parts
            ]
        )

    def replace(
        self,
        df: DataFrame,
        before_publishing: Hook | None = None,
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        """Overwrite the table, or only the partitions in ``parts``, with ``df`` and return the written rows."""
        return self.publish(self.draft(df, before_publishing, parts))

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table without a primary key, such as a log, and return the written rows."""
        if self.spec.key:
            raise ValueError(
                f"appending could double a key of {self.spec.name}; upsert instead"
            )
        staged = self._write(df)
        return self.publish(
            StagedWrite(staged.rows, self._folders_outside(()) + staged.folders)
        )

    def upsert(
        self,
        df: DataFrame,
        before_publishing: Hook | None = None,
        reconcile: Reconcile | None = None,
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        """Upsert ``df``, rewriting only the affected partitions, and return all rows in those partitions.

        ``reconcile`` overrides the table's deduplication rule. Pass ``parts`` to skip scanning for affected partitions.
        """
        if not self.exists():
            parts = None
        elif parts is None:
            parts = self.spec.parts_of(df)
        # Reconciling leaves one row per key, so the duplicate key check is unnecessary.
        staged = self._write(
            (reconcile or self.spec.reconcile)(
                union_all([df, self.read(parts)]), self.spec.key
            )
        )
        if before_publishing:
            before_publishing(staged.rows)
        return self.publish(
            StagedWrite(staged.rows, self._folders_outside(parts) + staged.folders)
        )

    def draft(
        self,
        df: DataFrame,
        before_publishing: Hook | None = None,
        parts: Collection[int] | None = None,
    ) -> StagedWrite:
        """Stage and validate an overwrite as ``replace`` does, without publishing it."""
        staged = self._write(df)
        if parts is not None and not set(
            map(_parse_partition_id, staged.folders)
        ) <= set(parts):
            raise QualityError(
                f"rows for {self.spec.name} lie outside the partitions that they replace"
            )
        hooks = [
            self._refuse_doubled_keys if self.spec.key else None,
            before_publishing,
        ]
        run_concurrently(
            self.spark, *(partial(hook, staged.rows) for hook in hooks if hook)
        )
        return StagedWrite(staged.rows, self._folders_outside(parts) + staged.folders)

    def publish(self, staged: StagedWrite) -> DataFrame:
        """Commit a staged write as the table's next version and return its rows."""
        version = max(map(int, self._versions()), default=0) + 1
        files.write_atomically(
            self.spark,
            f"{self.path}/published/{version:08d}",
            "\n".join(staged.folders).encode(),
        )
        return staged.rows

    def unused_folders(self) -> list[str]:
        """List directories left by superseded or failed writes, for a retention job to delete while no job runs."""
        data_dir = f"{self.path}/data"
        referenced = set(self._folders())
        folders = files.list_directory(self.spark, data_dir)
        if self.spec.partitioning:
            folders = [
                folder
                for write_id in folders
                for folder in self._folders_of(write_id) or [write_id]
            ]
        return [
            f"{data_dir}/{folder}" for folder in folders if folder not in referenced
        ]

    def _write(self, df: DataFrame) -> StagedWrite:
        write_id = uuid.uuid4().hex
        df = self._in_table_order(
            require_columns(df, self.spec.columns, self.spec.name)
        )
        writer = df.write
        if self.spec.partitioning:
            # Rebalance so that small partitions produce a single file and large ones are split across tasks.
            writer = (
                df.withColumn("part", self.spec.part())
                .hint("rebalance", "part")
                .write.partitionBy("part")
            )
        writer.parquet(f"{self.path}/data/{write_id}")
        folders = self._folders_of(write_id) if self.spec.partitioning else [write_id]
        return StagedWrite(self._stored(folders), folders)

    def _refuse_doubled_keys(self, df: DataFrame) -> None:
        # Unique hashes imply unique keys, so only group by the full key if a hash repeats.
        key_hash = F.xxhash64(*self.spec.key, *map(F.isnull, self.spec.key))
        if df.groupBy(key_hash).count().filter(F.col("count") > 1).count() == 0:
            return
        duplicate_keys = (
            df.groupBy(*self.spec.key).count().filter(F.col("count") > 1).drop("count")
        )
        if examples := duplicate_keys.orderBy(*self.spec.key).take(1):
            raise QualityError(
                f"the write would double a key of {self.spec.name}: {examples[0].asDict()}"
            )

    def _versions(self) -> list[str]:
        return [
            name
            for name in files.list_directory(self.spark, f"{self.path}/published")
            if name.isdigit()
        ]

    def _folders(self) -> list[str]:
        versions = self._versions()
        return (
            files.read_text(self.spark, f"{self.path}/published/{versions[-1]}").split()
            if versions
            else []
        )

    def _folders_of(self, write_id: str) -> list[str]:
        names = files.list_directory(self.spark, f"{self.path}/data/{write_id}")
        return [f"{write_id}/{name}" for name in names if name.startswith("part=")]

    def _folders_outside(self, parts: Collection[int] | None) -> list[str]:
        """List directories unaffected by a write to ``parts``, first materializing the seed if it must be retained."""
        if parts is None:
            return []
        folders = (
            self._write(self.read()).folders
            if self._seed and not self.exists()
            else self._folders()
        )
        return [
            folder
            for folder in folders
            if not parts or _parse_partition_id(folder) not in parts
        ]

    def _stored(self, folders: list[str]) -> DataFrame:
        schema = to_ddl(self.spec.columns)
        if not folders:
            # limit(0) tells Catalyst the relation is empty, so it can eliminate downstream joins and unions.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        )

    def _in_table_order(self, df: DataFrame) -> DataFrame:
        types = dict(df.dtypes)
        casts = {
            col: df[quoted(col)].cast(dtype)
            for col, dtype in self.spec.columns.items()
            if types[col] != dtype
        }
        return df.select(*(casts.get(col, quoted(col)) for col in self.spec.columns))


def _parse_partition_id(folder: str) -> int:
    return int(folder.rpartition("part=")[2])
