"""Spark session setup, checkpointing and concurrent execution of independent Spark jobs."""

import tempfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple, get_type_hints

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.errors import WattmartError
from wattmart.schema import Columns, to_arrow_schema, to_ddl, parse_schema

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even when a downstream aggregation could reuse the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # File count, not size, dominates the write cost of a small table with many partitions, so keep writes parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A mart refresh compiles several hundred classes, which the default cache of 100 would evict.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The JVM does not JIT-compile larger methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Listing a table's monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_BROADCAST_ROWS = 200_000

_SQL_TYPES = {
    str | None: "string",
    bool | None: "boolean",
    int | None: "bigint",
    float | None: "double",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; if ``master`` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("wattmart").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise WattmartError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wattmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it can be reused even after executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow, materialized lookup table and add a broadcast hint if it has at most ``max_rows`` rows.

    Intended for low-cardinality join keys, which a shuffle would concentrate in a few tasks. Larger tables fall
    back to a shuffle join, where adaptive query execution handles the skew.
    """
    return F.broadcast(lookup_df) if lookup_df.count() <= max_rows else lookup_df


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list:
    """Run independent actions concurrently and return their results in submission order.

    All tasks finish before the first failure is raised, so no writes continue in the background.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Columns | str
) -> DataFrame:
    """Create a small DataFrame from Python rows, with exact size statistics for the optimizer."""
    schema = parse_schema(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, to_ddl(schema))


def records_to_dataframe(
    spark: SparkSession, records: Sequence[NamedTuple]
) -> DataFrame:
    """Convert named tuples of the same class to a DataFrame, deriving the schema from its type hints."""
    hints = get_type_hints(type(records[0]))
    return create_local_dataframe(
        spark, records, {name: _SQL_TYPES[hint | None] for name, hint in hints.items()}
    )


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Collect a small summary into a local DataFrame to avoid recomputing it on reuse."""
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )
