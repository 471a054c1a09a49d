"""Monitor the data quality of the generation feed as it is fetched.

Duplicates can arrive arbitrarily late, so every record number must be retained. Spark's streaming deduplication
would shuffle all duplicates of a record to one task. Instead, each micro-batch is deduplicated before the shuffle and
upserted into a narrow table. Only the batch's monthly partitions are read, since duplicates share a fetch date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.numbers import lenient_number
from wattmart.operators.dedupe import copies_count_once
from wattmart.operators.merge import upsert
from wattmart.plans.staging.feeds import OPERATIONS
from wattmart.plans.workspace import Run, Workspace
from wattmart.schema import parse_schema
from wattmart.sources.tables import TableSpec, partition_by_month
from wattmart.streaming.batches import Stream

SEEN_RECORDS = TableSpec(
    "stage/seen_feed_records",
    parse_schema(
        "fetch_date date, record_no bigint, is_valid boolean, generation_sign int"
    ),
    key=("fetch_date", "record_no"),
    reconcile=copies_count_once,
    partitioning=partition_by_month("fetch_date"),
)
DAILY_QUALITY = TableSpec(
    "stage/daily_feed_quality",
    parse_schema("""
        fetch_date date, n_records bigint, invalid_records bigint,
        null_generation bigint, negative_generation bigint, null_generation_pct double
    """),
    key=("fetch_date",),
)


def extract_quality_flags(records: DataFrame) -> DataFrame:
    """Return each record's key and quality flags; ``generation_sign`` is null if it has no numeric generation value."""
    sign = F.signum(lenient_number("generation")).cast("int")
    derived_columns = {"fetch_date": F.to_date("fetched_at"), "generation_sign": sign}
    return (
        OPERATIONS.validated(records)
        .withColumns(derived_columns)
        .select(*SEEN_RECORDS.columns)
    )


def aggregate_daily_quality(flags: DataFrame) -> DataFrame:
    """Compute daily counts of total, invalid, null-generation and negative-generation records, plus the null rate."""
    daily_counts = flags.groupBy("fetch_date").agg(
        F.count("*").alias("n_records"),
        F.count_if(~flags.is_valid).alias("invalid_records"),
        F.count_if(flags.generation_sign.isNull()).alias("null_generation"),
        F.count_if(flags.generation_sign < 0).alias("negative_generation"),
    )
    return daily_counts.withColumn(
        "null_generation_pct",
        100.0 * daily_counts.null_generation / daily_counts.n_records,
    )


def merge_quality_batch(workspace: Workspace, batch_df: DataFrame) -> None:
    """Upsert a batch's quality flags and recompute daily metrics for the affected months only."""
    daily_table = workspace.table(DAILY_QUALITY)
    updated_metrics = aggregate_daily_quality(
        workspace.table(SEEN_RECORDS).upsert(extract_quality_flags(batch_df))
    )
    daily_table.replace(upsert(daily_table.read(), updated_metrics, DAILY_QUALITY.key))


def stream_feed_quality(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Maintain key validity and missing value metrics for the generation feed by fetch date."""
    workspace = Workspace(spark, source_dir, run)
    stream = Stream(workspace, "feed_quality")
    records = stream.read(
        "ops_feed",
        ["record_no", "fetched_at", *OPERATIONS.source.table.key, "generation"],
    )
    stream.catch_up(records, lambda df, _: merge_quality_batch(workspace, df))
    return workspace.read(DAILY_QUALITY)
