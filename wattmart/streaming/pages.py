"""Ingest feed API responses into the raw layer as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from wattmart.functions.text import redact_api_key
from wattmart.operators.dedupe import keep_min_version
from wattmart.plans.workspace import Run, Workspace
from wattmart.sources.inputs import INPUT_SCHEMAS
from wattmart.sources.pages import PAGE_KEY, parse_responses
from wattmart.sources.tables import TableSpec, partition_by_hash
from wattmart.streaming.batches import Stream

LANDED_PAGES = TableSpec(
    "raw/landed_pages",
    {**INPUT_SCHEMAS["feed_pages"], "n_records": "bigint", "declared_total": "bigint"},
    key=tuple(PAGE_KEY),
    reconcile=keep_min_version("response_id"),
    partitioning=partition_by_hash(*PAGE_KEY),
)
REJECTED_RESPONSES = TableSpec(
    "raw/rejected_responses",
    INPUT_SCHEMAS["feed_pages"],
    key=("response_id",),
    reconcile=keep_min_version("response_id"),
    partitioning=partition_by_hash("response_id"),
)


def stream_page_landing(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Store each page's first usable response and quarantine failed responses, redacting API keys in both."""
    workspace = Workspace(spark, source_dir, run)
    landed_table = workspace.table(LANDED_PAGES)
    rejected_table = workspace.table(REJECTED_RESPONSES)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        parsed_df = parse_responses(
            batch_df.withColumn("request_url", redact_api_key("request_url"))
        )
        workspace.together(
            lambda: landed_table.upsert(
                parsed_df.filter("is_usable").select(*LANDED_PAGES.columns)
            ),
            lambda: rejected_table.upsert(
                parsed_df.filter("NOT is_usable").select(*REJECTED_RESPONSES.columns)
            ),
        )

    stream = Stream(workspace, "page_landing")
    stream.catch_up(stream.read("feed_pages"), process_batch)
    return landed_table.read().select(
        *PAGE_KEY, "response_id", "n_records", "declared_total"
    )
