"""Incrementally update the staged feeds and supply controls as records arrive.

State is stored in the staging tables: each micro-batch reads and rewrites only the affected monthly partitions.
"""

from pyspark.sql import DataFrame, SparkSession

from wattmart.plans.layout import STAGE_FUEL_MIX, STAGE_RETAIL
from wattmart.plans.staging.controls import update_fuel_mix, write_scored_controls
from wattmart.plans.staging.feeds import OPERATIONS, RETAIL
from wattmart.plans.workspace import Run, Workspace
from wattmart.streaming.batches import Stream


def stream_retail_upsert(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Upsert new, revised, late and replayed retail records, saving each batch's invalid record count."""
    workspace = Workspace(spark, source_dir, run)
    stream = Stream(workspace, "retail_upsert")
    records = stream.read("retail_feed", RETAIL.input_columns)
    stream.catch_up(
        records, lambda df, batch_id: RETAIL.merge(workspace, df, f"batch_{batch_id}")
    )
    return workspace.read(STAGE_RETAIL)


def stream_supply_controls(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Merge all available generation records and revisions into the fuel mix, then score the supply controls."""
    workspace = Workspace(spark, source_dir, run)
    stream = Stream(workspace, "supply_controls")
    records = stream.read("ops_feed", OPERATIONS.input_columns)
    stream.catch_up(
        records,
        lambda df, batch_id: update_fuel_mix(workspace, df, f"batch_{batch_id}"),
    )
    return write_scored_controls(workspace, workspace.read(STAGE_FUEL_MIX))
