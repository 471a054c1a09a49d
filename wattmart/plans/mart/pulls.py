"""Load newly fetched responses from both feeds into the mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.operators.conform import add_missing_columns
from wattmart.plans.ingest.extracts import extract_feed
from wattmart.plans.ingest.live import STATES
from wattmart.plans.layout import AREA_MONTH_KEY, STAGE_RETAIL
from wattmart.plans.mart.panel import IS_PANEL_ROW, apply_incremental_batch, ensure_mart
from wattmart.plans.staging.feeds import OPERATIONS, RETAIL, StagedFeed
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import checkpoint_dataframe


def validate_pulled_records(
    workspace: Workspace, feed_name: str, feed: StagedFeed, states: Sequence[str]
) -> DataFrame:
    """Return a feed's valid pulled records that have an area and a listed state; quarantine the rest with a reason."""
    records_df = add_missing_columns(
        feed.source.renamed(extract_feed(workspace, feed_name)), feed.source.columns
    )
    rejection_reason = (
        F.when(F.isnull("area_id"), "no_area")
        .when(~F.col("is_valid"), "invalid")
        .when(
            ~F.upper(F.trim(feed.source.state)).isin(
                [state.upper() for state in states]
            ),
            "unlisted_state",
        )
    )
    validated_df = checkpoint_dataframe(
        feed.validated(records_df).select(
            *records_df.columns, rejection_reason.alias("reason")
        )
    )
    workspace.snapshot(
        f"set_aside_{feed_name}_records", validated_df.filter(F.isnotnull("reason"))
    )
    return validated_df.filter(F.isnull("reason")).drop("reason")


def apply_pulls_to_mart(
    spark: SparkSession,
    source_dir: str,
    run: Run | None = None,
    states: Sequence[str] = STATES,
) -> DataFrame:
    """Apply the logged pulls of both feeds to the mart, and flag panel rows whose price record came from a pull.

    Pulled records are newer than all landed records. If the mart does not exist, it is first built from the inputs.
    """
    workspace = Workspace(spark, source_dir, run)
    # Assigning record numbers also scans the stage tables, but building the mart first would only add numbers already in the feeds.
    retail_df, generation_df = workspace.together(
        lambda: validate_pulled_records(workspace, "retail", RETAIL, states),
        lambda: validate_pulled_records(workspace, "operations", OPERATIONS, states),
    )
    months, _ = workspace.together(
        lambda: RETAIL.months_of(retail_df), lambda: ensure_mart(workspace)
    )
    panel_df = apply_incremental_batch(
        workspace, retail_df, generation_df, "pulls", months
    )
    pulled_df = (
        workspace.table(STAGE_RETAIL)
        .read(months)
        .filter(IS_PANEL_ROW)
        .join(retail_df, "record_no", "left_semi")
    )
    flagged_df = panel_df.join(
        pulled_df.select(*AREA_MONTH_KEY, F.lit(True).alias("from_pull")),
        list(AREA_MONTH_KEY),
        "left",
    )
    return flagged_df.fillna({"from_pull": False})
