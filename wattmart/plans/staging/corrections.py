"""Propagate uploaded facility corrections through the raw and staging tables to the exposure table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import alias_columns
from wattmart.functions.text import trim_to_null
from wattmart.operators.dedupe import deduplicate_by_key
from wattmart.operators.joins import skew_join
from wattmart.operators.numbering import number_rows
from wattmart.operators.reshape import union_all
from wattmart.plans.ingest.raw import FACILITIES, load_raw
from wattmart.plans.ingest.uploads import snapshot_uploads
from wattmart.plans.staging.facilities import replace_exposure, stage_facilities
from wattmart.plans.workspace import Run, Workspace
from wattmart.sources.inputs import get_input_path


def uploads_to_lines(workspace: Workspace, lines_df: DataFrame) -> DataFrame:
    """Convert uploaded records to lines numbered after ``lines_df``, with the file name as ``source_ref``.

    Uploads have no area, so it is looked up from the facility's latest line. Records without one are quarantined.
    """
    join_key = trim_to_null("facility_id").alias("site")
    area_lookup_df = deduplicate_by_key(
        lines_df.select(join_key, "line_no", "area_id"), ["site"], F.desc("line_no")
    ).drop("line_no")
    joined_df = skew_join(
        snapshot_uploads(workspace).select("*", join_key), area_lookup_df, "site"
    )
    quarantine_reason = F.when(F.isnull("site"), "no_facility_id").otherwise("no_area")
    (numbered_df, _), (max_line_no,), _ = workspace.together(
        lambda: number_rows(
            joined_df.filter(F.isnotnull("area_id")),
            ["received_at", "upload_id", "record_pos"],
            "place",
        ),
        lines_df.agg(F.zeroifnull(F.max("line_no"))).first,
        lambda: workspace.snapshot(
            "set_aside_uploads",
            joined_df.filter(F.isnull("area_id")).withColumn(
                "reason", quarantine_reason
            ),
        ),
    )
    renumbered_df = numbered_df.withColumn("line_no", numbered_df.place + max_line_no)
    return renumbered_df.select(
        *lines_df.columns, F.col("file_name").alias("source_ref")
    )


def apply_facility_uploads(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Apply uploaded corrections on top of the facility file and return each area's exposure before and after."""
    workspace = Workspace(spark, source_dir, run)
    lines_df = FACILITIES.read(workspace)

    def load_corrected_facilities() -> DataFrame:
        corrected_df = union_all([lines_df, uploads_to_lines(workspace, lines_df)])
        return load_raw(
            workspace,
            FACILITIES,
            corrected_df,
            get_input_path(source_dir, FACILITIES.name),
        )

    before_df, raw_df = workspace.together(
        lambda: replace_exposure(workspace, stage_facilities(workspace, lines_df)),
        load_corrected_facilities,
    )
    after_df = replace_exposure(workspace, stage_facilities(workspace, raw_df))
    baseline_df = before_df.select(
        "area_id",
        *alias_columns(dc_count_before="dc_count", total_mw_before="total_mw")
    )
    return baseline_df.join(after_df, "area_id", "full")
