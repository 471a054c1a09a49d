"""Parse uploaded facility files, using each file's own header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.plans.ingest.raw import FACILITIES
from wattmart.plans.workspace import Run, Workspace
from wattmart.sources.csv_files import (
    parse_file_records,
    parse_file_headers,
    count_records,
)
from wattmart.sources.inputs import FACILITY_FILE_SCHEMA


def snapshot_uploads(workspace: Workspace) -> DataFrame:
    """Snapshot the records of all uploads that have the required columns, and report the rejected files."""
    uploads_df, num_columns = parse_file_headers(
        workspace.input("facility_uploads"), FACILITIES.required
    )
    records_df = parse_file_records(
        uploads_df,
        num_columns,
        ["upload_id", "file_name", "received_at"],
        FACILITY_FILE_SCHEMA,
    )
    rejected_df = uploads_df.filter(F.size("missing_columns") > 0).select(
        "upload_id",
        "file_name",
        F.array_join("missing_columns", ",").alias("missing_columns"),
    )
    return workspace.together(
        lambda: workspace.snapshot("facility_uploads", records_df),
        lambda: workspace.listing("refused_uploads", rejected_df),
    )[0]


def read_facility_uploads(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Read the uploaded facility files into a snapshot, rejecting files that are missing a required column."""
    records_df = snapshot_uploads(Workspace(spark, source_dir, run))
    return records_df.select(
        "upload_id",
        "record_pos",
        *FACILITIES.required,
        "mw_high",
        "facility_size_sq_ft",
        "other_info"
    )


def audit_facility_uploads(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Report whether each upload would be accepted, along with its record count and schema drift."""
    uploads_df, _ = parse_file_headers(
        Workspace(spark, source_dir, run).input("facility_uploads"), FACILITIES.required
    )
    expected_columns = F.lit(list(FACILITY_FILE_SCHEMA))
    return uploads_df.select(
        "upload_id",
        "file_name",
        (F.size("missing_columns") == 0).alias("is_accepted"),
        count_records("content").alias("n_records"),
        F.array_join("missing_columns", ",").alias("missing_required"),
        F.size(F.array_except(expected_columns, "header")).alias("n_absent_columns"),
        F.array_join(
            F.array_remove(F.array_except("header", expected_columns), ""), ","
        ).alias("unknown_columns"),
    )
