"""Incrementally update reported data-center MW per area as facility records are added and corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.operators.dedupe import keep_max_version
from wattmart.plans.ingest.raw import FACILITIES
from wattmart.plans.staging.operating import is_stageable, clean_lines
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import checkpoint_dataframe
from wattmart.schema import parse_schema
from wattmart.sources.tables import TableSpec, partition_by_hash
from wattmart.streaming.batches import Stream

# Each facility's contribution to its area, from its latest record. area_id is null if the record does not contribute.
CONTRIBUTIONS = TableSpec(
    "stage/facility_contributions",
    parse_schema(
        "facility_id string, line_no bigint, area_id bigint, mw_high double, facility_size_sqft double"
    ),
    key=("facility_id",),
    reconcile=keep_max_version("line_no"),
    partitioning=partition_by_hash("facility_id"),
)
# Partial aggregates by area and CONTRIBUTIONS partition. An area has at most one row per partition,
# regardless of how many facilities it contains.
SUBTOTALS = TableSpec(
    "stage/exposure_subtotals",
    parse_schema(
        "area_id bigint, site_part bigint, dc_count bigint, total_mw double, total_sqft double"
    ),
    key=("area_id", "site_part"),
    partitioning=partition_by_hash("area_id"),
)
REPORTED_EXPOSURE = TableSpec(
    "stage/reported_exposure",
    parse_schema(
        "area_id bigint, dc_count bigint, total_mw double, avg_mw double, total_sqft double"
    ),
    key=("area_id",),
    partitioning=SUBTOTALS.partitioning,
)


def merge_facility_batch(workspace: Workspace, batch_df: DataFrame) -> None:
    """Upsert a batch of facility records, reading only the partitions for those facilities and their old and new areas.

    Totals are recomputed rather than adjusted by deltas, so retracted values leave no floating-point error.
    Contributions are committed last so that a replay after a failure can still find each facility's previous area.
    """
    sites = workspace.table(CONTRIBUTIONS)
    subtotals = workspace.table(SUBTOTALS)
    contributing_area = F.when(
        is_stageable() & F.isnotnull("mw_high"), F.col("area_id")
    )
    updates = (
        clean_lines(batch_df)
        .withColumn("area_id", contributing_area)
        .select(*CONTRIBUTIONS.columns)
    )
    updates = checkpoint_dataframe(CONTRIBUTIONS.one_per_key(updates))
    site_parts = CONTRIBUTIONS.parts_of(updates)
    area_parts = SUBTOTALS.parts_of(
        updates.union(sites.read(site_parts).join(updates, "facility_id", "left_semi"))
    )

    def recompute_totals(merged_df: DataFrame) -> None:
        contributions = merged_df.filter(
            F.isnotnull("area_id") & SUBTOTALS.part().isin(area_parts)
        )
        recomputed = contributions.groupBy("area_id", CONTRIBUTIONS.part()).agg(
            F.count("*"), F.sum("mw_high"), F.sum("facility_size_sqft")
        )
        unchanged = subtotals.read(area_parts).filter(
            ~F.col("site_part").isin(site_parts)
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("dc_count", "total_mw", "total_sqft")
        ]
        totals = (
            subtotals.replace(unchanged.union(recomputed), parts=area_parts)
            .groupBy("area_id")
            .agg(*sum_exprs)
        )
        exposure = totals.withColumn("avg_mw", totals.total_mw / totals.dc_count)
        workspace.table(REPORTED_EXPOSURE).replace(exposure, parts=area_parts)

    sites.upsert(updates, before_publishing=recompute_totals, parts=site_parts)


def stream_area_exposure(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Aggregate reported MW per area; a facility's closure, relocation or update supersedes its earlier record."""
    workspace = Workspace(spark, source_dir, run)
    columns = [
        "line_no",
        "area_id",
        *FACILITIES.required,
        "mw_high",
        "facility_size_sq_ft",
    ]
    stream = Stream(workspace, "area_exposure")
    stream.catch_up(
        stream.read("facility_rows", columns),
        lambda df, _: merge_facility_batch(workspace, df),
    )
    return workspace.read(REPORTED_EXPOSURE)
