"""Validate and stage generation records by batch, accepting or rejecting each batch as a whole."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import all_of, is_true, alias_columns, sum_or_zero
from wattmart.functions.months import VALID_PERIOD_PATTERN
from wattmart.functions.text import matches_fully, trim_to_null
from wattmart.operators.conform import empty_strings_to_null
from wattmart.operators.dedupe import keep_max_version
from wattmart.operators.joins import bitmap_filtered_join
from wattmart.operators.partitioning import reduce_by_key
from wattmart.operators.reshape import union_all
from wattmart.plans.staging.constraints import is_well_formed
from wattmart.plans.staging.feeds import OPERATIONS
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import checkpoint_dataframe
from wattmart.sources.inputs import INPUT_SCHEMAS
from wattmart.sources.tables import TableSpec

BATCH_KEY = ("area_id", "fetched_at")
VIOLATIONS = ("bad_months", "null_sectors", "doubled_keys")

REJECTED_RECORDS = TableSpec(
    "stage/refused_operations",
    {
        **INPUT_SCHEMAS["ops_feed"],
        "broken_constraints": "string",
        "refused_at": "timestamp_ntz",
    },
    key=("record_no",),
    reconcile=keep_max_version("refused_at"),
)


def judge_deliveries(feed: DataFrame) -> DataFrame:
    """Count well-formed raw rows and constraint violations per batch, accepting batches with no violations."""
    _, *string_columns = OPERATIONS.source.table.key
    raw_keys_df = empty_strings_to_null(
        feed.select(*BATCH_KEY, *string_columns)
    ).distinct()
    well_formed_count = F.count_if(
        is_true(is_well_formed(OPERATIONS.source, "fueltypeid"))
    ).alias("offered")
    staged_key = alias_columns(
        month=trim_to_null("period"),
        sector=trim_to_null("sectorid"),
        fuel=trim_to_null("fueltypeid"),
    )
    key_counts_df = raw_keys_df.groupBy(*BATCH_KEY, *staged_key).agg(well_formed_count)
    count_aggs = alias_columns(
        n_offered=F.sum("offered"),
        bad_months=sum_or_zero(
            F.when(~matches_fully("month", VALID_PERIOD_PATTERN), key_counts_df.offered)
        ),
        null_sectors=sum_or_zero(
            F.when(key_counts_df.sector.isNull(), key_counts_df.offered)
        ),
        doubled_keys=sum_or_zero(
            F.when(key_counts_df.offered > 1, key_counts_df.offered - 1)
        ),
    )
    return (
        key_counts_df.groupBy(*BATCH_KEY)
        .agg(*count_aggs)
        .withColumn("accepted", all_of(F.col(name) == 0 for name in VIOLATIONS))
    )


def commit_checked_deliveries(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Stage valid generation batches, reject those with any constraint violation, and return per-batch metrics.

    A batch is all records with the same area and fetch time. Rejected batches are quarantined in a separate table.
    """
    workspace = Workspace(spark, source_dir, run)
    feed = OPERATIONS.source.read(workspace)
    validation_df = checkpoint_dataframe(
        reduce_by_key(feed, BATCH_KEY, judge_deliveries)
    )
    violated_constraints = F.concat_ws(
        ",", *(F.when(F.col(name) > 0, name) for name in VIOLATIONS)
    )
    rejected_batches_df = validation_df.filter("NOT accepted").select(
        *alias_columns(
            delivery=F.struct(*BATCH_KEY), broken_constraints=violated_constraints
        )
    )
    flagged_df = bitmap_filtered_join(
        feed.withColumn("delivery", F.struct(*BATCH_KEY)),
        rejected_batches_df,
        "delivery",
    )
    rejected_records_df = flagged_df.filter(
        F.isnotnull("broken_constraints")
    ).withColumn("refused_at", workspace.clock)
    workspace.together(
        lambda: OPERATIONS.merge(
            workspace, flagged_df.filter(F.isnull("broken_constraints"))
        ),
        lambda: workspace.table(REJECTED_RECORDS).upsert(
            rejected_records_df.select(*REJECTED_RECORDS.columns)
        ),
    )

    staged_df = workspace.read(OPERATIONS.table).select(
        "area_id", "record_no", F.lit(True).alias("is_staged")
    )
    grouped_records = union_all(
        [feed.select(*BATCH_KEY, "record_no"), staged_df]
    ).groupBy("area_id", "record_no")
    record_status_df = grouped_records.agg(
        *alias_columns(fetched_at=F.max("fetched_at"), is_staged=F.bool_or("is_staged"))
    )
    batch_counts_df = record_status_df.groupBy(*BATCH_KEY).agg(
        *alias_columns(n_records=F.count("*"), n_staged=F.count_if("is_staged"))
    )
    return validation_df.join(batch_counts_df, list(BATCH_KEY)).select(
        *BATCH_KEY, "n_records", "n_offered", *VIOLATIONS, "accepted", "n_staged"
    )
