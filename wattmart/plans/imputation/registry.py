"""Manage the registry of imputation runs, track the current run and store each run's estimates."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import evaluate_once, first_match, is_true
from wattmart.functions.json_text import is_json_object, json_field, json_object
from wattmart.functions.numbers import finite, parse_number
from wattmart.operators.conform import add_missing_columns
from wattmart.operators.merge import cascade_delete, upsert
from wattmart.plans.layout import IMPUTATION_RESULTS, IMPUTATION_RUNS
from wattmart.plans.staging.operating import operating_facilities
from wattmart.plans.workspace import Run, Workspace
from wattmart.runtime import broadcast_if_small, create_local_dataframe

# Fields that hold the estimate across schema versions, in order of precedence.
ESTIMATE_SOURCES = ("mw_imputed", "mw_pred", "json_mw_final", "json_mw_pred")

DIAGNOSTIC_COLUMNS = (
    "run_id",
    "mw_pred",
    "mw_final",
    "sizerank_final",
    "sizerank_numeric_final",
)


def migrate_results(results: DataFrame, run_ts: Column) -> DataFrame:
    """Migrate results to the current schema, adding ``filled_from`` and ``is_valid``."""
    needs_json = (
        F.isnull("_mw_imputed") & F.isnull("_mw_pred") & is_json_object("diagnostics")
    )
    json_fields = F.json_tuple(
        F.when(needs_json, F.col("diagnostics")), "mw_final", "mw_pred"
    )
    estimate = F.coalesce(*(f"_{source}" for source in ESTIMATE_SOURCES))
    resolved_df = (
        add_missing_columns(results, IMPUTATION_RESULTS.columns)
        .withColumns(
            {"_mw_imputed": finite("mw_imputed"), "_mw_pred": finite("mw_pred")}
        )
        .select("*", json_fields.alias("_final_text", "_pred_text"))
        .withColumns(
            {
                "_json_mw_final": parse_number("_final_text"),
                "_json_mw_pred": parse_number("_pred_text"),
            }
        )
        .withColumn("estimate", evaluate_once(estimate))
    )
    return resolved_df.select(
        "run_id",
        "facility_id",
        resolved_df.estimate.alias("mw_imputed"),
        first_match(
            (F.isnotnull(f"_{source}"), source) for source in ESTIMATE_SOURCES
        ).alias("filled_from"),
        "mw_pred",
        F.coalesce("diagnostics", F.lit("{}")).alias("diagnostics"),
        is_true(resolved_df.estimate >= 0).alias("is_valid"),
        F.coalesce("inserted_at", run_ts).alias("inserted_at"),
    )


def valid_estimates(workspace: Workspace) -> DataFrame:
    """Return the valid ``mw_imputed`` values for all runs and facilities."""
    results = migrate_results(workspace.read(IMPUTATION_RESULTS), workspace.clock)
    return results.filter("is_valid").select("run_id", "facility_id", "mw_imputed")


def current_run(workspace: Workspace) -> Row:
    """Return the current ``run_id`` and its ``imputation_model`` label; both are None if no run is current."""
    algorithm = F.coalesce("algorithm", F.lit("unknown"))
    k = F.coalesce(json_field("params", "k"), F.lit("?"))
    label = F.format_string("%s(%s)", algorithm, k)
    runs = (
        workspace.read(IMPUTATION_RUNS)
        .filter("is_current")
        .select("run_id", label.alias("imputation_model"))
    )
    return runs.orderBy(F.desc("run_id")).first() or Row(
        run_id=None, imputation_model=None
    )


def current_estimates(workspace: Workspace) -> DataFrame:
    """Return the current run's valid estimates, looking up its ID first so the scan can prune other runs."""
    run_id, label = current_run(workspace)
    estimates = valid_estimates(workspace).filter(F.col("run_id") == run_id)
    return estimates.withColumn("imputation_model", F.lit(label).cast("string"))


def publish_run(
    workspace: Workspace,
    estimates: DataFrame,
    algorithm: str,
    params: Mapping[str, object],
    metrics: Mapping[str, object],
) -> None:
    """Store estimates under this run's ID and mark it as the only current run.

    Results are written before the registry, so a failure between the two writes leaves the previous run current.
    """
    _store_results(workspace, estimates)
    _set_current_run(workspace, algorithm, params, metrics)


def backfill_imputation_results(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Migrate stored results to the current schema, backfilling estimates from legacy columns and JSON."""
    workspace = Workspace(spark, source_dir, run)
    table = workspace.table(IMPUTATION_RESULTS)
    migrated_df = migrate_results(table.read(), workspace.clock)
    workspace.listing(
        "invalid_results",
        table.replace(migrated_df).filter("mw_imputed IS NULL OR mw_imputed < 0"),
    )
    return migrated_df.drop("inserted_at")


def current_run_estimates(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Look up the current run's estimate for each operating facility that reports no MW."""
    workspace = Workspace(spark, source_dir, run)
    missing_mw_df = operating_facilities(workspace.input("facility_rows")).filter(
        "mw_high IS NULL"
    )
    return missing_mw_df.select("facility_id", "area_id").join(
        current_estimates(workspace), "facility_id"
    )


def purge_imputation_runs(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Delete superseded runs and their results, and return the remaining results."""
    workspace = Workspace(spark, source_dir, run)
    runs = workspace.table(IMPUTATION_RUNS)
    results = workspace.table(IMPUTATION_RESULTS)
    retained_runs, retained_results = cascade_delete(
        runs.read(), results.read(), IMPUTATION_RUNS.key, ~is_true("is_current")
    )
    # Delete results first: once their run is unregistered, they would be treated as orphans and never purged.
    remaining_results = results.replace(retained_results)
    registered_runs = broadcast_if_small(
        runs.replace(retained_runs).select("run_id", "is_current")
    )
    flagged_df = remaining_results.join(registered_runs, "run_id", "left").withColumn(
        "is_orphan", F.isnull("is_current")
    )
    return flagged_df.drop("inserted_at", "is_current")


def _store_results(workspace: Workspace, estimates: DataFrame) -> None:
    table = workspace.table(IMPUTATION_RESULTS)
    is_this_run = F.col("run_id") == workspace.run.run_id
    incoming = estimates.withColumn("run_id", F.lit(workspace.run.run_id)).withColumns(
        {
            "mw_imputed": F.col("mw_final"),
            "diagnostics": json_object(DIAGNOSTIC_COLUMNS),
            "inserted_at": workspace.clock,
        }
    )
    # The first write migrates all legacy results; later writes overwrite only this run's partition.
    run_id_df = create_local_dataframe(
        workspace.spark, [(workspace.run.run_id,)], "run_id string"
    )
    partitions = IMPUTATION_RESULTS.parts_of(run_id_df) if table.exists() else None
    existing = migrate_results(table.read(partitions), workspace.clock).select(
        *IMPUTATION_RESULTS.columns
    )
    merged = existing.filter(~is_this_run).union(
        upsert(existing.filter(is_this_run), incoming, IMPUTATION_RESULTS.key)
    )
    table.replace(merged, parts=partitions)


def _set_current_run(
    workspace: Workspace,
    algorithm: str,
    params: Mapping[str, object],
    metrics: Mapping[str, object],
) -> None:
    table = workspace.table(IMPUTATION_RUNS)
    run = workspace.run
    superseded_df = (
        table.read()
        .fillna({"algorithm": "unknown", "params": "{}", "metrics": "{}"})
        .withColumns(
            {
                "run_ts": F.coalesce("run_ts", workspace.clock),
                "is_current": F.lit(False),
            }
        )
    )
    entry = (
        run.run_id,
        run.clock,
        algorithm,
        _compact_json(params),
        _compact_json(metrics),
        True,
    )
    current_df = create_local_dataframe(
        workspace.spark, [entry], IMPUTATION_RUNS.columns
    )
    table.replace(superseded_df.filter(F.col("run_id") != run.run_id).union(current_df))


def _compact_json(payload: Mapping[str, object]) -> str:
    return json.dumps(payload, separators=(",", ":"))
