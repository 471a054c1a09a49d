"""Load the three sources into typed raw tables, deduplicated by key, with lineage columns and a row hash."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.numbers import NumberRule, lenient_number, strict_number
from wattmart.functions.text import redact_api_key, row_hash, encode_state_code
from wattmart.operators.conform import (
    add_missing_columns,
    conform,
    rename_to_targets,
    require_columns,
    schema_drift,
    select_existing,
    empty_strings_to_null,
)
from wattmart.operators.partitioning import reduce_by_key
from wattmart.plans import layout
from wattmart.plans.workspace import Run, Workspace
from wattmart.schema import Columns
from wattmart.sources.csv_files import read_csv
from wattmart.sources.inputs import get_input_path
from wattmart.sources.tables import TableSpec


@dataclass(frozen=True)
class RawSource:
    """Configuration and transformations for loading a source into its raw table.

    ``state`` names the state code column, ``required`` lists the mandatory columns, and ``hashed`` lists the
    columns in the row hash, in concatenation order.
    """

    name: str
    table: TableSpec
    aliases: Mapping[str, str]
    state: str
    required: tuple[str, ...]
    hashed: tuple[str, ...]
    parse_number: NumberRule

    @property
    def columns(self) -> Columns:
        """Return the raw table's columns, excluding lineage columns."""
        return {
            name: dtype
            for name, dtype in self.table.columns.items()
            if name not in layout.LINEAGE_COLUMNS
        }

    def read(self, workspace: Workspace) -> DataFrame:
        """Read the landed source, raising on a missing required column, which would otherwise be read as nulls."""
        require_columns(workspace.landed(self.name), self.required, self.name)
        workspace.claim_grain(statewide=False)
        return workspace.input(self.name)

    def renamed(self, df: DataFrame) -> DataFrame:
        """Rename source columns to match the raw table, raising if a required column is missing."""
        renamed_df = require_columns(
            rename_to_targets(df, self.columns, self.aliases), self.required, self.name
        )
        has_area_id = "area_id" in renamed_df.columns
        return (
            renamed_df.withColumn("area_id", F.col("area_id").try_cast("bigint"))
            if has_area_id
            else renamed_df
        )

    def with_areas(self, df: DataFrame, statewide: bool) -> DataFrame:
        """Require an ``area_id`` column, or derive it from the state code if ``statewide`` is set."""
        if statewide:
            return self.renamed(df).withColumn(
                "area_id", encode_state_code(F.trim(self.state))
            )
        return require_columns(
            self.renamed(df),
            ["area_id"],
            f"{self.name}, unless it is loaded statewide,",
        )

    def typed(self, df: DataFrame) -> DataFrame:
        """Conform rows to the raw table's schema without deduplicating; already typed rows are unchanged."""
        return conform(self.renamed(df), self.columns, self.parse_number)

    def newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key, converting empty strings to null without parsing any values."""
        return reduce_by_key(
            empty_strings_to_null(df), self.table.key, self.table.one_per_key
        )

    def raw_rows(self, df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return deduplicated, typed rows for the raw table, keeping any ``passthrough_columns`` as strings.

        The row hash is computed on the source strings, before numbers are parsed.
        """
        keyed_df = add_missing_columns(self.renamed(df), {"area_id": "bigint"})
        latest_df = self.newest(
            select_existing(keyed_df, [*self.columns, *passthrough_columns])
        )
        hash_col = row_hash(
            name if name in latest_df.columns else F.lit(None) for name in self.hashed
        )
        hashed_df = latest_df.withColumns(
            {"source_name": F.lit(self.name), "source_row_hash": hash_col}
        )
        columns = self.columns | dict.fromkeys(
            ["source_name", "source_row_hash", *passthrough_columns], "string"
        )
        return conform(hashed_df, columns, self.parse_number)


FACILITIES = RawSource(
    name="facility_rows",
    table=layout.RAW_FACILITIES,
    aliases=layout.FACILITY_ALIASES,
    state="state",
    required=("facility_id", "name", "state", "status", "county", "lat", "long"),
    hashed=(
        "facility_id",
        "name",
        "state",
        "county",
        "city",
        "lat",
        "long",
        "status",
        "mw_high",
        "sizerank",
        "facility_size_sqft",
    ),
    parse_number=strict_number,
)
RETAIL = RawSource(
    name="retail_feed",
    table=layout.RAW_RETAIL,
    aliases=layout.RETAIL_ALIASES,
    state="stateid",
    required=(
        "period",
        "stateid",
        "sectorid",
        "customers",
        "price",
        "revenue",
        "sales",
    ),
    hashed=("period", "stateid", "sectorid", "customers", "price", "revenue", "sales"),
    parse_number=lenient_number,
)
OPERATIONS = RawSource(
    name="ops_feed",
    table=layout.RAW_OPERATIONS,
    aliases=layout.OPERATIONS_ALIASES,
    state="location",
    required=("period", "location", "sectorid", "fueltypeid", "generation", "cost"),
    hashed=(
        "period",
        "location",
        "sectorid",
        "fueltypeid",
        "generation",
        "cost",
        "total_consumption_btu",
    ),
    parse_number=lenient_number,
)
SOURCES = (FACILITIES, RETAIL, OPERATIONS)

# The two feed sources, keyed by API feed name.
FEEDS = {"retail": RETAIL, "operations": OPERATIONS}


def load_raw(
    workspace: Workspace,
    source: RawSource,
    df: DataFrame,
    source_ref: str,
    append: bool = False,
    statewide: bool = False,
    tally: Observation | None = None,
) -> DataFrame:
    """Overwrite a raw table with ``df``, or upsert by key, and return it; empty input leaves the table unchanged.

    ``source_ref`` is the default for rows that have none. ``statewide`` declares state-level grain, which a
    warehouse at service-area grain rejects. For non-empty input, ``tally`` observes the deduplicated row count as
    ``rows_loaded`` during the write.
    """
    table = workspace.table(source.table)
    drift = schema_drift(source.renamed(df), source.columns)
    has_rows = not df.isEmpty()
    if has_rows:
        workspace.claim_grain(statewide)
        lineage = {
            "source_ref": F.coalesce(
                redact_api_key("source_ref"), redact_api_key(F.lit(source_ref))
            )
        }
        deduplicate = partial(reduce_by_key, reduce=source.table.one_per_key)
        write = (
            partial(table.upsert, reconcile=deduplicate) if append else table.replace
        )
        raw_df = source.raw_rows(df, "source_ref").withColumns(
            lineage | {"ingested_at": workspace.clock}
        )
        write(
            raw_df.observe(tally, F.count("*").alias("rows_loaded"))
            if tally
            else raw_df
        )
    workspace.note(
        f"{source.name}_load",
        {"table": source.table.name, "loaded": has_rows, "appended": append, **drift},
    )
    return table.read().drop("source_ref", "ingested_at")


def load_landed(
    workspace: Workspace,
    source: RawSource,
    append: bool = False,
    tally: Observation | None = None,
) -> DataFrame:
    """Load a source's input table into its raw table."""
    path = get_input_path(workspace.source_dir, source.name)
    return load_raw(
        workspace, source, workspace.landed(source.name), path, append, tally=tally
    )


def load_facility_file(
    spark: SparkSession,
    source_dir: str,
    run: Run | None = None,
    file_name: str = "facilities.csv",
    splittable: bool = False,
    statewide: bool = False,
) -> DataFrame:
    """Load the raw facilities table directly from a CSV file with a header, or a directory of such files.

    Without a ``line_no`` column, later lines and later file names take precedence. Each file is read by a single
    task unless ``splittable`` is set, which requires that no field contains a line break. Files without ``area_id``
    must be loaded ``statewide``, with one area per state.
    """
    path = f"{source_dir}/{file_name}"
    required = FACILITIES.required if statewide else (*FACILITIES.required, "area_id")
    df = FACILITIES.with_areas(
        read_csv(spark, path, required, "line_no", multi_line=not splittable), statewide
    )
    return load_raw(
        Workspace(spark, source_dir, run), FACILITIES, df, path, statewide=statewide
    )


def load_raw_facilities(
    spark: SparkSession, source_dir: str, run: Run | None = None, append: bool = False
) -> DataFrame:
    """Load the facility file into its raw table, keeping the last row per facility."""
    return load_landed(Workspace(spark, source_dir, run), FACILITIES, append)


def load_raw_retail(
    spark: SparkSession, source_dir: str, run: Run | None = None, append: bool = False
) -> DataFrame:
    """Load the retail feed into its raw table, keeping the latest record per key."""
    return load_landed(Workspace(spark, source_dir, run), RETAIL, append)


def load_raw_operations(
    spark: SparkSession, source_dir: str, run: Run | None = None, append: bool = False
) -> DataFrame:
    """Load the generation feed into its raw table, keeping the latest record per key."""
    return load_landed(Workspace(spark, source_dir, run), OPERATIONS, append)
