"""Clean both feeds and upsert them into their staging tables, keeping the highest record number per key.

Inputs can be either landed records with string measures or rows from the typed raw tables.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import all_of, is_true, alias_columns
from wattmart.functions.months import period_start
from wattmart.functions.text import is_state_code, trim_to_null
from wattmart.operators.dedupe import RecordDeduplicator
from wattmart.operators.reshape import union_all
from wattmart.plans import layout
from wattmart.plans.ingest import raw
from wattmart.plans.staging.constraints import (
    operations_constraints,
    retail_constraints,
)
from wattmart.plans.workspace import Run, Workspace
from wattmart.sources import files
from wattmart.sources.inputs import get_input_path
from wattmart.sources.tables import TableSpec

_SMALL_INPUT_BYTES = 32 << 20


@dataclass(frozen=True)
class StagedFeed:
    """Configuration and logic for loading a feed into its staging table.

    ``codes``, ``measures`` and ``labels`` map staging columns to source columns. A record is valid if it has a
    valid month, a two-letter state and no blank codes.
    """

    source: raw.RawSource
    table: TableSpec
    constraints: Callable[[DataFrame], DataFrame]
    codes: Mapping[str, str]
    measures: Mapping[str, str]
    labels: Mapping[str, str] = field(default_factory=dict)
    uppercases_codes: bool = False

    @property
    def input_columns(self) -> list[str]:
        """Return the feed columns required for staging."""
        return [
            "record_no",
            *self.source.table.key,
            *self.labels.values(),
            *self.measures.values(),
        ]

    def landed(self, workspace: Workspace) -> DataFrame:
        """Read the landed feed, repartitioning it before parsing if it is too small for one input split per core."""
        feed_df = self.source.read(workspace)
        if (
            files.get_size_bytes(
                workspace.spark, get_input_path(workspace.source_dir, self.source.name)
            )
            > _SMALL_INPUT_BYTES
        ):
            return feed_df
        return feed_df.repartition(
            workspace.spark.sparkContext.defaultParallelism, "area_id"
        )

    def records(self, feed_df: DataFrame) -> DataFrame:
        """Clean every record, adding an ``is_valid`` flag and a hash of its raw key (``spelling``)."""
        dtypes = dict(feed_df.dtypes)
        cleaned_columns = {"state_code": F.upper(F.trim(self.source.state))}
        for name, column in self.codes.items():
            cleaned_columns[name] = (
                F.upper(F.trim(column)) if self.uppercases_codes else F.trim(column)
            )
        for name, column in self.labels.items():
            cleaned_columns[name] = trim_to_null(column)
        for name, column in self.measures.items():
            cleaned_columns[name] = (
                self.source.parse_number(column)
                if dtypes[column] == "string"
                else column
            )
        raw_key_hash = F.xxhash64(*self.source.table.key)
        return self.validated(feed_df).select(
            "record_no",
            *layout.AREA_MONTH_KEY,
            "is_valid",
            *alias_columns(**cleaned_columns, spelling=raw_key_hash),
        )

    def validated(self, feed_df: DataFrame) -> DataFrame:
        """Add the ``month_date`` and ``is_valid`` columns."""
        conditions = [
            F.isnotnull("month_date"),
            is_state_code(F.trim(self.source.state)),
            *(F.trim(column) != "" for column in self.codes.values()),
        ]
        with_month_df = feed_df.withColumn("month_date", period_start(F.trim("period")))
        return with_month_df.withColumn("is_valid", is_true(all_of(conditions)))

    def valid_records(self, feed_df: DataFrame) -> DataFrame:
        """Return cleaned, valid records, including superseded versions."""
        return self.records(feed_df).filter("is_valid").drop("is_valid", "spelling")

    def candidates(self, workspace: Workspace) -> DataFrame:
        """Union the stored rows with the valid landed records; the result has the same keys as ``preview``."""
        landed_df = self.valid_records(workspace.input(self.source.name))
        return union_all([landed_df, workspace.read(self.table)])

    def preview(self, workspace: Workspace) -> DataFrame:
        """Return the result of upserting the landed feed into the table, without writing it."""
        return self.table.one_per_key(self.candidates(workspace))

    def months_of(self, feed_df: DataFrame) -> list[int]:
        """List the month partitions affected by the valid records."""
        return self.table.parts_of(self.validated(feed_df).filter("is_valid"))

    def merge(
        self,
        workspace: Workspace,
        feed_df: DataFrame,
        batch_label: str = "staging",
        months: Collection[int] | None = None,
    ) -> DataFrame:
        """Upsert records into the table, counting invalid records and key collisions before committing.

        A strict run first checks the table's constraints and rejects records that violate them. Only the affected
        month partitions are rewritten, and their rows are returned.
        """
        label = f"{self.source.name}_{batch_label}"
        if workspace.run.strict:
            workspace.gate(f"{label}_constraints", self.constraints(feed_df))
        table = workspace.table(self.table)
        deduplicator = RecordDeduplicator("record_no")
        if months is None and table.exists():
            months = self.months_of(feed_df)
        return table.upsert(
            self.records(feed_df),
            lambda _: workspace.note(label, deduplicator.counts()),
            deduplicator.winners,
            months,
        )


RETAIL = StagedFeed(
    source=raw.RETAIL,
    table=layout.STAGE_RETAIL,
    constraints=retail_constraints,
    codes={"sector_code": "sectorid"},
    measures={
        "customers": "customers",
        "price_cents_kwh": "price",
        "revenue_musd": "revenue",
        "sales_mkwh": "sales",
    },
    uppercases_codes=True,
)
OPERATIONS = StagedFeed(
    source=raw.OPERATIONS,
    table=layout.STAGE_OPERATIONS,
    constraints=operations_constraints,
    codes={"ops_sector_id": "sectorid", "fuel_code": "fueltypeid"},
    measures={
        "generation_thousand_mwh": "generation",
        "cost": "cost",
        "consumption_for_eg_btu": "consumption_for_eg_btu",
        "total_consumption_btu": "total_consumption_btu",
    },
    labels={"fuel_name": "fueltypedescription", "cost_units": "cost_units"},
)


def stage_landed(workspace: Workspace, feed: StagedFeed) -> DataFrame:
    """Upsert a feed's full input into its staging table and return the table's rows."""
    feed.merge(workspace, feed.landed(workspace))
    return workspace.read(feed.table)


def stage_retail(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Clean the retail records and upsert them into the staging table by area, month and sector."""
    return stage_landed(Workspace(spark, source_dir, run), RETAIL).drop("record_no")


def stage_operations(
    spark: SparkSession, source_dir: str, run: Run | None = None
) -> DataFrame:
    """Clean the generation records and upsert them into the staging table by area, month, sector and fuel."""
    return stage_landed(Workspace(spark, source_dir, run), OPERATIONS).drop("record_no")
