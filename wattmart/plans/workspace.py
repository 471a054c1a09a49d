"""Input and output locations for a job.

A job's output directory contains the warehouse, which is shared by all runs, and one directory per run::

    <output>/warehouse/{raw,stage,mart}/...
    <output>/runs/<run id>/...

Files in a run directory are never overwritten: if a name exists, e.g. after a restart, a numeric suffix is added.
"""

import datetime as dt
import io
import itertools
import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession

from wattmart import __version__
from wattmart.errors import QualityError
from wattmart.functions.columns import timestamp_ntz_literal
from wattmart.operators.checks import enforce_checks
from wattmart.plans.layout import SEEDS, TABLES
from wattmart.runtime import run_concurrently, get_checkpoint_dir
from wattmart.sources import files
from wattmart.sources.inputs import get_input_path, read_raw_input, read_input
from wattmart.sources.snapshots import write_snapshot
from wattmart.sources.tables import Table, TableSpec

log = logging.getLogger(__name__)


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """Configuration for a single job run.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``. ``clock`` is the UTC timestamp
    stored in audit columns. With ``strict``, failed checks stop the job; otherwise they are only recorded.
    """

    output_dir: str | None = None
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    clock: dt.datetime = field(default_factory=_utc_now)
    seed: int = 42
    strict: bool = False


class Workspace:
    """Provides access to the input tables, the warehouse and the run directory.

    ``reports`` holds the small tables saved by ``report``, keyed by name.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, run: Run | None = None
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.run = run or Run()
        self.output_dir = (
            self.run.output_dir
            or f"{get_checkpoint_dir(spark)}/wattmart/{uuid.uuid4().hex}"
        )
        self.warehouse_dir = f"{self.output_dir}/warehouse"
        self.run_dir = f"{self.output_dir}/runs/{self.run.run_id}"
        self.reports: dict[str, pa.Table] = {}

    @property
    def clock(self) -> Column:
        """Return the run timestamp as a literal for audit columns."""
        return timestamp_ntz_literal(self.run.clock)

    def input(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_input(self.spark, self.source_dir, name)

    def landed(self, name: str) -> DataFrame:
        """Read an input table with the schema inferred from its files."""
        return read_raw_input(self.spark, self.source_dir, name)

    def table(self, spec: TableSpec) -> Table:
        """Open a warehouse table; until its first write, it falls back to any seed input from an earlier load."""
        return Table(self.spark, self.warehouse_dir, spec, self._seed(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current contents of a warehouse table."""
        return self.table(spec).read()

    def claim_grain(self, statewide: bool) -> None:
        """Record the warehouse grain (states or service areas), raising ``QualityError`` on a mismatch."""
        grain, conflicting_grain = (
            ("states", "service_areas") if statewide else ("service_areas", "states")
        )
        if files.exists(self.spark, f"{self.output_dir}/grain/{conflicting_grain}"):
            raise QualityError(
                f"the areas of this warehouse are {conflicting_grain}, so a source by {grain} cannot be loaded"
            )
        files.make_directory(self.spark, f"{self.output_dir}/grain/{grain}")

    def tables_named_in(self, query: str) -> dict[str, DataFrame]:
        """Read the warehouse tables referenced by a query's ``{name}`` placeholders."""
        return {
            name: self.read(spec)
            for name, spec in TABLES.items()
            if f"{{{name}}}" in query
        }

    def together(self, *tasks: Callable[[], object]) -> list:
        """Run independent tasks concurrently."""
        return run_concurrently(self.spark, *tasks)

    def once(self, stage: str, task: Callable[[], object]) -> None:
        """Run a stage unless this run has already completed it; an interrupted stage is rerun."""
        marker_path = f"{self.run_dir}/finished/{stage}"
        if files.exists(self.spark, marker_path):
            log.info("run %s has already finished %s", self.run.run_id, stage)
            return
        task()
        files.write_new_file(self.spark, marker_path)

    def save_text(self, name: str, suffix: str, text: str) -> None:
        """Write a small text file to the run directory."""
        files.write_new_file(self.spark, self.new_path(name, suffix), text.encode())

    def note(self, name: str, metadata: Mapping[str, object]) -> None:
        """Log metadata and save it as a JSON file."""
        log.info("%s: %s", name, metadata)
        self.save_text(name, ".json", json.dumps(metadata, indent=2, default=str))

    def save_manifest(self) -> None:
        """Record the configuration and versions needed to reproduce the run."""
        directories = {"source_dir": self.source_dir, "output_dir": self.output_dir}
        versions = {
            "wattmart_version": __version__,
            "spark_version": self.spark.version,
        }
        self.note("manifest", asdict(self.run) | directories | versions)

    def note_row(
        self, name: str, summary_df: DataFrame, **extra_fields: object
    ) -> DataFrame:
        """Save a single-row summary and any extra fields as JSON, and return the materialized summary."""
        table = summary_df.toArrow()
        self.note(name, {**table.to_pylist()[0], **extra_fields})
        return self.spark.createDataFrame(table, summary_df.schema)

    def report(
        self,
        name: str,
        summary_df: DataFrame,
        sort_by: str | Sequence[tuple[str, str]] = (),
    ) -> DataFrame:
        """Save a summary as a single CSV file with a header, sorted by a column or ``(column, direction)`` pairs.

        Rows are collected to the driver and returned, so the row count must be bounded by the schema or the
        date range rather than grow with data volume.
        """
        table, buffer = summary_df.toArrow(), io.BytesIO()
        self.reports[name] = table.sort_by(sort_by) if sort_by else table
        csv.write_csv(self.reports[name], buffer)
        self.save_text(name, ".csv", buffer.getvalue().decode())
        return self.spark.createDataFrame(table, summary_df.schema)

    def gate(self, name: str, checks_df: DataFrame) -> DataFrame:
        """Report data quality check results and, in strict mode, raise on failures."""
        results_df = self.report(name, checks_df)
        if self.run.strict:
            enforce_checks(results_df)
        return results_df

    def listing(self, name: str, df: DataFrame) -> str:
        """Write a DataFrame of any size as a directory of CSV files with headers, and return its path."""
        return write_snapshot(df, self.new_path(name, ".csv"))

    def snapshot(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame of any size as a Parquet snapshot and read it back."""
        return self.spark.read.schema(df.schema).parquet(
            write_snapshot(df, self.new_path(name, ".parquet"))
        )

    def new_path(self, name: str, suffix: str = "") -> str:
        """Return an unused path in the run directory."""
        stems = itertools.chain(
            [name], (f"{name}-{number}" for number in itertools.count(2))
        )
        return next(
            path
            for stem in stems
            if not files.exists(self.spark, path := f"{self.run_dir}/{stem}{suffix}")
        )

    def _seed(self, spec: TableSpec) -> Callable[[], DataFrame] | None:
        seed_name = SEEDS.get(spec.name)
        if seed_name and files.exists(
            self.spark, get_input_path(self.source_dir, seed_name)
        ):
            return partial(self.input, seed_name)
        return None
