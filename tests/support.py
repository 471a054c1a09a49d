"""Test helpers for writing small input tables and comparing results."""

import csv
import io
import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from wattmart import crosscheck
from wattmart.jobs import JOBS
from wattmart.schema import to_arrow_schema
from wattmart.sources.inputs import INPUT_SCHEMAS


def write_rows(path, table_name, rows):
    """Write a list of dicts to Parquet using an input table's schema. Omitted columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name])), path
    )


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_rows(Path(folder, f"{name}.parquet"), name, tables.get(name, []))
    return str(folder)


def expected_rows(query_name, folder):
    """Run a cross-check query in DuckDB against the tables in ``folder`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = connection.execute(crosscheck.build_statement(query_name))
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def rows_of(df):
    return [row.asDict() for row in df.collect()]


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def rows_read(spark, action):
    """Run an action and return the number of input records read by its tasks."""
    jvm_context = spark.sparkContext._jsc.sc()

    def iter_stage_input_counts():
        jvm_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            jvm_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            stage = stages.next()
            yield stage.stageId(), stage.inputRecords()

    # Stages are listed newest first.
    last_stage_id, _ = next(iter_stage_input_counts(), (-1, 0))
    action()
    return sum(
        count
        for stage_id, count in iter_stage_input_counts()
        if stage_id > last_stage_id
    )


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def jobs_run_ahead(request, spark, folder):
    """Submit jobs to a thread pool and yield futures for their rows, keyed by job name.

    Job names come from the ``name`` parameter of the module's selected tests. Spark scheduling overhead dominates
    on tables this small, so running the jobs concurrently saves minutes.
    """
    job_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            name: pool.submit(lambda job: rows_of(job(spark, folder)), JOBS[name])
            for name in job_names
        }
    finally:
        pool.shutdown(cancel_futures=True)


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, df.select(*(columns or df.columns)).collect()), key=_sort_key
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of dicts match in any order; floats may differ by ``tolerance``, relative or absolute."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    assert sorted(actual[0]) == sorted(
        expected[0]
    ), f"columns differ: {set(actual[0]) ^ set(expected[0])}"
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    sort_columns = sorted(expected[0], key=lambda name: (name in float_columns, name))

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: _sort_key(row[name] for name in sort_columns)
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in sort_columns
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def read_run_json(run, name):
    return json.loads(
        Path(run.output_dir, "runs", run.run_id, f"{name}.json").read_text()
    )


def read_run_csv(run, name):
    """Read a run's CSV output: a single file for a report, or a directory of part files for a listing."""
    path = Path(run.output_dir, "runs", run.run_id, f"{name}.csv")
    parts = sorted(path.glob("part-*")) if path.is_dir() else [path]
    return [
        row
        for part in parts
        for row in csv.DictReader(part.read_text().splitlines(keepends=True))
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected and type(actual) is type(expected)


def _sort_key(values):
    return [
        (0, 0) if value is None else (1, 0) if value != value else (2, value)
        for value in values
    ]
