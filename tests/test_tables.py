"""Tests for warehouse tables and snapshots: atomic writes, incremental updates and lossless round trips."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import get_query_plan, collect_sorted_tuples
from wattmart.errors import MissingColumnsError, QualityError
from wattmart.operators.dedupe import keep_max_version
from wattmart.runtime import create_local_dataframe
from wattmart.sources import snapshots, tables
from wattmart.sources.stored_queries import run_scalar_query

SPEC = tables.TableSpec(
    "stage/things",
    {"key": "string", "version": "int"},
    ("key",),
    keep_max_version("version"),
)
PARTITIONED_SPEC = replace(SPEC, partitioning=lambda: F.length("key"))


def things(spark, *rows):
    return create_local_dataframe(spark, rows, SPEC.columns)


def test_failed_or_rejected_write_leaves_table_unchanged(spark, tmp_path):
    table = tables.Table(spark, str(tmp_path), SPEC)
    table.replace(things(spark, ("a", 1)))

    def fail_validation(_):
        raise QualityError("refused")

    with pytest.raises(QualityError):
        table.replace(things(spark, ("b", 2)), before_publishing=fail_validation)
    with pytest.raises(Exception, match="lost midway"):
        table.replace(
            spark.range(8).selectExpr(
                "if(id = 7, raise_error('lost midway'), 'c') AS key", "3 AS version"
            )
        )
    with pytest.raises(MissingColumnsError):
        table.replace(things(spark).drop("version"))
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_write_with_duplicate_keys_is_rejected(spark, tmp_path):
    table = tables.Table(spark, str(tmp_path), SPEC)
    table.replace(things(spark, ("a", 1)))
    with pytest.raises(QualityError, match="double a key"):
        table.replace(things(spark, ("b", 1), ("b", 2)))
    with pytest.raises(ValueError, match="double a key"):
        table.append(things(spark, ("a", 2)))
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_append_preserves_seed_rows_and_replace_keeps_earlier_reads_valid(
    spark, tmp_path
):
    unkeyed_spec = replace(SPEC, key=())
    table = tables.Table(
        spark,
        str(tmp_path),
        unkeyed_spec,
        seed=lambda: things(spark, ("seed", 0)).drop("version"),
    )
    table.append(things(spark, ("a", 1)))
    previous_df = table.read()
    table.replace(things(spark, ("b", 2)))
    assert collect_sorted_tuples(previous_df) == [("a", 1), ("seed", None)]
    assert collect_sorted_tuples(table.read()) == [("b", 2)]
    assert collect_sorted_tuples(
        spark.read.parquet(*table.unused_folders())
    ) == collect_sorted_tuples(previous_df)


def test_upsert_keeps_latest_version_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    table = tables.Table(
        spark,
        str(tmp_path),
        PARTITIONED_SPEC,
        seed=lambda: things(spark, ("seed", 0), (None, 0)),
    )
    table.upsert(things(spark, ("a", 5), ("b", 1), ("cc", 1)))
    unaffected_files = set(table.read([0, 2, 4]).inputFiles())
    for batch in [[("a", 4), ("b", 2)], [("b", 2)], []]:
        table.upsert(things(spark, *batch))
    assert collect_sorted_tuples(table.read()) == [
        (None, 0),
        ("a", 5),
        ("b", 2),
        ("cc", 1),
        ("seed", 0),
    ]
    assert len(unaffected_files) == 3 and unaffected_files < set(
        table.read().inputFiles()
    )
    assert "Exchange" not in get_query_plan(table.read())
    assert not any(
        unused_dir in file
        for unused_dir in table.unused_folders()
        for file in table.read().inputFiles()
    )


def test_partition_overwrite_can_empty_targets_but_rejects_rows_outside_them(
    spark, tmp_path
):
    table = tables.Table(
        spark,
        str(tmp_path),
        PARTITIONED_SPEC,
        seed=lambda: things(spark, ("a", 1), ("bb", 1), ("ccc", 1)),
    )
    table.replace(things(spark, ("d", 2)), parts=[1, 2])
    with pytest.raises(QualityError, match="outside"):
        table.replace(things(spark, ("ccc", 2)), parts=[1])
    assert collect_sorted_tuples(table.read()) == [("ccc", 1), ("d", 2)]


def test_draft_is_not_visible_until_published(spark, tmp_path):
    table = tables.Table(spark, str(tmp_path), SPEC)
    draft = table.draft(things(spark, ("a", 1)))
    assert not table.exists() and table.read().isEmpty()
    table.publish(draft)
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


@pytest.mark.parametrize("file_format", snapshots.FORMATS)
def test_snapshot_round_trip_preserves_text(spark, tmp_path, file_format):
    texts = [
        *EDGE_CASE_TEXTS,
        "#hash",
        '""',
        '\\"',
        "NaN",
        "\0",
        " \r",
        "\N{ZERO WIDTH NO-BREAK SPACE}x",
        "long," * 9_000,
    ]
    path = snapshots.write_snapshot(
        things(spark, *((text, 1) for text in texts)),
        f"{tmp_path}/things.{file_format}",
    )
    restored_df = snapshots.read_snapshot(spark, path, SPEC.columns)
    assert collect_sorted_tuples(restored_df) == collect_sorted_tuples(
        things(spark, *((text or None, 1) for text in texts))
    )


def test_incomplete_snapshot_is_skipped(spark, tmp_path):
    assert snapshots.find_snapshot(spark, str(tmp_path), "things") is None
    Path(tmp_path, "things.parquet", "_temporary").mkdir(parents=True)
    path = snapshots.write_snapshot(things(spark, ("a", 1)), f"{tmp_path}/things.json")
    assert snapshots.find_snapshot(spark, str(tmp_path), "things") == path


def test_query_parameters_are_bound_as_literals(spark):
    sql_injection = "x' OR '1' = '1"
    dfs_by_name = {
        "things": things(
            spark, ("a", 1), (sql_injection, 2), ("${spark.master} {x} :key\\", 3)
        )
    }
    query = "SELECT version FROM {things} WHERE key = :key"
    for key, version in [
        *collect_sorted_tuples(dfs_by_name["things"]),
        ("absent", None),
    ]:
        assert run_scalar_query(spark, query, dfs_by_name, {"key": key}) == version


def test_braces_other_than_table_placeholders_are_preserved(spark):
    query = "SELECT concat(key, '{other}}{') FROM {things} WHERE key RLIKE '^[A-Z]{2}$'"
    assert (
        run_scalar_query(spark, query, {"things": things(spark, ("QAX", 1), ("QA", 1))})
        == "QA{other}}{"
    )
    assert run_scalar_query(spark, "SELECT '{2}'", {}) == "{2}"
