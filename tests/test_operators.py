"""Compare the generic operators with brute-force results, forcing the code paths for very large or skewed input."""

import itertools
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import get_query_plan, session_settings, collect_sorted_tuples
from wattmart.errors import MissingColumnsError, QualityError
from wattmart.operators import checks, conform, merge
from wattmart.operators.joins import skew_join
from wattmart.operators.numbering import number_rows, top_k
from wattmart.operators.profiling import dataset_overview, null_rates
from wattmart.operators.quantiles import (
    SUBDIVISIONS,
    group_medians,
    summarize,
    winsorize,
)
from wattmart.operators.revisions import version_history
from wattmart.operators.sampling import capped_sample
from wattmart.operators.scaling import with_z_scores
from wattmart.runtime import create_local_dataframe

KEY_VALUE_SCHEMA = {"key": "string", "value": "double"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("subdivisions", [SUBDIVISIONS, 16])
def test_quantiles_are_exact_across_distributions(spark, subdivisions):
    distributions = {
        "spread": "tan(id)",
        "hot value": "if(id % 3 = 0, 7, sqrt(id) / 20)",
        "few values": "id % 4",
        "narrow": "1e9 + id * 1e-6",
        "sparse": "if(id % 5000 = 0, id, NULL)",
    }
    probabilities = [0, 0.01, 0.25, 0.5, 0.5001, 0.995, 1]
    df = spark.range(60_001, numPartitions=7)
    columns = {name: F.expr(expression) for name, expression in distributions.items()}
    summaries = summarize(
        df, {**columns, "empty": F.lit(None)}, probabilities, subdivisions
    )
    values = df.selectExpr(
        *(f"double({expression})" for expression in distributions.values())
    ).toArrow()
    for name, column in zip(distributions, values.columns):
        assert summaries[name].quantiles == pytest.approx(
            np.quantile(column.drop_null(), probabilities), rel=1e-14, abs=1e-11
        )
    assert (summaries["empty"].n, set(summaries["empty"].quantiles)) == (0, {None})


def test_winsorize_interpolates_bounds_and_preserves_nulls(spark):
    df = create_local_dataframe(
        spark, zip("abcdef", [1, 2, 3, 4, 100, None]), KEY_VALUE_SCHEMA
    )
    clipped_df = winsorize(df, "value", "clipped", 0.25)
    assert collect_sorted_tuples(clipped_df, "key", "clipped") == list(
        zip("abcdef", [2, 2, 3, 4, 4, None])
    )


def test_group_medians_with_skewed_group_sizes(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", f"g{rng.randrange(300)}"]),
            rng.choice([None, 1, rng.random()]),
            i,
        )
        for i in range(2_000)
    ]
    non_null_rows = sorted(row for row in rows if row[1] is not None)
    expected = [
        (key, statistics.median(row[1] for row in group))
        for key, group in itertools.groupby(non_null_rows, lambda row: row[0])
    ]
    assert (
        collect_sorted_tuples(
            group_medians(
                create_local_dataframe(spark, rows, {**KEY_VALUE_SCHEMA, "id": "int"}),
                "key",
                "value",
                "id",
            )
        )
        == expected
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df, row_count = number_rows(
            spark.range(999).selectExpr("id % 3 AS value", "id"),
            ["value", "id"],
            "number",
        )
    assert numbered_df.rdd.getNumPartitions() > 3
    assert [row[2] for row in collect_sorted_tuples(numbered_df)] == list(
        range(1, row_count + 1)
    ) and row_count == 999


def test_top_k_breaks_ties_by_key_and_puts_nulls_last(spark):
    df = create_local_dataframe(
        spark,
        [("d", None), ("c", 2), ("b", 2), ("a", -1), ("e", None)],
        KEY_VALUE_SCHEMA,
    )
    assert collect_sorted_tuples(top_k(df, "value", "key", 4), "rank_no", "key") == [
        (1, "b"),
        (2, "c"),
        (3, "a"),
        (4, "d"),
    ]


@pytest.mark.parametrize(
    ("max_rows_per_key", "max_listed_keys"), [(1_000_000, 10), (50, 10), (50, 1)]
)
def test_version_history_is_unchanged_when_hot_keys_are_split(
    spark, max_rows_per_key, max_listed_keys
):
    rng = random.Random(2)
    versions = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(40)}"]),
            version_no,
            rng.choice("aab"),
            rng.choice([None, 1.0, 2.0]),
        )
        for version_no in range(600)
    ]
    expected = {}
    for key in {row[0] for row in versions}:
        key_versions = [row for row in versions if row[0] == key]
        change_count = sum(
            previous[2] != current[2]
            for previous, current in itertools.pairwise(key_versions)
        )
        expected[key] = (
            len(key_versions),
            change_count,
            key_versions[0][3],
            key_versions[-1][3],
            key_versions[-1][1],
        )

    schema = {"key": "string", "number": "int", "hash": "string", "value": "double"}
    df = create_local_dataframe(
        spark, versions + versions[:1] * 300 + versions[::7], schema
    )
    with session_settings(spark, NO_COALESCE_CONF):
        history_df = version_history(
            df, ["key"], "number", "hash", "value", max_rows_per_key, max_listed_keys
        )
        actual = collect_sorted_tuples(
            history_df,
            "key",
            "n_versions",
            "n_changes",
            "first_value",
            "last_value",
            "last_version",
        )
    assert {row[0]: row[1:] for row in actual} == expected


def test_capped_sample_has_exact_size_regardless_of_partitioning(spark):
    df = spark.range(30_000).selectExpr("id % 10000 * 100 AS key")
    sample = collect_sorted_tuples(capped_sample(df, "key", 2_000, seed=42))
    assert len(set(sample)) == len(sample) == 2_000
    assert sum(key < 500_000 for (key,) in sample) == pytest.approx(1_000, abs=100)
    assert sample == collect_sorted_tuples(
        capped_sample(df.repartition(5), "key", 2_000, seed=42)
    )
    assert sample != collect_sorted_tuples(capped_sample(df, "key", 2_000, seed=43))
    assert capped_sample(df, "key", 10_001, seed=42).count() == 10_000


def test_z_scores_are_null_for_zero_variance(spark):
    df = create_local_dataframe(
        spark, [("a", 1), ("b", 3), ("c", None)], KEY_VALUE_SCHEMA
    ).selectExpr("*", "0.1D AS constant")
    scores_df = with_z_scores(df, {"z": "value", "flat": "constant"})
    assert collect_sorted_tuples(scores_df, "key", "z", "flat") == [
        ("a", -1, None),
        ("b", 1, None),
        ("c", None, None),
    ]


def test_rows_with_values_shifted_across_columns_are_not_duplicates(spark):
    rows = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        (None, None),
    ]
    df = create_local_dataframe(spark, rows, {"left side": "string", "e.g": "string"})
    assert collect_sorted_tuples(dataset_overview(df)) == [(8, 2, 1, 6, 6 / 16)]
    assert collect_sorted_tuples(null_rates(df)) == [
        ("e.g", 3, 3 / 8, 1),
        ("left side", 3, 3 / 8, 2),
    ]


def test_merge_rules(spark):
    stored_df = create_local_dataframe(
        spark, [("kept", 1), ("nulled", 2), ("raised", 3)], KEY_VALUE_SCHEMA
    )
    incoming_df = create_local_dataframe(
        spark, [("nulled", None), ("raised", 30), ("unseen", 4)], KEY_VALUE_SCHEMA
    )

    def collect_values(merged_df):
        return [value for _, value in collect_sorted_tuples(merged_df)]

    assert collect_values(
        merge.upsert(
            merge.upsert(stored_df, incoming_df, ["key"]), incoming_df, ["key"]
        )
    ) == [1, None, 30, 4]
    assert collect_values(
        merge.upsert(
            stored_df, incoming_df, ["key"], merge.coalesce_with_stored("value")
        )
    ) == [1, 2, 30, 4]
    assert collect_values(
        merge.upsert(stored_df, incoming_df, ["key"], only_if=merge.old("value") < 3)
    ) == [1, None, 3, 4]
    assert collect_values(merge.insert_if_absent(stored_df, incoming_df, ["key"])) == [
        1,
        2,
        3,
        4,
    ]


def test_rename_avoids_column_collisions_and_conform_reports_schema_drift(spark):
    df = create_local_dataframe(
        spark,
        [("x", "y", "6.5", "", "z")],
        dict.fromkeys(
            ["sectorName", "sectorname", "Rank No", "a-units", "e.g"], "string"
        ),
    )
    target_schema = {
        "rank_no": "int",
        "sectorname": "string",
        "units": "string",
        "absent": "double",
    }
    renamed_df = conform.rename_to_targets(df, target_schema, {"a_units": "units"})
    assert collect_sorted_tuples(
        conform.conform(conform.empty_strings_to_null(renamed_df), target_schema)
    ) == [(6, "y", None, None)]
    drift = conform.schema_drift(renamed_df, target_schema)
    assert drift == {
        "dropped_columns": ["sectorName_0", "e.g"],
        "null_filled_columns": ["absent"],
    }
    with pytest.raises(MissingColumnsError, match="absent"):
        conform.require_columns(renamed_df, target_schema, "rows")


def test_check_bounds_are_inclusive_and_enforcement_reports_failures(spark):
    df = create_local_dataframe(
        spark, [("a", None), ("a", -1), ("a", 0.5), ("b", 2)], KEY_VALUE_SCHEMA
    )
    expectations = [
        checks.expect_row_count(4, 4),
        checks.expect_null_percent("nulls", "value", 25),
        checks.expect_values_between("negative", ["value"], 0),
        checks.expect_values_between("outside", ["value"], 0, 1),
    ]
    results_df = (
        checks.measure(df, "t", expectations)
        .union(checks.check_unique_keys(df, "t", "repeated", ["key"]))
        .union(checks.surplus_rows(df, "t", "surplus", ["key"]))
        .union(
            checks.check_foreign_keys(
                df, "t", "dangling", {"key": df.filter("key = 'b'")}
            )
        )
        .union(checks.check_within_variation(df, "t", "key", "value"))
    )
    assert {
        row.check_name: (row.observed, row.passed) for row in results_df.collect()
    } == {
        "rows": (4, True),
        "nulls": (25, True),
        "negative": (1, False),
        "outside": (2, False),
        "repeated": (1, False),
        "surplus": (2, False),
        "dangling": (3, False),
        "entities_with_variation": (1, True),
    }
    checks.enforce_checks(results_df.filter("passed"))
    with pytest.raises(QualityError, match=r"t\.dangling \(key\) = 3"):
        checks.enforce_checks(results_df)


def test_skew_join_handles_hot_and_null_keys_separately(spark):
    df = spark.range(100).selectExpr("id", "if(id < 20, null, greatest(id, 60)) AS key")
    joined_df = skew_join(
        df, spark.range(90).selectExpr("id AS key", "-id AS value"), "key", hot_rows=10
    )
    assert collect_sorted_tuples(joined_df, "id", "value") == [
        (n, -max(n, 60) if 20 <= n < 90 else None) for n in range(100)
    ]
    assert "Union" in get_query_plan(joined_df)


def test_dimension_lookup_fails_on_null_surrogate_key(spark):
    dimension_df = create_local_dataframe(
        spark, [(0, 7), (1, None)], "id bigint, sk bigint"
    )
    assert collect_sorted_tuples(
        merge.resolve_keys(spark.range(0, 3, 2), dimension_df, "id", "sk")
    ) == [(7,)]
    with pytest.raises(Exception, match="has no sk"):
        merge.resolve_keys(spark.range(2), dimension_df, "id", "sk").collect()
