"""Tests for gradient boosting against hand-computed predictions."""

from dataclasses import replace

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tests.support import collect_sorted_tuples
from wattmart.operators.boosting import Booster
from wattmart.operators.encoding import FeatureSpec

DESIGN = FeatureSpec(key="id", label="target", numeric=["x"], categorical=["kind"])
BOOSTER = Booster("stumps", depth=1, indicators=True)


def make_labelled_df(spark, target_expr, count=200):
    df = spark.range(count, numPartitions=1).selectExpr(
        "id", "double(id % 2) AS x", "string(id % 4 < 2) AS kind"
    )
    return df.withColumn("target", F.expr(target_expr))


@pytest.mark.parametrize("later_rounds", [0, 1, 16])
def test_each_round_shrinks_residual_by_learning_rate(spark, later_rounds):
    # The first stump fits the large effect of x, leaving the small effect of kind as the residual for later rounds.
    df = make_labelled_df(spark, "100 * x + if(kind = 'true', 1, -1)")
    model = replace(BOOSTER, rounds=1 + later_rounds).fit(df, DESIGN, seed=1)
    kind_effect = 1 - 0.95**later_rounds
    scores = [
        score
        for _, score in collect_sorted_tuples(
            model.score(df.filter("id < 4")), "id", "score"
        )
    ]
    assert model.n_trees == 1 + later_rounds
    assert scores == pytest.approx(
        [kind_effect, 100 + kind_effect, -kind_effect, 100 - kind_effect]
    )


def test_selects_best_round_on_validation_split_and_refits_on_all_rows(spark):
    booster = replace(BOOSTER, validation_parts=5, rounds=4)
    assert (
        booster.fit(
            make_labelled_df(spark, "100 * x + if(kind = 'true', 1, -1)"),
            DESIGN,
            seed=1,
        ).n_trees
        == 4
    )

    df = make_labelled_df(spark, "double(id)").withColumns(
        {"x": F.lit(0.0), "kind": F.lit("any")}
    )
    assert booster.fit(df, DESIGN, seed=1).score(df).first().score == pytest.approx(
        99.5
    )
    assert booster.fit(make_labelled_df(spark, "x"), DESIGN, seed=1).n_trees == 1


def test_small_training_set_uses_single_partition(spark, monkeypatch):
    partition_counts = []
    original_fit = GBTRegressor.fit

    def spy_fit(estimator, train_df):
        partition_counts.append(train_df.rdd.getNumPartitions())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    df = make_labelled_df(spark, "x", 30_000).repartition(4)
    model = replace(BOOSTER, indicators=False, rounds=1).fit(df, DESIGN, seed=1)
    assert partition_counts == [1]
    assert collect_sorted_tuples(model.score(df.filter("id < 2")), "id", "score") == [
        (0, 0),
        (1, 1),
    ]


@pytest.mark.parametrize(("count", "indicators"), [(1, True), (2, False)])
def test_fits_on_one_or_two_rows(spark, count, indicators):
    df = make_labelled_df(spark, "2d", count)
    booster = replace(BOOSTER, indicators=indicators, validation_parts=5, rounds=2)
    assert (
        collect_sorted_tuples(booster.fit(df, DESIGN, seed=1).score(df), "score")
        == [(2,)] * count
    )
