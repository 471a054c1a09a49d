"""Test the quality and toxicity classifiers, including their accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import frame, make_edge_case_rows, random_text
from wattmart.llm.logistic import SparseRows, fit_logistic, sigmoid
from wattmart.llm.quality import (
    RandomFourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
)
from wattmart.llm.queries import score_quality
from wattmart.llm.text_statistics import STATISTICS, text_statistics
from wattmart.llm.toxicity import fit_toxicity_chain
from wattmart.runtime import create_local_dataframe


def test_text_statistics_match_hand_computed_values():
    empty_stats, stats = text_statistics(pa.array(["", "GO GO!\nlong long\nGO GO!"]))
    ratios = dict(zip(STATISTICS, stats**2, strict=True))
    expected = {
        "upper_case_bytes": 8 / 23,
        "distinct_words": 3 / 6,
        "doubled_words": 1 / 6,
        "short_words": 4 / 6,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)
    assert ratios["repeated_line_bytes"] == pytest.approx(6 / 23)
    assert not empty_stats.any() and not text_statistics(pa.array([""])).any()


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(10, 3))
    features = RandomFourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(size=(3, 20_000))
    )(points)[:, :-1]
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2), abs=0.03
    )


def test_isotonic_regression_pools_adjacent_violators():
    knots, positive_rates = fit_isotonic_curve(
        np.arange(5.0), np.array([2, 1, 0, 3, 2]), np.array([0, 1, 0, 1, 2])
    )
    assert knots.tolist() == [0, 2.5, 4] and positive_rates.tolist() == [0, 0.5, 1]


def test_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(200, 6)) * (rng.random((200, 6)) < 0.4)
    labels = rng.integers(0, 2, 200)
    weights = fit_logistic(
        SparseRows(*dense.nonzero(), dense[dense != 0], dense.shape),
        labels,
        penalty=0.5,
    )
    assert dense.T @ (
        sigmoid(dense @ weights) - labels
    ) + 0.5 * weights == pytest.approx(np.zeros(6), abs=0.1)


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    scored_df = score_quality(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    assert np.mean([row.predicted == row.quality for row in rows]) >= 0.97
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) <= 0.02


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1004, 1), (1004, 0), (1001, 1), (1007, None)], 1.0)],
)
def test_quality_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = frame(spark, make_edge_case_rows())
    model = fit_quality_model(
        docs, create_local_dataframe(spark, labels, "doc_id bigint, quality int")
    )
    assert [row.score for row in model.score(docs).collect()] == [score] * len(
        make_edge_case_rows()
    )
    assert model.score(frame(spark, [])).collect() == []


def test_quality_model_returns_probabilities_for_edge_case_documents(spark):
    # Every third document is synthetic low-quality text.
    rows = [
        (n, random_text(n, 20 + n).replace(" ", " " if n % 3 else " | "), "a")
        for n in range(90)
    ]
    docs = frame(spark, rows + make_edge_case_rows())
    labels = create_local_dataframe(
        spark,
        [(n, int(n % 3 > 0)) for n in range(0, 90, 2)],
        "doc_id bigint, quality int",
    )
    scores = dict(
        fit_quality_model(docs, labels, max_labelled=40).score(docs).collect()
    )
    assert [scores[n] >= 0.5 for n in range(90)] == [n % 3 > 0 for n in range(90)]
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[1001] == scores[1002] and scores[1007] == pytest.approx(scores[1008])


def test_classifier_chain_learns_categories_and_propagates_predictions(spark):
    # The marker words are synthetic placeholders for abusive terms.
    category_labels = [
        (doc_id, int(doc_id % 5 == 0), int(doc_id % 7 == 0)) for doc_id in range(600)
    ]
    rows = [
        (n, f"{random_text(n, 60)} {'Grumbold!' * rude} {'snarfle' * menacing}", "a")
        for n, rude, menacing in category_labels
    ]
    train_labels = [(*row, max(row[1:])) for row in category_labels[:400]] + [
        (1001, 0, 0, 0),
        (1007, 0, 0, 0),
        (1004, None, 1, 1),
    ]
    docs = frame(spark, rows + make_edge_case_rows())
    labels = create_local_dataframe(
        spark, train_labels, "doc_id bigint, rude int, menacing int, toxic int"
    )
    chain = fit_toxicity_chain(
        docs, labels, ["rude", "menacing", "toxic"], max_labelled=350
    )
    actual = [
        (row[0], *(int(probability > 0.5) for probability in row[1:]))
        for row in chain.score(docs).collect()
    ]
    expected = [(*row, max(row[1:])) for row in category_labels] + [
        (row[0], 0, 0, 0) for row in make_edge_case_rows()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert (chain.links[-1][-2:] > 1).all()


def test_heavily_duplicated_toxic_text_does_not_dominate_vocabulary(spark):
    # The marker word is a synthetic placeholder for an abusive term.
    rows = [
        (n, f"{random_text(n, 60)} {'grumbold' * (n % 20 == 0)}", "a")
        for n in range(400)
    ]
    rows += [
        (n, f"{random_text('copied', 400)} snarfle {n}", "a") for n in range(1000, 1200)
    ]
    train_labels = [(n, int(n % 20 == 0 or n >= 1000)) for n, _, _ in rows[100:]]
    labels = create_local_dataframe(spark, train_labels, "doc_id bigint, toxic int")
    scored_df = fit_toxicity_chain(
        frame(spark, rows), labels, ["toxic"], max_words=50
    ).score(frame(spark, rows[:100]))
    assert sorted(row.doc_id for row in scored_df.collect() if row.toxic > 0.5) == [
        0,
        20,
        40,
        60,
        80,
    ]


def test_toxicity_accuracy_on_held_out_documents(spark, sample_dir):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    chain = fit_toxicity_chain(docs, labels.filter("doc_id % 4 > 0"), ["toxic"])
    held_out_labels = dict(
        labels.filter("doc_id % 4 = 0").select("doc_id", "toxic").collect()
    )
    scores = dict(chain.score(docs).select("doc_id", "toxic").collect())
    assert (
        np.mean(
            [
                (scores[doc_id] > 0.5) == toxic
                for doc_id, toxic in held_out_labels.items()
            ]
        )
        >= 0.92
    )


def test_toxicity_chain_handles_empty_input(spark):
    empty_df = frame(spark, [])
    labels = create_local_dataframe(
        spark, [(1, 0, 1)], "doc_id bigint, insult int, toxic int"
    )
    chain = fit_toxicity_chain(empty_df, labels, ["insult", "toxic"])
    assert chain.score(empty_df).collect() == []
    assert tuple(chain.score(frame(spark, [(1, None, None)])).first()) == (1, 0.5, 0.5)
