"""Multi-label toxicity classification with a classifier chain (Read et al. 2011).

Each category has a logistic regression on word features and the predicted probabilities of the preceding categories.
Training uses out-of-fold probabilities, so that later classifiers learn how reliable the earlier ones are on unseen
texts.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.functions.columns import sum_of
from wattmart.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from wattmart.llm.documents import labelled_sample
from wattmart.llm.logistic import SparseRows, fit_logistic, sigmoid
from wattmart.llm.texts import (
    apply_text_udf,
    split_normalized_words,
    shingle_hashes,
    slice_text_batches,
    word_hashes,
)
from wattmart.operators.dedupe import deduplicate_by_key
from wattmart.operators.sampling import assign_fold
from wattmart.runtime import checkpoint_dataframe

# Minimum likelihood-ratio statistic for selecting a word as a feature (p = 0.001).
_MIN_EVIDENCE = 10.8
_FAMILY_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain with one weight vector per category, over the ``vocabulary``, intercept and earlier categories."""

    categories: tuple[str, ...]
    vocabulary: list[str]
    links: list[np.ndarray]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and one probability per category, predicted from its full text.

        Null text is treated as empty and scored from the intercepts. Rows are scored independently, even if their ids
        are null or duplicated. Empty input returns no rows.
        """

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            features = _word_features(texts, self.vocabulary).with_column(
                np.ones(len(texts))
            )
            probabilities = []
            for weights in self.links:
                probabilities.append(sigmoid(features.times(weights)))
                features = features.with_column(probabilities[-1])
            return pa.array(list(np.column_stack(probabilities)))

        scored = docs.select(
            "doc_id",
            apply_text_udf(predict_probabilities, F.col("text"), "array<double>").alias(
                "found"
            ),
        )
        return scored.select(
            "doc_id",
            *[
                scored.found[index].alias(name)
                for index, name in enumerate(self.categories)
            ],
        )


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    n_folds: int = 5,
    max_words: int = 1024,
    penalty: float = 0.01,
    max_labelled: int = 40_000,
    seed: int = 42,
) -> ToxicityChain:
    """Fit a chain to the 0/1 ``categories`` columns of ``labels``, in order, on at most ``max_labelled`` documents.

    Spark counts the sample's words and selects the ``max_words`` most predictive of any category. Only their
    frequencies are collected, which limits the word feature matrix to ``max_labelled`` by ``max_words``. Exact and
    near duplicates are removed; otherwise words from one heavily duplicated toxic text would displace truly toxic ones.

    Label rows containing a null are ignored, and duplicate labels for an id resolve to the maximum. With no labelled
    documents, every probability is 0.5.
    """
    if n_folds < 2 or not categories:
        raise ValueError("a chain needs at least two folds and one category")
    sample = labelled_sample(docs, labels, categories, max_labelled, seed)
    sample = sample.withColumn(
        "family", apply_text_udf(_min_hashes, F.col("text"), "long")
    )
    sample = deduplicate_by_key(sample, ["family", "labels"], "doc_id", "text")
    sample = checkpoint_dataframe(
        sample.withColumn("fold", assign_fold("family", n_folds, seed))
    )
    vocabulary = _select_vocabulary(sample, len(categories), max_words)
    features, targets, row_folds = _collect_features(
        sample, vocabulary, len(categories)
    )

    def fit_classifier(target: np.ndarray, row_mask: np.ndarray) -> np.ndarray:
        column_mask = np.ones(features.shape[1], bool)
        scores = _likelihood_ratio_scores(
            features.restricted(row_mask, column_mask), target[row_mask]
        )
        column_mask[: len(vocabulary)] = scores[: len(vocabulary)] >= _MIN_EVIDENCE
        return fit_logistic(
            features.restricted(row_mask, column_mask), target[row_mask], penalty
        )

    chain_weights = []
    for target in targets.T:
        chain_weights.append(fit_classifier(target, np.ones(len(target), bool)))
        if len(chain_weights) < len(categories):
            logits = np.stack(
                [
                    features.times(fit_classifier(target, row_folds != fold))
                    for fold in range(n_folds)
                ]
            )
            features = features.with_column(
                sigmoid(logits[row_folds, np.arange(len(target))])
            )
    return ToxicityChain(tuple(categories), vocabulary, chain_weights)


def _min_hashes(texts: pa.Array) -> pa.Array:
    """Return the MinHash of each text's shingles, which near duplicates are likely to share."""
    words = split_normalized_words(texts)
    by_text = np.split(word_hashes(words.values), words.offsets[1:-1])
    minima = [
        shingle_hashes(hashes, min(len(hashes), _FAMILY_SHINGLE_WORDS)).min(
            initial=2**64 - 1
        )
        for hashes in by_text
    ]
    return pa.array(np.array(minima, np.uint64).view(np.int64))


def _word_features(texts: pa.Array, vocabulary: list[str]) -> SparseRows:
    """Return the square root of each term frequency, taken as a percentage so that text length alone has no effect."""
    words = split_normalized_words(texts)
    word_ids = (
        pc.index_in(words.values, pa.array(vocabulary, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    pairs, counts = np.unique(
        (offsets_to_segment_ids(words.offsets) << 32 | word_ids)[word_ids >= 0],
        return_counts=True,
    )
    row_ids = pairs >> 32
    values = np.sqrt(100 * counts / np.diff(words.offsets)[row_ids])
    return SparseRows(
        row_ids, pairs & 0xFFFFFFFF, values, (len(texts), len(vocabulary))
    )


def _select_vocabulary(
    sample: DataFrame, n_categories: int, max_words: int
) -> list[str]:
    """Select up to ``max_words`` words most positively associated with any category, ranked by likelihood ratio."""
    hit_cols = [f"hits_{index}" for index in range(n_categories)]

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 4 << 20):
            vocabulary, row_ids, word_ids, _ = split_normalized_words(
                batch["text"]
            ).counted()
            targets = batch["labels"].flatten().to_numpy().reshape(-1, n_categories)
            hit_counts = [
                np.bincount(word_ids, target[row_ids]).astype(float)
                for target in targets.T
            ]
            yield pa.record_batch(
                [vocabulary, np.bincount(word_ids), *hit_counts],
                ["word", "texts", *hit_cols],
            )

    counts = sample.mapInArrow(
        count_words,
        ", ".join(
            ["word string", "texts long", *[f"{name} double" for name in hit_cols]]
        ),
    )
    counts = counts.groupBy("word").agg(
        *[F.sum(name).alias(name) for name in ["texts", *hit_cols]]
    )
    rates = sample.agg(
        *[F.avg(F.col("labels")[index]) for index in range(n_categories)]
    ).first()

    def score_word(hits: Column, rate: float | None) -> Column:
        if not rate or rate == 1:
            return F.lit(0.0)
        texts = F.col("texts")
        cells = [(hits, texts * rate), (texts - hits, texts * (1 - rate))]
        return F.when(
            hits > texts * rate,
            sum_of(
                F.zeroifnull(2 * observed * F.log(observed / expected))
                for observed, expected in cells
            ),
        )

    max_score = F.greatest(
        F.lit(0.0),
        *[
            score_word(F.col(name), rate)
            for name, rate in zip(hit_cols, rates, strict=True)
        ],
    )
    ranked = (
        counts.filter(max_score > 0).orderBy(max_score.desc(), "word").limit(max_words)
    )
    return [row.word for row in ranked.select("word").collect()]


def _likelihood_ratio_scores(features: SparseRows, target: np.ndarray) -> np.ndarray:
    """Return each feature's likelihood-ratio statistic, comparing the positive rate of its rows with the base rate."""
    doc_counts = np.bincount(features.columns, minlength=features.shape[1])
    hits = np.bincount(features.columns, target[features.rows], features.shape[1])
    rate = target.sum() / max(len(target), 1)
    observed = np.stack([hits, doc_counts - hits])
    expected = np.stack([doc_counts * rate, doc_counts * (1 - rate)])
    return 2 * (
        observed * np.log(observed.clip(min=1e-9) / expected.clip(min=1e-9))
    ).sum(axis=0)


def _collect_features(
    sample: DataFrame, vocabulary: list[str], n_categories: int
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Collect the sample's word features (plus an intercept), labels and folds to the driver, sorted by ``doc_id``."""

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            batch_features = _word_features(batch["text"], vocabulary)
            offsets = lengths_to_offsets(
                np.bincount(batch_features.rows, minlength=len(batch))
            )
            arrays = [
                pa.ListArray.from_arrays(
                    offsets, batch_features.columns.astype(np.int32)
                )
            ]
            arrays.append(
                pa.ListArray.from_arrays(
                    offsets, batch_features.values.astype(np.float32)
                )
            )
            names = ["doc_id", "labels", "fold"]
            yield pa.record_batch(
                [*batch.select(names).columns, *arrays], [*names, "words", "shares"]
            )

    schema = "doc_id long, labels array<int>, fold int, words array<int>, shares array<float>"
    table = (
        sample.mapInArrow(extract_features, schema)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("fold", "ascending")])
    )
    word_ids, values, labels = (
        pc.list_flatten(table[name]).to_numpy()
        for name in ("words", "shares", "labels")
    )
    row_ids = offsets_to_segment_ids(
        lengths_to_offsets(pc.list_value_length(table["words"]).to_numpy())
    )
    features = SparseRows(
        row_ids, word_ids, values, (len(table), len(vocabulary))
    ).with_column(np.ones(len(table)))
    return (
        features,
        labels.reshape(-1, n_categories).astype(float),
        table["fold"].to_numpy(),
    )
