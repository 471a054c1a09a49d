"""Score documents by their likelihood under a subword unigram language model.

The probability of a text is the sum, over all its segmentations into subwords, of the product of the subword
probabilities. Subwords never cross word boundaries, so the sum factors into one lattice per word, and each distinct
word in the corpus is scored once. The vocabulary is pretrained; its scores can be adapted to the training documents by
expectation maximisation (EM).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.functions.columns import sum_or_zero
from wattmart.llm.distributed import (
    checkpoint_and_release_shuffles,
    sum_over_partitions,
)
from wattmart.llm.documents import select_id_and_text, deduplicate_by_id
from wattmart.llm.lattice import END, Lattice, Vocabulary
from wattmart.llm.texts import WordCounts, split_words, slice_text_batches
from wattmart.runtime import checkpoint_dataframe

# Per-token metrics, summed by document. In the token table, the empty string is the end-of-document token.
_MEASURES = ("n_tokens", "n_known", "base_score", "score")
_TEXT_BYTES, _LATTICE_BYTES = 4 << 20, 1 << 16
_MAX_COMMON_WORD_BYTES = 256


def score_likelihood(
    docs: DataFrame,
    vocabulary: Vocabulary,
    training: Column,
    em_steps: int = 2,
    common_words: int = 200_000,
) -> DataFrame:
    """Score the full text of every document, training on those that match the ``training`` condition.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-document token.
    Returns one row per document: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (baseline log10 probability from add-one smoothed whole-token counts) and ``score`` (log10
    probability under the subword model after ``em_steps`` EM steps; 0 uses the vocabulary's original scores).

    Scores for the ``common_words`` most frequent words are broadcast to avoid hot join keys; all other words get their
    scores through a shuffle join. Null text is treated as empty and has only the end token. Without training documents
    the base score is 0 and the vocabulary is unchanged. Rows with a null id are dropped, and duplicate ids keep the
    row with the greatest text. Empty input returns no rows.
    """
    docs = deduplicate_by_id(
        select_id_and_text(docs, F.coalesce(training, F.lit(False)).alias("training"))
    )
    partial_counts = docs.select("text", "training").mapInArrow(
        _count_tokens, "text string, uses long, trained long"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("uses", "trained")]
    tokens = checkpoint_and_release_shuffles(
        partial_counts.groupBy("text").agg(*sum_exprs)
    )
    train_counts = tokens.filter(tokens.trained > 0).select("text", "trained")
    total_tokens, distinct_tokens = train_counts.agg(
        sum_or_zero("trained"), F.count("*")
    ).first()
    for _ in range(em_steps):
        vocabulary = _run_em_step(vocabulary, train_counts)

    token_scores = checkpoint_dataframe(_with_scores(tokens, vocabulary)).withColumns(
        {
            "n_tokens": F.lit(1.0),
            "n_known": (F.col("trained") > 0).cast("double"),
            "base_score": F.log10(
                (F.col("trained") + 1) / (total_tokens + distinct_tokens + 1)
            ),
        }
    )
    return _aggregate_by_document(
        docs.select("doc_id", "text"), token_scores, common_words
    ).select(
        "doc_id",
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _token_counts_per_text(texts: pa.Array) -> WordCounts:
    word_counts = split_words(pc.ascii_lower(texts)).counted()
    end_counts = np.ones(len(texts), np.int64)
    return WordCounts(
        pa.concat_arrays([word_counts.vocabulary.cast(pa.string()), pa.array([""])]),
        np.append(word_counts.texts, np.arange(len(texts))),
        np.append(word_counts.words, end_counts * len(word_counts.vocabulary)),
        np.append(word_counts.counts, end_counts),
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in slice_text_batches(batches, _TEXT_BYTES):
        vocabulary, rows, token_ids, counts = _token_counts_per_text(chunk["text"])
        is_training = chunk["training"].to_numpy(zero_copy_only=False)[rows]
        total_counts, train_counts = (
            np.bincount(token_ids, weights).astype(np.int64)
            for weights in (counts, counts * is_training)
        )
        yield pa.record_batch(
            {"text": vocabulary, "uses": total_counts, "trained": train_counts}
        )


def _run_em_step(vocabulary: Vocabulary, train_counts: DataFrame) -> Vocabulary:
    """Run one EM step, using the previous probabilities as a prior that averages one pseudocount per subword."""
    vocab_size = len(vocabulary.log_probabilities)

    def compute_expected_counts(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(vocab_size)
        for chunk in slice_text_batches([batch], _LATTICE_BYTES):
            frequencies = chunk["trained"].to_numpy()
            is_word = pc.binary_length(chunk["text"]).to_numpy() > 0
            counts += Lattice(chunk["text"], vocabulary).expected_counts(
                frequencies * is_word
            )
            counts[END] += frequencies[~is_word].sum()
        return counts

    counts = sum_over_partitions(
        train_counts, compute_expected_counts, (vocab_size,)
    ) + vocab_size * np.exp(vocabulary.log_probabilities)
    return replace(
        vocabulary, log_probabilities=np.log((counts / counts.sum()).clip(min=1e-300))
    )


def _with_scores(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_text_batches(batches, _LATTICE_BYTES):
            is_word = pc.binary_length(chunk["text"]).to_numpy() > 0
            word_log_probs = Lattice(chunk["text"], vocabulary).log_likelihoods()
            log_probs = np.where(
                is_word, word_log_probs, vocabulary.log_probabilities[END]
            )
            yield chunk.append_column("score", pa.array(log_probs / math.log(10)))

    return tokens.mapInArrow(
        score_batches, "text string, uses long, trained long, score double"
    )


def _aggregate_by_document(
    docs: DataFrame, token_scores: DataFrame, common_words: int
) -> DataFrame:
    short_tokens = token_scores.filter(F.octet_length("text") <= _MAX_COMMON_WORD_BYTES)
    common_tokens = short_tokens.filter(
        F.col("uses") > _common_token_threshold(short_tokens, common_words)
    ).select("text", *_MEASURES)
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(common_tokens.toArrow())

    def preaggregate_common_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """For each document, emit one row of partial sums over its common tokens and one row per rare token."""
        lookup = broadcast_scores.value
        measures = [lookup[name].to_numpy() for name in _MEASURES]
        column_names = ["doc_id", "text", "times", "sums"]
        sums_type = pa.list_(pa.float64())
        for chunk in slice_text_batches(batches, _TEXT_BYTES):
            vocabulary, rows, token_ids, counts = _token_counts_per_text(chunk["text"])
            lookup_idx = (
                pc.index_in(vocabulary, lookup["text"])
                .fill_null(-1)
                .to_numpy()[token_ids]
            )
            common, rare = np.flatnonzero(lookup_idx >= 0), np.flatnonzero(
                lookup_idx < 0
            )
            sums = [
                np.bincount(
                    rows[common],
                    counts[common] * measure[lookup_idx[common]],
                    len(chunk),
                )
                for measure in measures
            ]
            # Placeholder join keys: they never match, as tokens contain no spaces, and vary by document to avoid skew.
            join_keys = pc.binary_join_element_wise(
                "", chunk["doc_id"].cast(pa.string()), " "
            )
            sums_array = pa.array(np.column_stack(sums).tolist(), sums_type)
            yield pa.record_batch(
                [
                    chunk["doc_id"],
                    join_keys,
                    np.zeros(len(chunk), np.int64),
                    sums_array,
                ],
                column_names,
            )
            rare_columns = [
                chunk["doc_id"].take(rows[rare]),
                vocabulary.take(token_ids[rare]),
                counts[rare],
            ]
            yield pa.record_batch(
                [*rare_columns, pa.nulls(len(rare), sums_type)], column_names
            )

    partials = docs.mapInArrow(
        preaggregate_common_tokens,
        "doc_id long, text string, times long, sums array<double>",
    )
    sum_exprs = [
        F.sum(F.coalesce(F.col("sums")[i], F.col("times") * F.col(name))).alias(name)
        for i, name in enumerate(_MEASURES)
    ]
    return (
        partials.join(token_scores.select("text", *_MEASURES), "text", "left")
        .groupBy("doc_id")
        .agg(*sum_exprs)
    )


def _common_token_threshold(tokens: DataFrame, common_words: int) -> int:
    """Return the lowest frequency that at most ``common_words`` tokens exceed."""
    histogram = (
        tokens.groupBy("uses")
        .count()
        .orderBy(F.desc("uses"))
        .limit(common_words + 1)
        .toArrow()
    )
    excluded_frequencies = histogram["uses"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > common_words
    ]
    return int(excluded_frequencies.max(initial=0))
