"""Test likelihoods against a brute-force enumeration of all segmentations."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    frame,
    make_edge_case_rows,
    random_text,
    texts_by_id,
    tokenize,
)
from wattmart.llm.lattice import Lattice, Vocabulary
from wattmart.llm.likelihood import score_likelihood
from wattmart.llm.tokenizing import tokenizer_path

SCORES = {
    b"": -2,
    b" ": -1,
    b"a": -2,
    b"b": -2.5,
    b" b": -2,
    b"ba": -1.5,
    b" ba": -3,
    b"aba": -2,
    b"xx": -1,
    b"z": -9,
}
SCORES_WITH_FALLBACK = (
    dict.fromkeys([b"", *(bytes([code]) for code in range(256))], -9) | SCORES
)
PROBABILITIES = {
    piece: math.exp(score) / sum(map(math.exp, SCORES_WITH_FALLBACK.values()))
    for piece, score in SCORES_WITH_FALLBACK.items()
}


def segmentations(data):
    if not data:
        yield []
    for length in range(1, len(data) + 1):
        if data[:length] in PROBABILITIES:
            yield from ([data[:length], *rest] for rest in segmentations(data[length:]))


def reference_log10_likelihood(text):
    """Compute the log10 likelihood by running the forward algorithm over the whole text, byte by byte."""
    data = "".join(f" {word}" for word in tokenize(text)).encode()
    log_forward = [0.0]
    for end in range(1, len(data) + 1):
        pieces = [
            data[start:end]
            for start in range(max(end - 3, 0), end)
            if data[start:end] in PROBABILITIES
        ]
        scaled_probability = sum(
            10 ** (log_forward[-len(piece)] - log_forward[-1]) * PROBABILITIES[piece]
            for piece in pieces
        )
        log_forward.append(log_forward[-1] + math.log10(scaled_probability))
    return log_forward[-1] + math.log10(PROBABILITIES[b""])


def test_lattice_sums_over_all_segmentations():
    frequencies = {"bababa": 2, "a": 1, "é": 3, "xxxxxab": 1}
    likelihoods = []
    piece_counts = Counter()
    for word, frequency in frequencies.items():
        paths = [
            (path, math.prod(map(PROBABILITIES.get, path)))
            for path in segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            for piece in path:
                piece_counts[piece] += frequency * probability / likelihoods[-1]
    lattice = Lattice(pa.array(list(frequencies)), Vocabulary.of(SCORES))
    assert lattice.log_likelihoods() == pytest.approx(np.log(likelihoods))
    expected = [piece_counts[piece] for piece in PROBABILITIES]
    assert lattice.expected_counts(
        np.array(list(frequencies.values()))
    ) == pytest.approx(expected)


def test_scores_edge_case_documents_with_common_and_rare_words(spark):
    rows = make_edge_case_rows() + [
        (doc_id, random_text(doc_id, 30).title(), "a") for doc_id in range(20)
    ]
    tokens_by_id = {
        doc_id: [*tokenize(text), None] for doc_id, text in texts_by_id(rows).items()
    }
    counts = Counter(
        token
        for doc_id, doc_tokens in tokens_by_id.items()
        if doc_id % 2
        for token in doc_tokens
    )
    scored_df = score_likelihood(
        frame(spark, rows),
        Vocabulary.of(SCORES),
        F.col("doc_id") % 2 != 0,
        0,
        common_words=500,
    )
    for row, (doc_id, text) in zip(
        sorted(scored_df.collect()), texts_by_id(rows).items(), strict=True
    ):
        doc_tokens = tokens_by_id[doc_id]
        baseline_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in doc_tokens
        )
        assert row[:4] == (
            doc_id,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        assert row[4:] == pytest.approx(
            (baseline_score, reference_log10_likelihood(text))
        )


def test_adapting_pretrained_vocabulary_improves_held_out_likelihood(spark):
    rows = [(doc_id, random_text(doc_id, 300), "a") for doc_id in range(100)] + [
        (-1, random_text(0, 300)[::-1], "a")
    ]
    vocabulary = Vocabulary.from_sentencepiece(tokenizer_path("piece_bpe_32k.model"))

    def compute_scores(em_steps):
        scored_df = score_likelihood(
            frame(spark, rows), vocabulary, F.col("doc_id") > 0, em_steps
        )
        return dict(scored_df.select("doc_id", "score").collect())

    initial_scores = compute_scores(0)
    adapted_scores = compute_scores(2)
    assert (
        initial_scores[0] < adapted_scores[0] < 0
        and adapted_scores[-1] < adapted_scores[0]
    )


def test_handles_empty_training_set_and_empty_input(spark):
    vocabulary = Vocabulary.of(SCORES)
    null_predicate = F.lit(None).cast("boolean")
    (row,) = score_likelihood(
        frame(spark, [(1, "ba", "a")]), vocabulary, null_predicate, em_steps=1
    ).collect()
    assert tuple(row) == pytest.approx(
        (1, 2, 0, 0, 0, reference_log10_likelihood("ba"))
    )
    assert (
        score_likelihood(
            frame(spark, []), vocabulary, null_predicate, em_steps=1
        ).collect()
        == []
    )
