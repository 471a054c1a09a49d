"""Test source mixing against a sequential simulation of weighted fair queueing."""

import struct
from collections import Counter

import pytest
import xxhash

from tests.llm.corpora import (
    frame,
    make_edge_case_rows,
    random_text,
    texts_by_id,
    tokenize,
)
from wattmart.llm.mixing import cyclic_weights, mix_sources, named_weights
from wattmart.llm.queries import plan_production_mix


def draw(epoch, doc_id):
    """Return a pseudorandom sort key with the same ordering as Spark's ``xxhash64(42, epoch, doc_id)``."""
    hash_value = 42
    for part in (
        struct.pack("<i", 42),
        struct.pack("<i", epoch),
        struct.pack("<q", doc_id),
    ):
        hash_value = xxhash.xxh64_intdigest(part, hash_value)
    return hash_value ^ 2**63


def test_schedule_matches_weighted_fair_queueing(spark):
    counts = {"B": 10, "a": 200, "é": 60, None: 130}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, random_text(doc_id, 5 + 10 * (doc_id % 2)), source)
        for doc_id, source in enumerate(sources)
    ]
    # With a 6,000-word budget and weights 3, 1, 2 and 3, "B" and "é" are exhausted in the initial allocation,
    # and the null source once the surplus is redistributed.
    targets = {"B": 200, "a": 2000, "é": 1200, None: 2600}
    queue, words_by_source = [], Counter()
    for epoch in range(2):
        for doc_id, text, source in sorted(rows, key=lambda row: draw(epoch, row[0])):
            words_by_source[source] += len(text.split())
            queue.append(
                (
                    words_by_source[source] / targets[source],
                    doc_id,
                    epoch,
                    len(text.split()),
                )
            )
    expected, start = [], 0
    for _, doc_id, epoch, size in sorted(queue):
        if start + size <= 6000:
            expected.append((start, doc_id, epoch))
        start += size

    mix = plan_production_mix(frame(spark, rows))
    assert (
        sorted(map(tuple, mix.schedule.select("start", "doc_id", "epoch").collect()))
        == expected
    )
    usage = mix.usage().collect()
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == pytest.approx(
            target, abs=15
        )


def test_mixes_edge_case_documents_when_budget_exceeds_available_words(spark):
    docs = frame(spark, make_edge_case_rows())
    mix = mix_sources(
        docs, named_weights({"a": 1, None: 5}), budget_share=1, max_epochs=3
    )
    expected_counts = dict.fromkeys([-7, 1006, 1007, 1009], 3)
    sizes = {
        doc_id: len(tokenize(text))
        for doc_id, text in texts_by_id(make_edge_case_rows()).items()
    }
    actual = sorted((row.doc_id, row.size, row.taken) for row in mix.usage().collect())
    assert actual == [
        (doc_id, size, size * expected_counts.get(doc_id, 0))
        for doc_id, size in sizes.items()
    ]
    mixed_df = mix.rows_of(docs)
    assert (
        mixed_df.dtypes == docs.dtypes
        and Counter(row.doc_id for row in mixed_df.collect()) == expected_counts
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(frame(spark, []), cyclic_weights([1]), 1.5, 2).usage().collect()
        == []
    )
