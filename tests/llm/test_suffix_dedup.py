"""Test substring deduplication against a brute-force scan of every window."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import frame, make_edge_case_rows, random_text, texts_by_id
from wattmart.llm import suffix_dedup
from wattmart.llm.queries import remove_repeated_passages
from wattmart.llm.suffix_buckets import (
    ANCHOR_BYTES,
    _non_negative_hash,
    split_into_fragments,
)
from wattmart.llm.suffix_dedup import remove_duplicate_substrings
from wattmart.llm.suffix_sort import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter


def brute_force_dedup(texts, window):
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        windows = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        duplicate_mask = np.zeros(len(data), bool)
        for start, substring in enumerate(windows):
            if substring in seen:
                duplicate_mask[start : start + window] = True
        seen.update(windows)
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        result[doc_id] = (
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
        )
    return result


def collect_by_id(df):
    return {
        row.doc_id: (row.n_bytes, [list(span) for span in row.spans], bytes(row.kept))
        for row in df.collect()
    }


def test_difference_cover_generates_all_residues():
    assert {
        (left - right) % COVER_PERIOD
        for left in DIFFERENCE_COVER
        for right in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"a \xff", b"a\0"]), st.integers(1, 70)
        ),
        min_size=1,
    )
)
def test_suffixes_with_long_common_prefixes_sort_lexicographically(runs):
    text = b"".join(pattern * repeats for pattern, repeats in runs)
    starts = np.flatnonzero(np.arange(len(text)) % 5 != 3)
    order = SuffixSorter(np.frombuffer(text, np.uint8)).argsort(starts)
    assert starts[order].tolist() == sorted(
        starts.tolist(), key=lambda start: text[start:]
    )


@pytest.mark.parametrize("window", [5, 50])
def test_deduplicates_edge_case_documents(spark, window):
    passage = "".join(f"{number:02}" for number in range(25))
    rows = make_edge_case_rows() + [
        (1, f"<{passage}> and again [{passage}]", "a"),
        (2, f"({passage})", "a"),
        (3, f"({passage[:-1]}!", "a"),
        (4, passage + passage, "a"),
        (2000, "x" * 75 + random_text(71, 30_000)[60_001:], "a"),
    ]
    assert collect_by_id(
        remove_duplicate_substrings(frame(spark, rows), window)
    ) == brute_force_dedup(texts_by_id(rows), window)


def test_deduplicates_frequent_passage_with_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_SAMPLED_SHARE", 0.5)
    monkeypatch.setattr(suffix_dedup, "_COMBINED_BYTES", 20_000)
    monkeypatch.setattr(suffix_dedup, "_HELD_BYTES", 2_000)
    passage = random_text("shared", 55)
    rows = [
        (
            n,
            f"{random_text(n, 12)} {passage[n % 9 :] if n % 4 else ''} {random_text(-n - 0.5, 9)}",
            "a",
        )
        for n in range(500)
    ]
    assert collect_by_id(
        remove_duplicate_substrings(frame(spark, rows[::-1]), bucket_bytes=8_000)
    ) == brute_force_dedup(texts_by_id(rows), 50)


def test_deduplicates_documents_whose_id_hashes_to_hot_anchor_slot(spark):
    passage = random_text("shared", 55)
    num_slots = suffix_dedup._HOT_ANCHOR_SLOTS
    batch = pa.record_batch({"doc_id": [0], "start": [0], "text": [passage.encode()]})
    (fragments,) = split_into_fragments(batch, 50, ANCHOR_BYTES)
    colliding_ids = np.flatnonzero(
        np.isin(
            _non_negative_hash(np.arange(num_slots)) % num_slots,
            fragments["anchor"].to_numpy() % num_slots,
        )
    )
    assert len(colliding_ids) > 1
    rows = [(n, passage, "a") for n in [*range(500), *colliding_ids.tolist()]]
    assert collect_by_id(
        remove_duplicate_substrings(frame(spark, rows), bucket_bytes=8_000)
    ) == brute_force_dedup(texts_by_id(rows), 50)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(frame(spark, [])).collect() == []


def test_sample_corpus_report_matches_brute_force(spark, tiny_dir):
    table = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    expected = {
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, (size, spans, deduped_bytes) in brute_force_dedup(
            dict(zip(table["doc_id"], table["text"])), 50
        ).items()
    }
    assert (
        set(map(tuple, remove_repeated_passages(spark, tiny_dir).collect())) == expected
    )
