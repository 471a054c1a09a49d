"""Exact round-trip tests for token files."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm.corpora import frame, make_edge_case_rows, random_text
from wattmart.llm import token_files
from wattmart.llm.queries import export_and_verify_tokens
from wattmart.llm.simple8b import BLOCK_IDS, encode
from wattmart.llm.token_files import (
    Shard,
    read_token_files,
    read_token_index,
    write_token_files,
)
from wattmart.llm.tokenizing import TextEncoder, tokenizer_path

FRAGMENTS = [
    *"aZéÉßİΣς水🙂1.,!?')-<|\0\x1c\x85 ́  \t\n",
    "'s",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8),
    st.sampled_from([None, 1, 12, 30]),
)
def test_simple8b_round_trips_full_array_and_each_block(runs, escape_width):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [
            [2**32 - 1][: len(runs)],
            *(rng.integers(0, 2**bits, size) for bits, size in runs),
        ]
    )
    packed = encode(ids.astype(np.uint32), escape_width)
    assert np.array_equal(packed.decode(), ids)
    for block in range(len(packed.word_offsets) - 1):
        assert np.array_equal(
            packed.decode(block, block + 1), ids[block * BLOCK_IDS :][:BLOCK_IDS]
        )


def test_simple8b_round_trips_millions_of_ids():
    ids = np.random.default_rng(0).zipf(1.3, 2_500_000).astype(np.uint32)
    packed = encode(ids)
    assert np.array_equal(packed.decode(), ids) and len(packed.escaped)
    assert np.array_equal(
        packed.decode(1000, 2100), ids[1000 * BLOCK_IDS : 2100 * BLOCK_IDS]
    )


def test_simple8b_escapes_outlier_without_increasing_bit_width():
    packed = encode(np.array([0] * 30 + [50_000] + [0] * 29, np.uint32))
    assert packed.words.tolist() == [
        2 << 60 | (2**60 - 1) ^ 1 << 30
    ] and packed.escaped.tolist() == [50_000]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = np.random.default_rng(0)
    texts = [
        "".join(FRAGMENTS[index] for index in rng.integers(0, len(FRAGMENTS), n % 14))
        for n in range(5000)
    ]
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    assert encoder.by_word == by_word


def expected_documents(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    start = 0
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text, _ in rows if doc_id is not None
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        yield doc_id, start, len(ids), zlib.crc32(ids), ids.tobytes()
        start += len(ids)


def test_edge_case_documents_round_trip_across_shards(spark, tmp_path):
    rows = make_edge_case_rows() + [
        (i * 37 % 100, random_text(i, 150), "a") for i in range(100)
    ]
    write_token_files(
        frame(spark, rows),
        str(tmp_path),
        tokenizer_path("word_bpe_49k.json"),
        2,
        shard_bytes=5_000,
    )
    expected = list(expected_documents(rows))
    assert (
        sorted(map(tuple, read_token_files(spark, str(tmp_path)).collect())) == expected
    )

    for row in read_token_index(spark, str(tmp_path)).collect():
        shard_docs = [
            document
            for document in expected
            if row.first_doc_id <= document[0] <= row.last_doc_id
        ]
        assert (row.start, row.n_tokens) == (
            shard_docs[0][1],
            sum(document[2] for document in shard_docs),
        )

    contents = [path.read_bytes() for path in sorted(tmp_path.glob("shards/part-*"))]
    shards = [Shard.from_bytes(content) for content in contents]
    decoded_docs = [
        shard.ids_of(i, i + 1).tobytes()
        for shard in shards
        for i in range(len(shard.doc_ids))
    ]
    assert len(shards) > 10 and decoded_docs == [document[-1] for document in expected]
    # Deliberately corrupt a shard by dropping one byte.
    with pytest.raises(ValueError, match="intact"):
        Shard.from_bytes(contents[0][:100] + contents[0][101:])


def test_failed_write_task_leaves_no_orphan_files(spark, tmp_path, monkeypatch):
    original_encode = token_files._ids_with_ends
    calls = []

    def fail_on_first_attempt(*args):
        calls.append(None)
        if len(calls) == 3 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor was lost")
        return original_encode(*args)

    monkeypatch.setattr(token_files, "_ids_with_ends", fail_on_first_attempt)
    rows = [(doc_id, random_text(doc_id, 20), "a") for doc_id in range(60)]
    write_token_files(
        frame(spark, rows),
        str(tmp_path),
        tokenizer_path("word_bpe_49k.json"),
        2,
        shard_bytes=1,
    )
    assert sorted(map(tuple, read_token_files(spark, str(tmp_path)).collect())) == list(
        expected_documents(rows)
    )


@pytest.mark.parametrize("rows", [[], [(2, "b c", "a"), (1, None, "a")]])
def test_export_report_handles_empty_and_small_inputs(spark, rows):
    expected = [document[:4] for document in expected_documents(rows)]
    assert (
        sorted(map(tuple, export_and_verify_tokens(frame(spark, rows)).collect()))
        == expected
    )
