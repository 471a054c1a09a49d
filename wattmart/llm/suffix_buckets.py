"""Partition text suffixes into buckets without shuffling each suffix individually.

A suffix's anchor (its minimizer) is the minimum hash over the short substrings of its first ``window`` bytes. Suffixes
that match on those bytes share an anchor, which determines their bucket. Adjacent suffixes usually have the same
anchor and are shuffled together as a fragment: the bytes covered by their windows.

Fragments are stored as Arrow batches of ``anchor``, ``doc_id``, ``start``, ``settled`` and ``text``. A fragment known
to duplicate text in an earlier document is settled: its text is dropped and its length is stored in ``settled``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from wattmart.llm.arrays import (
    read_at_byte_offsets,
    chunk_bounds_by_size,
    lengths_to_offsets,
    ragged_range,
    run_start_mask,
    splitmix64,
)
from wattmart.llm.texts import binary_array, to_byte_buffers

ANCHOR_BYTES = 16
PACKED_FRAGMENTS_SCHEMA = "bucket long, places binary, texts binary"

_POSITION_COLUMNS = ("anchor", "doc_id", "start", "settled")
_PIECE_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_into_fragments(
    batch: pa.RecordBatch, window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each ``text``, which begins at byte ``start`` of document ``doc_id``, into fragments.

    Every window belongs to exactly one fragment.
    """
    data, offsets = to_byte_buffers(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    base_offsets = batch["start"].to_numpy() - offsets[:-1]
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.union1d(offsets, start_limits)
    for chunk_start in range(0, len(data) - window + 1, _PIECE_BYTES):
        chunk = data[chunk_start : chunk_start + _PIECE_BYTES + window - 1]
        anchors = _sliding_minimum(
            _substring_hashes(chunk, anchor_bytes), window - anchor_bytes + 1
        )
        is_start = run_start_mask(anchors)
        is_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + len(anchors)]
                    )
                )
            ]
            - chunk_start
        ] = True
        local_starts = np.flatnonzero(is_start)
        lengths = np.diff(local_starts, append=len(anchors)) + window - 1
        row_indices = np.searchsorted(offsets, chunk_start + local_starts, "right") - 1
        in_bounds = chunk_start + local_starts < start_limits[row_indices]
        local_starts = local_starts[in_bounds]
        lengths = lengths[in_bounds]
        row_indices = row_indices[in_bounds]
        if len(local_starts):
            texts = binary_array(
                chunk[ragged_range(local_starts, lengths)], lengths_to_offsets(lengths)
            )
            starts = base_offsets[row_indices] + chunk_start + local_starts
            yield _make_fragment_batch(
                [
                    _non_negative_hash(anchors[local_starts]),
                    doc_ids[row_indices],
                    starts,
                    np.zeros_like(starts),
                ],
                texts,
            )


def settle_copies(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate identical fragments: those with the lowest ``doc_id`` keep their text and the rest are settled.

    Settled fragments are re-keyed by document, so a widely duplicated passage does not skew any bucket.
    """
    doc_ids = fragments["doc_id"].to_numpy()
    text_ids = fragments["text"].dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(doc_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[text_ids]
    anchors = np.where(
        is_duplicate, _non_negative_hash(doc_ids), fragments["anchor"].to_numpy()
    )
    settled = (
        fragments["settled"].to_numpy()
        + is_duplicate * pc.binary_length(fragments["text"]).to_numpy()
    )
    return _make_fragment_batch(
        [anchors, doc_ids, fragments["start"], settled],
        pc.if_else(is_duplicate, b"", fragments["text"]),
    )


def pack_fragments(
    fragments: pa.RecordBatch, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Compress fragments into one row per bucket. Anchors are truncated to 32 bits, which suffices within a bucket."""
    local_anchors, bucket_ids = np.divmod(fragments["anchor"].to_numpy(), n_buckets)
    order = np.argsort(bucket_ids, kind="stable")
    bounds = np.append(np.flatnonzero(run_start_mask(bucket_ids[order])), len(order))
    lengths = pc.binary_length(fragments["text"]).to_numpy()
    columns = [
        local_anchors & 0xFFFFFFFF,
        *(fragments[name].to_numpy() for name in _POSITION_COLUMNS[1:]),
        lengths,
    ]
    compress = zstandard.ZstdCompressor(level=1).compress

    def pack_bucket(indices: np.ndarray) -> dict:
        # Splitting the integers into byte planes lets their high bytes compress to almost nothing.
        planes = (
            np.stack([column[indices] for column in columns], axis=1).view(np.uint8).T
        )
        texts = to_byte_buffers(fragments["text"].take(indices))[0]
        return {
            "bucket": bucket_ids[indices[0]],
            "places": compress(planes.tobytes()),
            "texts": compress(texts),
        }

    for start, end in chunk_bounds_by_size(bounds, 1 << 16):
        yield pa.RecordBatch.from_pylist(
            [
                pack_bucket(order[low:high])
                for low, high in pairwise(bounds[start : end + 1])
            ]
        )


def unpack_fragments(
    packed_batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Decompress the output of ``pack_fragments`` into fragment batches."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in packed_batches:
        for positions, texts in zip(batch["places"], batch["texts"], strict=True):
            planes = np.frombuffer(decompress(positions.as_py()), np.uint8).reshape(
                8 * (len(_POSITION_COLUMNS) + 1), -1
            )
            *columns, lengths = np.ascontiguousarray(planes.T).view(np.int64).T
            yield _make_fragment_batch(
                columns,
                binary_array(decompress(texts.as_py()), lengths_to_offsets(lengths)),
            )


def _make_fragment_batch(position_columns: Iterable, texts: pa.Array) -> pa.RecordBatch:
    return pa.record_batch([*position_columns, texts], [*_POSITION_COLUMNS, "text"])


def _non_negative_hash(values: np.ndarray) -> np.ndarray:
    """Hash values to uniformly distributed non-negative integers."""
    return (splitmix64(values) >> 1).view(np.int64)


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, eight bytes at a time."""
    words = read_at_byte_offsets(data, "<u8") << np.uint64(8 * max(8 - length, 0))
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for shift in (*range(0, length - 8, 8), max(length - 8, 0)):
        hashes ^= words[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes * _HASH_MULTIPLIER


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, doubling the window size on each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
