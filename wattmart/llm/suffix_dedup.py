"""Deduplicate substrings across documents using a blockwise suffix array.

Suffixes are shuffled into buckets so that identical windows are co-located. A task sorts its bucket one block at a
time, breaking ties on long prefixes with the ranks of the block's difference-cover sample. Sorting makes a window's
occurrences adjacent, and all but those in the earliest document are removed. The full suffix array is never
materialized. Hashes are used only for partitioning: every match is determined by comparing bytes.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmart.functions.columns import sum_or_zero
from wattmart.llm.arrays import (
    read_at_byte_offsets,
    chunk_bounds_by_size,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ragged_range,
    run_start_mask,
)
from wattmart.llm.distributed import checkpoint_and_release_shuffles, shuffle_partitions
from wattmart.llm.documents import select_id_and_text, deduplicate_by_id
from wattmart.llm.suffix_buckets import (
    ANCHOR_BYTES,
    PACKED_FRAGMENTS_SCHEMA,
    split_into_fragments,
    pack_fragments,
    settle_copies,
    unpack_fragments,
)
from wattmart.llm.suffix_sort import SuffixSorter
from wattmart.llm.texts import to_byte_buffers, coalesce_batches

_SPANS_TYPE = "array<struct<start: long, end: long>>"

# Bytes of fragments that a task combines before the shuffle, buffers after it, and sorts per block.
_COMBINED_BYTES = 24 << 20
_HELD_BYTES = 96 << 20
_BLOCK_BYTES = 1 << 17

# Fraction of documents sampled to detect hot anchors, and the number of hash slots used to track them.
_SAMPLED_SHARE = 1 / 64
_HOT_ANCHOR_SLOTS = 1 << 22


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs in a document with a smaller id.

    Returns one row per document: ``doc_id``, ``n_bytes`` of its UTF-8 text, the maximal removed ``spans`` (``start``
    and exclusive ``end``, in bytes) and the ``kept`` bytes, which may begin or end mid-character. Repeats within a
    single document are retained. ``bucket_bytes`` is the number of suffixes a task processes at a time and does not
    affect the result.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Rows with a null id are dropped,
    and rows with the same id are deduplicated by keeping the greatest text. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("the window must be at least one byte")
    docs = deduplicate_by_id(select_id_and_text(docs)).withColumn(
        "text", F.col("text").cast("binary")
    )
    docs_with_spans = docs.join(
        _find_duplicate_spans(docs, window, bucket_bytes), "doc_id", "left"
    )
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    return docs_with_spans.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        F.arrow_udf(_remove_spans, "binary")("text", spans).alias("kept"),
    )


def _find_duplicate_spans(docs: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that has duplicate spans to remove."""
    corpus_bytes = docs.agg(sum_or_zero(F.octet_length("text"))).first()[0]
    n_buckets = max(
        math.ceil(corpus_bytes / bucket_bytes),
        4 * shuffle_partitions(docs.sparkSession),
    )
    texts = docs.withColumn("start", F.lit(0).cast("long"))
    hot_slots = _find_hot_slots(texts, window, bucket_bytes // 4)

    def partition_fragments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fragments in coalesce_batches(
            _fragment_batches(batches, window), _COMBINED_BYTES
        ):
            for rekeyed in _rekey_hot_anchors(
                settle_copies(fragments), hot_slots, window
            ):
                yield from pack_fragments(rekeyed, n_buckets)

    def find_bucket_duplicates(
        packed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = coalesce_batches(unpack_fragments(packed_batches), _HELD_BYTES)
        bucket = next(batches)
        for batch in batches:
            bucket = settle_copies(pa.concat_batches([bucket, batch]))
            yield _settled_spans(bucket)
            bucket = bucket.filter(pc.equal(bucket["settled"], 0))
        yield _settled_spans(bucket)
        yield from coalesce_batches(
            (
                _find_block_duplicates(block, window)
                for block in _split_into_blocks(bucket)
            ),
            1 << 20,
        )

    duplicates = (
        texts.mapInArrow(partition_fragments, PACKED_FRAGMENTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(find_bucket_duplicates, "doc_id long, span long")
    )
    spans_by_doc = duplicates.groupBy("doc_id").agg(
        F.collect_list("span").alias("spans")
    )
    return checkpoint_and_release_shuffles(
        spans_by_doc.withColumn(
            "spans", F.arrow_udf(_merge_spans, _SPANS_TYPE)("spans")
        )
    )


def _fragment_batches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from split_into_fragments(batch, window, min(ANCHOR_BYTES, window))


def _find_hot_slots(texts: DataFrame, window: int, max_bytes: int) -> np.ndarray:
    """Estimate which anchor slots would add more than ``max_bytes`` to a bucket; this only affects partitioning."""

    def compute_fragment_sizes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fragments in _fragment_batches(batches, window):
            slots = fragments["anchor"].to_numpy() % _HOT_ANCHOR_SLOTS
            yield pa.record_batch(
                {"slot": slots, "size": pc.binary_length(fragments["text"])}
            )

    sizes = texts.sample(_SAMPLED_SHARE, seed=0).mapInArrow(
        compute_fragment_sizes, "slot long, size int"
    )
    totals = sizes.groupBy("slot").agg(F.sum("size").alias("size"))
    return (
        totals.filter(totals["size"] > max_bytes * _SAMPLED_SHARE)
        .select("slot")
        .toArrow()["slot"]
        .to_numpy()
    )


def _rekey_hot_anchors(
    fragments: pa.RecordBatch, hot_slots: np.ndarray, window: int
) -> Iterator[pa.RecordBatch]:
    """Re-key suffixes with hot anchors by their full window, reducing skew while keeping identical windows together."""
    is_hot = np.isin(fragments["anchor"].to_numpy() % _HOT_ANCHOR_SLOTS, hot_slots)
    # Settled fragments are keyed by document and have no text left to split.
    is_hot &= fragments["settled"].to_numpy() == 0
    yield fragments.filter(~is_hot) if is_hot.any() else fragments
    yield from map(
        settle_copies,
        coalesce_batches(
            split_into_fragments(fragments.filter(is_hot), window, window),
            _COMBINED_BYTES,
        ),
    )


def _split_into_blocks(bucket: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a bucket into blocks at anchor boundaries, skipping single-document anchors because they cannot match."""
    indices = np.flatnonzero(bucket["settled"].to_numpy() == 0)
    anchors = bucket["anchor"].to_numpy()
    indices = indices[np.argsort(anchors[indices])]
    is_run_start = run_start_mask(anchors[indices])
    group_ids = np.cumsum(is_run_start)
    is_shared = np.isin(
        group_ids,
        group_ids[run_start_mask(bucket["doc_id"].to_numpy()[indices]) & ~is_run_start],
        kind="table",
    )
    indices = indices[is_shared]
    bounds = np.append(np.flatnonzero(is_run_start[is_shared]), is_shared.sum())
    byte_offsets = lengths_to_offsets(
        pc.binary_length(bucket["text"]).to_numpy()[indices]
    )
    for start, end in chunk_bounds_by_size(byte_offsets[bounds], _BLOCK_BYTES):
        yield bucket.take(indices[bounds[start] : bounds[end]])


def _find_block_duplicates(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Sort a block's suffixes and return the spans of windows that also occur in an earlier document."""
    text, offsets = to_byte_buffers(block["text"])
    window_counts = np.diff(offsets) - window + 1
    starts = ragged_range(offsets[:-1], window_counts)
    doc_ids = np.repeat(block["doc_id"].to_numpy(), window_counts)

    order = SuffixSorter(text).argsort(starts)
    is_run_start = run_start_mask(
        read_at_byte_offsets(text, f"S{window}")[starts[order]]
    )
    min_doc_ids = np.minimum.reduceat(doc_ids[order], np.flatnonzero(is_run_start))
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[order] = doc_ids[order] > min_doc_ids[np.cumsum(is_run_start) - 1]

    span_starts = ragged_range(block["start"].to_numpy(), window_counts)[is_duplicate]
    return _make_span_batch(doc_ids[is_duplicate], span_starts, span_starts + window)


def _settled_spans(bucket: pa.RecordBatch) -> pa.RecordBatch:
    doc_ids, starts, lengths = (
        bucket[name].to_numpy() for name in ("doc_id", "start", "settled")
    )
    is_settled = lengths > 0
    return _make_span_batch(
        doc_ids[is_settled], starts[is_settled], (starts + lengths)[is_settled]
    )


def _make_span_batch(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Merge each span that continues the previous one, then pack each start and end into a single integer."""
    is_run_start = run_start_mask(doc_ids)
    is_run_start[1:] |= (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1])
    spans = starts[is_run_start] << 32 | np.maximum.reduceat(
        ends, np.flatnonzero(is_run_start)
    )
    return pa.record_batch({"doc_id": doc_ids[is_run_start], "span": spans})


def _merge_spans(packed: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans within each document."""
    row_keys = offsets_to_segment_ids(packed.offsets.to_numpy()) << 32
    spans = packed.flatten().to_numpy()
    starts = np.sort(row_keys | spans >> 32)
    ends = np.sort(row_keys | spans & 0xFFFFFFFF)
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = ends[np.append(has_gap, True)]
    merged = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts >> 32, np.arange(len(packed) + 1)), merged
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: pa.Scalar, text_spans: pa.Scalar) -> bytes:
        content = text.as_py()
        bounds = [
            0,
            *(bound for span in text_spans.as_py() for bound in span.values()),
            len(content),
        ]
        return b"".join(
            content[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )

    return pa.array(map(remove_from_text, texts, spans), pa.binary(), size=len(texts))
