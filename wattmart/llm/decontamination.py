"""Benchmark decontamination: detect benchmark items inside documents.

Each item is compared with sliding windows of the same word count. Similarity is weighted containment: the weighted
fraction of the item's shingles that appear in the window. An inverted index of item shingles generates every candidate
window that can reach the similarity threshold, and each candidate is then verified against the actual words.

Radius search generates candidates from the SimHash fingerprints of all windows instead. A multi-index over four 16-bit
blocks finds all items within the Hamming radius, since such a pair differs by at most radius / 4 bits in some block.
"""

import math
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmart.functions.columns import sum_or_zero
from wattmart.llm.arrays import (
    MAX_PAIRS_PER_CHUNK,
    bit_masks,
    chunk_bounds_by_size,
    majority_bits,
    lengths_to_offsets,
    ragged_chunks,
    ragged_range,
    run_start_mask,
)
from wattmart.llm.documents import select_id_and_text, exclude_ids
from wattmart.llm.texts import (
    split_normalized_words,
    shingle_hashes,
    slice_text_batches,
    word_hashes,
)
from wattmart.runtime import checkpoint_dataframe
from wattmart.schema import to_arrow_schema, to_ddl, parse_schema

_BLOCKS, _BLOCK_BITS = 4, 16
# Given four flag bytes, one per fingerprint block, this mask selects bit b of byte b.
_OWN_BLOCK_FLAGS = np.uint32(0x08040201)
# Sized so that a batch's window counters fit in a CPU core's cache.
_WINDOW_BATCH_SIZE = 1 << 15
_ITEM_CACHE_SIZE = 1 << 10
_MATCH_SCHEMA = parse_schema(
    "doc_id bigint, item_id bigint, first_word bigint, distance bigint, similarity double"
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int | None = None,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Find documents containing a window similar to an item in ``benchmark`` (``item_id`` and ``text``).

    Returns the most similar window per document and item, with ties going to the earliest: ``doc_id``, ``item_id``,
    the window's ``first_word``, the Hamming ``distance`` and the ``similarity``. Case and punctuation are ignored.
    A document shorter than an item is compared as a single window. Documents are never shuffled; the benchmark is
    broadcast in shards of about ``shard_bytes``, with one scan of the documents per shard.

    By default, no window that reaches ``min_similarity`` is missed. Setting ``radius`` restricts the search to windows
    within that Hamming distance of the item. Similarity does not bound the distance, so radius search misses some
    truncated or edited passages.

    Null or empty texts on either side never match. Documents with a null id are dropped, but items with a null id are
    still searched for. Rows with duplicate ids are matched independently. An empty input produces an empty result.
    """
    if (
        (radius is not None and not 0 <= radius < 64)
        or shingle_words < 1
        or min_similarity <= 0
    ):
        raise ValueError(
            "the radius must be from 0 to 63, and the shingle length and the similarity above 0"
        )
    docs = select_id_and_text(docs)
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).dropna(subset="text")
    num_shards = max(
        math.ceil(
            items.agg(sum_or_zero(F.octet_length("text"))).first()[0] / shard_bytes
        ),
        1,
    )

    def find_shard_matches(shard: int) -> DataFrame:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        ).distinct()
        items_bc = docs.sparkSession.sparkContext.broadcast(shard_items.toArrow())
        schema = to_arrow_schema(_MATCH_SCHEMA)

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if radius is None:
                index = _ShingleIndex(items_bc.value, shingle_words, min_similarity)
            else:
                index = _RadiusIndex(
                    items_bc.value, shingle_words, min_similarity, radius
                )
            for batch in slice_text_batches(batches):
                if batch_matches := index.best_windows(batch):
                    yield pa.record_batch(
                        list(zip(*batch_matches, strict=True)), schema=schema
                    )

        matches = checkpoint_dataframe(
            docs.mapInArrow(search_partition, to_ddl(_MATCH_SCHEMA))
        )
        items_bc.unpersist()
        return matches

    return reduce(DataFrame.unionByName, map(find_shard_matches, range(num_shards)))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents whose id is null or matched by ``find_benchmark_matches``, preserving all columns."""
    return exclude_ids(docs, find_benchmark_matches(docs, benchmark, **options))


class ItemShingles:
    """The shingles of one benchmark item, used to score windows. An item with too few words forms a single shingle.

    Shingles are weighted by character count, so runs of short stop words contribute little.
    """

    def __init__(self, words: Sequence[str], shingle_words: int):
        self._width = min(shingle_words, len(words))
        self._counts = Counter(self._shingles(words))
        self._total = self._weight(self._counts)

    def share_in(self, window: Sequence[str]) -> float:
        """Return the weighted fraction of the item's shingles contained in the window, counting duplicates."""
        shared = [
            shingle for shingle in self._shingles(window) if shingle in self._counts
        ]
        return (
            self._weight(Counter(shared) & self._counts) / self._total
            if shared
            else 0.0
        )

    def _shingles(self, words: Sequence[str]) -> Iterator[tuple[str, ...]]:
        return zip(*(words[shift:] for shift in range(self._width)), strict=False)

    @staticmethod
    def _weight(counts: Counter) -> int:
        return sum(count * len("".join(shingle)) for shingle, count in counts.items())


def window_fingerprints(
    hashes: np.ndarray, sizes: Iterable[int]
) -> Iterator[np.ndarray]:
    """Yield the SimHash of every sliding window over ``hashes``, one array per size. ``sizes`` must be ascending.

    A window's 64 counters are bit-sliced, with one 64-bit word per bit plane, so extending all windows takes only a
    few vectorised bitwise operations.
    """
    counts, prev_size = [], 0
    for size in sizes:
        if size > len(hashes):
            yield hashes[:0]
            continue
        counts = _merge_window_counts(
            counts, prev_size, _window_counts(hashes, size - prev_size), size
        )
        prev_size = size
        yield _threshold_counters(counts, size // 2 + 1)


def _threshold_counters(counts: list[np.ndarray], threshold: int) -> np.ndarray:
    """Return bitmasks of the counters that are at least ``threshold``, comparing from its lowest set bit upwards."""
    lowest_set_bit = (threshold & -threshold).bit_length() - 1
    meets_threshold = counts[lowest_set_bit].copy()
    for bit in range(lowest_set_bit + 1, len(counts)):
        if threshold >> bit & 1:
            meets_threshold &= counts[bit]
        else:
            meets_threshold |= counts[bit]
    return meets_threshold


def _window_counts(hashes: np.ndarray, size: int) -> list[np.ndarray]:
    if size == 1:
        return [hashes]
    half_counts = _window_counts(hashes, size // 2)
    even_counts = _merge_window_counts(
        [plane.copy() for plane in half_counts], size // 2, half_counts, size - size % 2
    )
    return (
        _merge_window_counts(even_counts, size - 1, [hashes], size)
        if size % 2
        else even_counts
    )


def _merge_window_counts(
    left: list[np.ndarray], left_size: int, right: list[np.ndarray], size: int
) -> list[np.ndarray]:
    """Add the counters of each right window to those of the adjacent left window, in place."""
    right = [plane[left_size:] for plane in right]
    total = [plane[: len(right[0])] for plane in left]
    total += [np.zeros_like(right[0]) for _ in range(len(left), size.bit_length())]
    carry = []
    for bit, plane in enumerate(total):
        addends, carry = right[bit : bit + 1] + carry, []
        for addend in addends:
            if plane is not total[-1]:
                carry = [carry[0] | plane & addend if carry else plane & addend]
            plane ^= addend
    return total


class _ItemIndex(ABC):
    """Base index that verifies candidate windows against one shard of benchmark items."""

    def __init__(self, items: pa.Table, shingle_words: int, min_similarity: float):
        self._shingle_words = shingle_words
        self._min_similarity = min_similarity
        self._ids = items["item_id"].to_pylist()
        self._words = split_normalized_words(items["text"].combine_chunks())
        self._shingles_of = lru_cache(_ITEM_CACHE_SIZE)(self._prepare_shingles)
        self._fingerprints = majority_bits(
            word_hashes(self._words.values), self._words.offsets
        )

    def best_windows(self, docs: pa.RecordBatch) -> list[tuple]:
        """Verify all candidate windows in a batch and return the best match per document and item."""
        words = split_normalized_words(docs["text"])
        best_matches = {}
        results = []
        hashes = word_hashes(words.values)
        for row, item, start, end in self._candidates(hashes, words.offsets):
            similarity = self._shingles_of(item).share_in(
                _as_list(words.values[start:end])
            )
            if similarity >= self._min_similarity:
                # Negate the similarity so that min() picks the most similar window, then the earliest.
                match = -similarity, start, end
                best_matches[row, item] = min(
                    best_matches.get((row, item), match), match
                )
        for (row, item), (neg_similarity, start, end) in best_matches.items():
            (fingerprint,) = majority_bits(
                hashes[start:end], np.array([0, end - start])
            )
            position = start - int(words.offsets[row])
            distance = int(fingerprint ^ self._fingerprints[item]).bit_count()
            results.append(
                (
                    docs["doc_id"][row].as_py(),
                    self._ids[item],
                    position,
                    distance,
                    -neg_similarity,
                )
            )
        return results

    @abstractmethod
    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield (document, item, start word, end word) indices for each candidate window."""

    def _prepare_shingles(self, item: int) -> ItemShingles:
        start, end = self._words.offsets[item : item + 2]
        return ItemShingles(
            _as_list(self._words.values[start:end]), self._shingle_words
        )


class _Postings(NamedTuple):
    """Posting lists: ``bounds`` holds the offsets into ``items`` and ``weights`` for each shingle hash in ``keys``."""

    keys: pd.Index
    bounds: np.ndarray
    items: np.ndarray
    weights: np.ndarray


class _ShingleIndex(_ItemIndex):
    """Inverted index from shingle hashes to the items of one shard.

    A hit is a document position whose hash matches an item's shingle. Collisions and duplicates only add hits, so a
    window's total hit weight is an upper bound on its true overlap, and windows below the threshold can be pruned.
    """

    def __init__(self, items: pa.Table, shingle_words: int, min_similarity: float):
        super().__init__(items, shingle_words, min_similarity)
        hashes = word_hashes(self._words.values)
        char_offsets = lengths_to_offsets(pc.utf8_length(self._words.values).to_numpy())
        self._lengths = np.diff(self._words.offsets)
        self._totals = np.zeros(len(items), np.int64)
        self._postings = {}
        widths = np.minimum(self._lengths, shingle_words)
        for width in np.unique(widths[widths > 0]).tolist():
            group_items = np.flatnonzero(widths == width)
            counts = self._lengths[group_items] - width + 1
            starts = ragged_range(self._words.offsets[group_items], counts)
            item_idx = np.repeat(group_items, counts)
            keys = shingle_hashes(hashes, width)[starts]
            weights = char_offsets[starts + width] - char_offsets[starts]
            np.add.at(self._totals, item_idx, weights)
            # Deduplicate by (hash, item), keeping the highest weight.
            order = np.lexsort((-weights, item_idx, keys))
            order = order[run_start_mask(keys[order]) | run_start_mask(item_idx[order])]
            unique_keys, sizes = np.unique(keys[order], return_counts=True)
            self._postings[width] = _Postings(
                pd.Index(unique_keys),
                lengths_to_offsets(sizes),
                item_idx[order],
                weights[order],
            )

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield windows with enough hit weight that either end at a hit or start the document.

        Similarity only rises when a hit enters the sliding window, so the earliest best window is always one of these.
        """
        for width, postings in self._postings.items():
            for items, positions, weights in _iter_hits(
                postings, shingle_hashes(hashes, width)
            ):
                rows = np.searchsorted(offsets, positions, "right") - 1
                starts = np.maximum(
                    positions + width - self._lengths[items], offsets[rows]
                )
                ends = np.minimum(starts + self._lengths[items], offsets[rows + 1])
                prefix_sums = lengths_to_offsets(weights)
                overlap = (
                    prefix_sums[1:]
                    - prefix_sums[
                        np.searchsorted(items << 32 | positions, items << 32 | starts)
                    ]
                )
                is_candidate = (positions + width <= ends) & (
                    overlap / self._totals[items] >= self._min_similarity
                )
                yield from np.unique(
                    np.column_stack([rows, items, starts, ends])[is_candidate], axis=0
                ).tolist()


def _iter_hits(
    postings: _Postings, shingles: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (items, positions, weights) for all hits, sorted by item and position. Chunks never split an item."""
    slots = postings.keys.get_indexer(shingles)
    hit_positions = np.flatnonzero(slots >= 0)
    hit_positions = hit_positions[np.argsort(slots[hit_positions])]
    hit_slots, starts, counts = np.unique(
        slots[hit_positions], return_index=True, return_counts=True
    )
    sizes = postings.bounds[hit_slots + 1] - postings.bounds[hit_slots]
    entries = ragged_range(postings.bounds[hit_slots], sizes)
    by_item = np.argsort(postings.items[entries])
    entries = entries[by_item]
    starts = np.repeat(starts, sizes)[by_item]
    counts = np.repeat(counts, sizes)[by_item]
    bounds = np.append(
        np.flatnonzero(run_start_mask(postings.items[entries])), len(entries)
    )
    for start, end in chunk_bounds_by_size(
        lengths_to_offsets(counts)[bounds], MAX_PAIRS_PER_CHUNK
    ):
        chunk = slice(bounds[start], bounds[end])
        hits = np.repeat(entries[chunk], counts[chunk])
        positions = hit_positions[ragged_range(starts[chunk], counts[chunk])]
        order = np.lexsort((positions, postings.items[hits]))
        yield postings.items[hits[order]], positions[order], postings.weights[
            hits[order]
        ]


class _CandidateWindows(NamedTuple):
    """Windows with at least one fingerprint block in the index for their item length, given by ``sizes``.

    ``firsts`` and ``ends`` are word offsets. ``listed`` has one byte per block of ``fingerprints``, which is nonzero
    only if that block is in the index.
    """

    firsts: np.ndarray
    ends: np.ndarray
    sizes: np.ndarray
    fingerprints: np.ndarray
    listed: np.ndarray


class _RadiusIndex(_ItemIndex):
    """Hamming multi-indexes over the items of one shard, one per item length.

    Every block value near an item's block is indexed up front, so a window needs only one lookup per block. Bit b of a
    value's flags is set if it is indexed for block b, which filters out most windows before the key lookup.
    """

    def __init__(
        self, items: pa.Table, shingle_words: int, min_similarity: float, radius: int
    ):
        super().__init__(items, shingle_words, min_similarity)
        self._radius = radius
        masks = np.concatenate(
            [bit_masks(_BLOCK_BITS, weight) for weight in range(radius // _BLOCKS + 1)]
        )
        lengths = np.diff(self._words.offsets)
        self._flags = {}
        keys = [np.zeros(0, np.int64)]
        item_idx = [np.zeros(0, np.int32)]
        for size in np.unique(lengths[lengths > 0]).tolist():
            group_items = np.flatnonzero(lengths == size).astype(np.int32)
            neighbours = (
                self._fingerprints[group_items].view(np.uint16).reshape(-1, _BLOCKS, 1)
                ^ masks
            )
            flags = np.zeros(1 << _BLOCK_BITS, np.uint8)
            for block in range(_BLOCKS):
                flags[neighbours[:, block]] |= 1 << block
            self._flags[size] = pa.array(flags)
            group_keys = _index_key(
                size, np.arange(_BLOCKS)[:, None], neighbours
            ).ravel()
            order = np.argsort(group_keys)
            keys.append(group_keys[order])
            item_idx.append(group_items[order // (_BLOCKS * len(masks))])
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        self._keys = pd.Index(unique_keys)
        self._bounds = lengths_to_offsets(counts)
        self._owners = np.concatenate(item_idx)

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[list[int]]:
        for windows in _batch_windows(self._listed_windows(hashes, offsets)):
            yield from self._within_radius(windows, offsets)

    def _listed_windows(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[_CandidateWindows]:
        """Fingerprint and prefilter the windows of each item length, treating shorter documents as a single window."""
        for start, end in chunk_bounds_by_size(offsets, _WINDOW_BATCH_SIZE):
            fingerprints_by_size = window_fingerprints(
                hashes[offsets[start] : offsets[end]], self._flags
            )
            for size, fingerprints in zip(
                self._flags, fingerprints_by_size, strict=True
            ):
                positions, *fields = self._look_up(fingerprints, size)
                yield _CandidateWindows(
                    positions + offsets[start],
                    positions + (offsets[start] + size),
                    *fields,
                )
        lengths = np.diff(offsets)
        short_rows = np.flatnonzero(
            (lengths > 0) & (lengths < max(self._flags, default=0))
        )
        doc_fingerprints = majority_bits(
            hashes[ragged_range(offsets[short_rows], lengths[short_rows])],
            lengths_to_offsets(lengths[short_rows]),
        )
        for size in self._flags:
            is_shorter = lengths[short_rows] < size
            positions, *fields = self._look_up(doc_fingerprints[is_shorter], size)
            rows = short_rows[is_shorter][positions]
            yield _CandidateWindows(offsets[rows], offsets[rows + 1], *fields)

    def _look_up(self, fingerprints: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
        """Return positions of fingerprints with an indexed block, then the last three ``_CandidateWindows`` fields."""
        flags = pc.take(
            self._flags[size], pa.array(fingerprints.view(np.uint16)), boundscheck=False
        )
        block_flags = flags.to_numpy().view(np.uint32) & _OWN_BLOCK_FLAGS
        (positions,) = (block_flags != 0).nonzero()
        return (
            positions,
            np.full(len(positions), size),
            fingerprints[positions],
            block_flags[positions],
        )

    def _within_radius(
        self, windows: _CandidateWindows, offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield (document, item, start word, end word) indices for windows within the Hamming radius of an item."""
        hits = np.flatnonzero(windows.listed.view(np.uint8) != 0)
        probe_keys = _index_key(
            windows.sizes[hits // _BLOCKS],
            hits % _BLOCKS,
            windows.fingerprints.view(np.uint16)[hits],
        )
        slots = self._keys.get_indexer(probe_keys)
        for probe_idx, entries in ragged_chunks(
            self._bounds[slots], self._bounds[slots + 1] - self._bounds[slots]
        ):
            window_idx = hits[probe_idx] // _BLOCKS
            items = self._owners[entries]
            distances = np.bitwise_count(
                windows.fingerprints[window_idx] ^ self._fingerprints[items]
            )
            in_radius = distances <= self._radius
            starts = windows.firsts[window_idx[in_radius]]
            ends = windows.ends[window_idx[in_radius]]
            rows = np.searchsorted(offsets, starts, "right") - 1
            candidates = np.column_stack([rows, items[in_radius], starts, ends])
            yield from np.unique(candidates[ends <= offsets[rows + 1]], axis=0).tolist()


def _index_key(
    size: int | np.ndarray, block: np.ndarray, value: np.ndarray
) -> np.ndarray:
    return (size * _BLOCKS + block) << _BLOCK_BITS | value


def _batch_windows(chunks: Iterable[_CandidateWindows]) -> Iterator[_CandidateWindows]:
    """Concatenate small chunks of candidate windows into batches for bulk lookup."""
    buffer, num_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_buffered += len(chunk.firsts)
        if num_buffered >= _WINDOW_BATCH_SIZE:
            yield _CandidateWindows(*map(np.concatenate, zip(*buffer, strict=True)))
            buffer, num_buffered = [], 0
    if buffer:
        yield _CandidateWindows(*map(np.concatenate, zip(*buffer, strict=True)))


def _as_list(words: pa.Array) -> list[str]:
    """Convert to a list via NumPy, avoiding the per-word Arrow scalars that ``to_pylist`` creates."""
    return words.to_numpy(zero_copy_only=False).tolist()
