"""NumPy idioms for runs, ragged ranges and bit patterns, as tasks use them on one batch."""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np

# Candidate pairs that a task expands at a time.
MAX_PAIRS_PER_CHUNK = 1 << 19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Give the bounds of items that lie end to end: 0, then the running total of ``lengths``."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Give every element the number of the item whose bounds hold it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def ragged_chunks(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``ragged_range`` in chunks of bounded size, as (number of the range, value)."""
    filled = np.flatnonzero(lengths)
    offsets = lengths_to_offsets(lengths[filled])
    for low in range(0, offsets[-1], MAX_PAIRS_PER_CHUNK):
        high = min(low + MAX_PAIRS_PER_CHUNK, offsets[-1])
        first = np.searchsorted(offsets, low, "right") - 1
        last = np.searchsorted(offsets, high)
        ranges = first + offsets_to_segment_ids(
            offsets[first : last + 1].clip(low, high)
        )
        yield filled[ranges], starts[filled[ranges]] + np.arange(low, high) - offsets[
            ranges
        ]


def chunk_bounds_by_size(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Group consecutive items into runs of about ``size`` elements, as (first item, end item)."""
    firsts = np.flatnonzero(run_start_mask(offsets[:-1] // size))
    return pairwise([*firsts.tolist(), len(offsets) - 1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Mark the first of each run of equal values."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def run_start_indices(heads: np.ndarray) -> np.ndarray:
    """Give every element the place where its run starts."""
    return np.maximum.accumulate(np.arange(len(heads)) * heads)


def non_singleton_run_mask(heads: np.ndarray) -> np.ndarray:
    """Mark the elements of runs that have more than one."""
    shared = ~heads
    shared[:-1] |= ~heads[1:]
    return shared


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers one to one, with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def read_at_byte_offsets(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read a value of ``dtype`` at every byte of ``data``, with zeros after its end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def bit_masks(width: int, weight: int) -> np.ndarray:
    """List the numbers of ``width`` bits in which exactly ``weight`` bits are set."""
    return np.array(
        [
            sum(bits)
            for bits in combinations([1 << bit for bit in range(width)], weight)
        ],
        np.int64,
    )


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack 64-bit words into rows of 64 bits, lowest first."""
    return np.unpackbits(
        np.ascontiguousarray(words).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def bits_to_int(bits: np.ndarray) -> np.ndarray:
    """Read each row of up to 63 bits as a number, lowest bit first."""
    return bits @ (1 << np.arange(bits.shape[1]))


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Give each item the word whose bits are set in more than half of its hashes; 0 if it has none."""
    sizes = np.diff(offsets)
    votes = np.zeros((len(sizes), 64), np.int64)
    step = 1 << 14
    for low in range(0, len(hashes), step):
        bounds = offsets.clip(low, low + step) - low
        items = np.flatnonzero(np.diff(bounds))
        votes[items] += np.add.reduceat(
            unpack_bits(hashes[low : low + step]), bounds[items], dtype=np.uint16
        )
    return np.packbits(2 * votes > sizes[:, None], bitorder="little").view(np.uint64)
