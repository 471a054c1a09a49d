"""Simple-8b word-aligned encoding (Anh and Moffat 2010) with escapes and independently decodable blocks.

The top four bits of a 64-bit word select how many equal-width codes are packed into the remaining 60 bits. Each id is
encoded as id + 1. Code 0 is the escape: the id is stored in a separate array, so one large id does not widen its
neighbours. Every block starts on a new word and records its offsets into the words and the escaped ids.
"""

from typing import NamedTuple

import numpy as np

from wattmart.llm.arrays import lengths_to_offsets

BLOCK_IDS = 1024

# Codes per word and bits per code, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

# Candidate escape thresholds in bits; the best is chosen by trial-encoding the first _TRIAL_IDS ids.
_ESCAPE_WIDTHS = (6, 8, 10, 12, 15, 20, 30)
_TRIAL_IDS = 4 * BLOCK_IDS
_IDS_PER_CHUNK = 1024 * BLOCK_IDS


class PackedIds(NamedTuple):
    """Encoded ids. Block ``b`` spans the words and escaped ids from its offsets up to those of block ``b + 1``."""

    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escaped: np.ndarray

    def decode(self, first_block: int = 0, end_block: int | None = None) -> np.ndarray:
        """Decode a range of blocks without reading the others, unpacking words with the same selector together."""
        bounds = [first_block, -1 if end_block is None else end_block]
        words = self.words[slice(*self.word_offsets[bounds])]
        selectors = (words >> 60).astype(np.uint8)
        starts = lengths_to_offsets(COUNTS[selectors])
        codes = np.zeros(starts[-1], np.uint32)
        for selector in np.flatnonzero(np.bincount(selectors, minlength=16) * WIDTHS):
            word_indices = np.flatnonzero(selectors == selector)
            selected_words = words[word_indices]
            positions = starts[word_indices]
            width = int(WIDTHS[selector])
            for slot in range(COUNTS[selector]):
                codes[slot:][positions] = selected_words >> (slot * width) & (
                    (1 << width) - 1
                )
        ids = codes - 1
        ids[codes == 0] = self.escaped[slice(*self.escape_offsets[bounds])]
        return ids


def encode(ids: np.ndarray, escape_width: int | None = None) -> PackedIds:
    """Encode unsigned 32-bit ids, escaping those whose code needs more than ``escape_width`` bits (at most 30).

    ``escape_width`` defaults to the width that best compresses the leading ids.
    """
    if escape_width is None:
        trials = {
            width: _encode_blocks(ids[:_TRIAL_IDS], width) for width in _ESCAPE_WIDTHS
        }
        escape_width = min(
            trials,
            key=lambda width: trials[width].words.nbytes + trials[width].escaped.nbytes,
        )
    chunks = [
        _encode_blocks(ids[start:][:_IDS_PER_CHUNK], escape_width)
        for start in range(0, len(ids) or 1, _IDS_PER_CHUNK)
    ]
    word_offsets, escape_offsets, words, escaped = zip(*chunks, strict=True)
    offsets = (
        lengths_to_offsets(np.concatenate(list(map(np.diff, chunk_offsets))))
        for chunk_offsets in (word_offsets, escape_offsets)
    )
    return PackedIds(*offsets, np.concatenate(words), np.concatenate(escaped))


def _encode_blocks(ids: np.ndarray, escape_width: int) -> PackedIds:
    escape_positions = np.flatnonzero(ids >= (1 << escape_width) - 1)
    codes = ids + np.uint32(1)
    codes[escape_positions] = 0
    block_bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))

    best_selectors = _densest_selectors(codes)
    starts = _word_starts(best_selectors, block_bounds)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors, minlength=16) * WIDTHS):
        word_indices = np.flatnonzero(selectors == selector)
        selected_words = words[word_indices]
        positions = starts[word_indices]
        width = int(WIDTHS[selector])
        for slot in range(COUNTS[selector]):
            selected_words |= codes[slot:][positions].astype(np.uint64) << (
                slot * width
            )
        words[word_indices] = selected_words
    escaped = ids[escape_positions].astype(np.min_scalar_type(ids.max(initial=0)))
    return PackedIds(
        np.searchsorted(starts, block_bounds),
        np.searchsorted(escape_positions, block_bounds),
        words,
        escaped,
    )


def _densest_selectors(codes: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most codes without crossing a block boundary."""
    n_blocks = -(-len(codes) // BLOCK_IDS)
    bit_widths = np.full(n_blocks * BLOCK_IDS, 255, np.uint8)
    # A code's float exponent gives its bit width; rounding can only overestimate it by one.
    bit_widths[: len(codes)] = (
        np.maximum(codes.astype(np.float32).view(np.int32) >> 23, 126) - 126
    )
    # Pad each block with an oversized sentinel width so that no word extends into the next block.
    max_widths = np.pad(
        bit_widths.reshape(n_blocks, BLOCK_IDS),
        ((0, 0), (0, COUNTS[0])),
        constant_values=255,
    )
    best_selectors = np.full((n_blocks, BLOCK_IDS), 15, np.uint8)
    for selector in range(14, -1, -1):
        step = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:, :-step], max_widths[:, step:])
        # If a selector fits, so do all later ones, so decrementing once per fit yields the first that fits.
        best_selectors -= max_widths[:, :BLOCK_IDS] <= int(WIDTHS[selector])
    return best_selectors.ravel()[: len(codes)]


def _word_starts(best_selectors: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the position of each word's first code, advancing all blocks by one word per iteration."""
    is_word_start = np.zeros(len(best_selectors), bool)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[best_selectors[positions]]
        in_block = positions < ends
        positions = positions[in_block]
        ends = ends[in_block]
    return np.flatnonzero(is_word_start)
