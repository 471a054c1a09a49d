"""Sort selected suffixes of a text block using a difference cover (Burkhardt and Kärkkäinen 2003).

For any two positions, some shift below ``COVER_PERIOD`` moves both into the cover. Once the suffixes at covered
positions are ranked, two suffixes that share ``COVER_PERIOD`` leading bytes can be ordered by comparing two ranks,
however long their common prefix is. Only that sample, about a fifth of the positions, needs to be ranked.
"""

from collections.abc import Callable
from itertools import count

import numpy as np

from wattmart.llm.arrays import (
    read_at_byte_offsets,
    non_singleton_run_mask,
    run_start_indices,
    run_start_mask,
)

# A perfect difference set: every remainder modulo the period is the difference of two members.
COVER_PERIOD = 31
DIFFERENCE_COVER = (1, 5, 11, 24, 25, 27)

_IS_COVERED_AFTER_SHIFT = np.isin(
    np.add.outer(np.arange(COVER_PERIOD), np.arange(COVER_PERIOD)) % COVER_PERIOD,
    DIFFERENCE_COVER,
)
_SHIFTS = (
    _IS_COVERED_AFTER_SHIFT[:, None, :] & _IS_COVERED_AFTER_SHIFT[None, :, :]
).argmax(axis=2)
# For remainders (i, j): the index of the sample at i plus their common shift, relative to the start of i's period.
_SHIFTED_SAMPLE_INDEX = np.searchsorted(
    [*DIFFERENCE_COVER, *np.add(DIFFERENCE_COVER, COVER_PERIOD)],
    np.arange(COVER_PERIOD)[:, None] + _SHIFTS,
)


class SuffixSorter:
    """Sorts suffixes of a text block using the precomputed ranks of its difference-cover sample."""

    def __init__(self, text: np.ndarray):
        self._first_words = read_at_byte_offsets(text, ">u8")
        self._prefixes = read_at_byte_offsets(text, f"S{COVER_PERIOD}")
        sample_positions = np.add.outer(
            np.arange(0, len(text), COVER_PERIOD), DIFFERENCE_COVER
        ).ravel()
        ranks = self._rank_sample(sample_positions[sample_positions < len(text)])
        # Pad with decreasing ranks past the end of the text, so a suffix sorts before longer ones that start with it.
        self._sample_ranks = np.concatenate(
            [ranks, -1 - np.arange(2 * len(DIFFERENCE_COVER))]
        )

    def argsort(self, starts: np.ndarray) -> np.ndarray:
        """Return the indices that sort the suffixes at ``starts``, which must be distinct positions."""
        order, is_run_start = self._sort_by_prefix(starts)
        periods, remainders = np.divmod(starts[order], COVER_PERIOD)
        sample_offsets = periods * len(DIFFERENCE_COVER)

        def get_shifted_ranks(suffixes: np.ndarray, others: np.ndarray) -> np.ndarray:
            sample_indices = _SHIFTED_SAMPLE_INDEX[
                remainders[suffixes], remainders[others]
            ]
            return self._sample_ranks[sample_offsets[suffixes] + sample_indices]

        def compare_to_pivot(tied: np.ndarray, ranks: np.ndarray, _: int) -> np.ndarray:
            run_starts = np.flatnonzero(run_start_mask(ranks[tied]))
            run_lengths = np.diff(run_starts, append=len(tied))
            pivots = np.repeat(tied[run_starts + run_lengths // 2], run_lengths)
            return 1 + np.sign(
                get_shifted_ranks(tied, pivots) - get_shifted_ranks(pivots, tied)
            )

        result = np.empty_like(order)
        result[_refine_ranks(np.arange(len(order)), is_run_start, compare_to_pivot)] = (
            order
        )
        return result

    def _rank_sample(self, sample_positions: np.ndarray) -> np.ndarray:
        """Rank the sample by prefix doubling; a sampled position shifted by whole periods is also in the sample."""
        n_samples = len(sample_positions)

        def get_lookahead_ranks(
            tied: np.ndarray, ranks: np.ndarray, step: int
        ) -> np.ndarray:
            lookahead = tied + (len(DIFFERENCE_COVER) << step)
            return np.where(
                lookahead < n_samples,
                n_samples + ranks.take(lookahead, mode="clip"),
                n_samples - 1 - tied,
            )

        return _refine_ranks(
            *self._sort_by_prefix(sample_positions), get_lookahead_ranks
        )

    def _sort_by_prefix(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes by their first ``COVER_PERIOD`` bytes; return the order and a mask of where prefixes change."""
        words = self._first_words[starts].astype(np.uint64)
        order = np.argsort(words)
        is_run_start = run_start_mask(words[order])
        tied = np.flatnonzero(non_singleton_run_mask(is_run_start))
        prefixes = self._prefixes[starts[order[tied]]]
        tie_order = np.argsort(prefixes, kind="stable")
        order[tied], is_run_start[tied] = order[tied[tie_order]], run_start_mask(
            prefixes[tie_order]
        )
        return order, is_run_start


def _refine_ranks(
    order: np.ndarray,
    is_run_start: np.ndarray,
    next_key: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Break ties in a partial order with ``next_key(tied, ranks, step)`` until every item has a unique rank."""
    ranks = np.empty(len(order), np.int64)
    ranks[order] = run_start_indices(is_run_start)
    tied = order[non_singleton_run_mask(is_run_start)]
    steps = count()
    while len(tied):
        run_ranks = ranks[tied]
        keys = run_ranks << 32 | next_key(tied, ranks, next(steps))
        tie_order = np.argsort(keys)
        tied = tied[tie_order]
        is_run_start = run_start_mask(keys[tie_order])
        ranks[tied] = (
            run_ranks
            + run_start_indices(is_run_start)
            - run_start_indices(run_start_mask(run_ranks))
        )
        tied = tied[non_singleton_run_mask(is_run_start)]
    return ranks
