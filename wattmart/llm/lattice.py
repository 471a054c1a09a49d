"""Lattice of all segmentations of words into the pieces of a subword vocabulary (Kudo 2018)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from wattmart.llm.arrays import offsets_to_segment_ids
from wattmart.llm.texts import to_byte_buffers

# Id of the end-of-document piece. The piece is empty, so it never appears in a lattice.
END = 0

# Processing is vectorised across words up to this byte depth; the few longer words finish one edge at a time.
_SHARED_DEPTH = 200


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level trie of subword pieces, with the natural log probability of each piece.

    ``steps[n]`` is the transition into node ``n + 1``, encoded as ``parent * 256 + byte``; the root is node 0.
    ``pieces`` maps each node to its piece id, or to -1 if no piece ends there.
    """

    steps: pd.Index
    pieces: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def of(cls, scores: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary by normalising per-piece log scores.

        A space marks the start of a word, and ``b""`` is the end-of-document piece. If missing, that piece and any
        single bytes are added with the minimum score, so that every text can be segmented.
        """
        min_score = min(scores.values(), default=0.0)
        scores = (
            {b"": min_score}
            | {bytes([byte]): min_score for byte in range(256)}
            | scores
        )
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in scores:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        pieces = np.full(len(transitions) + 1, -1, np.int32)
        pieces[terminal_nodes] = np.arange(len(scores))
        weights = np.fromiter(scores.values(), float)
        return cls(
            pd.Index(list(transitions)), pieces, weights - np.logaddexp.reduce(weights)
        )

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "Vocabulary":
        """Load the pieces and scores from a SentencePiece model.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces by frequency, so they
        are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece
            for piece in range(model.vocab_size())
            if not any(check(piece) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece) for piece in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        piece_bytes = (
            model.id_to_piece(piece).replace("▁", " ").encode() for piece in ids
        )
        return cls.of(dict(zip(piece_bytes, scores.tolist(), strict=True)))


class Lattice:
    """Segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = to_byte_buffers(
            pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        )
        word_idx = offsets_to_segment_ids(offsets)
        starts, ends, self._pieces = _find_pieces(
            data, offsets[1:][word_idx], vocabulary
        )
        self._words = word_idx[starts]
        self._weights = vocabulary.log_probabilities[self._pieces]
        self._vocabulary_size = len(vocabulary.log_probabilities)
        # A word of n bytes has n + 1 nodes, so shift byte offsets by the word index.
        self._sources, self._targets = starts + self._words, ends + self._words
        self._firsts = offsets[:-1] + np.arange(len(words))
        self._lasts = offsets[1:] + np.arange(len(words))
        self._size = len(data) + len(words)
        self._forward = self._sweep(self._firsts, self._sources, self._targets)

    def log_likelihoods(self) -> np.ndarray:
        """Return each word's natural log probability, marginalised over all its segmentations."""
        return self._forward[self._lasts]

    def expected_counts(self, frequencies: np.ndarray) -> np.ndarray:
        """Return each piece's expected count given the word ``frequencies``, using the forward-backward algorithm."""
        backward = self._sweep(self._lasts, self._targets, self._sources)
        edge_log_probs = (
            self._forward[self._sources] + self._weights + backward[self._targets]
        )
        edge_counts = (
            np.exp(edge_log_probs - self.log_likelihoods()[self._words])
            * frequencies[self._words]
        )
        return np.bincount(self._pieces, edge_counts, self._vocabulary_size)

    def _sweep(
        self, origins: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Sum path probabilities in log space from each word's origin to each of its nodes, in topological order."""
        totals = np.full(self._size, -np.inf)
        totals[origins] = 0
        depths = np.abs(sources - origins[self._words])
        max_depth = int(depths.max(initial=0))
        order = np.argsort(depths.astype(np.min_scalar_type(max_depth)), kind="stable")
        sources = sources[order]
        targets = targets[order]
        weights = self._weights[order]
        bounds = np.searchsorted(
            depths[order], np.arange(min(max_depth, _SHARED_DEPTH) + 2)
        )
        for start, end in pairwise(bounds):
            np.logaddexp.at(
                totals,
                targets[start:end],
                totals[sources[start:end]] + weights[start:end],
            )
        for edge in range(bounds[-1], len(order)):
            totals[targets[edge]] = np.logaddexp(
                totals[targets[edge]], totals[sources[edge]] + weights[edge]
            )
        return totals


def _find_pieces(
    data: np.ndarray, word_ends: np.ndarray, vocabulary: Vocabulary
) -> list[np.ndarray]:
    """Traverse the trie from all byte offsets at once and return the start, end and id of every matching piece."""
    starts = ends = np.arange(len(data))
    nodes, matches = np.zeros(len(data), np.int64), []
    while not matches or len(starts):
        nodes = vocabulary.steps.get_indexer(nodes * 256 + data[ends]) + 1
        ends, pieces = ends + 1, vocabulary.pieces[nodes]
        match_idx = np.flatnonzero(pieces > END)
        matches.append((starts[match_idx], ends[match_idx], pieces[match_idx]))
        active = np.flatnonzero((nodes > 0) & (ends < word_ends[starts]))
        starts = starts[active]
        ends = ends[active]
        nodes = nodes[active]
    return [np.concatenate(column) for column in zip(*matches, strict=True)]
