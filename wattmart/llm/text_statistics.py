"""Language-independent statistics that describe the structure of a text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattmart.llm.arrays import offsets_to_segment_ids
from wattmart.llm.texts import Words, to_byte_buffers, split_words

_BYTE_CLASSES = {
    "lower_case_bytes": string.ascii_lowercase.encode(),
    "upper_case_bytes": string.ascii_uppercase.encode(),
    "digit_bytes": string.digits.encode(),
    "space_bytes": b" \t\r\v\f",
    "line_break_bytes": b"\n",
    "sentence_mark_bytes": b".,;:",
    "exclamation_bytes": b"!?",
    "non_ascii_bytes": bytes(range(128, 256)),
    "symbol_bytes": bytes(range(128)),
}
_CLASS_OF_BYTE = np.array(
    [
        [code in members for members in _BYTE_CLASSES.values()].index(True)
        for code in range(256)
    ]
)

# Except for the two log features, each statistic is the square root of a fraction of the text's bytes or words.
STATISTICS = (
    "log_words",
    "log_word_length",
    *_BYTE_CLASSES,
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "short_words",
    "upper_case_words",
    "repeated_line_bytes",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` over each full text. An empty text produces all zeros."""
    n_texts = len(texts)
    n_classes = len(_BYTE_CLASSES)
    data, offsets = to_byte_buffers(texts)
    class_counts = np.bincount(
        offsets_to_segment_ids(offsets) * n_classes + _CLASS_OF_BYTE[data],
        minlength=n_texts * n_classes,
    )

    words = split_words(texts)
    vocabulary, row_indices, word_ids, counts = words.counted()
    lengths = pc.binary_length(vocabulary).to_numpy()[word_ids]
    is_upper_case = pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False)[
        word_ids
    ]
    max_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_word_counts, row_indices, counts)
    word_stats = [
        np.bincount(row_indices, minlength=n_texts),
        max_word_counts,
        _count_adjacent_duplicate_words(words),
        np.bincount(row_indices, counts * (lengths <= 3), n_texts),
        np.bincount(row_indices, counts * is_upper_case, n_texts),
    ]

    n_bytes = np.diff(offsets).clip(min=1)[:, None]
    n_words = np.diff(words.offsets)[:, None]
    return np.hstack(
        [
            np.log1p(n_words),
            np.log1p(
                np.bincount(row_indices, counts * lengths, n_texts)[:, None]
                / n_words.clip(min=1)
            ),
            np.sqrt(class_counts.reshape(n_texts, n_classes) / n_bytes),
            np.sqrt(np.column_stack(word_stats) / n_words.clip(min=1)),
            np.sqrt(_count_duplicate_line_bytes(texts)[:, None] / n_bytes),
        ]
    )


def _count_adjacent_duplicate_words(words: Words) -> np.ndarray:
    """Count the words in each text that repeat the preceding word."""
    row_indices = offsets_to_segment_ids(words.offsets)
    is_duplicate = pc.equal(words.values[1:], words.values[:-1]).to_numpy(
        zero_copy_only=False
    ) & (row_indices[1:] == row_indices[:-1])
    return np.bincount(row_indices[1:][is_duplicate], minlength=len(words.offsets) - 1)


def _count_duplicate_line_bytes(texts: pa.Array) -> np.ndarray:
    """For each text, count the bytes in lines that duplicate an earlier line."""
    split = pc.split_pattern(texts, "\n")
    lines, row_indices, line_ids, counts = Words(
        split.flatten(), split.offsets.to_numpy()
    ).counted()
    return np.bincount(
        row_indices,
        (counts - 1) * pc.binary_length(lines).to_numpy()[line_ids],
        len(texts),
    )
