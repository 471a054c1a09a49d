"""Utilities for processing Arrow text batches in slices to limit per-task memory use."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmart.llm.arrays import (
    read_at_byte_offsets,
    chunk_bounds_by_size,
    lengths_to_offsets,
    offsets_to_segment_ids,
    splitmix64,
)

SLICE_BYTES = 1 << 20

_ASCII_SYMBOLS_AS_SPACES = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


class WordCounts(NamedTuple):
    """Word frequencies: one entry in ``texts``, ``words`` and ``counts`` per (text, word) pair, sorted by text."""

    vocabulary: pa.Array
    texts: np.ndarray
    words: np.ndarray
    counts: np.ndarray


class Words(NamedTuple):
    """A flattened array of words from multiple texts, with the offsets that delimit each text."""

    values: pa.Array
    offsets: np.ndarray

    def counted(self) -> WordCounts:
        """Count the occurrences of each distinct word in each text."""
        encoded = self.values.dictionary_encode()
        pairs, counts = np.unique(
            offsets_to_segment_ids(self.offsets) << 32 | encoded.indices.to_numpy(),
            return_counts=True,
        )
        return WordCounts(encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, counts)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte view of a string or binary array, and the offsets that delimit each value."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offset_buffer, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes; the inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> Words:
    """Split texts into non-empty words on ASCII whitespace."""
    split = pc.ascii_split_whitespace(texts)
    values = split.flatten()
    offsets = split.offsets.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(values).to_numpy() > 0
    return (
        Words(values, offsets)
        if non_empty.all()
        else Words(values.filter(non_empty), lengths_to_offsets(non_empty)[offsets])
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters, marks and digits, treating punctuation as whitespace."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data, offsets = to_byte_buffers(lowered)
    return split_words(
        binary_array(data.tobytes().translate(_ASCII_SYMBOLS_AS_SPACES), offsets).view(
            pa.string()
        )
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    """Hash words by their length and their first and last eight bytes. Use only where collisions are acceptable."""
    data, offsets = to_byte_buffers(words)
    lengths = np.diff(offsets)
    byte_windows = read_at_byte_offsets(data, "<u8")
    read_lengths = np.minimum(lengths, 8)
    unused_bits = (64 - 8 * read_lengths).astype(np.uint64)
    head = byte_windows[offsets[:-1]] << unused_bits
    tail = byte_windows[offsets[1:] - read_lengths] << unused_bits
    return splitmix64(splitmix64(head) + tail + lengths.astype(np.uint64))


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` word hashes into one shingle hash."""
    combined = hashes
    for shift in range(1, width):
        combined = combined[:-1] * np.uint64(1_000_003) + hashes[shift:]
    return combined


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries into about ``target_bytes`` of ``text`` each; null texts become empty."""
    for batch in batches:
        texts = (
            batch["text"].fill_null("") if batch["text"].null_count else batch["text"]
        )
        filled_batch = batch.set_column(
            batch.schema.get_field_index("text"), "text", texts
        )
        for start, end in chunk_bounds_by_size(to_byte_buffers(texts)[1], target_bytes):
            yield filled_batch[start:end]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about ``target_bytes``."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffered)
            buffered = []
            buffered_bytes = 0
            yield combined
    if buffered:
        yield pa.concat_batches(buffered)


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply ``function`` to text slices as an Arrow UDF of SQL type ``return_type``, passing null texts as empty."""

    def compute(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(batch["text"])
                for batch in slice_text_batches([pa.record_batch({"text": texts})])
            ]
        )

    return F.arrow_udf(compute, return_type)(text.cast("string"))
