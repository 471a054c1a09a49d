"""Read and write a corpus as compact binary files of token ids.

A folder contains the files under ``shards`` and a Parquet table ``index``, written last, with one row per document id
range. File names start with their range number. Each file is little-endian and contains, in order: the header, each
document's id and token count (int64), each block's offset into the words and into the escaped ids (int64, one more than
the block count), the Simple-8b words (uint64), the escaped ids, a CRC-32 of all preceding bytes, and a line feed.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import sum_or_zero
from wattmart.llm.arrays import chunk_bounds_by_size, lengths_to_offsets
from wattmart.llm.documents import select_id_and_text
from wattmart.llm.simple8b import BLOCK_IDS, PackedIds, encode
from wattmart.llm.texts import binary_array, coalesce_batches, slice_text_batches
from wattmart.llm.tokenizing import TextEncoder
from wattmart.runtime import create_local_dataframe
from wattmart.schema import to_ddl

# Each task caches the token ids of words it has seen, so larger ranges improve the cache hit rate.
_RANGE_BYTES = 64 << 20
_ENCODED_BYTES, _DECODED_IDS = 2 << 20, 1 << 18

_MAGIC = b"S8B1"
# Magic, bytes per escaped id, range number, the file's token offset within its range, and the counts of documents,
# block offsets, words and escaped ids.
_HEADER_FORMAT = "<4sI6q"
_FOOTER_FORMAT = "<Ic"
_INDEX_SCHEMA = "id_range bigint, first_doc_id bigint, last_doc_id bigint, n_tokens bigint, start bigint"


class Shard(NamedTuple):
    """One token file: complete documents from range ``id_range``, starting at token ``offset`` within that range."""

    id_range: int
    offset: int
    doc_ids: np.ndarray
    lengths: np.ndarray
    packed: PackedIds

    def to_bytes(self) -> bytes:
        """Serialize the shard to the token file format."""
        sizes = (
            len(self.doc_ids),
            len(self.packed.word_offsets),
            len(self.packed.words),
            len(self.packed.escaped),
        )
        header = struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            self.packed.escaped.itemsize,
            self.id_range,
            self.offset,
            *sizes,
        )
        body = b"".join([header, self.doc_ids, self.lengths, *self.packed])
        return body + struct.pack(_FOOTER_FORMAT, zlib.crc32(body), b"\n")

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard without decoding its token ids. Raise ``ValueError`` if the file is corrupt."""
        body = memoryview(content)[: -struct.calcsize(_FOOTER_FORMAT)]
        if not content.startswith(_MAGIC) or not content.endswith(
            struct.pack(_FOOTER_FORMAT, zlib.crc32(body), b"\n")
        ):
            raise ValueError("this is not an intact token file")
        _, escape_bytes, id_range, offset, n_docs, n_offsets, n_words, n_escapes = (
            struct.unpack_from(_HEADER_FORMAT, body)
        )
        dtypes = ["<i8", "<i8", "<i8", "<i8", "<u8", f"<u{escape_bytes}"]
        arrays = []
        position = struct.calcsize(_HEADER_FORMAT)
        for dtype, count in zip(
            dtypes,
            [n_docs, n_docs, n_offsets, n_offsets, n_words, n_escapes],
            strict=True,
        ):
            arrays.append(np.frombuffer(body, dtype, count, position))
            position += arrays[-1].nbytes
        return cls(id_range, offset, arrays[0], arrays[1], PackedIds(*arrays[2:]))

    def ids_of(self, first: int, end: int) -> np.ndarray:
        """Return the token ids of the documents at indices ``[first, end)``, decoding only the blocks they span."""
        start = int(self.lengths[:first].sum())
        length = int(self.lengths[first:end].sum())
        ids = self.packed.decode(start // BLOCK_IDS, -(-(start + length) // BLOCK_IDS))
        return ids[start % BLOCK_IDS :][:length]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 8 << 20,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the tokens to a new folder in ``doc_id`` order.

    Each file covers about ``shard_bytes`` of text. Files go through Spark's commit protocol, so failed or retried tasks
    leave no partial or duplicate output. A null or empty text is encoded as just ``end_id``. Rows with a null id are
    dropped; rows with the same id are all written, ordered by text. Empty input produces an empty index.
    """
    tokenizer_config = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one content row per file, followed by a summary row for the range's index entry."""
        summary = None
        for shard in _encode_shards(batches, tokenizer_config, end_id, shard_bytes):
            first_id = summary[1] if summary else shard.doc_ids[0]
            summary = [
                shard.id_range,
                first_id,
                shard.doc_ids[-1],
                shard.offset + shard.lengths.sum(),
            ]
            # The text writer passes bytes through unchanged and appends the trailing line feed.
            yield _output_row(content=shard.to_bytes()[:-1])
        yield _output_row(summary=summary)
        # The worker outlives the task and would otherwise retain the encoder's memory.
        pa.default_memory_pool().release_unused()

    docs, spark, observation = (
        select_id_and_text(docs),
        docs.sparkSession,
        Observation(),
    )
    corpus_bytes = docs.agg(sum_or_zero(F.octet_length("text"))).first()[0]
    n_ranges = max(corpus_bytes // _RANGE_BYTES, spark.sparkContext.defaultParallelism)
    (
        docs.repartitionByRange(n_ranges, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode_range, "content binary, summary array<long>")
        .observe(observation, F.collect_list("summary").alias("summaries"))
        .filter(F.isnotnull("content"))
        .select(F.col("content").cast("string"))
        .write.options(maxRecordsPerFile=1, compression="none", lineSep="\n")
        .text(f"{folder}/shards")
    )
    summaries = sorted(observation.get["summaries"])
    starts = accumulate((n_tokens for *_, n_tokens in summaries), initial=0)
    index = create_local_dataframe(
        spark,
        ((*summary, start) for summary, start in zip(summaries, starts, strict=False)),
        _INDEX_SCHEMA,
    )
    index.coalesce(1).write.parquet(f"{folder}/index")


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each ``id_range`` with its ``first_doc_id``, ``last_doc_id``, ``n_tokens`` and ``start``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode each document to ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``ids`` holds the token ids as little-endian uint32 bytes, and ``ids_crc32`` is their checksum. If ``with_ids`` is
    false, the ids are still decoded but are not returned. One start offset per range is collected to the driver.
    """
    range_starts = dict(
        read_token_index(spark, folder).select("id_range", "start").collect()
    )
    schema = dict.fromkeys(["doc_id", "start", "n_tokens", "ids_crc32"], "long")
    if with_ids:
        schema["ids"] = "binary"

    def decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in chain.from_iterable(batch["content"] for batch in batches):
            shard = Shard.from_bytes(content.as_py())
            offsets = lengths_to_offsets(shard.lengths)
            starts = range_starts[shard.id_range] + shard.offset + offsets
            for first, end in chunk_bounds_by_size(offsets, _DECODED_IDS):
                ids, chunk_offsets = shard.ids_of(first, end), lengths_to_offsets(
                    shard.lengths[first:end]
                )
                columns = [
                    values[first:end]
                    for values in (shard.doc_ids, starts, shard.lengths)
                ]
                columns.append(
                    [zlib.crc32(ids[low:high]) for low, high in pairwise(chunk_offsets)]
                )
                columns.append(binary_array(ids.view(np.uint8), 4 * chunk_offsets))
                yield pa.record_batch(columns[: len(schema)], list(schema))

    files = (
        spark.read.format("binaryFile")
        .load(f"{folder}/shards")
        .filter(F.col("length") > 0)
    )
    return files.select("content").mapInArrow(decode_documents, to_ddl(schema))


def _encode_shards(
    batches: Iterable[pa.RecordBatch],
    tokenizer_config: str,
    end_id: int,
    shard_bytes: int,
) -> Iterator[Shard]:
    encoder, offset = None, 0
    for batch in coalesce_batches(
        slice_text_batches(batches, min(shard_bytes, _ENCODED_BYTES)), shard_bytes
    ):
        encoder = encoder or TextEncoder(tokenizer_config)
        ids, lengths = _ids_with_ends(encoder, batch, end_id)
        yield Shard(
            TaskContext.get().partitionId(),
            offset,
            batch["doc_id"].to_numpy(),
            lengths,
            encode(ids),
        )
        offset += len(ids)


def _ids_with_ends(
    encoder: TextEncoder, docs: pa.RecordBatch, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = [], []
    for batch in slice_text_batches([docs], _ENCODED_BYTES):
        token_ids, offsets = encoder.encode(batch["text"])
        ids.append(np.insert(token_ids, offsets[1:], end_id))
        lengths.append(np.diff(offsets) + 1)
    return np.concatenate(ids), np.concatenate(lengths)


def _output_row(
    content: bytes | None = None, summary: list[int] | None = None
) -> pa.RecordBatch:
    columns = pa.array([content], pa.binary()), pa.array(
        [summary], pa.list_(pa.int64())
    )
    return pa.record_batch(list(columns), ["content", "summary"])
