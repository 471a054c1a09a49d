"""Exact nearest neighbours of binary codes by incremental multi-index hashing (Norouzi, Punjani and Fleet 2014).

Codes are split into m segments, each with its own hash table. Step s probes table s mod m for values at Hamming
distance s div m from the query's segment. Any code not found by step s differs in more than s bits, so a query
terminates as soon as its k-th verified distance is at most s.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wattmart.llm.arrays import (
    MAX_PAIRS_PER_CHUNK,
    bit_masks,
    bits_to_int,
    lengths_to_offsets,
    ragged_chunks,
    ragged_range,
    run_start_indices,
    run_start_mask,
)
from wattmart.llm.distributed import shuffle_partitions
from wattmart.llm.texts import binary_array, to_byte_buffers
from wattmart.operators.numbering import top_k_per_group
from wattmart.runtime import checkpoint_dataframe

_NEIGHBOUR_COLUMNS = ["query_id", "neighbour_id", "distance"]


def sign_code(vector: Column) -> Column:
    """Quantise a numeric array to a binary code, most significant bit first, with a 1 for each positive element.

    Null and NaN elements encode as 0. A null or empty array produces an empty code.
    """

    def encode(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
        offsets = lengths_to_offsets((lengths + 7) // 8)
        bits = np.zeros(8 * offsets[-1], bool)
        bits[ragged_range(8 * offsets[:-1], lengths)] = (
            vectors.flatten().to_numpy(zero_copy_only=False) > 0
        )
        return binary_array(np.packbits(bits), offsets)

    return F.arrow_udf(encode, "binary")(vector)


def nearest_codes(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 500_000,
    block_rows: int = 20_000,
) -> DataFrame:
    """Find each query's ``k`` nearest corpus rows by Hamming distance. Both inputs need ``id`` and a binary ``code``.

    Returns ``query_id``, a 1-based ``rank_no``, ``neighbour_id`` and ``distance``. Ties are broken by id, and
    self-matches are included. The entire corpus is indexed in shards of up to roughly ``shard_rows`` rows. Each shard
    is searched with blocks of about ``block_rows`` queries, and the per-shard results are merged.

    On both sides, rows with a null id or a null or empty code are dropped, exact duplicates are removed, and shorter
    codes are zero-padded. If the corpus has fewer than ``k`` rows, all are returned. Queries with the same id share
    one neighbour list, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Among rows with the same code, only the k smallest ids can appear in any result.
    corpus = checkpoint_dataframe(
        top_k_per_group(_select_valid_codes(corpus), ["code"], ["id"], k).drop(
            "rank_no"
        )
    )
    queries = checkpoint_dataframe(_select_valid_codes(queries))
    num_shards = max(
        math.ceil(corpus.count() / shard_rows),
        corpus.sparkSession.sparkContext.defaultParallelism,
    )
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    num_partitions = min(
        4 * num_shards * num_blocks, shuffle_partitions(corpus.sparkSession)
    )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        bucketed_df = df.withColumn(
            bucket_col, F.pmod(F.hash("id", "code"), F.lit(num_buckets))
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        # Tiles are small but compute-heavy, so set the partition count to stop AQE from coalescing them by size.
        return replicated_df.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    tiles = group_by_tile(corpus, "shard", num_shards, "block", num_blocks).cogroup(
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
    )
    candidates = tiles.applyInArrow(
        lambda shard, block: _search_tile(shard, block, k),
        "query_id long, neighbour_id long, distance long",
    )
    neighbours = top_k_per_group(
        candidates, ["query_id"], ["distance", "neighbour_id"], k
    )
    return neighbours.select("query_id", "rank_no", "neighbour_id", "distance")


class MultiIndex:
    """Index of binary codes with one hash table per segment, sized for about one code per bucket."""

    def __init__(self, codes: np.ndarray):
        self._size = len(codes)
        self._bits = 8 * codes.shape[1]
        num_segments = math.ceil(self._bits / max(self._size.bit_length(), 4))
        self._segments = np.array_split(np.arange(self._bits), num_segments)
        self._keys = self._keys_of(codes)
        self._orders = np.argsort(self._keys, axis=1)
        self._bounds = [
            lengths_to_offsets(np.bincount(keys, minlength=1 << len(segment)))
            for keys, segment in zip(self._keys, self._segments, strict=True)
        ]

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of each query's nearest codes, sorted by distance and then by row."""
        query_keys = self._keys_of(queries)
        num_segments = len(self._segments)
        # Encode each neighbour as distance * size + row, so a single integer sorts by distance and then by row.
        top_k = np.full(
            (len(queries), min(k, self._size)), (self._bits + 1) * self._size
        )
        active, step = np.arange(len(queries)), 0
        while len(active):
            radius, table = divmod(step, num_segments)
            masks = bit_masks(len(self._segments[table]), radius)
            bounds = self._bounds[table]
            for query_chunk in np.array_split(
                active, 1 + len(active) * len(masks) // MAX_PAIRS_PER_CHUNK
            ):
                probe_keys = (query_keys[table, query_chunk, None] ^ masks).ravel()
                for probe_idx, entries in ragged_chunks(
                    bounds[probe_keys], bounds[probe_keys + 1] - bounds[probe_keys]
                ):
                    query_idx = query_chunk[probe_idx // len(masks)]
                    rows = self._orders[table, entries]
                    distances, first_steps = self._compare(query_keys, query_idx, rows)
                    scores = distances * self._size + rows
                    enters_top_k = (first_steps == step) & (
                        scores < top_k[query_idx, -1]
                    )
                    _merge_top_k(top_k, query_idx[enters_top_k], scores[enters_top_k])
            active = active[top_k[active, -1] // self._size > step]
            step = step + 1
        return np.divmod(top_k, self._size)

    def _keys_of(self, codes: np.ndarray) -> np.ndarray:
        segment_bits = (
            codes[:, segment // 8] >> (segment % 8).astype(np.uint8) & 1
            for segment in self._segments
        )
        return np.stack([bits_to_int(bits).astype(np.int32) for bits in segment_bits])

    def _compare(
        self, keys: np.ndarray, query_idx: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's full Hamming distance and the first step that finds it, used to avoid double counting."""
        distances = np.zeros(len(rows), np.int64)
        first_steps = np.full(len(rows), np.iinfo(np.int64).max)
        for table, (index_keys, query_keys) in enumerate(
            zip(self._keys, keys, strict=True)
        ):
            segment_distances = np.bitwise_count(
                index_keys[rows] ^ query_keys[query_idx]
            ).astype(np.int64)
            distances += segment_distances
            np.minimum(
                first_steps,
                segment_distances * len(self._segments) + table,
                out=first_steps,
            )
        return distances, first_steps


def _merge_top_k(top_k: np.ndarray, query_idx: np.ndarray, scores: np.ndarray) -> None:
    """Merge new scores into each query's sorted top-k list, in place."""
    updated_idx = np.unique(query_idx)
    k = top_k.shape[1]
    group_ids = np.concatenate([np.repeat(updated_idx, k), query_idx])
    values = np.concatenate([top_k[updated_idx].ravel(), scores])
    order = np.lexsort((values, group_ids))
    in_top_k = (
        np.arange(len(order)) - run_start_indices(run_start_mask(group_ids[order])) < k
    )
    top_k[updated_idx] = values[order[in_top_k]].reshape(-1, k)


def _select_valid_codes(df: DataFrame) -> DataFrame:
    codes_df = checkpoint_dataframe(df.select(F.col("id").cast("long"), "code"))
    return codes_df.filter(F.col("id").isNotNull() & (F.length("code") > 0)).distinct()


def _search_tile(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    if not len(shard) or not len(block):
        return pa.table([np.zeros(0, np.int64)] * 3, _NEIGHBOUR_COLUMNS)
    shard = shard.sort_by("id")
    data, offsets = to_byte_buffers(
        pa.concat_arrays([*shard["code"].chunks, *block["code"].chunks])
    )
    lengths = np.diff(offsets)
    codes = np.zeros((len(lengths), lengths.max()), np.uint8)
    codes[np.arange(lengths.max()) < lengths[:, None]] = data
    distances, rows = MultiIndex(codes[: len(shard)]).search(codes[len(shard) :], k)
    query_ids = np.repeat(block["id"].to_numpy(), rows.shape[1])
    return pa.table(
        [query_ids, shard["id"].to_numpy()[rows.ravel()], distances.ravel()],
        _NEIGHBOUR_COLUMNS,
    )
