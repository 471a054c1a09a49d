"""Hamming distance self-join of 64-bit fingerprints using the generalised pigeonhole principle (Qin et al. 2018).

Split the bits into partitions and assign each a threshold of at least -1, such that ``sum(threshold + 1)`` equals
``distance + 1``. Two fingerprints within the distance are then within the threshold on at least one partition. Any
such allocation is exact, so each fingerprint uses the one with the lowest estimated cost. Correlated bits are grouped
together, which concentrates skew in one partition, where a low threshold avoids the hot values.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.llm.arrays import (
    MAX_PAIRS_PER_CHUNK,
    bit_masks,
    unpack_bits,
    bits_to_int,
    ragged_chunks,
)
from wattmart.llm.components import EDGE_SCHEMA, UnionFind
from wattmart.llm.distributed import sum_over_partitions, shuffle_partitions
from wattmart.runtime import broadcast_if_small, checkpoint_dataframe

# Maximum number of a partition's bits covered by each exact histogram used to estimate candidate counts.
_HISTOGRAM_BITS = 11
# Shuffling a probe to a cell costs about as much as verifying this many candidates.
_SHUFFLE_COST = 20
# Sentinel ``reach`` for index entries. For probes, ``reach`` is the remaining search radius in bits.
_INDEXED = -1
_ENTRY_SCHEMA = "cell long, key long, fingerprint long, node long, reach long"


@dataclass(frozen=True)
class BitPartition:
    """A subset of fingerprint bit positions; the first ``routing_bits`` determine which cell indexes a fingerprint.

    ``nearby`` holds one lookup table per group from ``_histogram_groups``: the fraction of all fingerprints at each
    Hamming distance from each value of that group's bits.
    """

    bits: np.ndarray
    routing_bits: int
    nearby: list[np.ndarray]

    def costs(self, bits: np.ndarray, n_fingerprints: int) -> np.ndarray:
        """Estimate each fingerprint's cost at thresholds -1, 0, 1 and so on, assuming the groups are independent."""
        n_thresholds = self.nearby[0].shape[1]
        distance_probs = np.zeros((len(bits), n_thresholds))
        distance_probs[:, 0] = 1
        for group, table in zip(_histogram_groups(self.bits), self.nearby, strict=True):
            group_probs = table[bits_to_int(bits[:, group])]
            distance_probs = np.stack(
                [
                    (distance_probs[:, : d + 1] * group_probs[:, d::-1]).sum(axis=1)
                    for d in range(n_thresholds)
                ],
                axis=1,
            )
        probe_costs = [
            _probing_cost(len(self.bits), self.routing_bits, threshold)
            for threshold in range(n_thresholds)
        ]
        return np.pad(
            n_fingerprints * distance_probs.cumsum(axis=1) + probe_costs,
            ((0, 0), (1, 0)),
        )


def find_hamming_edges(
    codes: DataFrame, max_distance: int, tile_rows: int = 200_000
) -> DataFrame:
    """Find edges between ``node`` ids whose distinct ``fingerprint`` values differ in at most ``max_distance`` bits.

    Returns ``node`` and a smaller ``parent``: a reduced edge set with the same connected components as all matches.
    ``codes`` is scanned several times, so it should be cached or checkpointed. A task holds about ``tile_rows``
    fingerprints and as many probes; a cell with more of either is split into tiles that cover their cross product.
    """
    n_fingerprints = codes.count()
    target_cells = max(
        8 * n_fingerprints / tile_rows, shuffle_partitions(codes.sparkSession) / 2, 1
    )
    partitions = _fit_partitions(
        codes, n_fingerprints, max_distance, math.ceil(math.log2(target_cells))
    )

    def generate_entry_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_entries(
                batch, partitions, n_fingerprints, max_distance
            )

    entries = codes.select("fingerprint", "node").mapInArrow(
        generate_entry_batches, _ENTRY_SCHEMA
    )
    tiles = _salt_skewed_cells(entries, tile_rows).groupBy(
        "cell", "index_part", "probe_part"
    )
    return tiles.applyInArrow(
        lambda tile: _probe_and_verify(tile, partitions, max_distance), EDGE_SCHEMA
    )


def group_correlated_bits(correlation: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Greedily form ``n_groups`` groups of nearly equal size, seeding each with the most correlated unassigned bit."""
    abs_correlation = np.abs(correlation) * (1 - np.eye(len(correlation)))
    unassigned = list(range(len(correlation)))
    groups = []
    for remaining_groups in range(n_groups, 0, -1):
        group_size = len(unassigned) // remaining_groups
        group = []
        while len(group) < group_size:
            affinity = abs_correlation[np.ix_(unassigned, group or unassigned)].sum(
                axis=1
            )
            group.append(unassigned.pop(int(affinity.argmax())))
        # The bits added last are the least correlated, which makes them the best routing bits.
        groups.append(np.array(group[::-1]))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Choose the minimum-cost thresholds by dynamic programming, vectorised over fingerprints.

    ``costs[partition, fingerprint, units]`` is the cost of the threshold ``units - 1``; all units must be allocated.
    """
    n_partitions, n_fingerprints, n_thresholds = costs.shape
    min_costs, choices = costs[0], np.zeros(costs.shape, np.int64)
    choices[0] = np.arange(n_thresholds)
    for partition in range(1, n_partitions):
        options = [
            costs[partition, :, : units + 1] + min_costs[:, units::-1]
            for units in range(n_thresholds)
        ]
        choices[partition] = np.stack(
            [option.argmin(axis=1) for option in options], axis=1
        )
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
    remaining = np.full(n_fingerprints, n_thresholds - 1)
    units = np.zeros((n_partitions, n_fingerprints), np.int64)
    for partition in reversed(range(n_partitions)):
        units[partition] = choices[partition, np.arange(n_fingerprints), remaining]
        remaining -= units[partition]
    return units - 1


def _fit_partitions(
    codes: DataFrame, n_fingerprints: int, max_distance: int, routing_bits: int
) -> list[BitPartition]:
    """Choose the bit partitions and build their value histograms over all fingerprints."""
    fingerprints = codes.select("fingerprint")

    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bits = unpack_bits(batch["fingerprint"].to_numpy()).astype(float)
        return bits.T @ bits

    joint_probs = sum_over_partitions(
        fingerprints, count_cooccurrences, (64, 64)
    ) / max(n_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(min=1e-12))
    n_partitions = min(
        range(2, max(max_distance, 1) + 2),
        key=lambda n: _estimate_uniform_cost(
            n, n_fingerprints, max_distance, routing_bits
        ),
    )
    partitions = group_correlated_bits(
        covariance / np.outer(stddev, stddev), n_partitions
    )
    groups = [group for bits in partitions for group in _histogram_groups(bits)]

    def build_histograms(batch: pa.RecordBatch) -> np.ndarray:
        bits = unpack_bits(batch["fingerprint"].to_numpy())
        return np.stack(
            [
                np.bincount(bits_to_int(bits[:, group]), minlength=1 << _HISTOGRAM_BITS)
                for group in groups
            ]
        )

    histograms = sum_over_partitions(
        fingerprints, build_histograms, (len(groups), 1 << _HISTOGRAM_BITS)
    ) / max(n_fingerprints, 1)
    tables = (_shares_by_distance(histogram, max_distance) for histogram in histograms)
    return [
        BitPartition(
            bits,
            min(routing_bits, len(bits)),
            [next(tables) for _ in _histogram_groups(bits)],
        )
        for bits in partitions
    ]


def _histogram_groups(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))


def _shares_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Compute the fraction of fingerprints at distances 0 to ``max_distance`` from each value, one bit per pass."""
    values = np.arange(len(histogram))
    table = np.zeros((len(histogram), max_distance + 1))
    table[:, 0] = histogram
    for bit in range(_HISTOGRAM_BITS):
        table[:, 1:] += table[values ^ (1 << bit), :-1]
    return table


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, weight) for weight in range(radius + 1))


def _probing_cost(width: int, routing_bits: int, threshold: int) -> int:
    return _hamming_ball_size(width, threshold) + _SHUFFLE_COST * _hamming_ball_size(
        min(routing_bits, width), threshold
    )


def _estimate_uniform_cost(
    n_partitions: int, n_fingerprints: int, max_distance: int, routing_bits: int
) -> float:
    """Estimate the cost per fingerprint with ``n_partitions`` partitions, assuming uniformly random fingerprints."""
    width = 64 // n_partitions
    thresholds = [
        (max_distance + 1 + i) // n_partitions - 1 for i in range(n_partitions)
    ]
    n_candidates = (
        n_fingerprints
        * sum(_hamming_ball_size(width, threshold) for threshold in thresholds)
        / 2**width
    )
    return n_candidates + sum(
        _SHUFFLE_COST + _probing_cost(width, routing_bits, threshold)
        for threshold in thresholds
    )


def _generate_entries(
    batch: pa.RecordBatch,
    partitions: list[BitPartition],
    n_fingerprints: int,
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    """For each fingerprint and partition, emit an index entry and a probe for every cell within its threshold."""
    fingerprints = batch["fingerprint"].to_numpy()
    nodes = batch["node"].to_numpy()
    bits = unpack_bits(fingerprints)
    thresholds = allocate_thresholds(
        np.stack([partition.costs(bits, n_fingerprints) for partition in partitions])
    )

    def build_batch(
        partition_idx: int, keys: np.ndarray, rows: np.ndarray, radii: np.ndarray
    ) -> pa.RecordBatch:
        local_keys, routing_keys = np.divmod(
            keys, 1 << partitions[partition_idx].routing_bits
        )
        columns = [
            routing_keys * len(partitions) + partition_idx,
            local_keys,
            fingerprints[rows],
            nodes[rows],
            radii,
        ]
        return pa.record_batch(columns, ["cell", "key", "fingerprint", "node", "reach"])

    for partition_idx, partition in enumerate(partitions):
        keys = bits_to_int(bits[:, partition.bits])
        yield build_batch(
            partition_idx, keys, np.arange(len(keys)), np.full(len(keys), _INDEXED)
        )
        for n_flips in range(min(thresholds[partition_idx].max(), max_distance) + 1):
            rows = np.flatnonzero(thresholds[partition_idx] >= n_flips)
            for mask in bit_masks(partition.routing_bits, n_flips):
                yield build_batch(
                    partition_idx,
                    keys[rows] ^ mask,
                    rows,
                    thresholds[partition_idx, rows] - n_flips,
                )


def _salt_skewed_cells(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Salt the index and probe sides of oversized cells, replicating each entry across the other side's salts."""
    is_index_entry = F.col("reach") == _INDEXED
    side_filters = {"index": is_index_entry, "probe": ~is_index_entry}
    salt_counts = [
        F.ceil(F.count_if(condition) / tile_rows).alias(f"{side}_parts")
        for side, condition in side_filters.items()
    ]
    skewed_cells = (
        entries.groupBy("cell")
        .agg(*salt_counts)
        .filter(F.greatest("index_parts", "probe_parts") > 1)
    )
    entries = entries.join(
        broadcast_if_small(checkpoint_dataframe(skewed_cells)), "cell", "left"
    )

    def explode_salts(side: str) -> Column:
        n_salts = F.greatest(F.col(f"{side}_parts"), F.lit(1))
        hashed_salt = F.array(F.pmod(F.xxhash64("fingerprint"), n_salts))
        return F.explode(
            F.when(side_filters[side], hashed_salt).otherwise(
                F.sequence(F.lit(0), n_salts - 1)
            )
        )

    return entries.withColumn("index_part", explode_salts("index")).withColumn(
        "probe_part", explode_salts("probe")
    )


def _probe_and_verify(
    tile: pa.Table, partitions: list[BitPartition], max_distance: int
) -> pa.Table:
    """Look up all keys within each probe's radius and return a spanning forest of pairs within ``max_distance``."""
    keys = tile["key"].to_numpy()
    radii = tile["reach"].to_numpy()
    fingerprints = tile["fingerprint"].to_numpy().view(np.uint64)
    partition = partitions[tile["cell"][0].as_py() % len(partitions)]
    index_rows = np.flatnonzero(radii == _INDEXED)
    index_rows = index_rows[np.argsort(keys[index_rows])]
    index_keys = keys[index_rows]
    forest = UnionFind(tile["node"].to_numpy())
    for n_flips in range(radii.max() + 1):
        masks = bit_masks(len(partition.bits) - partition.routing_bits, n_flips)
        active_probes = np.flatnonzero(radii >= n_flips)
        for probe_rows in np.array_split(
            active_probes, 1 + len(active_probes) * len(masks) // MAX_PAIRS_PER_CHUNK
        ):
            probe_keys = (keys[probe_rows, None] ^ masks).ravel()
            starts = np.searchsorted(index_keys, probe_keys)
            for lookup_idx, match_idx in ragged_chunks(
                starts, np.searchsorted(index_keys, probe_keys, "right") - starts
            ):
                left = probe_rows[lookup_idx // len(masks)]
                right = index_rows[match_idx]
                within_distance = (
                    np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                    <= max_distance
                )
                forest.join(
                    forest.places[left[within_distance]],
                    forest.places[right[within_distance]],
                )
    return pa.table(forest.links())
