"""Test SimHash fingerprints, the Hamming join and connected components against an all-pairs reference."""

import itertools

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.corpora import (
    frame,
    make_edge_case_rows,
    random_text,
    texts_by_id,
    tokenize,
)
from wattmart.llm.components import connected_components
from wattmart.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
)
from wattmart.llm.queries import group_near_copies
from wattmart.llm.simhash import find_near_duplicate_groups
from wattmart.runtime import create_local_dataframe


def fingerprint(text):
    words = tokenize(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_close_pairs(codes, max_distance):
    return [
        (a, b)
        for a, b in itertools.combinations(codes, 2)
        if (codes[a] ^ codes[b]).bit_count() <= max_distance
    ]


def test_groups_near_duplicates_with_edge_case_documents(spark):
    rows = make_edge_case_rows() + [
        (n, f"{random_text('base', 300)} {random_text(n, n % 9)}", "a")
        for n in range(40)
    ]
    rows += [(50, "Two\tWORDS ", "a"), (51, "two words", "a")]
    codes = {doc_id: fingerprint(text) for doc_id, text in texts_by_id(rows).items()}
    components = reference_components(codes, find_close_pairs(codes, 4))
    actual = find_near_duplicate_groups(frame(spark, rows)).collect()
    assert sorted((row[0], row[1] % 2**64, row[2]) for row in actual) == [
        (n, codes[n], components[n]) for n in codes
    ]
    assert components[1003] == 1001 and components[51] == 50
    assert len({codes[n] for n in codes if components[n] == 0}) > 5


def test_sample_corpus_report_matches_brute_force(spark, tiny_dir):
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    codes = {row["doc_id"]: fingerprint(row["text"]) for row in docs}
    expected = {
        (n, f"{codes[n]:016x}", component_id)
        for n, component_id in reference_components(
            codes, find_close_pairs(codes, 4)
        ).items()
    }
    assert set(map(tuple, group_near_copies(spark, tiny_dir).collect())) == expected


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(frame(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(1, 200_000), (4, 60), (7, 200_000)]
)
def test_hamming_edges_preserve_connectivity_for_skewed_fingerprints(
    spark, distance, tile_rows
):
    rng = np.random.default_rng(distance)

    def flip_random_bits(code, num_flips, bit_width):
        return code ^ sum(
            1 << int(bit) for bit in rng.choice(bit_width, num_flips, replace=False)
        )

    centres = rng.integers(0, 2**63, 150).tolist()
    fingerprints = centres + [
        flip_random_bits(code, distance + index % 2, 63)
        for index, code in enumerate(centres)
    ]
    fingerprints += [flip_random_bits(centres[0], 7, 26) for _ in range(400)]
    codes = dict(enumerate(dict.fromkeys(fingerprints)))
    fingerprints_df = create_local_dataframe(
        spark, codes.items(), "node bigint, fingerprint bigint"
    ).coalesce(2)
    edges = find_hamming_edges(fingerprints_df, distance, tile_rows).collect()
    assert reference_components(codes, edges) == reference_components(
        codes, find_close_pairs(codes, distance)
    )


def test_thresholds_cover_distance_at_minimum_cost():
    costs = np.random.default_rng(0).exponential(size=(3, 30, 6)).cumsum(axis=2)
    allocations = [
        allocation
        for allocation in itertools.product(range(6), repeat=3)
        if sum(allocation) == 5
    ]
    for row, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            allocations, key=lambda allocation: costs[range(3), row, allocation].sum()
        )


def test_correlated_bits_share_a_partition():
    group_ids = np.arange(64) % 4
    groups = group_correlated_bits(
        np.where(group_ids[:, None] == group_ids, -0.8, 0.1), 4
    )
    assert sorted(group_ids[group].tolist() for group in groups) == [
        [group_id] * 16 for group_id in range(4)
    ]


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    path_nodes = np.random.default_rng(1).permutation(150).tolist()
    edges = [
        *itertools.pairwise(path_nodes),
        *((1000, leaf) for leaf in range(500, 700)),
    ]
    edges_df = create_local_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "node bigint, parent bigint"
    )
    expected = [(node, 0) for node in range(1, 150)] + [
        (node, 500) for node in (*range(501, 700), 1000)
    ]
    assert (
        sorted(map(tuple, connected_components(edges_df, links_per_task=100).collect()))
        == expected
    )
