"""Test Hamming k-NN search against a brute-force sort of all distances."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wattmart.llm.hamming_search import MultiIndex, nearest_codes, sign_code
from wattmart.llm.queries import nearest_embeddings
from wattmart.runtime import create_local_dataframe


def brute_force_knn(rows, queries, k):
    def parse_valid_codes(records):
        return {
            (key, int.from_bytes(code, "little"))
            for key, code in records
            if key is not None and code
        }

    return sorted(
        (query_id, rank, key, distance)
        for query_id, query_code in parse_valid_codes(queries)
        for rank, (distance, key) in enumerate(
            sorted(
                ((c ^ query_code).bit_count(), n) for n, c in parse_valid_codes(rows)
            )[:k],
            1,
        )
    )


def codes(spark, rows):
    df = create_local_dataframe(
        spark,
        [(key, code and code.hex()) for key, code in rows],
        "id bigint, code string",
    )
    return df.coalesce(2).withColumns(
        {"code": F.unhex("code"), "shard": F.lit("x"), "distance": F.lit("x")}
    )


@pytest.mark.parametrize(
    ("size", "width", "k"), [(1, 8, 3), (300, 1, 20), (2000, 8, 10), (500, 17, 5)]
)
def test_multi_index_search_is_exact(size, width, k):
    indexed_codes, query_codes = np.split(
        np.random.default_rng(size).integers(0, 256, (size + 20, width), np.uint8),
        [size],
    )
    distances = np.bitwise_count(query_codes[:, None] ^ indexed_codes).sum(axis=2)
    knn_distances, knn_indices = MultiIndex(indexed_codes).search(query_codes, k)
    assert np.array_equal(
        knn_indices, np.argsort(distances, axis=1, kind="stable")[:, :k]
    )
    assert np.array_equal(knn_distances, np.sort(distances, axis=1)[:, :k])


def test_search_handles_edge_case_rows_across_shards_and_blocks(spark):
    rng = np.random.default_rng(0)
    rows = [(key, b"same" if key % 3 == 0 else rng.bytes(4)) for key in range(600)]
    rows += [
        (None, b"same"),
        (600, None),
        (601, b""),
        (602, b"s"),
        (603, b"same but longer"),
        rows[1],
    ]
    queries = rows[::50] + rows[-6:]
    knn_df = nearest_codes(
        codes(spark, rows), codes(spark, queries), k=5, shard_rows=30, block_rows=6
    )
    assert sorted(map(tuple, knn_df.collect())) == brute_force_knn(rows, queries, 5)


def test_empty_index_or_queries_return_no_matches(spark):
    codes_df = codes(spark, [(1, b"a")])
    empty_df = codes(spark, [])
    assert (
        nearest_codes(codes_df, empty_df).collect()
        == nearest_codes(empty_df, codes_df).collect()
        == []
    )


def test_sign_code_handles_edge_case_vectors(spark):
    vectors = spark.sql(
        "SELECT explode(array(array(1d, 0d, null, double('nan'), -1d, 2d), null, array())) AS v"
    )
    assert [
        bytes(row[0]) for row in vectors.select(sign_code(vectors.v)).collect()
    ] == [b"\x84", b"", b""]


def test_sample_embedding_search_matches_brute_force(spark, tiny_dir):
    embeddings = pq.read_table(f"{tiny_dir}/embeddings.parquet").to_pylist()
    rows = [
        (row["vec_id"], np.packbits(np.array(row["embedding"]) > 0).tobytes())
        for row in embeddings
    ]
    expected = brute_force_knn(rows, [row for row in rows if row[0] % 100 == 0], 10)
    assert sorted(map(tuple, nearest_embeddings(spark, tiny_dir).collect())) == expected
