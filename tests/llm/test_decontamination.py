"""Test benchmark matching against a brute-force reference that fingerprints and verifies each window separately."""

from collections import Counter

import numpy as np
import pyarrow as pa
import regex

from tests.llm.corpora import frame, make_edge_case_rows, random_text
from wattmart.llm.decontamination import (
    ItemShingles,
    drop_contaminated,
    find_benchmark_matches,
    window_fingerprints,
)
from wattmart.llm.queries import flag_benchmark_leaks
from wattmart.llm.texts import word_hashes
from wattmart.runtime import create_local_dataframe

BENCHMARK_ITEMS = [
    (0, random_text("a", 14)),
    (1, random_text("b", 45)),
    (2, random_text("c", 300)),
    (3, "very short item"),
    (4, None),
    (5, "?!"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def reference_simhash(hashes):
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def shingle_similarity(item, window, shingle_words):
    def compute_weights(words):
        width = min(shingle_words, len(item))
        shingles = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        return Counter(
            {
                shingle: count * sum(map(len, shingle))
                for shingle, count in Counter(shingles).items()
            }
        )

    return (compute_weights(item) & compute_weights(window)).total() / compute_weights(
        item
    ).total()


def brute_force_matches(rows, radius, items=BENCHMARK_ITEMS[:4]):
    def tokenize_and_hash(text):
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
        return words, word_hashes(pa.array(words, pa.string()))

    for doc_id, (words, hashes) in (
        (doc_id, tokenize_and_hash(text)) for doc_id, text, _ in rows
    ):
        for item_id, (item, item_hashes) in (
            (item_id, tokenize_and_hash(text)) for item_id, text in items
        ):
            matches = []
            item_fingerprint = reference_simhash(item_hashes)
            for start in range(max(len(words) - len(item), 0) + 1):
                distance = (
                    reference_simhash(hashes[start : start + len(item)])
                    ^ item_fingerprint
                ).bit_count()
                similarity = shingle_similarity(
                    item, words[start : start + len(item)], 5
                )
                if distance <= radius and similarity >= 0.8:
                    matches.append((doc_id, item_id, start, distance, similarity))
            if matches:
                yield max(matches, key=lambda match: match[-1])


def test_window_fingerprints_match_reference_simhash():
    hashes = np.random.default_rng(0).integers(0, 2**64, 70, np.uint64)
    sizes = [1, 2, 3, 8, 9, 31, 64, 70, 71]
    for size, actual in zip(sizes, window_fingerprints(hashes, sizes), strict=True):
        assert actual.tolist() == [
            reference_simhash(hashes[start : start + size])
            for start in range(71 - size)
        ]


def test_shingles_are_weighted_by_length_and_frequency():
    assert ItemShingles(["a", "b", "long"], 2).share_in(["a", "b", "c"]) == 2 / 7
    assert ItemShingles(["a", "a", "a"], 2).share_in(["a", "a", "b"]) == 1 / 2
    assert ItemShingles(["a", "a", "b"], 2).share_in(["a", "a", "a"]) == 1 / 2


def test_finds_injected_items_without_flagging_edge_case_documents(spark):
    first, second, third = (text for _, text in BENCHMARK_ITEMS[:3])
    edited_words = second.split()
    edited_words[20] = "changed"
    injected_rows = [
        (1, f"{random_text(1, 30)} {first} {random_text(2, 30)}", "a"),
        (
            2,
            f"{random_text(3, 9)} “{second.upper().replace(' ', ',\n')}”!! {first}",
            "a",
        ),
        (3, f"{random_text(4, 20)} {' '.join(edited_words)} {random_text(5, 20)}", "a"),
        (4, " ".join(third.split()[:292]), "a"),
        (5, "A very short item.", "a"),
        (6, " ".join(second.split()[:22]), "a"),
        (7, " ".join(second.split()[22:]), "a"),
    ]
    rows = (
        injected_rows
        + make_edge_case_rows()
        + [(8, f"{random_text(6, 50_000)} {first}", "a"), (None, first, "a")]
    )
    expected = [*brute_force_matches(injected_rows, 11), (8, 0, 50_000, 0, 1.0)]
    matches_df = find_benchmark_matches(
        frame(spark, rows),
        benchmark(spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1]),
        radius=11,
        shard_bytes=1_000,
    )
    assert sorted(map(tuple, matches_df.collect())) == expected
    assert [match[:2] for match in expected] == [
        (1, 0),
        (2, 0),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 3),
        (8, 0),
    ]


def test_default_search_finds_similar_windows_at_any_hamming_distance(spark):
    items = [
        (size, random_text(f"item {size}", size))
        for size in (1, 4, 5, *range(15, 60, 4))
    ] + [(0, "la di " * 9)]
    texts = []
    # Generate synthetic truncated and edited variants of each item.
    for item_id, text in items:
        words = text.split()
        truncated = words[: len(words) - max(len(words) // 10, 1)]
        variants = [
            truncated,
            words[2:],
            words[:2] + words[3:],
            [*words[:2], "new", *words[2:]],
            [*words[:-1], "new"],
        ]
        texts += [
            f"{random_text(item_id, 3)} {' '.join(variant)} {random_text(item_id + 100, 6)}"
            for variant in variants
        ]
        texts += [
            " ".join(part)
            for part in (
                truncated + ["pad"] * 6,
                truncated,
                words[:8],
                words[8:],
                words * 2,
            )
        ]
    rows = [(n, text, "a") for n, text in enumerate(texts)]
    expected = sorted(brute_force_matches(rows, 64, items))
    docs = frame(spark, rows)
    benchmark_df = benchmark(spark, items)
    assert (
        sorted(map(tuple, find_benchmark_matches(docs, benchmark_df).collect()))
        == expected
    )
    assert max(match[3] for match in expected) > 15
    clean_ids = set(range(len(rows))) - {match[0] for match in expected}
    assert {
        row.doc_id for row in drop_contaminated(docs, benchmark_df).collect()
    } == clean_ids


def test_reports_earliest_of_many_identical_windows(spark):
    rows = [
        (1, f"{random_text(1, 7)} {'very short item ' * 20_000}", "a"),
        (2, "very short", "a"),
        (3, "item", "a"),
    ]
    assert list(
        map(
            tuple,
            find_benchmark_matches(frame(spark, rows), benchmark(spark)).collect(),
        )
    ) == [(1, 3, 7, 0, 1.0)]


def test_report_includes_all_rows_and_counts_items_with_null_id(spark, tmp_path):
    frame(spark, make_edge_case_rows()).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark(
        spark, [(None, random_text(72, 20)), (1, random_text(72, 30))]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = [
        (doc_id, True, 2, 1.0) if doc_id in (1007, 1008) else (doc_id, False, 0, 0.0)
        for doc_id, _, _ in make_edge_case_rows()
    ]
    actual = flag_benchmark_leaks(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_documents_or_benchmark_return_no_matches(spark):
    assert find_benchmark_matches(frame(spark, []), benchmark(spark)).collect() == []
    assert (
        find_benchmark_matches(
            frame(spark, make_edge_case_rows()), benchmark(spark, [])
        ).collect()
        == []
    )
