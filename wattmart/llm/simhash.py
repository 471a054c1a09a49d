"""Near-duplicate document detection using SimHash fingerprints (Charikar 2002)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.llm.arrays import majority_bits, lengths_to_offsets, ragged_range
from wattmart.llm.components import connected_components
from wattmart.llm.documents import select_id_and_text, deduplicate_by_id, exclude_ids
from wattmart.llm.pigeonhole import find_hamming_edges
from wattmart.llm.texts import to_byte_buffers, apply_text_udf, split_words
from wattmart.operators.joins import skew_join
from wattmart.runtime import checkpoint_dataframe


def simhash(text: Column, shingle_words: int = 4, seed: int = 42) -> Column:
    """Return a text's 64-bit SimHash as a long: the bits set in more than half of its shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace, and each shingle's words are joined by a single space. Text
    with fewer than ``shingle_words`` words forms one shingle; text that is null or has no words returns 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts))
        word_bytes, byte_offsets = to_byte_buffers(
            pc.binary_join_element_wise(words.values.cast(pa.string()), "", " ")
        )
        word_counts = np.diff(words.offsets)
        shingle_sizes = np.minimum(word_counts, shingle_words)
        shingle_counts = np.where(word_counts > 0, word_counts - shingle_sizes + 1, 0)
        first_word_idx = ragged_range(words.offsets[:-1], shingle_counts)
        starts = byte_offsets[first_word_idx]
        ends = (
            byte_offsets[first_word_idx + np.repeat(shingle_sizes, shingle_counts)] - 1
        )
        content = word_bytes.tobytes()
        hash_fn = xxhash.xxh64_intdigest
        hashes = (
            hash_fn(content[start:end], seed)
            for start, end in zip(starts.data, ends.data, strict=True)
        )
        return pa.array(
            majority_bits(
                np.fromiter(hashes, np.uint64, len(starts)),
                lengths_to_offsets(shingle_counts),
            ).view(np.int64)
        )

    return apply_text_udf(compute_fingerprints, text, "long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per document: ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its group.
    Fingerprints are deduplicated before the search, so any number of exact duplicates costs a single entry.

    Null and empty texts have fingerprint 0 and are matched like any other. Rows with a null id are dropped, and
    duplicate ids keep the row with the greatest text. Empty input returns no rows.
    """
    return _cluster_distinct_docs(
        deduplicate_by_id(select_id_and_text(docs)), shingle_words, max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the lowest-id document in each group from ``find_near_duplicate_groups``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    groups = _cluster_distinct_docs(
        select_id_and_text(docs), shingle_words, max_distance
    )
    return exclude_ids(docs, groups.filter(groups.doc_id != groups.component_id))


def _cluster_distinct_docs(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "a shingle needs at least one word, and the distance must be from 0 to 63"
        )
    doc_fingerprints = checkpoint_dataframe(
        docs.select(
            "doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    nodes = checkpoint_dataframe(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = nodes.join(
        connected_components(find_hamming_edges(nodes, max_distance)), "node", "left"
    )
    components = roots.select(
        "fingerprint", F.coalesce("parent", "node").alias("component_id")
    )
    return skew_join(doc_fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
