"""Queries that run the operators with production settings on the tables in a corpus directory.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text)
and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``. Every query processes its full table and
summarises the operator's output in a report that is cheap to store and to compare between runs.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import alias_columns
from wattmart.llm.decontamination import find_benchmark_matches
from wattmart.llm.distributed import use_small_batches
from wattmart.llm.documents import in_fold
from wattmart.llm.hamming_search import nearest_codes, sign_code
from wattmart.llm.lattice import Vocabulary
from wattmart.llm.likelihood import score_likelihood
from wattmart.llm.mixing import MixPlan, cyclic_weights, mix_sources
from wattmart.llm.quality import QualityModel, fit_quality_model
from wattmart.llm.simhash import find_near_duplicate_groups
from wattmart.llm.suffix_dedup import remove_duplicate_substrings
from wattmart.llm.token_files import read_token_files, write_token_files
from wattmart.llm.tokenizing import tokenizer_path
from wattmart.runtime import get_checkpoint_dir
from wattmart.sources.inputs import read_raw_input

NEAR_DUPLICATE_SETTINGS = {"shingle_words": 4, "max_distance": 4}


def plan_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, with round-robin weights 3, 1, 2 and at most two epochs per source."""
    return mix_sources(docs, cyclic_weights([3, 1, 2]), budget_share=1.5, max_epochs=2)


def fit_production_quality_model(docs: DataFrame, corpus_dir: str) -> QualityModel:
    """Fit the quality classifier, holding out a third of the labels for evaluation."""
    labels = read_raw_input(docs.sparkSession, corpus_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_is_quality_holdout()))


def export_and_verify_tokens(
    docs: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write token files, by default to a new shared directory, and read back each document's location and checksum."""
    spark = docs.sparkSession
    output_dir = output_dir or f"{get_checkpoint_dir(spark)}/tokens-{uuid.uuid4()}"
    write_token_files(docs, output_dir, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, output_dir, with_ids=False)


def mix_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix, with its source's size and target."""
    usage = plan_production_mix(_read_documents(spark, corpus_dir)).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def flag_benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the number of matched items and the highest similarity."""
    docs = _read_documents(spark, corpus_dir)
    matches = find_benchmark_matches(
        docs, read_raw_input(spark, corpus_dir, "benchmark")
    ).distinct()
    match_stats = matches.groupBy("doc_id").agg(
        *alias_columns(n_items=F.count("*"), similarity=F.max("similarity"))
    )
    doc_stats = (
        docs.select("doc_id")
        .join(match_stats, "doc_id", "left")
        .fillna(0, ["n_items", "similarity"])
    )
    return doc_stats.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "similarity"
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, by sign-bit Hamming distance, of embeddings whose id is a multiple of 100."""
    vectors = read_raw_input(spark, corpus_dir, "embeddings")
    codes = vectors.select(
        *alias_columns(id="vec_id", code=sign_code(F.col("embedding")))
    )
    return nearest_codes(codes, codes.filter(F.col("id") % 100 == 0), k=10)


def score_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label and whether it was held out."""
    docs = _read_documents(spark, corpus_dir)
    scored = fit_production_quality_model(docs, corpus_dir).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def remove_repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50+ byte spans of an earlier one, with a hash of the remainder."""
    removed_bytes = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_duplicate_substrings(
        _read_documents(spark, corpus_dir), window=50
    ).select(
        "doc_id",
        "n_bytes",
        *alias_columns(
            n_removed=removed_bytes,
            n_spans=F.size("spans").cast("long"),
            kept_sha256=F.sha2("kept", 256),
        ),
    )


def export_token_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Export all documents to token files, then read them back to report on each document."""
    return export_and_verify_tokens(_read_documents(spark, corpus_dir))


def score_language_model(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability, training on six of seven folds."""
    is_holdout = in_fold(2, 7)
    vocabulary = Vocabulary.from_sentencepiece(tokenizer_path("piece_bpe_32k.model"))
    scored = score_likelihood(
        _read_documents(spark, corpus_dir), vocabulary, training=~is_holdout
    )
    return scored.select("doc_id", is_holdout.alias("held_out"), *scored.columns[1:])


def group_near_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, corpus_dir), **NEAR_DUPLICATE_SETTINGS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    use_small_batches(spark)
    return read_raw_input(spark, corpus_dir, "documents")


def _is_quality_holdout() -> Column:
    return in_fold(1, 3)
