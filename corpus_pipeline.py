"""Corpus pipeline from raw documents to token files: quality filtering, deduplication, decontamination, mixing, encoding.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with ``labels`` and ``benchmark``.
All but the last return rows of ``docs`` with the schema unchanged. Null text is treated as empty, and every stage
accepts an empty DataFrame. The quality filter scores each row independently; later stages drop rows with a null ID,
and near-duplicate removal leaves one row per ID.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from wattmart.llm.decontamination import drop_contaminated
from wattmart.llm.distributed import use_small_batches
from wattmart.llm.queries import (
    NEAR_DUPLICATE_SETTINGS,
    export_and_verify_tokens,
    plan_production_mix,
    fit_production_quality_model,
)
from wattmart.llm.simhash import drop_near_duplicates
from wattmart.runtime import get_checkpoint_dir
from wattmart.sources.inputs import read_raw_input


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    use_small_batches(spark)
    return fit_production_quality_model(docs, sf_dir).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, **NEAR_DUPLICATE_SETTINGS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    use_small_batches(spark)
    return drop_contaminated(docs, read_raw_input(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, returning each zero, one or two times."""
    return plan_production_mix(docs).rows_of(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files, read them back and return a per-row report."""
    use_small_batches(spark)
    return export_and_verify_tokens(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to shared storage for the next stage to read."""
    run_dir = f"{get_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read_raw_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
