"""Helpers for filtering and deduplicating documents by id and joining them to labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.runtime import broadcast_if_small, checkpoint_dataframe


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_cols`` from rows with a non-null id."""
    columns = F.col("doc_id").cast("long"), F.coalesce(
        F.col("text").cast("string"), F.lit("")
    ).alias("text")
    return docs.filter(F.col("doc_id").isNotNull()).select(*columns, *extra_cols)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null id and deduplicate by ``doc_id``, keeping the row whose text sorts last.

    If there are no duplicates, only the ids are shuffled.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if (
        valid_docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .count()
        == 0
    ):
        return valid_docs
    packed_df = valid_docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        packed_df.groupBy("doc_id")
        .agg(F.max_by("row", F.struct("text", F.to_json("row"))).alias("row"))
        .select("row.*")
    )


def exclude_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or appears in ``excluded_docs``, preserving column order."""
    ids = broadcast_if_small(
        checkpoint_dataframe(excluded_docs.select(F.col("doc_id").alias("unwanted_id")))
    )
    return docs.filter(docs["doc_id"].isNotNull()).join(
        ids, docs["doc_id"] == ids["unwanted_id"], "left_anti"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for rows in ``fold``, assigned by the CRC-32 of the ``doc_id`` string modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_rows: int,
    seed: int,
) -> DataFrame:
    """Sample up to ``max_rows`` ids, returning ``doc_id``, ``text`` and a 0/1 ``labels`` array in ``label_cols`` order.

    Label rows containing a null are ignored, and duplicate labels for an id resolve to the maximum. The sample is
    selected by hashing the id and then broadcast, so no text is shuffled.
    """
    docs = select_id_and_text(docs)
    label_array = F.array(
        *[F.max((F.col(name).cast("double") > 0).cast("int")) for name in label_cols]
    )
    doc_labels = (
        labels.select("doc_id", *label_cols)
        .dropna()
        .groupBy("doc_id")
        .agg(label_array.alias("labels"))
    )
    doc_labels = checkpoint_dataframe(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 53)) / (1 << 53)
    # Prefilter to reduce the rows each partition sends to the final sort and limit.
    candidates = doc_labels.filter(
        sample_key < (2 * max_rows + 100) / max(doc_labels.count(), 1)
    )
    return docs.join(
        F.broadcast(candidates.orderBy(sample_key, "doc_id").limit(max_rows)), "doc_id"
    )
