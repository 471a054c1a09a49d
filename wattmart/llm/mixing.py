"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its queue's cumulative
word count, including that document, divided by the source's target. Serving all queues in order of finish time keeps
every prefix of the mix close to the target proportions, so the mix is that ordering truncated at the budget.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmart.functions.columns import first_match, sum_or_zero
from wattmart.llm.distributed import running_total
from wattmart.llm.documents import deduplicate_by_id
from wattmart.operators.joins import skew_join
from wattmart.operators.numbering import number_rows
from wattmart.runtime import checkpoint_dataframe

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
type Weighting = Callable[[DataFrame], DataFrame]


class MixPlan(NamedTuple):
    """The sampling plan for a data mix.

    ``documents`` has every document's ``doc_id``, ``source`` and ``size``, with its source's ``source_size`` and
    ``target``. ``schedule`` has one row per document occurrence: ``doc_id``, ``epoch``, ``size``, ``finish_time`` and
    ``start``, its word offset in the mix.
    """

    documents: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with each one's occurrence count (``copies``) and total words (``taken``) in the mix."""
        usage_by_doc = self.schedule.groupBy("doc_id").agg(
            F.sum("size").alias("taken"), F.count("*").alias("copies")
        )
        return self.documents.join(usage_by_doc, "doc_id", "left").fillna(
            0, ["taken", "copies"]
        )

    def rows_of(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per occurrence in the mix."""
        packed_rows = deduplicate_by_id(docs).select(
            "doc_id", F.struct("*").alias("row")
        )
        return packed_rows.join(self.schedule.select("doc_id"), "doc_id").select(
            "row.*"
        )


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    rules = [
        (F.col("source").eqNullSafe(source), weight)
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", first_match([*rules, (F.lit(True), default)])
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered, _ = number_rows(
            sources.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            "place",
        )
        weight_idx = ((F.col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), weight_idx)
        )

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float,
    max_epochs: float,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus word count, with at most ``max_epochs`` passes per source.

    A document's size is its word count, splitting on ASCII whitespace. The budget is allocated to sources by weight;
    any shortfall in one source is redistributed among the others. Ties in finish time are broken by ``doc_id``, so the
    plan is deterministic for a given seed.

    A null source is treated as a separate source. Documents with no words, or from a zero-weight source, are never
    sampled. Rows with a null id are dropped, and duplicate ids keep the row with the greatest text. Empty input
    returns an empty mix.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget cannot be negative, and a source needs more than 0 epochs"
        )
    source = F.col("source").cast("string")
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "long"
    )
    # The source can be null, so derive a non-null queue name to use as the join key.
    queue_key = F.coalesce(F.concat(F.lit(":"), source), F.lit("")).alias("queue")
    doc_sizes = checkpoint_dataframe(
        deduplicate_by_id(docs).select(
            "doc_id", source.alias("source"), queue_key, word_count.alias("size")
        )
    )

    sources = weighting(
        checkpoint_dataframe(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
    )
    sources = sources.select(
        queue_key,
        "source_size",
        F.greatest(F.col("weight"), F.lit(0.0)).alias("weight"),
    )
    sources = running_total(sources, ["queue"], "source_size", "queue_end")
    budget = budget_share * sources.agg(sum_or_zero("source_size")).first()[0]
    targets = _with_targets(sources, budget, max_epochs)

    documents = checkpoint_dataframe(
        skew_join(doc_sizes, targets.drop("weight"), "queue")
    )
    full_schedule = running_total(
        _schedule_documents(documents, max_epochs, seed),
        ["finish_time", "doc_id", "epoch"],
        "size",
        "end",
    )
    schedule = (
        full_schedule.filter(F.col("end") <= budget)
        .withColumn("start", F.col("end") - F.col("size"))
        .drop("end")
    )
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"), schedule
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Set targets by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= capacity
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            sum_or_zero(F.when(is_capped, capacity)),
            sum_or_zero(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(capacity, weight * words_per_weight)
            )
        words_per_weight = (budget - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _schedule_documents(
    documents: DataFrame, max_epochs: float, seed: int
) -> DataFrame:
    """Compute the virtual finish time of every candidate document occurrence.

    All queues are concatenated in one range-partitioned sort, so a large source can span as many tasks as it needs.
    """
    n_epochs = math.ceil(max_epochs)
    candidates = documents.filter((F.col("size") > 0) & (F.col("target") > 0)).drop(
        "source"
    )
    candidates = candidates.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(n_epochs - 1)))
    )
    candidates = candidates.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", "doc_id")
    )
    candidates = running_total(
        candidates, ["queue", "epoch", "draw", "doc_id"], "size", "end"
    )
    cumulative_words = F.col("end") - n_epochs * (
        F.col("queue_end") - F.col("source_size")
    )
    eligible = candidates.filter(
        cumulative_words <= F.col("source_size") * float(max_epochs)
    )
    return eligible.select(
        "doc_id",
        "epoch",
        "size",
        (cumulative_words / F.col("target")).alias("finish_time"),
    )
