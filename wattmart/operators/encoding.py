"""Turning numeric and categorical columns into a ``features`` vector, learning only from training rows.

What is learned about categories stays in a DataFrame and is joined, so a column may have any number of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattmart.functions.columns import alias_columns, sum_or_zero
from wattmart.operators.joins import join_lookup
from wattmart.operators.numbering import number_rows
from wattmart.operators.quantiles import summarize
from wattmart.operators.sampling import assign_fold
from wattmart.runtime import (
    checkpoint_dataframe,
    run_concurrently,
    create_local_dataframe,
)

# Below any real measurement, so that one split can set the rows without a value apart.
_MISSING_SENTINEL = -1e30


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns identify, label and describe a row."""

    key: str
    label: str
    numeric: Sequence[str]
    categorical: Sequence[str]


class Encoder(Protocol):
    """What was learned from training rows."""

    def encode(self, rows: DataFrame, is_training: bool = False) -> DataFrame:
        """Add the ``features`` column; ``is_training`` says that these are the rows that were learned from."""


class OneHotFeatureEncoder:
    """Numbers with gaps filled by their exact training median, then one indicator per training category.

    A number without any training value is left out. A category sets no indicator if it is null or has fewer than
    ``min_rows`` training rows.
    """

    def __init__(
        self, training: DataFrame, design: FeatureSpec, min_rows: int = 1
    ) -> None:
        seen = training.select(_explode_categories(design)).groupBy("feature").count()
        wanted = seen.filter(
            F.isnotnull("feature") & (F.col("count") >= min_rows)
        ).select("feature")
        summaries, (numbered, self._n_categories) = run_concurrently(
            training.sparkSession,
            lambda: summarize(training, {name: name for name in design.numeric}, [0.5]),
            lambda: number_rows(wanted, ["feature"], "number"),
        )
        self._design = design
        self._medians = {
            name: summary.quantiles[0]
            for name, summary in summaries.items()
            if summary.n
        }
        self._slots = numbered.select(
            (numbered.number + len(self._medians) - 1).cast("int").alias("slot"),
            "feature",
        )

    def feature_names(self) -> DataFrame:
        """Give the ``feature`` of each ``slot`` of the vectors."""
        numeric = create_local_dataframe(
            self._slots.sparkSession,
            enumerate(self._medians),
            "slot int, feature string",
        )
        return numeric.union(self._slots)

    def encode(self, rows: DataFrame, is_training: bool = False) -> DataFrame:
        """Add ``features`` as sparse vectors."""
        indicators = F.array_sort(F.array_compact("_found"))
        parts = alias_columns(
            type=F.lit(0),
            size=F.lit(max(len(self._medians) + self._n_categories, 1)),
            indices=F.concat(
                F.lit(list(range(len(self._medians)))).cast("array<int>"), indicators
            ),
            values=F.concat(
                F.array(*self._filled().values()),
                F.array_repeat(F.lit(1.0), F.size(indicators)),
            ),
        )
        # JSON is the one way that SQL has from the parts of a sparse vector to the vector type.
        holder = F.to_json(F.struct(F.struct(*parts).alias("vector")))
        vector = F.from_json(holder, StructType().add("vector", VectorUDT()))["vector"]
        return self._with_slots(rows).select(*rows.columns, vector.alias("features"))

    def entries(self, rows: DataFrame) -> DataFrame:
        """List each row's vector as ``feature`` and ``feature_value`` rows, leaving out indicators that are 0."""
        numbers = [(F.lit(name), value) for name, value in self._filled().items()]
        indicators = [
            (
                _category_feature_name(name),
                F.when(F.get("_found", place).isNotNull(), 1.0),
            )
            for place, name in enumerate(self._design.categorical)
        ]
        pairs = (
            F.struct(*alias_columns(feature=feature, feature_value=value))
            for feature, value in numbers + indicators
        )
        listed = self._with_slots(rows).select(
            self._design.key, F.inline(F.array(*pairs))
        )
        return listed.filter("feature_value IS NOT NULL")

    def _filled(self) -> dict[str, Column]:
        return {
            name: F.coalesce(name, F.lit(median))
            for name, median in self._medians.items()
        }

    def _with_slots(self, rows: DataFrame) -> DataFrame:
        return _lookup_encodings(
            rows, self._design, self._slots, "slot", self._n_categories
        )


class MeanTargetEncoder:
    """Numbers as they are, then each category as its smoothed mean training label, without any indicators.

    Training rows fall into ``folds`` parts and get the means of the other parts, so no category, however rare, tells
    a row its own label. ``prior_rows`` rows at the overall mean are added to every category. A missing number sorts
    below all others, and an unseen category gets the overall mean.
    """

    def __init__(
        self,
        training: DataFrame,
        design: FeatureSpec,
        folds: int = 5,
        prior_rows: float = 20.0,
    ) -> None:
        self._design = design
        self._part = assign_fold(design.key, folds, seed=-1)
        self._overall = training.agg(F.zeroifnull(F.avg(design.label))).first()[0]

        def mean_without(part: int) -> Column:
            label = F.when(F.col("part") != part, F.col("label"))
            return (sum_or_zero(label) + prior_rows * self._overall) / (
                F.count(label) + prior_rows
            )

        # No row is in the part after the last, so that entry is the mean of all training rows.
        means = F.array(*map(mean_without, range(folds + 1))).alias("means")
        labelled = training.select(
            _explode_categories(design),
            *alias_columns(part=self._part, label=design.label),
        )
        self._means = checkpoint_dataframe(labelled.groupBy("feature").agg(means))
        self._n_categories = self._means.count()
        self._all_parts = F.lit(folds)

    def encode(self, rows: DataFrame, is_training: bool = False) -> DataFrame:
        """Add ``features`` as dense vectors."""
        part = self._part if is_training else self._all_parts
        numbers = [
            F.coalesce(name, F.lit(_MISSING_SENTINEL)) for name in self._design.numeric
        ]
        means = F.transform(
            "_found", lambda found: F.coalesce(F.get(found, part), F.lit(self._overall))
        )
        vector = array_to_vector(
            F.concat(F.array(*numbers).cast("array<double>"), means)
        )
        found = _lookup_encodings(
            rows, self._design, self._means, "means", self._n_categories
        )
        return found.select(*rows.columns, vector.alias("features"))


def _category_feature_name(name: str) -> Column:
    return F.concat(F.lit(f"{name}="), name)


def _explode_categories(design: FeatureSpec) -> Column:
    return F.explode(
        F.array(*map(_category_feature_name, design.categorical)).cast("array<string>")
    ).alias("feature")


def _lookup_encodings(
    rows: DataFrame, design: FeatureSpec, learned: DataFrame, column: str, size: int
) -> DataFrame:
    """Add ``_found``: what ``learned`` holds in ``column`` for each of a row's categories, in the design's order.

    Categories are matched by their digests, so the size of a broadcast follows from their number alone.
    """
    found = [f"_found_{place}" for place in range(len(design.categorical))]
    for name, alias in zip(design.categorical, found, strict=True):
        lookup = learned.select(
            F.unhex(F.sha2("feature", 256)).alias("_digest"), F.col(column).alias(alias)
        )
        rows = join_lookup(
            rows.withColumn(
                "_digest", F.unhex(F.sha2(_category_feature_name(name), 256))
            ),
            lookup,
            "_digest",
            size,
        )
    return rows.withColumn(
        "_found", F.array(*found).cast(f"array<{dict(learned.dtypes)[column]}>")
    )
