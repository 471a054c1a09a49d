"""Sum small matrices over the entities of a panel.

Panel estimators need sums of outer products, some of them per period. In SQL that would require a row
for every pair of an entity's periods. Instead, Spark partitions the panel by entity, each task multiplies
matrices one Arrow batch at a time, and Spark aggregates the partial sums. An entity has at most one row per
period, so entity size is bounded, and the result collected to the driver does not grow with the entity count.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EntityBlock:
    """A batch of complete entities, with each entity's rows stored contiguously."""

    def __init__(
        self,
        offsets: np.ndarray,
        period: np.ndarray,
        values: np.ndarray,
        n_periods: int,
    ) -> None:
        self.period = period
        self.values = values
        self.n_periods = n_periods
        self.sizes = np.diff(offsets, append=len(period))
        self._starts = offsets

    def entity_sums(self, matrix: np.ndarray) -> np.ndarray:
        """Sum the rows of each entity."""
        return np.add.reduceat(matrix, self._starts)

    def entity_means(self, matrix: np.ndarray) -> np.ndarray:
        """Average the rows of each entity."""
        return self.entity_sums(matrix) / self.sizes[:, None]

    def demeaned(self, matrix: np.ndarray) -> np.ndarray:
        """Subtract the entity mean from each row."""
        return matrix - np.repeat(self.entity_means(matrix), self.sizes, axis=0)

    def period_sums(self, matrix: np.ndarray) -> np.ndarray:
        """Sum the rows of each period."""
        return np.column_stack(
            [np.bincount(self.period, column, self.n_periods) for column in matrix.T]
        )

    def presence(self) -> np.ndarray:
        """Return an entity-by-period matrix of row counts."""
        cell_ids = (
            np.repeat(np.arange(len(self.sizes)), self.sizes) * self.n_periods
            + self.period
        )
        return (
            np.bincount(cell_ids, minlength=len(self.sizes) * self.n_periods)
            .reshape(-1, self.n_periods)
            .astype(float)
        )


def partition_by_entity(df: DataFrame) -> DataFrame:
    """Repartition and sort within partitions by entity, which must be the first column."""
    return df.repartition(df[0]).sortWithinPartitions(df[0])


def sum_over_entities(
    df: DataFrame,
    periods: Sequence,
    summarize: Callable[[EntityBlock], dict[str, np.ndarray]],
) -> dict[str, np.ndarray]:
    """Apply ``summarize`` to each block and sum the resulting arrays.

    ``df`` must have been partitioned with ``partition_by_entity``. Its columns are the entity, the period (one of
    ``periods``), and then the variables as doubles.
    """
    variables = df.columns[2:]
    known_periods = pa.array(periods)

    def build_block(batch: pa.Table, offsets: np.ndarray) -> EntityBlock:
        period = pc.index_in(batch.column(1), known_periods).to_numpy()
        values = np.column_stack([column.to_numpy() for column in batch.columns[2:]])
        return EntityBlock(offsets, period, values, len(known_periods))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1)
        for batch, offsets in _rebatch_by_entity(batches):
            total = total + np.concatenate(
                [
                    np.ravel(array)
                    for array in summarize(build_block(batch, offsets)).values()
                ]
            )
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"slot": nonzero_indices, "amount": total[nonzero_indices]}
        )

    sums = (
        df.mapInArrow(sum_partition, "slot bigint, amount double")
        .groupBy("slot")
        .sum("amount")
        .toArrow()
    )

    # Summarize a dummy row of zeros to infer the shapes needed to unflatten the sums.
    dummy_block = EntityBlock(
        np.zeros(1, int), np.zeros(1, int), np.zeros((1, len(variables))), len(periods)
    )
    shapes = {name: np.shape(array) for name, array in summarize(dummy_block).items()}
    ends = np.cumsum([int(np.prod(shape)) for shape in shapes.values()])
    flat_sums = np.zeros(ends[-1])
    flat_sums[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return {
        name: array.reshape(shape)
        for (name, shape), array in zip(shapes.items(), np.split(flat_sums, ends[:-1]))
    }


def _rebatch_by_entity(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield batches aligned to entity boundaries, along with the start offset of each entity."""
    remainder = None
    for batch in batches:
        table = (
            pa.table(batch)
            if remainder is None
            else pa.concat_tables([remainder, pa.table(batch)])
        )
        entities = table.column(0).to_numpy()
        offsets = np.flatnonzero(np.append(True, entities[1:] != entities[:-1]))
        if len(offsets) > 1:
            yield table.slice(0, offsets[-1]), offsets[:-1]
        remainder = table.slice(offsets[-1])
    if remainder is not None and len(remainder):
        yield remainder, np.zeros(1, int)
