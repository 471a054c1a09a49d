"""Two-way (entity and period) fixed effects for unbalanced panels.

Subtracting entity and period means once is exact only for a balanced panel. Following
Wansbeek and Kapteyn (1989), variables are demeaned by entity, which leaves a linear system for the period
effects with one equation per period. Building it takes two passes over the panel, regardless of the entity count.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmart.errors import ModelError
from wattmart.functions.columns import alias_columns, sum_of
from wattmart.operators.entity_blocks import (
    EntityBlock,
    partition_by_entity,
    sum_over_entities,
)
from wattmart.runtime import checkpoint_dataframe, create_local_dataframe

# A variable is absorbed when its residual sum of squares is at most this fraction of the total.
ABSORPTION_TOLERANCE = 1e-10

# Above this many periods, solve iteratively instead of building the dense system in every task.
MAX_DENSE_PERIODS = 1_000


@dataclass(frozen=True)
class Panel:
    """Panel data with a unique, non-null (entity, period) key."""

    rows: DataFrame
    entity: str
    time: str
    is_arranged: bool = False

    def stored(self) -> "Panel":
        """Partition the panel by entity and checkpoint it, so later passes avoid a shuffle."""
        other_columns = [
            name for name in self.rows.columns if name not in (self.entity, self.time)
        ]
        partitioned_df = partition_by_entity(
            self.rows.select(self.entity, self.time, *other_columns)
        )
        return Panel(
            checkpoint_dataframe(partitioned_df),
            self.entity,
            self.time,
            is_arranged=True,
        )


@dataclass(frozen=True)
class TwoWayEffects:
    """Fitted fixed effects, and the variables' cross-products before and after removing them.

    ``total`` holds the cross-products about the overall means, ``within`` those about entity means,
    ``between`` those of the entity means about the overall means, and ``remaining`` those of the residuals after
    removing both effects. ``entity_spread`` holds the sums of squares of the entity means about their own
    unweighted mean. ``entity_sizes[m]`` is the number of entities with ``m`` rows.
    """

    panel: Panel
    variables: list[str]
    periods: list
    period_sizes: np.ndarray
    entity_sizes: np.ndarray
    means: np.ndarray
    period_effects: np.ndarray
    total: np.ndarray
    within: np.ndarray
    between: np.ndarray
    entity_spread: np.ndarray
    remaining: np.ndarray

    @property
    def n_rows(self) -> int:
        return int(self.period_sizes.sum())

    @property
    def n_entities(self) -> int:
        return int(self.entity_sizes.sum())

    @property
    def n_periods(self) -> int:
        return len(self.periods)

    def sums_of_squares(self, variable: str) -> tuple[float, float]:
        """Return a variable's total and residual sums of squares; the latter is exactly 0 if it is absorbed."""
        index = self.variables.index(variable)
        total_ss = float(self.total[index, index])
        residual_ss = float(self.remaining[index, index])
        return total_ss, (
            residual_ss if residual_ss > ABSORPTION_TOLERANCE * total_ss else 0.0
        )

    def absorbs(self, variable: str) -> bool:
        """Return whether the fixed effects fully explain a variable."""
        return self.sums_of_squares(variable)[1] == 0

    def are_collinear(self, variables: Sequence[str]) -> bool:
        """Return whether the given unabsorbed variables are collinear after removing the fixed effects."""
        indices = [self.variables.index(name) for name in variables]
        return is_singular(self.remaining[np.ix_(indices, indices)])

    def centred(self) -> DataFrame:
        """Return the entity, the period and the variables centred on their overall means, partitioned by entity."""
        return _centre_variables(self.panel, self.variables, self.means)

    def combination(self, weights: np.ndarray) -> Column:
        """Return a linear combination of the centred variables."""
        terms = zip(self.variables, self.means.tolist(), weights.tolist())
        return sum_of(
            (F.col(name) - mean) * weight for name, mean, weight in terms if weight
        )

    def net_of_effects(self, combinations: Mapping[str, np.ndarray]) -> DataFrame:
        """Add a new column for each named linear combination of the variables, with the fixed effects removed."""
        df = self.panel.rows
        entity = self.panel.entity
        time = self.panel.time
        combined_effects = self.period_effects @ np.column_stack(
            list(combinations.values())
        )
        period_effects_df = create_local_dataframe(
            df.sparkSession,
            (
                [period, *effects]
                for period, effects in zip(self.periods, combined_effects)
            ),
            {time: dict(df.dtypes)[time], **dict.fromkeys(combinations, "double")},
        )
        period_adjusted = {
            name: self.combination(weights) - F.col(name)
            for name, weights in combinations.items()
        }
        demeaned = {
            name: F.col(name) - F.avg(name).over(Window.partitionBy(entity))
            for name in combinations
        }
        # Safe to broadcast: there is only one row per period.
        return (
            df.join(F.broadcast(period_effects_df), time)
            .withColumns(period_adjusted)
            .withColumns(demeaned)
        )

    def absorbed(self) -> DataFrame:
        """Return every variable with both fixed effects removed and its overall mean added back."""
        identity = np.eye(len(self.variables))
        residuals_df = self.net_of_effects(
            {f"_net_{name}": weights for name, weights in zip(self.variables, identity)}
        )
        restored = {
            name: F.col(f"_net_{name}") + mean
            for name, mean in zip(self.variables, self.means.tolist())
        }
        return residuals_df.select(
            self.panel.entity, self.panel.time, *alias_columns(**restored)
        )


def estimate_effects(
    panel: Panel, variables: Sequence[str], max_dense_periods: int = MAX_DENSE_PERIODS
) -> TwoWayEffects | None:
    """Fit entity and period fixed effects to finite, non-null variables. Return None if the panel is empty."""

    def aggregate_all(agg_func: Callable[[Column], Column]) -> Column:
        return F.array(*map(agg_func, numeric_columns))

    numeric_columns = [panel.rows[name].cast("double") for name in variables]
    period_stats = sorted(
        panel.rows.groupBy(panel.time)
        .agg(F.count("*"), *map(aggregate_all, (F.sum, F.min, F.max)))
        .collect()
    )
    if not period_stats:
        return None
    periods = [row[0] for row in period_stats]
    sizes, sums, mins, maxes = (
        np.array([row[index] for row in period_stats]) for index in range(1, 5)
    )
    # Centre a constant variable on its own value so that its sum of squares is exactly zero.
    means = np.where(
        mins.min(axis=0) == maxes.max(axis=0), mins[0], sums.sum(axis=0) / sizes.sum()
    )
    is_dense = len(periods) <= max_dense_periods

    def compute_moments(block: EntityBlock) -> dict[str, np.ndarray]:
        entity_means = block.entity_means(block.values)
        deviations = block.demeaned(block.values)
        moments = {
            "entity_sizes": np.bincount(
                np.minimum(block.sizes, block.n_periods), minlength=block.n_periods + 1
            ),
            "total": block.values.T @ block.values,
            "within": deviations.T @ deviations,
            "centre_sums": entity_means.sum(axis=0),
            "between": entity_means.T @ entity_means,
            "by_period": block.period_sums(deviations),
        }
        if is_dense:
            incidence = block.presence()
            moments["overlap"] = incidence.T @ (incidence / block.sizes[:, None])
        return moments

    centred_df = _centre_variables(panel, variables, means)
    moments = sum_over_entities(centred_df, periods, compute_moments)
    if is_dense:
        period_effects = _solve_directly(
            moments["overlap"], sizes, moments["by_period"]
        )
    else:
        period_effects = _solve_iteratively(
            centred_df, periods, sizes, moments["by_period"], np.diag(moments["total"])
        )
    return TwoWayEffects(
        panel=panel,
        variables=list(variables),
        periods=periods,
        period_sizes=sizes,
        entity_sizes=moments["entity_sizes"],
        means=means,
        period_effects=period_effects,
        total=moments["total"],
        within=moments["within"],
        between=moments["between"],
        entity_spread=np.diag(moments["between"])
        - moments["centre_sums"] ** 2 / moments["entity_sizes"].sum(),
        remaining=moments["within"] - moments["by_period"].T @ period_effects,
    )


def is_singular(matrix: np.ndarray) -> bool:
    """Return whether a symmetric matrix is singular, using a scale-invariant test."""
    scale = np.sqrt(np.abs(np.diag(matrix)))
    if not scale.all():
        return True
    return bool(
        np.abs(np.linalg.eigvalsh(matrix / np.outer(scale, scale))).min(initial=1.0)
        <= ABSORPTION_TOLERANCE
    )


def _centre_variables(
    panel: Panel, variables: Sequence[str], means: np.ndarray
) -> DataFrame:
    centred_columns = {
        name: panel.rows[name] - mean for name, mean in zip(variables, means.tolist())
    }
    centred_df = panel.rows.withColumns(centred_columns).select(
        panel.entity, panel.time, *variables
    )
    return centred_df if panel.is_arranged else partition_by_entity(centred_df)


def _solve_directly(
    overlap: np.ndarray, sizes: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve for the period effects, fixing one at zero in each connected component of periods linked by entities."""
    adjacency = overlap > 0
    roots = np.arange(len(sizes))
    previous_roots = None
    while not np.array_equal(roots, previous_roots):
        roots, previous_roots = (
            np.where(adjacency, roots[roots], len(sizes)).min(axis=1),
            roots,
        )
    is_free = roots != np.arange(len(sizes))
    effects = np.zeros_like(rhs)
    # Avoid ``solve``: OpenBLAS's threaded LU can hang after a fork, and this process forks to start the JVM.
    effects[is_free] = np.linalg.lstsq(
        (np.diag(sizes) - overlap)[np.ix_(is_free, is_free)], rhs[is_free]
    )[0]
    return effects


def _solve_iteratively(
    centred_df: DataFrame,
    periods: list,
    sizes: np.ndarray,
    rhs: np.ndarray,
    total_ss: np.ndarray,
) -> np.ndarray:
    """Solve for the period effects by preconditioned conjugate gradients; shuffle once and rescan per iteration."""
    checkpointed_df = checkpoint_dataframe(centred_df.select(*centred_df.columns[:3]))

    def apply_system_matrix(direction: np.ndarray) -> np.ndarray:
        def multiply_block(block: EntityBlock) -> dict[str, np.ndarray]:
            return {
                "product": block.period_sums(block.demeaned(direction[block.period]))
            }

        return sum_over_entities(checkpointed_df, periods, multiply_block)["product"]

    effects, residual = np.zeros_like(rhs), rhs
    direction = residual / sizes[:, None]
    error = (residual * direction).sum(axis=0)
    for _ in range(2 * len(periods) + 1):
        unconverged = error > 1e-22 * total_ss
        if not unconverged.any():
            return effects
        product = apply_system_matrix(direction)
        step = np.divide(
            error,
            (direction * product).sum(axis=0),
            out=np.zeros_like(error),
            where=unconverged,
        )
        effects = effects + step * direction
        residual = residual - step * product
        preconditioned = residual / sizes[:, None]
        error, previous_error = (residual * preconditioned).sum(axis=0), error
        direction = (
            preconditioned
            + np.divide(
                error, previous_error, out=np.zeros_like(error), where=unconverged
            )
            * direction
        )
    raise ModelError("the period effects did not converge")
