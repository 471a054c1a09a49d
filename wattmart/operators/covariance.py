"""Sandwich covariance estimators for a two-way fixed-effects regression.

A row's score is its residual times its regressor vector (with a leading 1), after removing the fixed effects.
All score sums needed by the four estimators are computed in a single pass.
"""

from dataclasses import dataclass

import numpy as np

from wattmart.operators.entity_blocks import EntityBlock, sum_over_entities
from wattmart.operators.fixed_effects import TwoWayEffects


@dataclass(frozen=True)
class SandwichCovariance:
    """Covariance matrices of the intercept and slopes, in that order, under different error assumptions."""

    bread: np.ndarray
    row_products: np.ndarray
    entity_products: np.ndarray
    period_scores: np.ndarray

    def robust(self) -> np.ndarray:
        """Return the heteroskedasticity-robust covariance (White 1980)."""
        return self._around(self.row_products)

    def clustered_by_entity(self) -> np.ndarray:
        """Return the entity-clustered covariance, robust to heteroskedasticity and within-entity correlation."""
        return self._around(self.entity_products)

    def clustered_two_ways(self) -> np.ndarray:
        """Return the covariance clustered by both entity and period (Cameron, Gelbach and Miller 2011)."""
        return self._around(
            self.entity_products
            + self.period_scores.T @ self.period_scores
            - self.row_products
        )

    def kernel(self, bandwidth: int) -> np.ndarray:
        """Return the Driscoll-Kraay (1998) covariance (Bartlett kernel) for cross-sectional and serial correlation."""
        scores = self.period_scores
        meat = scores.T @ scores
        for lag in range(1, bandwidth + 1):
            lag_products = scores[lag:].T @ scores[:-lag]
            meat = meat + (1 - lag / (bandwidth + 1)) * (lag_products + lag_products.T)
        return self._around(meat)

    def _around(self, meat: np.ndarray) -> np.ndarray:
        covariance = self.bread @ meat @ self.bread.T
        return (covariance + covariance.T) / 2


def build_sandwich(
    effects: TwoWayEffects,
    regressor_indices: list[int],
    residual_weights: np.ndarray,
    scale: float,
) -> SandwichCovariance:
    """Aggregate the scores of the selected regressors; every resulting covariance is multiplied by ``scale``."""
    period_effects = effects.period_effects

    def sum_scores(block: EntityBlock) -> dict[str, np.ndarray]:
        demeaned = block.demeaned(block.values - period_effects[block.period])
        scores = (demeaned @ residual_weights)[:, None] * np.column_stack(
            [np.ones(len(demeaned)), demeaned[:, regressor_indices]]
        )
        entity_scores = block.entity_sums(scores)
        return {
            "row_products": scores.T @ scores,
            "entity_products": entity_scores.T @ entity_scores,
            "period_scores": block.period_sums(scores),
        }

    # Scores use mean-centred regressors, which keeps the constant orthogonal to them and the inverse well
    # conditioned. The first row of the bread matrix converts the intercept back to the uncentred regressors.
    bread = np.zeros((len(regressor_indices) + 1,) * 2)
    bread[0, 0] = 1 / effects.n_rows
    bread[1:, 1:] = np.linalg.inv(
        effects.remaining[np.ix_(regressor_indices, regressor_indices)]
    )
    bread[0, 1:] = -effects.means[regressor_indices] @ bread[1:, 1:]
    return SandwichCovariance(
        np.sqrt(scale) * bread,
        **sum_over_entities(effects.centred(), effects.periods, sum_scores)
    )
