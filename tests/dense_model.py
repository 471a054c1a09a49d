"""Reference two-way fixed-effects model: a dense regression with a dummy variable for each area and each month."""

import numpy as np
import pandas as pd


class DenseModel:
    def __init__(self, rows, outcome, regressors):
        self.frame = pd.DataFrame(rows).sort_values(
            ["area_id", "month_date"], ignore_index=True
        )
        self.areas = pd.get_dummies(self.frame.area_id).to_numpy(float)
        self.months = pd.get_dummies(self.frame.month_date).to_numpy(float)
        self.y = self.frame[outcome].to_numpy(float)
        self.x = self.frame[list(regressors)].to_numpy(float)
        self.params = ["Intercept", *regressors]
        self.n, self.k = self.x.shape
        self.df = self.n - self.k - self.areas.shape[1] - self.months.shape[1] + 1

        design = np.hstack([self.x, self.areas, self.months])
        solution = np.linalg.lstsq(design, self.y)[0]
        self.slopes = solution[: self.k]
        self.coefs = np.append(
            self.y.mean() - self.x.mean(axis=0) @ self.slopes, self.slopes
        )
        self.resid = self.y - design @ solution
        self.fitted = self.coefs[0] + self.x @ self.slopes

    def net(self, values):
        """Partial out the area and month fixed effects from ``values``."""
        return ols_residuals(np.hstack([self.areas, self.months]), values)

    def covariances(self):
        x = np.column_stack([np.ones(self.n), self.net(self.x) + self.x.mean(axis=0)])
        influence = np.linalg.pinv(x) * self.resid
        same_area = self.areas @ self.areas.T
        same_month = self.months @ self.months.T
        month_index = self.months.argmax(axis=1)
        weights = {
            "robust": np.eye(self.n),
            "cluster_area": same_area,
            "cluster_area_month": np.maximum(same_area, same_month),
            "kernel_bartlett_bw6": np.maximum(
                1 - abs(month_index[:, None] - month_index) / 7, 0
            ),
        }
        return {
            spec: self.n / self.df * influence @ weight @ influence.T
            for spec, weight in weights.items()
        }


def ols_residuals(design, values):
    """Return the least-squares residuals from regressing ``values`` on ``design``."""
    return values - design @ np.linalg.lstsq(design, values)[0]
