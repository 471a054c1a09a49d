"""Evaluation metrics for model predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(
    df: DataFrame, model_col: str, actual: str, predicted: str
) -> DataFrame:
    """Compute ``n``, ``rmse``, ``mae`` and ``r2`` for each model, pooled over all its rows.

    ``r2`` may be negative, and is null if the actual values are all equal.
    """
    error = F.col(predicted) - F.col(actual)
    mse = F.avg(error * error)
    return df.groupBy(model_col).agg(
        F.count("*").alias("n"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(
            F.min(actual) < F.max(actual), 1 - F.try_divide(mse, F.var_pop(actual))
        ).alias("r2"),
    )
