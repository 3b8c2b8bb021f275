"""Grouped least-squares regression that scales to any number and size of groups.

Spark aggregates each group's examples into means and covariances. Only the resulting normal
equations are solved in NumPy, so no task has to hold a group's examples in memory.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.numbers import sum_columns

# Cutoffs for constant features (standard deviation) and collinearity (relative eigenvalue).
_CONSTANT_SD_TOLERANCE = 1e-9
_COLLINEARITY_TOLERANCE = 1e-12


def fit_linear(
    examples: DataFrame, keys: Sequence[str], features: Sequence[Column], target: Column
) -> DataFrame:
    """Return ``n``, ``intercept`` and ``weights`` per group. Constant features get zero weight.

    If ``keys`` is empty, return exactly one model, which predicts zero if there are no examples.
    """
    feature_names = [f"x{i}" for i in range(len(features))]
    training_df = examples.select(*keys, *features, target).toDF(
        *keys, *feature_names, "y"
    )

    @F.pandas_udf("array<double>")
    def solve(covariances: pd.Series) -> pd.Series:
        systems = np.stack(covariances).reshape(
            -1, len(feature_names), len(feature_names) + 1
        )
        return pd.Series(list(_solve_normal_equations(systems)))

    pairs = (
        sorted((row, column))
        for row in feature_names
        for column in (*feature_names, "y")
    )
    moments = training_df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.array(*(_zero_if_null(F.covar_pop(*pair)) for pair in pairs)).alias(
            "covariances"
        ),
        *(_zero_if_null(F.avg(name)).alias(name) for name in (*feature_names, "y")),
    )
    intercept = F.col("y") - _weighted_sum([F.col(name) for name in feature_names])
    models = moments.withColumn("weights", solve("covariances"))
    return models.select(*keys, "n", intercept.alias("intercept"), "weights")


def linear_score(features: Sequence[Column]) -> Column:
    """Return the prediction for rows that have ``intercept`` and ``weights`` columns."""
    return F.col("intercept") + _weighted_sum(features)


def _weighted_sum(features: Sequence[Column]) -> Column:
    return sum_columns(
        F.col("weights")[i] * feature for i, feature in enumerate(features)
    )


def _zero_if_null(value: Column) -> Column:
    return F.coalesce(value, F.lit(0.0))


def _solve_normal_equations(systems: np.ndarray) -> np.ndarray:
    """Solve a batch of normal equations, normalised to correlations for scale invariance."""
    systems = np.nan_to_num(systems, posinf=0.0, neginf=0.0)
    cov_xx = systems[:, :, :-1]
    cov_xy = systems[:, :, -1]
    sd = np.sqrt(np.einsum("gii->gi", cov_xx))
    scale = np.divide(1, sd, out=np.zeros_like(sd), where=sd > _CONSTANT_SD_TOLERANCE)
    correlations = cov_xx * scale[:, :, None] * scale[:, None, :]
    inverse = np.linalg.pinv(
        correlations, rcond=_COLLINEARITY_TOLERANCE, hermitian=True
    )
    return scale * np.einsum("gij,gj->gi", inverse, cov_xy * scale)
