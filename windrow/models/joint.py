"""Score multivariate anomalies across three metrics using per-series Mahalanobis distance."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.numbers import is_finite, pearson
from windrow.operators.skew import lookup_join

# The metrics are treated as collinear if the correlation matrix determinant is below this value.
_SINGULARITY_TOLERANCE = 1e-6


def train_joint(
    samples: DataFrame, columns: Sequence[str], min_samples: int
) -> DataFrame:
    """Fit per-series ``means``, sample standard deviations ``sds`` and pairwise ``correlations``."""
    if len(columns) != 3:
        raise ValueError("a joint model takes exactly three columns")
    models = samples.groupBy("series_key").agg(
        F.count("*").alias("n"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(*map(F.stddev_samp, columns)).alias("sds"),
        F.array(*(pearson(*pair) for pair in combinations(columns, 2))).alias(
            "correlations"
        ),
    )
    is_nonsingular = is_finite(_determinant()) & (
        _determinant() >= _SINGULARITY_TOLERANCE
    )
    return models.where((F.col("n") >= min_samples) & is_nonsingular)


def score_joint(
    samples: DataFrame, models: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add the Mahalanobis distance as ``score``, dropping samples whose series has no model.

    Each standardised value is replaced by its residual after regressing on the preceding values.
    The residuals are uncorrelated, so their variance-scaled squares sum to the squared distance.
    """
    means, sds = F.col("means"), F.col("sds")
    x, y, z = ((F.col(name) - means[i]) / sds[i] for i, name in enumerate(columns))
    xy, xz, yz = _correlations()
    y_resid, y_resid_var = y - xy * x, 1 - xy * xy
    z_resid = z - xz * x - (yz - xy * xz) / y_resid_var * y_resid
    z_resid_var = _determinant() / y_resid_var
    squared_distance = (
        x * x + y_resid * y_resid / y_resid_var + z_resid * z_resid / z_resid_var
    )
    joined = lookup_join(samples, models, ["series_key"])
    return joined.select(*samples.columns, F.sqrt(squared_distance).alias("score"))


def _correlations() -> list[Column]:
    return [F.col("correlations")[i] for i in range(3)]


def _determinant() -> Column:
    xy, xz, yz = _correlations()
    return 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz
