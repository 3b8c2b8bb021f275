"""Per-series outlier detection using median absolute deviation (MAD) or sigma clipping."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.numbers import is_finite
from windrow.operators.points import SERIES_KEYS
from windrow.operators.quantiles import exact_percentiles
from windrow.operators.skew import find_large_groups, lookup_join
from windrow.sources.scratch import checkpoint, checkpoint_to_parquet

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_SD = 1.4826


def score_outliers(
    readings: DataFrame, min_readings: int, threshold: float
) -> DataFrame:
    """Return readings whose absolute robust z-score (exact median, MAD) exceeds ``threshold``."""
    readings = checkpoint(readings)
    medians = exact_percentiles(readings, SERIES_KEYS, F.col("value"), {"centre": 0.5})
    medians = checkpoint(medians.where(F.col("n") >= min_readings).drop("n"))
    deviation = F.col("value") - F.col("centre")
    with_medians = lookup_join(readings, medians, SERIES_KEYS)
    mads = exact_percentiles(with_medians, SERIES_KEYS, F.abs(deviation), {"mad": 0.5})
    stats = checkpoint(
        medians.join(mads.where(F.col("mad") > 0).drop("n"), list(SERIES_KEYS))
    )
    return (
        lookup_join(readings, stats, SERIES_KEYS)
        .withColumn("score", deviation / (MAD_TO_SD * F.col("mad")))
        .where(F.abs("score") > threshold)
    )


def sigma_clip(readings: DataFrame, min_readings: int, n_sigma: float) -> DataFrame:
    """Return each series' mean and standard deviation after iterative clipping at ``n_sigma``.

    A series that fits in memory is clipped to convergence in one task. Larger series are clipped
    together with one aggregation per iteration, so no task has to hold one in memory.
    """
    if n_sigma < 1:
        raise ValueError("a limit below one deviation could remove every value")
    values = checkpoint_to_parquet(readings.select(*SERIES_KEYS, "value"))
    large_series = find_large_groups(values, SERIES_KEYS)
    if large_series.isEmpty():
        return _clip_in_memory(values, min_readings, n_sigma)
    small_stats = _clip_in_memory(
        lookup_join(values, large_series, SERIES_KEYS, "left_anti"),
        min_readings,
        n_sigma,
    )
    large_series = large_series.where(F.col("n") >= min_readings)
    large_values = checkpoint_to_parquet(
        lookup_join(values, large_series, SERIES_KEYS, "left_semi")
    )
    return small_stats.unionByName(
        _clip_by_aggregation(large_values, large_series, n_sigma)
    )


def _clip_in_memory(values: DataFrame, min_readings: int, n_sigma: float) -> DataFrame:
    @F.pandas_udf("n_rounds int, n_kept long, mean_value double, sd double")
    def clip_udf(batch: pd.Series) -> pd.DataFrame:
        results = [_clip(series_values, n_sigma) for series_values in batch]
        return pd.DataFrame(results, columns=["n_rounds", "n_kept", "mean_value", "sd"])

    return (
        values.groupBy(*SERIES_KEYS)
        .agg(F.count("*").alias("n"), F.collect_list("value").alias("values"))
        .where(F.col("n") >= min_readings)
        .withColumn("clipped", clip_udf("values"))
        .select(*SERIES_KEYS, "n", "clipped.*")
    )


def _clip(values: np.ndarray, n_sigma: float) -> tuple[int, int, float, float]:
    inliers, n_rounds = np.sort(values), 0
    while inliers[0] < inliers[-1]:
        mean, sd = inliers.mean(), inliers.std(ddof=1)
        is_outlier = np.abs(inliers - mean) > n_sigma * sd
        if not is_outlier.any():
            return n_rounds, len(inliers), mean, sd
        inliers = inliers[~is_outlier]
        n_rounds = n_rounds + 1
    return n_rounds, len(inliers), inliers[0], 0.0


def _clip_by_aggregation(
    values: DataFrame, sizes: DataFrame, n_sigma: float
) -> DataFrame:
    """Sigma-clip large series. Inliers always form a value range, so only its bounds are tracked."""
    mean = F.col("mean_value")
    margin = n_sigma * F.col("sd")
    has_converged = (F.col("least") >= mean - margin) & (
        F.col("greatest") <= mean + margin
    )
    has_converged |= (F.col("least") == F.col("greatest")) | ~is_finite(mean + margin)
    next_state = {
        "n_rounds": F.col("n_rounds") + 1,
        "low": F.greatest("least", mean - margin),
        "high": F.least("greatest", mean + margin),
    }
    initial_state = {
        "n_rounds": F.lit(0),
        "low": F.lit(-math.inf),
        "high": F.lit(math.inf),
    }
    active_series = sizes.withColumns(initial_state)
    state_cols, result = active_series.columns, None
    while True:
        stats = checkpoint(
            lookup_join(values, active_series, SERIES_KEYS)
            .where(F.col("value").between(F.col("low"), F.col("high")))
            .groupBy(*SERIES_KEYS, "n", "n_rounds")
            .agg(
                F.count("*").alias("n_kept"),
                F.avg("value").alias("mean_value"),
                F.stddev_samp("value").alias("sd"),
                F.min("value").alias("least"),
                F.max("value").alias("greatest"),
            )
        )
        converged_stats = stats.where(has_converged).drop("least", "greatest")
        result = (
            converged_stats if result is None else result.unionByName(converged_stats)
        )
        active_series = (
            stats.where(~has_converged).withColumns(next_state).select(*state_cols)
        )
        if active_series.isEmpty():
            return result
