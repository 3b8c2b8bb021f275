"""Build daily shapes (24 standardised hourly means) and search them by similarity to a pattern."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.clock import MICROS_PER_HOUR, bucket_start_time, utc_day
from windrow.functions.numbers import FLATNESS_TOLERANCE, is_finite
from windrow.operators.points import hourly_means
from windrow.operators.ranking import top_k

HOURS_PER_DAY = 24
SHAPE_KEYS = ("series_key", "utc_day")

# Distances are rounded to this many decimals for ranking; ties are broken by series and day.
_RANK_DECIMALS = 9


def day_shapes(readings: DataFrame) -> DataFrame:
    """Return ``series_key, utc_day, shape`` for one metric's complete, non-constant days."""
    sorted_means = F.sort_array(F.collect_list(F.struct("hour", "value")))["value"]
    standardised = F.transform("means", lambda x: (x - F.col("mean")) / F.col("sd"))
    return (
        hourly_means(readings, ["series_key"])
        .groupBy(
            "series_key",
            utc_day(bucket_start_time("hour", MICROS_PER_HOUR)).alias("utc_day"),
        )
        .agg(
            sorted_means.alias("means"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("sd"),
        )
        .where(
            (F.size("means") == HOURS_PER_DAY)
            & (F.col("sd") >= FLATNESS_TOLERANCE)
            & is_finite("sd")
        )
        .select(*SHAPE_KEYS, standardised.alias("shape"))
    )


def search_shapes(
    shapes: DataFrame, pattern: Sequence[float], max_shift: int, k: int
) -> DataFrame:
    """Return the ``k`` shapes nearest to ``pattern`` by DTW, warping up to ``max_shift`` hours."""
    if len(pattern) != HOURS_PER_DAY:
        raise ValueError(f"a pattern has {HOURS_PER_DAY} values")

    @F.pandas_udf("double")
    def distance_udf(batch: pd.Series) -> pd.Series:
        return pd.Series(_dtw_distances(np.stack(batch), pattern, max_shift))

    order_by = [F.round("distance", _RANK_DECIMALS), *SHAPE_KEYS]
    distances = shapes.select(*SHAPE_KEYS, distance_udf("shape").alias("distance"))
    return top_k(distances, order_by, k).select(*SHAPE_KEYS, "place", "distance")


def _dtw_distances(
    shapes: np.ndarray, pattern: Sequence[float], max_shift: int
) -> np.ndarray:
    """Compute banded dynamic time warping (DTW) distances, vectorised over all shapes."""
    cost = {(-1, -1): 0.0}
    for i in range(HOURS_PER_DAY):
        for j in range(max(0, i - max_shift), min(HOURS_PER_DAY, i + max_shift + 1)):
            predecessors = (i - 1, j), (i, j - 1), (i - 1, j - 1)
            min_cost = reduce(
                np.minimum, (cost[prev] for prev in predecessors if prev in cost)
            )
            cost[i, j] = min_cost + (shapes[:, i] - pattern[j]) ** 2
    return np.sqrt(cost[HOURS_PER_DAY - 1, HOURS_PER_DAY - 1])
