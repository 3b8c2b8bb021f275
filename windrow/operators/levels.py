"""Detect level shifts in hourly series using binary segmentation."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.clock import MICROS_PER_HOUR, bucket_start_time
from windrow.operators.points import SERIES_KEYS, hourly_arrays

# Relative tolerance for ties, to absorb floating-point error caused by summation order.
_TIE_TOLERANCE = 1e-12


def find_levels(readings: DataFrame, min_hours: int, min_shift: float) -> DataFrame:
    """Segment each series' hourly means and return each segment with its mean ``level``.

    A segment is split at the point that minimises squared error while leaving at least
    ``min_hours`` on each side, provided the two levels differ by at least ``min_shift``.
    """

    @F.pandas_udf("array<struct<first:long, last:long, n_hours:long, level:double>>")
    def segment_udf(hours: pd.Series, means: pd.Series) -> pd.Series:
        results = (
            _segments(*series, min_hours, min_shift) for series in zip(hours, means)
        )
        return pd.Series([list(segments) for segments in results])

    return (
        hourly_arrays(readings)
        .select(*SERIES_KEYS, F.inline(segment_udf("hours", "means")))
        .select(
            *SERIES_KEYS,
            bucket_start_time("first", MICROS_PER_HOUR).alias("first_hour"),
            bucket_start_time("last", MICROS_PER_HOUR).alias("last_hour"),
            "n_hours",
            "level",
        )
    )


def _segments(
    hours: np.ndarray, means: np.ndarray, min_hours: int, min_shift: float
) -> Iterator[dict]:
    pending = [(0, len(means))]
    while pending:
        start, end = pending.pop()
        segment = means[start:end]
        split_index = _find_best_split(segment, min_hours, min_shift)
        if split_index:
            pending += [(start, start + split_index), (start + split_index, end)]
        else:
            first, last = hours[start], hours[end - 1]
            yield {
                "first": first,
                "last": last,
                "n_hours": len(segment),
                "level": segment.mean(),
            }


def _find_best_split(means: np.ndarray, min_hours: int, min_shift: float) -> int | None:
    """Return the size of the best split's left side, or None if the segment should not be split."""
    n_left = np.arange(min_hours, len(means) - min_hours + 1)
    if not n_left.size:
        return None
    n_right = len(means) - n_left
    cumsum = np.cumsum(means - means[0])
    shift = np.abs(
        cumsum[n_left - 1] / n_left - (cumsum[-1] - cumsum[n_left - 1]) / n_right
    )
    # The gain is proportional to the reduction in squared error from the split.
    gain = n_left * n_right * shift**2
    best = np.argmax(gain >= gain.max() * (1 - _TIE_TOLERANCE))
    return (
        int(n_left[best]) if shift[best] >= min_shift * (1 - _TIE_TOLERANCE) else None
    )
