"""Correlations merged across periods and tiles match those computed over the full series."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from windrow.operators.correlation import (
    PERIOD_HOURS,
    correlate_sites,
    group_correlated,
)


def make_readings(spark, values: np.ndarray, hours: np.ndarray):
    """Build synthetic readings for one site, one series per row of ``values``, skipping NaNs."""
    series_idx, hour_idx = np.nonzero(~np.isnan(values))
    table = pa.table(
        {
            "series": series_idx,
            "hour": hours[hour_idx],
            "value": values[series_idx, hour_idx],
        }
    )
    return spark.createDataFrame(table).select(
        F.lit("s").alias("site"),
        F.format_string("%04d", "series").alias("series_key"),
        F.timestamp_seconds(F.col("hour") * 3600).alias("ts"),
        "value",
    )


def test_multi_period_correlation_handles_gaps_level_shifts_and_outliers(spark):
    rng = np.random.default_rng(0)
    hours = np.arange(-200, 200) * PERIOD_HOURS // 50
    values = rng.normal(size=(8, 400)) + rng.normal(size=400)
    values[0, :250] = values[1, 200:] = values[2, 1::2] = np.nan
    values[3] += 1e8
    values[4] = hours // PERIOD_HOURS
    values[5] = 0.1
    values[6, 101] = 3.4e38

    expected = {}
    for a, b in zip(*np.triu_indices(len(values), 1)):
        x, y = values[[a, b]][:, ~np.isnan(values[a] + values[b])]
        if len(x) >= 24:
            is_constant = min(x.std(), y.std()) < 1e-6
            r = (
                None
                if is_constant
                else pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-7)
            )
            expected[a, b] = len(x), r
    pairs = correlate_sites(make_readings(spark, values, hours), 24, band=3).collect()
    assert len(pairs) == len(expected)
    assert {(int(a), int(b)): (n, r) for a, b, _, n, r in pairs} == expected


def test_correlation_scales_to_two_thousand_series_per_site(spark):
    rng = np.random.default_rng(1)
    series_ids = np.arange(2000)
    values = rng.normal(size=(5, 30))[series_ids % 5] + rng.normal(0, 0.01, (2000, 30))
    readings = make_readings(spark, values, np.arange(-15, 15))
    n_pairs, r_sum = correlate_sites(readings, 24).agg(F.count("*"), F.sum("r")).first()
    assert n_pairs == 2000 * 1999 // 2
    assert r_sum == pytest.approx(np.triu(np.corrcoef(values), 1).sum())
    groups = sorted(group_correlated(readings, 24, 0.95).collect())
    assert groups == [
        (f"{series_id:04d}", f"{series_id % 5:04d}", 400) for series_id in series_ids
    ]
