"""Edge case tests on synthetic readings, with manually computed expected values."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, utc
from tests.test_estimates import min_vertex_count
from windrow import settings
from windrow.operators import episodes, intervals, smoothing
from windrow.operators.compress import compress

START = utc("2025-03-05")
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)


def readings(spark, **series: dict[timedelta, float]):
    rows = [
        ("m", key, START + offset, v)
        for key, values in series.items()
        for offset, v in values.items()
    ]
    return make_df(spark, "readings", rows)


def collect_sorted(df, *columns: str, by: str = "ts") -> list[tuple]:
    return [tuple(row) for row in df.orderBy(by).select(*columns).collect()]


@pytest.mark.parametrize("spike", [1e9, 1e15, 3.4e38, -1.7e308])
def test_extreme_value_does_not_affect_later_totals(spark, spike):
    minute = timedelta(minutes=1)
    spike_series = {
        offset * minute: spike if offset == 6 else 10.0 for offset in (5, 6, 7, 20, 40)
    }
    linear_series = {0 * minute: 1001.0, 59 * minute: 1060.0}
    df = readings(spark, a=linear_series, b=spike_series, c={6.5 * minute: 0.0})
    totals = collect_sorted(intervals.sum_series(df, ["metric"], 2 * HOUR), "total")
    expected = [1001, 1016, spike + 1007, spike / 2 + 1012.5, 1018, 1031, 1051, 1060]
    assert [total for (total,) in totals] == pytest.approx(expected, rel=1e-12)


def test_ewma_preserves_precision_across_step_change(spark):
    df = readings(spark, a={0 * TICK: 0.1, HOUR: 0.1, HOUR + TICK: 1e9})
    smoothed = [
        value for (value,) in collect_sorted(smoothing.with_ewma(df, HOUR), "smoothed")
    ]
    alpha = -np.expm1(np.log(0.5) / 3.6e9)
    assert smoothed == [0.1, 0.1, pytest.approx(0.1 + alpha * (1e9 - 0.1), rel=1e-12)]


def test_rolling_window_excludes_lower_bound(spark):
    df = readings(spark, a={0 * HOUR: 9.0, 3 * HOUR - TICK: 1.0, 3 * HOUR: 2.0})
    stats = collect_sorted(
        smoothing.rolling_stats(df, 3 * HOUR), "n", "mean_value", "max_value"
    )
    assert stats == [(1, 9, 9), (2, 5, 9), (2, 1.5, 2)]


def test_resample_interpolates_only_up_to_max_gap_inclusive(spark):
    df = readings(spark, a={0 * HOUR: 0.0, 2 * HOUR: 8.0, 4 * HOUR + TICK: 0.0})
    resampled = collect_sorted(
        intervals.resample(df, HOUR, 2 * HOUR), "value", "interpolated"
    )
    assert resampled == [(0, False), (4, True), (8, False)]


def test_counter_decrease_is_treated_as_reset_to_zero(spark):
    df = readings(
        spark, a={i * HOUR: value for i, value in enumerate([5.0, 9.0, 9.0, 2.0])}
    )
    increases = collect_sorted(intervals.counter_increases(df), "is_reset", "increase")
    assert increases == [(False, 4), (False, 0), (True, 2)]


def test_time_weighted_mean_splits_intervals_at_midnight(spark):
    df = readings(spark, a={23 * HOUR: 3.0, 25 * HOUR: 6.0, 40 * HOUR: 99.0})
    means_df = intervals.time_weighted_means(df, 2 * HOUR)
    assert collect_sorted(
        means_df, "utc_day", "covered_s", "mean_value", by="utc_day"
    ) == [
        (date(2025, 3, 5), 3600, 3),
        (date(2025, 3, 6), 10800, 5),
    ]


def test_alarm_triggers_at_upper_threshold_and_clears_below_lower_threshold(spark):
    values = [61.9, 62.0, 58.0, 70.0, 57.9, 60.0, 62.0]
    df = readings(spark, a={i * HOUR: value for i, value in enumerate(values)})
    alarms_df = episodes.find_alarms(df, 62, 58).withColumn("open", F.isnull("end_ts"))
    assert collect_sorted(alarms_df, "n", "peak", "open", by="start_ts") == [
        (3, 70, False),
        (1, 62, True),
    ]


def test_linear_series_spanning_many_chunks_compresses_to_endpoints(spark):
    linear_df = spark.range(500_000).select(
        F.lit("m").alias("metric"),
        F.lit("a").alias("series_key"),
        F.timestamp_millis(F.col("id") * 100).alias("ts"),
        (F.col("id") * 0.5).alias("value"),
    )
    assert collect_sorted(compress(linear_df, 0.05), "value") == [(0,), (249_999.5,)]


@pytest.mark.parametrize("group_rows", [1, 1000, 100_000])
def test_compression_meets_error_and_size_bounds_at_any_chunk_size(
    spark, configure, group_rows
):
    configure(settings.GROUP_ROWS.key, group_rows)
    rng = np.random.default_rng(0)
    times = np.arange(5000.0)
    signals = {
        "wave": np.sin(times / 700),
        "noisy_ramp": times + rng.uniform(-100, 100, len(times)),
        "walk": rng.normal(size=len(times)).cumsum(),
        "noise": rng.normal(size=len(times)),
    }
    offsets = [timedelta(seconds=time) for time in times]
    df = readings(
        spark, **{key: dict(zip(offsets, values)) for key, values in signals.items()}
    )
    elapsed_seconds = (F.unix_seconds("ts") - int(START.timestamp())).alias("second")
    compressed_pdf = compress(df, 0.05).select("series_key", elapsed_seconds).toPandas()
    for key, values in signals.items():
        indices = np.sort(compressed_pdf.second[compressed_pdf.series_key == key])
        tolerance = 0.05 * np.ptp(values) + 1e-9
        assert (
            np.abs(np.interp(times, indices, values[indices]) - values).max()
            <= tolerance
        )
        approximation_factor = 1 if group_rows > len(times) else 2
        assert len(indices) <= approximation_factor * min_vertex_count(
            times, values, tolerance
        ), key
