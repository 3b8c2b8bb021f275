"""Detect episodes in time series: gaps, alarms and stuck values."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.clock import MICROS_PER_SECOND, duration_micros, micros_between
from windrow.operators.points import SERIES_KEYS
from windrow.operators.quantiles import exact_percentiles
from windrow.operators.skew import HotKeys, find_hot_keys, lookup_join
from windrow.operators.timeline import Timeline
from windrow.settings import session_settings
from windrow.sources.scratch import checkpoint, checkpoint_to_parquet

# Regular intervals compress so well that a multi-file split could hold arbitrarily many rows.
_FILE_PER_TASK_CONF = {"spark.sql.files.openCostInBytes": "1g"}


def find_gaps(readings: DataFrame, factor: float) -> DataFrame:
    """Find intervals between readings that exceed ``factor`` times the series' median interval.

    Hot series are processed separately, so the others only need a sort, in small tasks.
    """
    hot_keys = find_hot_keys(readings, SERIES_KEYS)
    is_hot = hot_keys.match(SERIES_KEYS)
    intervals = _reading_intervals(
        readings.where(~is_hot), HotKeys((), 1, hot_keys.table_rows)
    )
    if hot_keys:
        intervals = intervals.unionByName(
            _reading_intervals(checkpoint_to_parquet(readings.where(is_hot)), hot_keys)
        )
    intervals = checkpoint_to_parquet(intervals)
    with session_settings(readings.sparkSession, _FILE_PER_TASK_CONF):
        return checkpoint(_filter_long_intervals(intervals, factor))


def _filter_long_intervals(intervals: DataFrame, factor: float) -> DataFrame:
    interval = F.col("spacing")
    medians = checkpoint(
        exact_percentiles(intervals, SERIES_KEYS, interval, {"usual": 0.5})
    )
    return (
        lookup_join(intervals, medians, SERIES_KEYS)
        .where(interval > factor * F.col("usual"))
        .select(
            *SERIES_KEYS,
            F.timestamp_micros(F.unix_micros("ts") - interval).alias("gap_start"),
            F.col("ts").alias("gap_end"),
            (interval / MICROS_PER_SECOND).alias("gap_s"),
            (F.col("usual") / MICROS_PER_SECOND).alias("usual_s"),
        )
    )


def _reading_intervals(readings: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return each ``ts`` after a series' first, with its ``spacing`` from the previous one."""
    with_previous = (
        Timeline.of_series(readings, hot=hot_keys, allow_repeats=True)
        .with_previous()
        .rows
    )
    interval = micros_between("previous_ts", "ts").alias("spacing")
    return with_previous.select(*SERIES_KEYS, "ts", interval).where(
        F.col("spacing") > 0
    )


def find_alarms(readings: DataFrame, raise_at: float, clear_below: float) -> DataFrame:
    """Find alarms from a value of at least ``raise_at`` to the next one under ``clear_below``.

    Values between the thresholds leave the state unchanged (hysteresis), so the state before a
    reading is set by the last reading outside that band. No sequential processing is needed.
    """
    if clear_below > raise_at:
        raise ValueError("clear_below must not be above raise_at")
    value, ts = F.col("value"), F.col("ts")
    threshold_state = F.when(value >= raise_at, True).when(value < clear_below, False)
    was_raised = F.coalesce("last_verdict", F.lit(False))
    is_raised = F.coalesce(threshold_state, was_raised)
    alarm_start = F.when(~was_raised, ts)
    timeline = (
        Timeline.of(readings, SERIES_KEYS)
        .earlier(last_verdict=threshold_state)
        .where(is_raised | was_raised)
    )
    return (
        timeline.earlier(last_opening=alarm_start)
        .rows.groupBy(
            *SERIES_KEYS, F.coalesce(alarm_start, "last_opening").alias("start_ts")
        )
        .agg(
            F.max(F.when(~is_raised, ts)).alias("end_ts"),
            F.count_if(is_raised).alias("n"),
            F.max(value).alias("peak"),
        )
    )


def find_stuck_runs(
    readings: DataFrame, min_readings: int, min_duration: timedelta
) -> DataFrame:
    """Find maximal runs of equal values that meet both ``min_readings`` and ``min_duration``."""
    run_start = F.when(~F.col("value").eqNullSafe(F.col("previous_value")), F.col("ts"))
    timeline = Timeline.of(readings, SERIES_KEYS).earlier(previous_value=F.col("value"))
    return (
        timeline.earlier(last_opening=run_start)
        .rows.groupBy(
            *SERIES_KEYS, F.coalesce(run_start, "last_opening").alias("start_ts")
        )
        .agg(
            F.max("ts").alias("end_ts"),
            F.max("value").alias("value"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") >= min_readings)
        .where(micros_between("start_ts", "end_ts") >= duration_micros(min_duration))
    )
