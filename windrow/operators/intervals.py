"""Computations on the segments between consecutive readings of a series.

Readings must be finite. If a series has duplicate timestamps, the maximum value is used.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_to,
    duration_micros,
    bucket_width_micros,
    utc_day,
)
from windrow.functions.numbers import sum_columns
from windrow.operators.points import SERIES_KEYS
from windrow.operators.timeline import Timeline
from windrow.sources.scratch import checkpoint_to_parquet

# Each magnitude band spans this many powers of two, so doubles need about thirty bands at most.
_BAND_BITS = 32

# Values are first scaled down by this many bits so that even the steepest slope cannot overflow.
_HEADROOM_BITS = 64


def counter_increases(readings: DataFrame) -> DataFrame:
    """Compute the increase and rate since the previous reading; a drop means a reset to zero."""
    value = F.col("value")
    previous_value = F.col("previous_value")
    increase = F.when(value < previous_value, value).otherwise(value - previous_value)
    return (
        _build_segments(readings)
        .where(F.col("start").isNotNull())
        .select(
            *SERIES_KEYS,
            "ts",
            (value < previous_value).alias("is_reset"),
            increase.alias("increase"),
            (increase / (_segment_duration() / MICROS_PER_SECOND)).alias("rate_per_s"),
        )
    )


def resample(readings: DataFrame, step: timedelta, max_gap: timedelta) -> DataFrame:
    """Resample each series to a regular grid, linearly interpolating gaps up to ``max_gap``."""
    step_micros = bucket_width_micros(step)
    end = F.col("end")
    grid_time = F.col("grid")
    exclusive_start = F.when(
        _segment_duration() <= duration_micros(max_gap), F.col("start")
    ).otherwise(end - 1)
    grid_times = _sequence_or_null(
        floor_to(exclusive_start, step_micros) + step_micros, end, step_micros
    )
    return (
        _build_segments(readings)
        .withColumn("grid", F.explode(grid_times))
        .select(
            *SERIES_KEYS,
            F.timestamp_micros(grid_time).alias("ts"),
            F.when(grid_time == end, F.col("value"))
            .otherwise(_interpolate_at(grid_time))
            .alias("value"),
            (grid_time != end).alias("interpolated"),
        )
    )


def time_weighted_means(readings: DataFrame, max_hold: timedelta) -> DataFrame:
    """Compute daily means, weighting values by time to the next reading, capped at ``max_hold``."""
    start, day = F.col("start"), F.col("day")
    hold_end = F.least("end", start + duration_micros(max_hold))
    hold_micros = F.least(hold_end, day + MICROS_PER_DAY) - F.greatest(start, day)
    return (
        _build_segments(readings)
        .withColumn(
            "day",
            F.explode(
                _sequence_or_null(
                    floor_to(start, MICROS_PER_DAY), hold_end - 1, MICROS_PER_DAY
                )
            ),
        )
        .groupBy(*SERIES_KEYS, utc_day(F.timestamp_micros(day)).alias("utc_day"))
        .agg(
            (F.sum(hold_micros) / MICROS_PER_SECOND).alias("covered_s"),
            (F.sum(F.col("previous_value") * hold_micros) / F.sum(hold_micros)).alias(
                "mean_value"
            ),
        )
    )


def sum_series(
    readings: DataFrame, group_keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Sum the series in each group at every timestamp where any of them has a reading.

    A series with no reading at that timestamp contributes its interpolated value, if the gap is at
    most ``max_gap``. Evaluating every series at every timestamp would be quadratic. Since a sum of
    linear functions is linear, a sweep line is used instead: each segment adds its coefficients at
    its start and subtracts them at its end, and a running sum gives the total.

    Segments are summed in magnitude bands, and a band contributes only while it has an active
    segment. This stops a huge reading from destroying the precision of the other series or leaving
    residual rounding error.
    """
    changes = checkpoint_to_parquet(
        _line_changes(
            readings.dropna(subset=list(group_keys)),
            group_keys,
            duration_micros(max_gap),
        )
    )
    # Integer parts add and cancel exactly, so a steep segment leaves no residual error in its band.
    parts = {"n_lines": F.col("n_lines")}
    for name in ("level", "slope"):
        parts |= {
            f"{name}_whole": F.rint(name),
            f"{name}_rest": F.col(name) - F.rint(name),
        }
    bands = sorted({0, *changes.agg(F.collect_set("band")).first()[0]})
    band_terms = {
        f"{name}_{band}": F.when(F.col("band") == band, part).otherwise(0)
        for band in bands
        for name, part in parts.items()
    }
    terms = {**band_terms, "exact": F.col("exact"), "n_exact": F.col("n_exact")}
    events = changes.groupBy(*group_keys, "ts").agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    running_sum_columns = {f"open_{name}": F.col(name) for name in band_terms}
    running_totals = (
        Timeline.of(events, group_keys, span=MICROS_PER_HOUR)
        .running_sums(**running_sum_columns)
        .rows
    )

    def evaluate_band(band: int) -> Column:
        intercept, slope = (
            F.col(f"open_{name}_whole_{band}") + F.col(f"open_{name}_rest_{band}")
            for name in ("level", "slope")
        )
        scaled_total = intercept + slope * (
            (F.unix_micros("ts") - F.col("span")) / MICROS_PER_HOUR
        )
        total = (
            scaled_total
            * 2.0 ** (band * _BAND_BITS - _HEADROOM_BITS)
            * 2.0**_HEADROOM_BITS
        )
        return F.when(F.col(f"open_n_lines_{band}") > 0, total).otherwise(0.0)

    n_active_segments = sum_columns(F.col(f"open_n_lines_{band}") for band in bands)
    return running_totals.where(F.col("n_exact") > 0).select(
        *group_keys,
        "ts",
        (sum_columns(map(evaluate_band, reversed(bands))) + F.col("exact")).alias(
            "total"
        ),
        (F.col("n_exact") + n_active_segments).alias("n_series"),
        "n_exact",
    )


def _line_changes(
    readings: DataFrame, group_keys: Sequence[str], max_gap_micros: int
) -> DataFrame:
    """Emit a start event per interpolated segment and clock hour, and an end event per reading.

    A segment is described by its intercept at the start of the hour (``level``) and its ``slope``
    per hour, both scaled to its ``band``. Resetting the origin every hour keeps both small.
    """
    start = F.col("start")
    end = F.col("end")
    hour = F.col("hour")
    can_interpolate = (_segment_duration() <= max_gap_micros).eqNullSafe(True)
    first_hour = floor_to(
        F.when(can_interpolate, start + 1).otherwise(end), MICROS_PER_HOUR
    )
    start_value, end_value = (
        F.col(name) * 0.5**_HEADROOM_BITS for name in ("previous_value", "value")
    )
    intercept = start_value + (end_value - start_value) * (
        (hour - start) / _segment_duration()
    )
    slope = (end_value - start_value) * (MICROS_PER_HOUR / _segment_duration())
    magnitude_bits = F.log2(F.greatest(F.abs(intercept), F.abs(slope))) + _HEADROOM_BITS
    is_start, sign = F.col("sign") > 0, F.col("sign")
    signed_scale = sign * F.pow(2.0, _HEADROOM_BITS - F.col("band") * _BAND_BITS)
    event_time = F.when(is_start, F.greatest(start + 1, hour)).otherwise(end)
    return (
        _build_segments(readings)
        .withColumn(
            "hour", F.explode(_sequence_or_null(first_hour, end, MICROS_PER_HOUR))
        )
        .withColumn("band", F.greatest(F.lit(0), F.floor(magnitude_bits / _BAND_BITS)))
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .where(
            F.when(is_start, can_interpolate).otherwise(end < hour + MICROS_PER_HOUR)
        )
        .select(
            *group_keys,
            F.timestamp_micros(event_time).alias("ts"),
            "band",
            F.when(can_interpolate, signed_scale * intercept)
            .otherwise(0.0)
            .alias("level"),
            F.when(can_interpolate, signed_scale * slope).otherwise(0.0).alias("slope"),
            F.when(can_interpolate, sign).otherwise(0).alias("n_lines"),
            F.when(is_start, 0.0).otherwise(F.col("value")).alias("exact"),
            F.when(is_start, 0).otherwise(1).alias("n_exact"),
        )
    )


def _build_segments(readings: DataFrame) -> DataFrame:
    """Add the ``start`` and ``end``, in microseconds, of the segment ending at each reading."""
    endpoints = {"start": F.unix_micros("previous_ts"), "end": F.unix_micros("ts")}
    return Timeline.of_series(readings).with_previous().rows.withColumns(endpoints)


def _segment_duration() -> Column:
    return F.col("end") - F.col("start")


def _interpolate_at(time_micros: Column) -> Column:
    value_delta = F.col("value") - F.col("previous_value")
    return F.col("previous_value") + value_delta * (
        (time_micros - F.col("start")) / _segment_duration()
    )


def _sequence_or_null(start: Column, stop: Column, step: int) -> Column:
    """Return the sequence from ``start`` to ``stop`` inclusive by ``step``, or null if empty."""
    return F.when(start <= stop, F.sequence(start, stop, F.lit(step)))
