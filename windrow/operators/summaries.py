"""Aggregate readings per hour, day or group. All aggregations combine map-side before shuffling."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.clock import slot, bucket_width_micros, utc_day
from windrow.functions.numbers import FLATNESS_TOLERANCE, is_finite
from windrow.functions.tags import format_tag_pair, tag
from windrow.operators.points import SERIES_KEYS, fed_readings
from windrow.operators.quantiles import exact_percentiles
from windrow.sources.scratch import checkpoint

_FULL_CIRCLE_DEGREES = 360.0
_NORTH_TOLERANCE = 1e-6


def summarise_hours(readings: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean, open and close per series and ``hour_start``."""
    return readings.groupBy(*SERIES_KEYS, "hour_start").agg(
        F.count("*").alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.min_by("value", "ts").alias("open_value"),
        F.max_by("value", "ts").alias("close_value"),
    )


def roll_up(points: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Summarise each metric's readings per day at several named levels, each a list of tag keys.

    Readings are pre-aggregated to one row per series and day. Only those rows are replicated for
    each level, so a group's row count is its series count.
    """
    keys = sorted({key for level in levels.values() for key in level})
    tag_columns = {key: f"tag_{i}" for i, key in enumerate(keys)}
    readings = fed_readings(
        points, *(tag(key).alias(name) for key, name in tag_columns.items())
    )
    daily_stats = readings.groupBy(
        *SERIES_KEYS, *tag_columns.values(), utc_day("ts").alias("utc_day")
    ).agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("value").alias("total"),
    )
    stack_args = []
    for level, level_keys in levels.items():
        pairs = (
            format_tag_pair(F.lit(key), F.col(tag_columns[key]))
            for key in sorted(level_keys)
        )
        stack_args += [F.lit(level), F.concat_ws(",", *pairs)]
    return (
        daily_stats.select(
            "*", F.stack(F.lit(len(levels)), *stack_args).alias("level", "group_key")
        )
        .groupBy("metric", "utc_day", "level", "group_key")
        .agg(
            F.count("*").alias("n_series"),
            F.sum("n").alias("n"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            (F.sum("total") / F.sum("n")).alias("mean_value"),
        )
    )


def mean_direction(readings: DataFrame) -> DataFrame:
    """Compute the circular mean of compass directions per series and day, so 350 and 10 give 0."""
    angle = F.radians(F.pmod("value", F.lit(_FULL_CIRCLE_DEGREES)))
    vectors = readings.groupBy(*SERIES_KEYS, utc_day("ts").alias("utc_day")).agg(
        F.count("*").alias("n"),
        F.avg(F.sin(angle)).alias("east"),
        F.avg(F.cos(angle)).alias("north"),
    )
    steadiness = F.least(F.hypot("east", "north"), F.lit(1.0))
    bearing = F.degrees(F.atan2("east", "north"))
    is_north = F.abs(bearing) <= _NORTH_TOLERANCE
    mean_deg = F.when(is_north, 0.0).otherwise(
        F.pmod(bearing, F.lit(_FULL_CIRCLE_DEGREES))
    )
    results = {
        "steadiness": steadiness,
        "mean_deg": F.when(steadiness >= FLATNESS_TOLERANCE, mean_deg),
    }
    return vectors.withColumns(results).drop("east", "north")


def downsample_for_plot(readings: DataFrame, bucket: timedelta) -> DataFrame:
    """Keep each bucket's first, last, min and max reading (M4), breaking ties by earliest time.

    With one bucket per pixel column, a line chart looks the same as one drawn from all readings.
    """
    reading = F.struct("ts", "value")
    aggregates = {
        "first": F.min(reading),
        "last": F.max(reading),
        "min": F.min_by(reading, F.struct("value", "ts")),
        "max": F.min_by(reading, F.struct(-F.col("value"), "ts")),
    }
    buckets = readings.groupBy(
        slot("ts", bucket_width_micros(bucket)), *SERIES_KEYS
    ).agg(*(agg.alias(name) for name, agg in aggregates.items()))
    downsampled = buckets.select("*", F.inline(F.array_distinct(F.array(*aggregates))))
    flags = (
        (F.col("ts") == F.col(f"{name}.ts")).alias(f"is_{name}") for name in aggregates
    )
    return downsampled.select(*SERIES_KEYS, "ts", "value", *flags)


def top_series_by_peak(points: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` series with the highest finite value, per metric and day.

    Duplicate points cannot change a peak, so they need not be deduplicated first. Spark
    applies the rank limit in every task before the shuffle.
    """
    negated_peak = F.min(F.struct((-F.col("value")).alias("depth"), "ts"))
    peaks = (
        points.where(is_finite("value"))
        .groupBy(utc_day("ts").alias("utc_day"), *SERIES_KEYS)
        .agg(
            (-negated_peak["depth"]).alias("peak"), negated_peak["ts"].alias("peak_ts")
        )
    )
    rank_window = Window.partitionBy("metric", "utc_day").orderBy(
        F.desc("peak"), "series_key"
    )
    return (
        peaks.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= k)
        .select("metric", "utc_day", "place", "series_key", "peak", "peak_ts")
    )


def percentiles_per_day(
    readings: DataFrame, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute exact percentiles per metric and day, across all of the metric's series."""
    values = checkpoint(
        readings.select("metric", utc_day("ts").alias("utc_day"), "value")
    )
    return exact_percentiles(values, ["metric", "utc_day"], F.col("value"), fractions)
