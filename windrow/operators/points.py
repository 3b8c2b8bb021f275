"""Filter a table of typed points and deduplicate it to one reading per series and timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    timestamp_literal,
    slot,
    utc_day,
)
from windrow.functions.numbers import is_finite
from windrow.functions.tags import combine_predicates, series_key, tag
from windrow.operators.skew import find_hot_keys
from windrow.request import Request, TimeRange, parse_tag_spec
from windrow.sources.exports import POINT_PARTITION_COLUMNS, metric_dir
from windrow.sources.schemas import POINTS
from windrow.sources.tasks import repartition_by_row_count

SERIES_KEYS = ("metric", "series_key")


def has_metric_and_time() -> Column:
    """Check that an input row has the non-null metric and timestamp required of a point."""
    return F.col("metric").isNotNull() & F.col("ts").isNotNull()


def fed_points(df: DataFrame) -> DataFrame:
    """Validate the feed schema, drop rows with no metric or timestamp, and add ``series_key``."""
    return (
        POINTS.check(df)
        .where(has_metric_and_time())
        .withColumn("series_key", series_key(F.col("tags")))
    )


def select_points(df: DataFrame, request: Request) -> DataFrame:
    """Return the points matching a request. No dictionary is used, so no tag filter is dropped.

    Tables written by ``write_points`` are partition-pruned by metric and day.
    """
    spark = df.sparkSession
    time_range = request.time_range(spark)
    tag_filters = (
        tag(key) == value for key, value in parse_tag_spec(spark, request.tags).items()
    )
    if set(POINT_PARTITION_COLUMNS) <= set(df.columns):
        df = df.where(_partition_filter(request.metric, time_range))
    return fed_points(df).where(
        (F.col("metric") == request.metric)
        & time_range.holds(F.col("ts"))
        & combine_predicates(tag_filters, request.match)
    )


def to_epoch_values(points: DataFrame) -> DataFrame:
    """Project points to ``epoch_s, value``, keeping duplicates."""
    return points.select(slot("ts", MICROS_PER_SECOND).alias("epoch_s"), "value")


def fed_readings(points: DataFrame, *labels: Column | str) -> DataFrame:
    """Deduplicate points by series and timestamp, keeping the maximum finite value.

    ``labels`` are extra columns to keep, such as a tag. They must be constant within a series.
    """
    finite_points = points.where(is_finite("value"))
    return finite_points.groupBy(*SERIES_KEYS, *labels, "ts").agg(
        F.max("value").alias("value")
    )


def readings_by_series(points: DataFrame, *labels: Column | str) -> DataFrame:
    """Deduplicate a large feed like ``fed_readings``, in bounded-size partitions keyed by series.

    Duplicates are rare, so map-side aggregation would only buffer a whole file split in memory.
    Hot series may contain many duplicates, so they are pre-aggregated and spread across partitions.
    """
    finite_points = points.where(is_finite("value"))
    # Tag values identify a series well enough to detect skew and are far cheaper than series keys.
    series_hash = F.xxhash64("metric", F.sort_array(F.map_values("tags")))
    hot_keys = find_hot_keys(
        finite_points.select(series_hash.alias("likeness")), ["likeness"]
    )
    is_hot = hot_keys.match([series_hash])
    cold_points = finite_points.where(~is_hot).select(
        *SERIES_KEYS, "ts", "value", *labels
    )
    readings = fed_readings(
        repartition_by_row_count(cold_points, SERIES_KEYS, hot_keys.table_rows),
        *cold_points.columns[4:]
    )
    return (
        readings.unionByName(fed_readings(finite_points.where(is_hot), *labels))
        if hot_keys
        else readings
    )


def last_written(points: DataFrame) -> DataFrame:
    """Keep the latest write per series and timestamp, breaking ties by the greatest value."""
    labels = [
        name for name in points.columns if name not in ("ts", "value", "written_at")
    ]
    # This is a sort-based aggregate. Grouping by timestamp first short-circuits most comparisons.
    latest_write = F.max(F.struct("written_at", "value")).alias("newest")
    deduplicated = points.groupBy("ts", *labels).agg(latest_write)
    return deduplicated.select(*labels, "ts", "newest.value", "newest.written_at")


def hourly_means(readings: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the mean ``value`` per key and ``hour`` since the Unix epoch.

    This caps a series at 8,760 rows a year regardless of its sampling rate, so downstream steps
    can safely collect all of a series' hours.
    """
    by_hour = readings.groupBy(*keys, slot("ts", MICROS_PER_HOUR).alias("hour"))
    return by_hour.agg(F.avg("value").alias("value"))


def hourly_arrays(readings: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return one row per key with a sorted ``hours`` array and the corresponding ``means``."""
    sorted_entries = F.sort_array(F.collect_list(F.struct("hour", "value"))).alias(
        "ordered"
    )
    series = hourly_means(readings, keys).groupBy(*keys).agg(sorted_entries)
    hours = F.col("ordered.hour").alias("hours")
    means = F.col("ordered.value").alias("means")
    return series.select(*keys, hours, means)


def _partition_filter(metric: str, time_range: TimeRange) -> Column:
    predicate = F.col("metric_dir") == metric_dir(F.lit(metric))
    if time_range.start_us is not None:
        predicate &= F.col("utc_day") >= utc_day(timestamp_literal(time_range.start_us))
    if time_range.end_us is not None:
        predicate &= F.col("utc_day") <= utc_day(
            timestamp_literal(time_range.end_us - 1)
        )
    return predicate
