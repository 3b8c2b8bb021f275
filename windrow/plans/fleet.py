"""Metric names, tag keys and shared input loaders for the wind farm fleet."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.errors import UnknownMetricError, UnknownMetricWarning
from windrow.functions.numbers import is_finite
from windrow.functions.tags import tag
from windrow.operators.dictionary import Dictionary
from windrow.operators.points import (
    SERIES_KEYS,
    fed_points,
    fed_readings,
    readings_by_series,
)
from windrow.request import TimeRange, parse_time_bound
from windrow.sources.inputs import read_table, spread
from windrow.sources.schemas import CELLS, POINTS, UID_CELLS
from windrow.sources.tasks import estimate_task_count

ZONE = "geo.zone"
SITE = "geo.site"
UNIT = "unit.id"
RUN = "fc.run"

POWER = "turbine.power"
ROTOR_RPM = "turbine.rotor_rpm"
GEAR_TEMP = "turbine.gear_temp"
ENERGY = "turbine.energy"
STATE = "turbine.state"
GRID_FREQUENCY = "grid.frequency"

OBSERVED_PREFIX = "wx.observed."
AIR_TEMP = "wx.observed.air_temp"
AIR_PRESSURE = "wx.observed.air_pressure"
HUMIDITY = "wx.observed.humidity"
WIND_DIR = "wx.observed.wind_dir"
WIND_SPEED = "wx.observed.wind_speed"

FORECAST_PREFIX = "wx.forecast."
FORECASTS = {
    "air_temp": "wx.forecast.air_temp",
    "wind_dir": "wx.forecast.wind_dir",
    "air_pressure": "wx.forecast.air_pressure",
}

MAIN_SITE = "velmorqua-0"
COASTAL_K2 = "geo.zone->coast, unit.model->k2"


def site() -> Column:
    """Return the site tag as a column named ``site``."""
    return tag(SITE).alias("site")


def is_before(spark: SparkSession, ts_col: str, cutoff: str) -> Column:
    """Return a predicate for ``ts_col`` being before ``cutoff`` (``ddMMyyyyHH:mm``, UTC)."""
    return TimeRange(end_us=parse_time_bound(spark, cutoff)).holds(F.col(ts_col))


def unknown_metric_result(
    spark: SparkSession, error: UnknownMetricError, schema: dict[str, str]
) -> DataFrame:
    """Warn about an unknown metric and return an empty DataFrame with the given schema."""
    warnings.warn(str(error), UnknownMetricWarning, stacklevel=3)
    null_columns = (
        F.lit(None).cast(data_type).alias(name) for name, data_type in schema.items()
    )
    return spark.range(0).select(*null_columns)


def load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cell table, including all column families."""
    return read_table(spark, data_dir, CELLS)


def load_dictionary(spark: SparkSession, data_dir: str) -> Dictionary:
    """Load the store's UID dictionary."""
    return Dictionary(read_table(spark, data_dir, UID_CELLS))


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw data logger feed."""
    return spread(read_table(spark, data_dir, POINTS))


def load_points(
    spark: SparkSession, data_dir: str, metric: str | None = None
) -> DataFrame:
    """Load points from the feed, optionally filtered to one metric."""
    points = fed_points(load_feed(spark, data_dir))
    return points if metric is None else points.where(F.col("metric") == metric)


def load_finite_points(
    spark: SparkSession,
    data_dir: str,
    metric: str | None = None,
    *extra_columns: Column,
) -> DataFrame:
    """Load finite feed points, keeping duplicates and replacing tags with ``extra_columns``."""
    points = load_points(spark, data_dir, metric).where(is_finite("value"))
    return points.select(*SERIES_KEYS, *extra_columns, "ts", "value")


def load_readings(
    spark: SparkSession,
    data_dir: str,
    metric: str | None = None,
    *extra_columns: Column,
) -> DataFrame:
    """Load feed points, deduplicated to one reading per series and timestamp."""
    is_large = estimate_task_count(spark, f"{data_dir}/{POINTS.name}.parquet") > 1
    to_readings = readings_by_series if is_large else fed_readings
    return to_readings(load_points(spark, data_dir, metric), *extra_columns)
