"""Jobs that resample, sum, smooth or downsample time series."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import intervals, smoothing
from windrow.operators.compress import compress
from windrow.operators.seasonal import decompose
from windrow.operators.summaries import downsample_for_plot
from windrow.plans import fleet
from windrow.sources.outputs import publish
from windrow.sources.schemas import POINTS
from windrow.sources.scratch import resolve_output_folder
from windrow.sources.tasks import sized_by


def resample_linear(
    spark: SparkSession,
    data_dir: str,
    *,
    step_minutes: int = 15,
    max_gap_hours: float = 2.0,
) -> DataFrame:
    """Resample every series onto a common time grid using linear interpolation."""
    step = timedelta(minutes=step_minutes)
    max_gap = timedelta(hours=max_gap_hours)
    return intervals.resample(fleet.load_finite_points(spark, data_dir), step, max_gap)


def sum_interpolated(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = fleet.POWER,
    max_gap_hours: float = 2.0,
) -> DataFrame:
    """Sum each site's series (power by default), interpolating to align their timestamps."""
    readings = fleet.load_finite_points(spark, data_dir, metric, fleet.site())
    return intervals.sum_series(readings, ["site"], timedelta(hours=max_gap_hours))


def counter_rate(
    spark: SparkSession, data_dir: str, *, metric: str = fleet.ENERGY
) -> DataFrame:
    """Convert cumulative counters to increases and rates, handling counter resets."""
    readings = fleet.load_finite_points(spark, data_dir, metric)
    return intervals.counter_increases(readings).drop("metric")


@sized_by(POINTS)
def moving_stats(
    spark: SparkSession, data_dir: str, *, window_hours: float = 3.0
) -> DataFrame:
    """Compute per-series rolling statistics over a trailing time window for every reading."""
    readings = fleet.load_finite_points(spark, data_dir)
    return smoothing.rolling_stats(readings, timedelta(hours=window_hours))


def smooth_exponential(
    spark: SparkSession, data_dir: str, *, half_life_hours: float = 1.0
) -> DataFrame:
    """Compute each series' exponentially weighted moving average, handling irregular sampling."""
    readings = fleet.load_finite_points(spark, data_dir)
    return smoothing.with_ewma(readings, timedelta(hours=half_life_hours))


def seasonal_decompose(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = fleet.AIR_TEMP,
    min_hours: int = 20,
) -> DataFrame:
    """Decompose hourly temperature into trend, daily seasonality and residual."""
    return decompose(fleet.load_readings(spark, data_dir, metric), min_hours).drop(
        "metric"
    )


@sized_by(POINTS, finish=True)
def plot_reduce(
    spark: SparkSession, data_dir: str, *, bucket_hours: float = 6.0
) -> DataFrame:
    """Downsample every series for plotting, keeping each bucket's first, last, min and max."""
    return downsample_for_plot(
        fleet.load_readings(spark, data_dir), timedelta(hours=bucket_hours)
    )


@sized_by(POINTS)
def series_compress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tolerance: float = 0.05,
) -> DataFrame:
    """Compress each series to readings that reconstruct it within tolerance. Writes ``kept``."""
    compressed = compress(fleet.load_readings(spark, data_dir), tolerance)
    return publish(compressed, f"{resolve_output_folder(spark, out_dir)}/kept")
