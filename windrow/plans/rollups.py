"""Jobs that aggregate series by hour, day or group."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import summaries
from windrow.operators.intervals import time_weighted_means
from windrow.plans import fleet
from windrow.sources.outputs import publish
from windrow.sources.schemas import CELLS, POINTS
from windrow.sources.scratch import resolve_output_folder
from windrow.sources.tasks import sized_by
from windrow.store import Store


@sized_by(CELLS)
def downsample_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Downsample every stored series to hourly aggregates. Writes ``hourly``."""
    hourly = Store.open(spark, data_dir).readings_by_hour(summaries.summarise_hours)
    return publish(hourly, f"{resolve_output_folder(spark, out_dir)}/hourly")


@sized_by(POINTS, finish=True)
def rollup_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rollups of every metric at site, zone and fleet level."""
    levels = {"site": [fleet.ZONE, fleet.SITE], "zone": [fleet.ZONE], "fleet": []}
    return summaries.roll_up(fleet.load_points(spark, data_dir), levels)


def time_weighted_mean(
    spark: SparkSession, data_dir: str, *, max_hold_hours: float = 2.0
) -> DataFrame:
    """Compute daily means of irregularly sampled series, weighting each value by its duration."""
    readings = fleet.load_finite_points(spark, data_dir)
    return time_weighted_means(readings, timedelta(hours=max_hold_hours))


def direction_mean(
    spark: SparkSession, data_dir: str, *, metric: str = fleet.WIND_DIR
) -> DataFrame:
    """Compute the daily circular mean and steadiness (mean resultant length) of wind direction."""
    return summaries.mean_direction(fleet.load_readings(spark, data_dir, metric)).drop(
        "metric"
    )


@sized_by(POINTS, finish=True)
def top_series(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Return the top ``count`` series by peak value for each metric and day."""
    return summaries.top_series_by_peak(fleet.load_points(spark, data_dir), count)


@sized_by(POINTS, finish=True)
def daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of each metric per day, over all its series."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return summaries.percentiles_per_day(
        fleet.load_readings(spark, data_dir), quantiles
    )
