"""Jobs that detect outages, alarms, stuck sensors, outliers and level shifts in the feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.operators import episodes, outliers
from windrow.operators.levels import find_levels
from windrow.plans import fleet
from windrow.sources.schemas import POINTS
from windrow.sources.tasks import sized_by


@sized_by(POINTS, finish=True)
def series_gaps(
    spark: SparkSession, data_dir: str, *, factor: float = 3.0
) -> DataFrame:
    """Find gaps longer than ``factor`` times each series' median sampling interval."""
    return episodes.find_gaps(fleet.load_finite_points(spark, data_dir), factor)


@sized_by(POINTS, finish=True)
def threshold_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = fleet.GEAR_TEMP,
    raise_at: float = 62.0,
    clear_below: float = 58.0,
) -> DataFrame:
    """Find alarm intervals using separate raise and clear thresholds (hysteresis)."""
    readings = fleet.load_readings(spark, data_dir, metric)
    return episodes.find_alarms(readings, raise_at, clear_below).drop("metric")


@sized_by(POINTS, finish=True)
def stuck_sensors(
    spark: SparkSession,
    data_dir: str,
    *,
    metric_prefix: str = fleet.OBSERVED_PREFIX,
    min_readings: int = 5,
    min_hours: float = 6.0,
) -> DataFrame:
    """Find intervals in which a weather sensor reported a constant value."""
    readings = fleet.load_readings(spark, data_dir).where(
        F.col("metric").startswith(metric_prefix)
    )
    return episodes.find_stuck_runs(readings, min_readings, timedelta(hours=min_hours))


@sized_by(POINTS, finish=True)
def robust_outliers(
    spark: SparkSession, data_dir: str, *, min_readings: int = 20, limit: float = 3.0
) -> DataFrame:
    """Detect outliers in each series using the median absolute deviation (MAD)."""
    return outliers.score_outliers(
        fleet.load_readings(spark, data_dir), min_readings, limit
    )


@sized_by(POINTS, finish=True)
def clipped_baseline(
    spark: SparkSession, data_dir: str, *, min_readings: int = 20, limit: float = 3.0
) -> DataFrame:
    """Estimate each series' baseline and dispersion by sigma clipping until no outliers remain."""
    return outliers.sigma_clip(
        fleet.load_readings(spark, data_dir), min_readings, limit
    )


def level_shifts(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = fleet.GEAR_TEMP,
    min_hours: int = 12,
    min_shift: float = 5.0,
) -> DataFrame:
    """Segment each gearbox temperature series at the change points where its level shifts."""
    readings = fleet.load_readings(spark, data_dir, metric)
    return find_levels(readings, min_hours, min_shift).drop("metric")
