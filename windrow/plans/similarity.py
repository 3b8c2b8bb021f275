"""Jobs that find correlated series and similar daily profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from windrow.models import clusters
from windrow.operators import correlation
from windrow.operators.neighbours import find_similar_shapes
from windrow.operators.shapes import day_shapes, search_shapes
from windrow.plans import fleet
from windrow.sources.outputs import publish
from windrow.sources.scratch import resolve_output_folder

NOON_RAMP = (-1.0,) * 12 + (1.0,) * 12


def series_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = fleet.POWER,
    min_hours: int = 24,
) -> DataFrame:
    """Compute pairwise correlations of hourly power between turbines at the same site."""
    readings = fleet.load_readings(spark, data_dir, metric, fleet.site())
    return correlation.correlate_sites(readings, min_hours)


def correlated_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = fleet.POWER,
    min_hours: int = 24,
    min_r: float = 0.95,
) -> DataFrame:
    """Group each site's turbines into connected components of the correlation graph."""
    readings = fleet.load_readings(spark, data_dir, metric, fleet.site())
    return correlation.group_correlated(readings, min_hours, min_r)


def lagged_correlation(
    spark: SparkSession, data_dir: str, *, max_lag_hours: int = 6, min_hours: int = 24
) -> DataFrame:
    """Cross-correlate each turbine's power with its site's wind speed at hourly leads and lags."""
    power = fleet.load_readings(spark, data_dir, fleet.POWER, fleet.site())
    wind = fleet.load_readings(spark, data_dir, fleet.WIND_SPEED, fleet.site())
    return correlation.correlate_lagged(power, wind, max_lag_hours, min_hours)


def shape_search(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = fleet.POWER,
    pattern: Sequence[float] = NOON_RAMP,
    max_shift_hours: int = 3,
    count: int = 100,
) -> DataFrame:
    """Find the daily profiles closest to ``pattern`` (a ramp by default), allowing time shifts."""
    daily_profiles = day_shapes(fleet.load_readings(spark, data_dir, metric))
    return search_shapes(daily_profiles, pattern, max_shift_hours, count)


def approx_similar_days(
    spark: SparkSession, data_dir: str, *, metric: str = fleet.AIR_TEMP, count: int = 5
) -> DataFrame:
    """Find approximate nearest neighbours of each daily temperature profile across the fleet."""
    return find_similar_shapes(
        day_shapes(fleet.load_readings(spark, data_dir, metric)), count
    )


def daily_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    metric: str = fleet.POWER,
    count: int = 4,
) -> DataFrame:
    """Cluster daily turbine profiles into typical production patterns. Writes ``centres``."""
    daily_profiles = day_shapes(fleet.load_readings(spark, data_dir, metric))
    assignments = clusters.assign_clusters(daily_profiles, count)
    centres = clusters.cluster_centres(assignments)
    saved_centres = publish(centres, f"{resolve_output_folder(spark, out_dir)}/centres")
    return clusters.distances_to_centres(assignments, saved_centres)
