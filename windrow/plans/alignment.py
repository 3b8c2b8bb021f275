"""Jobs that align multiple metrics by timestamp."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from windrow.errors import UnknownMetricError
from windrow.operators import aligning
from windrow.operators.points import select_points
from windrow.plans import fleet
from windrow.request import Request
from windrow.sources.exports import export
from windrow.sources.scratch import resolve_output_folder
from windrow.store import Store

_ONE_RUN = "geo.site->velmorqua-0, fc.run->2702202506"
FORECAST_REQUESTS = (
    f"{fleet.FORECASTS['air_temp']};{_ONE_RUN};*;*",
    f"{fleet.FORECASTS['wind_dir']};{_ONE_RUN};2802202506:00;0303202500:00",
    f"{fleet.FORECASTS['air_pressure']};{_ONE_RUN};2802202506:00;0303202500:00",
)


def forecast_align(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    requests: Sequence[str] = FORECAST_REQUESTS,
    file_format: str = "parquet",
    unknown_tags: str = "warn",
) -> DataFrame:
    """Run two or more requests against the store and join the results on timestamp.

    Each request is ``metric;tags;start;end``. The defaults select three forecast metrics for one
    site and run. Writes ``aligned``. If a metric is unknown, warns and returns an empty DataFrame
    without writing any output.
    """
    if len(requests) < 2:
        raise ValueError("aligning takes at least two requests")
    parsed = [Request.parse(line) for line in requests]
    names = _column_names([request.metric for request in parsed])
    try:
        aligned = Store.open(spark, data_dir, unknown_tags).align(
            dict(zip(names, parsed))
        )
    except UnknownMetricError as error:
        return fleet.unknown_metric_result(
            spark, error, {"epoch_s": "long", **dict.fromkeys(names, "double")}
        )
    return export(
        aligned, f"{resolve_output_folder(spark, out_dir)}/aligned", file_format
    )


def _column_names(metrics: Sequence[str]) -> list[str]:
    """Derive a unique column name for each metric.

    Uses the last segment of each name, falling back on collision to full names, then to full
    names with a numeric suffix.
    """
    full_names = [metric.replace(".", "_") for metric in metrics]
    for names in ([metric.rpartition(".")[2] for metric in metrics], full_names):
        if len({name.lower() for name in names} - {"epoch_s", ""}) == len(names):
            return names
    return [f"{name}_{index}" for index, name in enumerate(full_names, 1)]


def align_pair(
    spark: SparkSession, data_dir: str, *, site: str = fleet.MAIN_SITE
) -> DataFrame:
    """Join every turbine's power with one site's temperature, using only timestamp as the key."""
    feed = fleet.load_feed(spark, data_dir)

    def select_join_input(request: Request, series_alias: str) -> DataFrame:
        points = select_points(feed, request).withColumnRenamed(
            "series_key", series_alias
        )
        return points.select(series_alias, "ts", "value")

    join_inputs = {
        "power": select_join_input(Request(fleet.POWER), "power_series"),
        "air_temp": select_join_input(
            Request(fleet.AIR_TEMP, {fleet.SITE: site}), "temp_series"
        ),
    }
    return aligning.align(join_inputs).select(
        "ts", "power_series", "temp_series", *join_inputs
    )


def align_flatten(
    spark: SparkSession, data_dir: str, *, nested: bool = False
) -> DataFrame:
    """Join each weather station's three main metrics into rows with one column per metric.

    Duplicate points fan out in the join. If ``nested`` is set, the three columns are packed into
    a single struct.
    """
    metrics = {
        "air_temp": fleet.AIR_TEMP,
        "wind_dir": fleet.WIND_DIR,
        "air_pressure": fleet.AIR_PRESSURE,
    }
    feed = fleet.load_feed(spark, data_dir)
    join_keys = ["series_key", "ts"]
    join_inputs = {
        name: select_points(feed, Request(metric)).select(*join_keys, "value")
        for name, metric in metrics.items()
    }
    aligned = aligning.align(join_inputs, join_keys)
    return aligning.pack_values_struct(aligned, list(metrics)) if nested else aligned


def align_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align five turbine metrics into one wide row per tag set and timestamp."""
    metrics = {
        "power": fleet.POWER,
        "rotor_rpm": fleet.ROTOR_RPM,
        "gear_temp": fleet.GEAR_TEMP,
        "energy": fleet.ENERGY,
        "state": fleet.STATE,
    }
    return aligning.align_series(fleet.load_points(spark, data_dir), metrics)


def align_asof(
    spark: SparkSession, data_dir: str, *, max_age_minutes: int = 60
) -> DataFrame:
    """As-of join each power reading to its site's latest wind speed, since sample times differ."""
    power = fleet.load_readings(spark, data_dir, fleet.POWER, fleet.site()).drop(
        "metric"
    )
    wind = fleet.load_readings(spark, data_dir, fleet.WIND_SPEED, fleet.site())
    matched = aligning.align_asof(
        power, wind, "site", timedelta(minutes=max_age_minutes)
    )
    column_mapping = {
        "value": "power",
        "match_ts": "wind_ts",
        "match_value": "wind_speed",
    }
    return matched.drop("site").withColumnsRenamed(column_mapping)


def align_outer(
    spark: SparkSession, data_dir: str, *, max_age_hours: float = 3.0
) -> DataFrame:
    """Align three weather metrics on all timestamps, forward-filling up to ``max_age_hours``."""
    metrics = {
        "air_temp": fleet.AIR_TEMP,
        "air_pressure": fleet.AIR_PRESSURE,
        "humidity": fleet.HUMIDITY,
    }
    points = fleet.load_points(spark, data_dir)
    return aligning.align_outer(points, metrics, timedelta(hours=max_age_hours))
