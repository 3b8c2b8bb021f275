"""Jobs that select one metric's points, from the binary store or from the typed feed."""

from pyspark.sql import DataFrame, SparkSession

from windrow.errors import UnknownMetricError
from windrow.functions.specs import WILDCARD
from windrow.operators.points import SERIES_KEYS, to_epoch_values, select_points
from windrow.plans import fleet
from windrow.request import Request
from windrow.sources.inputs import read_table
from windrow.sources.schemas import CELLS, UID_CELLS, WIDE_ROWS
from windrow.store import Store


def metric_query(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = fleet.POWER,
    tags: str = fleet.COASTAL_K2,
    start: str = "2602202514:30",
    end: str = "0103202508:30",
    match: str = "all",
    tz: str = "UTC",
    unknown_tags: str = "warn",
    cells_dir: str | None = None,
) -> DataFrame:
    """Read a metric's epoch seconds and values from the store, filtered by tags and time range.

    Set ``cells_dir`` to read another job's ``cells`` output directory instead of the snapshot.
    """
    if cells_dir is None:
        store = Store.open(spark, data_dir, unknown_tags)
    else:
        uid_cells = read_table(spark, data_dir, UID_CELLS)
        store = Store.open_published(cells_dir, uid_cells, unknown_tags)
    return store.values(Request(metric, tags, start, end, match, tz))


def archive_query(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = fleet.AIR_TEMP,
    tags: str = "geo.zone->coast",
    start: str = "2402202514:30",
    end: str = "2502202508:30",
    live: bool = True,
    unknown_tags: str = "warn",
) -> DataFrame:
    """Run one request against the nested archive and the live cells, without unioning them first.

    If ``live`` is false, only the archive is read. An unknown metric is reported and returns no rows.
    """
    archive = read_table(spark, data_dir, WIDE_ROWS)
    cells = (
        fleet.load_cells(spark, data_dir)
        if live
        else spark.createDataFrame([], CELLS.ddl)
    )
    store = Store(cells, read_table(spark, data_dir, UID_CELLS), unknown_tags)
    try:
        return store.query_with_archive(Request(metric, tags, start, end), archive)
    except UnknownMetricError as error:
        column_types = {
            "source": "string",
            "series_key": "string",
            "ts": "timestamp",
            "value": "double",
        }
        return fleet.unknown_metric_result(spark, error, column_types)


def tags_wildcard(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = fleet.AIR_TEMP,
    start: str = "0103202512:05",
) -> DataFrame:
    """Read every series of a metric from the store, from a start time onwards."""
    points = Store.open(spark, data_dir).query(metric, WILDCARD, start, WILDCARD)
    return points.select("series_key", "ts", "value")


def metric_filter(
    spark: SparkSession, data_dir: str, *, metric: str = fleet.POWER
) -> DataFrame:
    """Filter feed points by exact metric name."""
    return _query_feed_points(spark, data_dir, Request(metric))


def tags_all(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = fleet.POWER,
    tags: str = fleet.COASTAL_K2,
    start: str = "0603202514:30",
    end: str = "0903202508:30",
) -> DataFrame:
    """Select a metric's feed points that match all of the given tags."""
    return _query_feed_points(spark, data_dir, Request(metric, tags, start, end))


def tags_any(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = fleet.POWER,
    tags: str = fleet.COASTAL_K2,
    start: str = WILDCARD,
    end: str = "1003202508:55",
) -> DataFrame:
    """Select a metric's feed points that match any of the given tags."""
    return _query_feed_points(
        spark, data_dir, Request(metric, tags, start, end, match="any")
    )


def time_range(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = fleet.GRID_FREQUENCY,
    start: str = "0603202512:05",
    end: str = "1103202508:55",
) -> DataFrame:
    """Select a metric's feed points from ``start`` (inclusive) to ``end`` (exclusive)."""
    return _query_feed_points(spark, data_dir, Request(metric, WILDCARD, start, end))


def time_range_open(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = fleet.WIND_SPEED,
    start: str = "0603202512:05",
) -> DataFrame:
    """Select a metric's feed points from ``start`` onwards, with no upper bound."""
    return _query_feed_points(
        spark, data_dir, Request(metric, WILDCARD, start, WILDCARD)
    )


def points_project(
    spark: SparkSession, data_dir: str, *, metric: str | None = None
) -> DataFrame:
    """Project feed points to epoch seconds and values, keeping duplicates."""
    return to_epoch_values(fleet.load_points(spark, data_dir, metric))


def series_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed point with a series key that is independent of tag order."""
    return fleet.load_points(spark, data_dir).select(*SERIES_KEYS, "ts", "value")


def _query_feed_points(
    spark: SparkSession, data_dir: str, request: Request
) -> DataFrame:
    points = select_points(fleet.load_feed(spark, data_dir), request)
    return points.select("series_key", "ts", "value")
