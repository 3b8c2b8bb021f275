"""Streaming jobs that ingest a table's files incrementally.

Each job processes the available files, stops, and returns its cumulative result. Rerunning with
the same ``out_dir`` resumes from the previous run. Use ``BatchSink.start`` to run continuously.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from windrow.operators.points import SERIES_KEYS
from windrow.operators.requests import RequestTable
from windrow.plans import fleet
from windrow.sources.inputs import read_table, stream_table
from windrow.sources.schemas import CELL_EDITS, POINTS, REQUESTS, TIMED_CELLS
from windrow.sources.scratch import resolve_output_folder
from windrow.sources.tasks import sized_by
from windrow.streaming.cells import (
    DecodedPointsSink,
    HourlyRollupSink,
    SavedRequestStatsSink,
)
from windrow.streaming.edits import EditedPointsSink
from windrow.streaming.points import (
    AlignedPairsSink,
    DistinctPointsSink,
    LatestValuesSink,
    SessionsSink,
)


def stream_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode incoming cells exactly once. Appends to ``points`` and ``quarantine``."""
    dictionary = fleet.load_dictionary(spark, data_dir)
    sink = DecodedPointsSink(spark, resolve_output_folder(spark, out_dir), dictionary)
    points = sink.catch_up(stream_table(spark, data_dir, TIMED_CELLS))
    return points.select(*SERIES_KEYS, "ts", "value", "written_at")


@sized_by(TIMED_CELLS, REQUESTS)
def stream_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the results of saved requests in ``answers`` as cells arrive."""
    dictionary = fleet.load_dictionary(spark, data_dir)
    requests = RequestTable(read_table(spark, data_dir, REQUESTS), dictionary)
    sink = SavedRequestStatsSink(spark, resolve_output_folder(spark, out_dir), requests)
    return sink.catch_up(stream_table(spark, data_dir, TIMED_CELLS))


def stream_hourly_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    late_after_hours: float = 6.0
) -> DataFrame:
    """Maintain hourly statistics per metric in ``hours``, routing late data to ``late_points``."""
    dictionary = fleet.load_dictionary(spark, data_dir)
    allowed_lateness = timedelta(hours=late_after_hours)
    sink = HourlyRollupSink(
        spark, resolve_output_folder(spark, out_dir), dictionary, allowed_lateness
    )
    return sink.catch_up(stream_table(spark, data_dir, TIMED_CELLS))


@sized_by(TIMED_CELLS, CELL_EDITS)
def stream_apply_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply puts and deletes to the decoded ``points``, routing other ops to ``quarantine``."""
    dictionary = fleet.load_dictionary(spark, data_dir)
    edits = stream_table(spark, data_dir, CELL_EDITS)
    sink = EditedPointsSink(spark, resolve_output_folder(spark, out_dir), dictionary)
    sink.start_from(fleet.load_cells(spark, data_dir))
    return sink.catch_up(edits)


@sized_by(POINTS)
def stream_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered points in the feed. Appends to ``points`` and ``quarantine``."""
    sink = DistinctPointsSink(spark, resolve_output_folder(spark, out_dir))
    return sink.catch_up(stream_table(spark, data_dir, POINTS))


def stream_align(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join power and rotor speed on tag set and timestamp as they arrive. Appends to ``pairs``."""
    metrics = {"power": fleet.POWER, "rotor_rpm": fleet.ROTOR_RPM}
    sink = AlignedPairsSink(spark, resolve_output_folder(spark, out_dir), metrics)
    return sink.catch_up(stream_table(spark, data_dir, POINTS))


def stream_latest_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest and previous value of each series in ``latest``."""
    sink = LatestValuesSink(spark, resolve_output_folder(spark, out_dir))
    return sink.catch_up(stream_table(spark, data_dir, POINTS))


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_gap_minutes: int = 90
) -> DataFrame:
    """Sessionize each unit's points by inactivity gap and maintain the result in ``sessions``."""
    max_gap = timedelta(minutes=max_gap_minutes)
    sink = SessionsSink(
        spark, resolve_output_folder(spark, out_dir), fleet.UNIT, max_gap
    )
    return sink.catch_up(stream_table(spark, data_dir, POINTS))
