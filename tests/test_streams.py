"""Test that streaming results are independent of batching, input order and restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import make_df, utc
from tests.compare import TABLES, assert_same_rows, run_sql
from tests.faults import stop_after_write
from windrow.plans import decoding_sql, streams, streams_sql
from windrow.plans.terms_sql import HOUR_US, build_store_query
from windrow.sources.inputs import stream_table
from windrow.sources.schemas import POINTS
from windrow.streaming.points import LatestValuesSink, SessionsSink

STREAMED_TABLE = {
    "stream_decode": "cells",
    "stream_requests": "cells",
    "stream_hourly_rollup": "cells",
    "stream_apply_edits": "cell_edits",
    "stream_dedup": "points",
    "stream_align": "points",
    "stream_latest_values": "points",
    "stream_sessions": "points",
}

SIDE_TABLES = {
    "stream_decode": ("quarantine", decoding_sql.DECODE_REJECTS),
    "stream_hourly_rollup": (
        "late_points",
        build_store_query(
            f"FROM stored_points WHERE isfinite(value) AND written_us - us > 6 * {HOUR_US}"
        ),
    ),
    "stream_apply_edits": (
        "quarantine",
        "FROM cell_edits WHERE op IS NULL OR op = 'PUT'",
    ),
    "stream_dedup": ("quarantine", "FROM points WHERE metric IS NULL OR ts IS NULL"),
}


class LandingZone:
    """A copy of a data directory in which one table arrives as three interleaved part files."""

    def __init__(self, source: str, landing_dir: Path, table: str):
        self.data_dir = str(landing_dir)
        self._files = landing_dir / f"{table}.parquet"
        self._files.mkdir(parents=True)
        self._rows = pq.read_table(Path(source, self._files.name))
        for static_table in set(TABLES) - {table}:
            shutil.copy(Path(source, f"{static_table}.parquet"), landing_dir)

    def arrive(self, part: int) -> None:
        """Atomically write one part file to the landing zone."""
        temp_path = self._files / f".part-{part}"
        pq.write_table(
            self._rows.take(list(range(part, len(self._rows), 3))), temp_path
        )
        temp_path.rename(self._files / f"part-{part}.parquet")


@pytest.mark.parametrize("name", STREAMED_TABLE)
def test_handles_out_of_order_batches_and_restarts(spark, awkward_dir, tmp_path, name):
    job = getattr(streams, name)
    out_dir = str(tmp_path / "out")
    landing = LandingZone(awkward_dir, tmp_path / "in", STREAMED_TABLE[name])
    landing.arrive(0)
    job(spark, landing.data_dir, out_dir)
    landing.arrive(1)
    landing.arrive(2)
    # A batch writes each table once, so this injects a failure after each write in turn.
    for _ in {table.name for table in Path(out_dir).iterdir()} - {"progress"}:
        with stop_after_write(), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            job(spark, landing.data_dir, out_dir)
    expected = run_sql(awkward_dir, getattr(streams_sql, name.upper()))
    assert_same_rows(job(spark, landing.data_dir, out_dir), expected)
    assert_same_rows(job(spark, landing.data_dir, out_dir), expected)
    if name in SIDE_TABLES:
        table, reference_sql = SIDE_TABLES[name]
        expected_count = run_sql(awkward_dir, reference_sql).num_rows
        assert spark.read.parquet(f"{out_dir}/{table}").count() == expected_count > 0


@pytest.mark.parametrize(
    "name", ["stream_dedup", "stream_align", "stream_latest_values"]
)
def test_handles_batches_too_large_to_broadcast(
    spark, awkward_dir, tmp_path, as_if_large, name
):
    job = getattr(streams, name)
    landing = LandingZone(awkward_dir, tmp_path / "in", "points")
    for part in range(3):
        landing.arrive(part)
        result = job(spark, landing.data_dir, str(tmp_path / "out"))
    assert_same_rows(result, run_sql(awkward_dir, getattr(streams_sql, name.upper())))


def test_running_stream_processes_new_files(spark, awkward_dir, tmp_path):
    landing = LandingZone(awkward_dir, tmp_path / "in", "points")
    sink = LatestValuesSink(spark, str(tmp_path / "out"))
    landing.arrive(0)
    stream_df = stream_table(spark, landing.data_dir, POINTS, files_per_batch=1)
    query = sink.start(stream_df, every="1 second")
    try:
        landing.arrive(1)
        landing.arrive(2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sink.latest.next_batch() == 3
    assert_same_rows(
        sink.read(), run_sql(awkward_dir, streams_sql.STREAM_LATEST_VALUES)
    )


def test_late_point_merges_two_sessions(spark, tmp_path):
    times = [
        utc(f"2025-03-05 {time_of_day}") for time_of_day in ("00:00", "03:00", "01:30")
    ]
    points = [("m", {"unit": "a"}, ts, None) for ts in times]
    sink = SessionsSink(spark, str(tmp_path), "unit", times[2] - times[0])
    sink.apply(make_df(spark, "points", points[:2]), 0)
    assert sink.read().count() == 2
    sink.apply(make_df(spark, "points", points[2:]), 1)
    assert [row["n_points"] for row in sink.read().collect()] == [3]
