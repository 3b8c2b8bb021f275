"""Test that the rows read per micro-batch scale with the batch size, not the history size."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.work import measured
from windrow.operators.cells import MAX_PUSHED_RANGES
from windrow.streaming.history import get_bucket_ranges
from windrow.streaming.points import AlignedPairsSink, DistinctPointsSink

N_UNITS = 500
N_HISTORY_POINTS = 200_000


def generate_feed(spark, start: int, end: int, metric: str = "power"):
    """Generate sequential points for a synthetic fleet whose units report every ten minutes."""
    point_id = F.col("id")
    return spark.range(start, end).select(
        F.lit(metric).alias("metric"),
        F.create_map(F.lit("unit"), (point_id % N_UNITS).cast("string")).alias("tags"),
        F.timestamp_seconds(F.floor(point_id / N_UNITS) * 600).alias("ts"),
        point_id.cast("double").alias("value"),
    )


def late_points(spark, batch_id: int, metric: str):
    """Return one late-arriving point for each of the three days of history."""
    return generate_feed(spark, 0, N_HISTORY_POINTS, metric).where(
        F.col("value") % 72_000 == 9001 * batch_id
    )


def test_deduplicates_late_points_without_scanning_full_days(spark, tmp_path):
    sink = DistinctPointsSink(spark, str(tmp_path))
    sink.apply(generate_feed(spark, 0, N_HISTORY_POINTS), 0)
    for batch_id in range(1, 5):
        new_df = generate_feed(
            spark,
            N_HISTORY_POINTS + (batch_id - 1) * N_UNITS,
            N_HISTORY_POINTS + batch_id * N_UNITS,
        )
        late_df = late_points(spark, batch_id, "power").union(
            late_points(spark, batch_id, "speed")
        )
        batch_df = new_df.union(late_df).coalesce(1).checkpoint()
        with measured(spark) as metrics:
            sink.apply(batch_df, batch_id)
        assert 0 < metrics["rows_read"] < N_HISTORY_POINTS / 8
    assert sink.read().count() == N_HISTORY_POINTS + 4 * (N_UNITS + 3)


def test_aligns_late_points_without_scanning_full_days(spark, tmp_path):
    sink = AlignedPairsSink(spark, str(tmp_path), {"power": "power", "speed": "speed"})
    sink.apply(generate_feed(spark, 0, N_HISTORY_POINTS), 0)
    late_df = late_points(spark, 1, "speed").checkpoint()
    with measured(spark) as metrics:
        sink.apply(late_df, 1)
    assert 0 < metrics["rows_read"] < N_HISTORY_POINTS / 8
    sink.apply(late_df.limit(0), 2)
    assert sorted(row.power for row in sink.read().collect()) == [9001, 81_001, 153_001]


@pytest.mark.parametrize("count", [0, 1, 50, 40_000])
def test_bounded_number_of_ranges_covers_all_buckets(spark, count):
    buckets = random.Random(count).sample(range(-1_000_000, 1_000_000), count)
    ranges = get_bucket_ranges(
        spark.createDataFrame(pa.table({"shelf": pa.array(buckets, pa.int64())}))
    )
    assert len(ranges) <= MAX_PUSHED_RANGES
    assert all(
        any(first <= bucket <= last for first, last in ranges) for bucket in buckets
    )
    if count <= MAX_PUSHED_RANGES:
        assert sum(last - first + 1 for first, last in ranges) == count
