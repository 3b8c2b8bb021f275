"""A stream's point history, bucketed so that each batch reads only the relevant points.

The ``shelf`` column is a bucket ID that combines the hour with a hash bucket of the series key.
The table is partitioned by day and sorted by ``shelf``, so a late point requires reading one page
per file in its day's partition rather than the whole partition.
"""

from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.clock import MICROS_PER_HOUR, slot, utc_day
from windrow.operators.cells import MAX_PUSHED_RANGES
from windrow.operators.points import SERIES_KEYS
from windrow.sources.outputs import AppendTable

POINT_SCHEMA = "metric string, series_key string, ts timestamp, value double"
LAYOUT_COLUMNS = ("utc_day", "shelf")

_BUCKETS_PER_HOUR = 256
_BUCKETS_PER_DAY = 24 * _BUCKETS_PER_HOUR
_MAX_COLLECTED = 16_384


def open_history_table(spark: SparkSession, folder: str) -> AppendTable:
    """Open the history table in ``folder``, which stores the output of ``with_bucket_columns``."""
    schema = f"{POINT_SCHEMA}, utc_day date, shelf long"
    return AppendTable(
        spark, folder, schema, partition_by=["utc_day"], sort_by=["shelf"]
    )


def with_bucket_columns(points: DataFrame) -> DataFrame:
    """Return points with ``utc_day`` and ``shelf``, which depend only on tags and timestamp."""
    hash_bucket = F.pmod(F.xxhash64("series_key"), F.lit(_BUCKETS_PER_HOUR))
    bucket_id = (slot("ts", MICROS_PER_HOUR) * _BUCKETS_PER_HOUR + hash_bucket).alias(
        "shelf"
    )
    return points.select(
        *SERIES_KEYS, "ts", "value", utc_day("ts").alias("utc_day"), bucket_id
    )


def read_matching_buckets(table: AppendTable, points: DataFrame) -> DataFrame:
    """Read all rows in the same buckets as ``points``, possibly including buckets in between."""
    ranges = get_bucket_ranges(points)
    day_ranges = {
        (first // _BUCKETS_PER_DAY, last // _BUCKETS_PER_DAY) for first, last in ranges
    }
    return table.read().where(
        _in_ranges("unix_date(utc_day)", day_ranges) & _in_ranges("shelf", ranges)
    )


def get_bucket_ranges(points: DataFrame) -> list[tuple[int, int]]:
    """Cover the points' buckets with up to ``MAX_PUSHED_RANGES`` ranges, split at the widest gaps."""
    for shift in count(0, 4):
        prefix_rows = (
            points.select(F.shiftright("shelf", shift))
            .distinct()
            .take(_MAX_COLLECTED + 1)
        )
        if len(prefix_rows) <= _MAX_COLLECTED:
            break
    prefixes = sorted(prefix for (prefix,) in prefix_rows)
    if not prefixes:
        return []
    indices_by_gap = sorted(
        range(1, len(prefixes)), key=lambda i: prefixes[i - 1] - prefixes[i]
    )
    split_indices = sorted(
        i
        for i in indices_by_gap[: MAX_PUSHED_RANGES - 1]
        if prefixes[i] > prefixes[i - 1] + 1
    )
    bounds = zip([0, *split_indices], [*split_indices, len(prefixes)])
    return [
        (prefixes[start] << shift, ((prefixes[end - 1] + 1) << shift) - 1)
        for start, end in bounds
    ]


def _in_ranges(expr: str, ranges: Iterable[tuple[int, int]]) -> Column:
    predicates = (
        f"({expr} >= {first} AND {expr} <= {last})" for first, last in sorted(ranges)
    )
    return F.expr(" OR ".join(predicates) or "false")
