"""Scan and filter cells without decoding them into points.

Expressions on the fixed cell columns are cached because building them takes hundreds of JVM calls.
"""

import operator
from collections.abc import Iterable, Iterator
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions import layout
from windrow.functions.tags import combine_predicates
from windrow.request import TimeRange
from windrow.sources.schemas import CELLS, WIDE_ROWS

CELL_KEY_COLUMNS = ("row_key", "family", "qualifier")

# Beyond this many key ranges, testing each row against all of them costs more than it saves.
MAX_PUSHED_RANGES = 64


def filter_data_cells(cells: DataFrame) -> DataFrame:
    """Return the cells in the data column family."""
    return CELLS.check(cells).where(F.col("family") == layout.DATA_FAMILY)


def explode_wide_rows(wide_rows: DataFrame) -> DataFrame:
    """Explode each row's ``cell_map`` into one data cell per entry."""
    return WIDE_ROWS.check(wide_rows).select(
        "row_key",
        F.lit(layout.DATA_FAMILY).alias("family"),
        F.explode("cell_map").alias("qualifier", "value"),
    )


@cache
def cell_series() -> Column:
    """Return the cell's series id."""
    return layout.series_id(F.col("row_key")).alias("series_id")


@cache
def cell_time() -> Column:
    """Return the cell's point timestamp."""
    return layout.decode_timestamp(F.col("row_key"), F.col("qualifier"))


@cache
def cell_value() -> Column:
    """Return the cell's decoded value."""
    return layout.point_value(F.col("value"))


@cache
def has_finite_value() -> Column:
    """Check whether the cell's value is decodable and finite."""
    return layout.is_finite_value(F.col("value"))


@cache
def has_valid_widths() -> Column:
    """Check whether the row key, qualifier and value all have valid byte lengths."""
    return (
        layout.has_whole_pairs(F.col("row_key"))
        & layout.has_qualifier_width(F.col("qualifier"))
        & layout.has_value_width(F.col("value"))
    )


@cache
def is_well_formed() -> Column:
    """Check for valid widths and unique tag keys. Full-table jobs check keys once per series."""
    return has_valid_widths() & layout.has_distinct_keys(
        layout.row_key_tag_bytes(F.col("row_key"))
    )


def in_key_range(
    metric_uid: bytes, start_s: int | None = None, end_s: int | None = None
) -> Column:
    """Check whether the row belongs to the metric and has ``start_s <= base time < end_s``.

    The predicate compares the raw row key, so a source sorted by key scans only that range.
    """
    row_key = F.col("row_key")
    lower = metric_uid if start_s is None else _lower_bound_key(metric_uid, start_s)
    upper = _lower_bound_key(
        metric_uid, layout.MAX_BASE_S + 1 if end_s is None else end_s
    )
    if lower is None:
        return F.lit(False)
    return row_key >= lower if upper is None else (row_key >= lower) & (row_key < upper)


def may_hold_points(
    metric_uid: bytes, start_s: int | None, end_s: int | None
) -> Column:
    """Build a key range filter for points in ``[start_s, end_s)``. Offsets can exceed an hour."""
    earliest_base = None if start_s is None else start_s - layout.MAX_OFFSET_S
    return in_key_range(metric_uid, earliest_base, end_s)


def has_point_in(metric_uid: bytes, time_range: TimeRange) -> Column:
    """Check whether the cell belongs to the metric and its point timestamp is in ``time_range``.

    Timestamps are decoded only near the range boundaries; other rows are filtered by key alone.
    """
    start_s, end_s = time_range.seconds
    fully_contained = in_key_range(
        metric_uid,
        None if start_s is None else start_s + 1,
        None if end_s is None else end_s - layout.MAX_OFFSET_S,
    )
    ts_in_range = time_range.holds(cell_time())
    return may_hold_points(metric_uid, start_s, end_s) & (fully_contained | ts_in_range)


def push_down_key_ranges(cells: DataFrame, ranges: DataFrame) -> DataFrame:
    """Prune cells that fall outside every ``metric_uid, start_s, end_s`` range.

    This only reduces I/O. Nearby ranges are merged if there are many, so callers must still filter.
    """
    range_rows = ranges.select("metric_uid", "start_s", "end_s").take(
        MAX_PUSHED_RANGES + 1
    )
    if len(range_rows) > MAX_PUSHED_RANGES:
        predicates = _merged_ranges(ranges)
    else:
        predicates = (
            may_hold_points(bytes(uid), start_s, end_s)
            for uid, start_s, end_s in range_rows
        )
    return cells.where(reduce(operator.or_, predicates, F.lit(False)))


def _merged_ranges(ranges: DataFrame) -> Iterator[Column]:
    """Group metric UIDs into up to ``MAX_PUSHED_RANGES`` buckets and yield a key range for each."""
    uid_int = layout.decode_unsigned(F.col("metric_uid"), layout.UID_BYTES)
    min_uid, max_uid = ranges.agg(F.min(uid_int), F.max(uid_int)).first()
    bucket = F.floor((uid_int - min_uid) * MAX_PUSHED_RANGES / (max_uid - min_uid + 1))
    merged = ranges.groupBy(bucket).agg(F.min("metric_uid"), F.max("metric_uid"))
    for _, first_uid, last_uid in sorted(merged.collect()):
        start_predicate = F.col("row_key") >= first_uid
        end_key = _lower_bound_key(bytes(last_uid), layout.MAX_BASE_S + 1)
        yield (
            start_predicate
            if end_key is None
            else start_predicate & (F.col("row_key") < end_key)
        )


def has_pairs(pairs: Iterable[bytes], match: str = "all") -> Column:
    """Check whether the row key has all (or any) of the UID pairs, as whole pairs in any position."""
    row_key = F.col("row_key")
    row_pairs = layout.split_tag_pairs(layout.row_key_tag_bytes(row_key))
    # The byte search filters out most keys before they have to be split into pairs.
    predicates = (
        F.contains(row_key, F.lit(pair)) & F.array_contains(row_pairs, pair)
        for pair in pairs
    )
    return layout.has_whole_pairs(row_key) & combine_predicates(predicates, match)


def _lower_bound_key(metric_uid: bytes, base_s: int) -> bytes | None:
    """Return the smallest row key at or after the base time, or None if no such key can exist."""
    if base_s <= layout.MAX_BASE_S:
        return metric_uid + max(base_s, 0).to_bytes(layout.TIME_BYTES, "big")
    prefix = metric_uid.rstrip(b"\xff")
    return prefix[:-1] + bytes([prefix[-1] + 1]) if prefix else None
