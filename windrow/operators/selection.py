"""Join many requests to many cells in one pass.

Joining on the metric alone would compare every request with every cell of that metric. Instead,
requests are first matched to *slices*, each holding about 18 hours of one series' rows:

1. Each request looks up the series with its rarest tag pair, then filters on its other pairs.
2. The slices of those series are pruned to the request's time range.
3. Cells are joined to these matches on the slice key, which limits each cell to likely requests.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions import layout
from windrow.functions.clock import MICROS_PER_MINUTE, floor_to
from windrow.operators.cells import (
    cell_series,
    filter_data_cells,
    has_valid_widths,
    push_down_key_ranges,
)
from windrow.operators.decode import decode_raw_points, filter_well_formed_series
from windrow.operators.dictionary import BAD_KEY, Dictionary
from windrow.operators.skew import find_hot_keys, lookup_join, apply_partitioned_by_key
from windrow.sources.scratch import checkpoint
from windrow.sources.sizes import fits_broadcast

SLICE_KEYS = ("series_id", "period")

# A period is the upper half of the base time, so it can be read from the key without decoding.
_PERIOD_BYTES = 2
_PERIOD_S = 1 << 16


def prune_cells(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the data cells, skipping key ranges that no request covers."""
    ranges = requests.groupBy("metric_uid").agg(
        F.when(F.bool_and(F.isnotnull("start_s")), F.min("start_s")).alias("start_s"),
        F.when(F.bool_and(F.isnotnull("end_s")), F.max("end_s")).alias("end_s"),
    )
    return push_down_key_ranges(filter_data_cells(cells), ranges)


def index_series(cells: DataFrame) -> DataFrame:
    """List each well-formed ``series_id`` and the ``periods`` it has rows in, using only keys."""
    return filter_well_formed_series(_series_periods(cells))


def index_named_series(
    cells: DataFrame, dictionary: Dictionary, count_points: bool = False
) -> DataFrame:
    """Build the series index with ``metric`` and ``series_key`` (null if any name is missing).

    ``count_points`` adds ``n_points``, which also requires reading qualifiers and values.
    """
    named = dictionary.name_series(_series_periods(cells, count_points)).drop("tags")
    return checkpoint(named).where(~F.col("fault").eqNullSafe(BAD_KEY)).drop("fault")


def decode_sliced_points(cells: DataFrame) -> DataFrame:
    """Decode the data cells with valid widths into ``series_id, period, ts, value``."""
    return decode_raw_points(cells.select("*", _period())).select(
        *SLICE_KEYS, "ts", "value"
    )


def aggregate_by_minute(points: DataFrame, *aggregates: Column) -> DataFrame:
    """Pre-aggregate sliced points per minute, with the minute's start as ``ts``.

    Request bounds are whole minutes, so a request selects all of a minute or none of it. A dense
    series then contributes at most 1,440 rows a day to each of its requests.
    """
    minute = F.timestamp_micros(floor_to(F.unix_micros("ts"), MICROS_PER_MINUTE)).alias(
        "minute"
    )
    return (
        points.groupBy(minute, *SLICE_KEYS)
        .agg(*aggregates)
        .withColumnRenamed("minute", "ts")
    )


def match_request_slices(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row per runnable request and candidate slice.

    Extra columns of the requests and the index are passed through.
    """
    series_id = F.col("series_id")
    series_pairs = layout.split_tag_pairs(layout.series_tag_bytes(series_id))
    wildcard = F.array(F.lit(b""))
    postings = index.select(
        "*", _explode_index_terms(series_id, F.concat(wildcard, series_pairs))
    )
    frequencies = postings.groupBy("term").agg(F.count("*").alias("n_series"))

    request_pairs = F.when(F.size("pairs") > 0, F.col("pairs")).otherwise(wildcard)
    rarest_term = F.min(F.struct(F.zeroifnull("n_series"), "term"))["term"].alias(
        "term"
    )
    terms = requests.select(
        "*", _explode_index_terms(F.col("metric_uid"), request_pairs)
    )
    term_counts = lookup_join(terms, checkpoint(frequencies), ["term"], "left")
    keyed_requests = term_counts.groupBy(*requests.columns).agg(rarest_term)
    slice_start = F.col("first_s")
    slice_end = F.col("first_s") + _PERIOD_S + layout.MAX_OFFSET_S
    return (
        lookup_join(postings, checkpoint(keyed_requests), ["term"])
        .where(F.size(F.array_except("pairs", series_pairs)) == 0)
        .select("*", F.inline("periods"))
        .where(
            _true_if_null(F.col("start_s") < slice_end)
            & _true_if_null(slice_start < F.col("end_s"))
        )
        .drop("term", "metric_uid", "pairs", "periods", "first_s")
    )


def join_request_slices(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Join each sliced point or per-minute aggregate to the requests that select it."""
    return _filter_time_range(lookup_join(points, checkpoint(matches), SLICE_KEYS))


def join_request_slices_by_minute(
    points: DataFrame, matches: DataFrame, to_minutes: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate points with ``to_minutes`` and join them to their requests in a single shuffle.

    A slice has at most about 1,200 minutes regardless of density, so the join needs no salting.
    """
    matches = checkpoint(matches)
    matches = F.broadcast(matches) if fits_broadcast(matches) else matches.hint("merge")

    def aggregate_and_join(df: DataFrame) -> DataFrame:
        return _filter_time_range(to_minutes(df).join(matches, list(SLICE_KEYS)))

    return apply_partitioned_by_key(
        points, SLICE_KEYS, find_hot_keys(points, SLICE_KEYS), aggregate_and_join
    )


def _filter_time_range(joined: DataFrame) -> DataFrame:
    ts = F.col("ts")
    at_or_after_start = _true_if_null(ts >= F.timestamp_seconds("start_s"))
    before_end = _true_if_null(ts < F.timestamp_seconds("end_s"))
    return joined.where(at_or_after_start & before_end).drop("start_s", "end_s")


def _series_periods(cells: DataFrame, count_points: bool = False) -> DataFrame:
    """Collect each series' periods. A period is two bytes, so a list has at most 65,536 entries."""
    keys = filter_data_cells(cells).where(layout.has_whole_pairs(F.col("row_key")))
    first_s = layout.decode_unsigned(F.col("period"), _PERIOD_BYTES) * _PERIOD_S
    periods = F.collect_list(F.struct("period", first_s.alias("first_s"))).alias(
        "periods"
    )
    if not count_points:
        return (
            keys.select(cell_series(), _period())
            .distinct()
            .groupBy("series_id")
            .agg(periods)
        )
    slices = keys.groupBy(cell_series(), _period()).agg(
        F.count_if(has_valid_widths()).alias("n")
    )
    return slices.groupBy("series_id").agg(periods, F.sum("n").alias("n_points"))


def _period() -> Column:
    return F.substring("row_key", layout.UID_BYTES + 1, _PERIOD_BYTES).alias("period")


def _explode_index_terms(key: Column, pairs: Column) -> Column:
    """Emit one row per pair, prefixed with the metric. The empty pair matches any series."""
    terms = F.transform(pairs, lambda pair: F.concat(layout.metric_uid(key), pair))
    return F.explode(terms).alias("term")


def _true_if_null(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(True))
