"""Rolling statistics and exponential smoothing, in time linear in the number of readings."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from windrow.functions.clock import floor_to, micros_between, bucket_width_micros
from windrow.functions.numbers import sum_columns
from windrow.operators.points import SERIES_KEYS
from windrow.operators.skew import HotKeys, find_hot_keys
from windrow.operators.timeline import Timeline
from windrow.sources.scratch import checkpoint_to_parquet

# Smoothing works in spans short enough for 2 ** half-lives to fit in a double. It looks back over
# 1,024 half-lives, beyond which a weight is below the smallest normal double.
_HALF_LIVES_PER_SPAN = 256
_LOOKBACK_SPANS = 4

_MIN_MAX_AGGS = {"low": F.min, "high": F.max}


def rolling_stats(readings: DataFrame, window: timedelta) -> DataFrame:
    """Compute the count, mean, minimum and maximum of each series over ``(ts - window, ts]``.

    A sliding frame would re-aggregate all of its rows for every reading. Instead, each window
    combines three partial results from running aggregates: the ``head`` of the reading's own
    block, the ``tail`` of the block one window earlier and, for a hot series split into short
    blocks, the complete blocks in the ``middle``.

    Short blocks need a second shuffle of twice the rows, so hot series are processed separately.
    """
    width = bucket_width_micros(window)
    hot = find_hot_keys(readings, SERIES_KEYS)
    is_hot = hot.match(SERIES_KEYS)
    no_hot_keys = HotKeys((), 1, hot.table_rows)
    non_hot_stats = _compute_rolling_stats(
        Timeline.of_series(readings.where(~is_hot), width, no_hot_keys), width
    )
    if not hot:
        return non_hot_stats
    hot_timeline = Timeline.of_series(
        checkpoint_to_parquet(readings.where(is_hot)), width, hot
    )
    return non_hot_stats.unionByName(
        checkpoint_to_parquet(_compute_rolling_stats(hot_timeline, width))
    )


def _compute_rolling_stats(timeline: Timeline, width: int) -> DataFrame:
    value, delay = F.col("value"), F.col("delay")
    # A reading enters the window at its own timestamp and leaves it one window width later.
    events = timeline.rows.withColumn(
        "delay", F.explode(F.lit([0, width]).cast("array<long>"))
    )
    events = events.withColumns(
        {"block": F.col("block") + delay, "at": F.unix_micros("ts") + delay}
    )
    is_entry = delay == 0
    by_block = Window.partitionBy(*timeline.block_keys)
    head_frame = by_block.orderBy("at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tail_frame = by_block.orderBy(F.desc("at"), "delay").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = (
        events.withColumn(
            "tail", _partial_window_stats(F.when(~is_entry, value), tail_frame)
        )
        .where(is_entry)
        .withColumn("head", _partial_window_stats(value, head_frame))
    )
    parts = ["head", "tail"]
    if timeline.has_hot:
        rows = rows.join(
            _summarise_middle_blocks(timeline, width).hint("merge"),
            timeline.block_keys,
            "left",
        )
        parts.append("middle")
    n = sum_columns(F.zeroifnull(f"{part}.n") for part in parts)
    total = sum_columns(F.zeroifnull(f"{part}.total") for part in parts)
    return rows.select(
        *SERIES_KEYS,
        "ts",
        n.alias("n"),
        (total / n).alias("mean_value"),
        F.least(*(f"{part}.low" for part in parts)).alias("min_value"),
        F.greatest(*(f"{part}.high" for part in parts)).alias("max_value"),
    )


def with_ewma(readings: DataFrame, half_life: timedelta) -> DataFrame:
    """Add ``smoothed``, an exponentially weighted moving average for irregularly spaced readings.

    The recurrence ``s = w * s + (1 - w) * value`` with ``w = 0.5 ** (gap / half_life)`` has a
    closed form: ``s`` is the sum of all ``(1 - w) * value`` so far, each decayed from its own time.
    Scaling every term to the end of the span makes this a running sum with no cancellation error.
    """
    half_life_micros = bucket_width_micros(half_life)
    span = _HALF_LIVES_PER_SPAN * half_life_micros
    decay_to_span_end = F.pow(
        0.5, (F.col("span") + span - F.unix_micros("ts")) / half_life_micros
    )
    alpha = -F.expm1(
        micros_between("previous_ts", "ts") * (math.log(0.5) / half_life_micros)
    )

    timeline = Timeline.of_series(readings).with_previous()
    weighted_value = F.col("value") * F.coalesce(alpha, F.lit(1.0)) * decay_to_span_end
    with_span = timeline.rows.withColumn("span", floor_to(F.unix_micros("ts"), span))
    weighted_rows = with_span.withColumn("step", weighted_value)
    span_window = Window.partitionBy(*timeline.block_keys, "span").orderBy("ts")
    bounds = {
        name: agg("value").over(timeline.so_far) for name, agg in _MIN_MAX_AGGS.items()
    }
    rows = weighted_rows.withColumns(bounds).withColumn(
        "running", F.sum("step").over(span_window)
    )
    rows = rows.withColumn("carried", _carry_within_block(timeline, span))
    carried_sum = F.col("carried")
    low = F.col("low")
    high = F.col("high")
    if timeline.has_hot:
        carry = _compute_block_carry(weighted_rows.where("hot"), span).hint("merge")
        rows = rows.join(carry, [*timeline.block_keys, "span"], "left")
        carried_sum = F.coalesce("carry.steps", carried_sum)
        low = F.least("carry.low", low)
        high = F.greatest("carry.high", high)
    mean = (F.col("running") + carried_sum) / decay_to_span_end
    # Clamp to the running min and max to contain rounding error, especially for constant series.
    return rows.select(
        *readings.columns, F.greatest(low, F.least(high, mean)).alias("smoothed")
    )


def _partial_window_stats(value: Column, frame: WindowSpec) -> Column:
    aggregates = {"n": F.count, "total": F.sum, "low": F.min, "high": F.max}
    return F.struct(
        *(agg(value).over(frame).alias(name) for name, agg in aggregates.items())
    )


def _summarise_middle_blocks(timeline: Timeline, width: int) -> DataFrame:
    """For each block of a hot series, aggregate the blocks less than ``width`` before it."""
    frame = (
        Window.partitionBy(*SERIES_KEYS).orderBy("block").rangeBetween(1 - width, -1)
    )
    middle = F.struct(
        F.sum(F.count("value")).over(frame).alias("n"),
        F.sum(F.sum("value")).over(frame).alias("total"),
        F.min(F.min("value")).over(frame).alias("low"),
        F.max(F.max("value")).over(frame).alias("high"),
    )
    return (
        timeline.rows.where("hot")
        .groupBy(*timeline.block_keys)
        .agg(middle.alias("middle"))
    )


def _carry_within_block(timeline: Timeline, span: int) -> Column:
    """Sum the weighted values of the block's earlier spans, decayed to the current span's end."""
    by_span = Window.partitionBy(*timeline.block_keys).orderBy("span")

    def decayed_span_total(lag: int) -> Column:
        # Unlike a sliding frame, an expanding frame buffers no rows in memory.
        frame = by_span.rangeBetween(Window.unboundedPreceding, -lag * span)
        has_rows = F.max("span").over(frame) == F.col("span") - lag * span
        span_total = F.when(has_rows, F.max_by("running", "ts").over(frame)).otherwise(
            0.0
        )
        return span_total * 0.5 ** (lag * _HALF_LIVES_PER_SPAN)

    return sum_columns(map(decayed_span_total, range(1, _LOOKBACK_SPANS + 1)))


def _compute_block_carry(weighted_rows: DataFrame, span: int) -> DataFrame:
    """Compute ``carry`` per block and span: the series' preceding weighted sum, min and max."""
    partials = weighted_rows.groupBy(*SERIES_KEYS, "block", "span").agg(
        F.sum("step").alias("step"),
        *(agg("value").alias(name) for name, agg in _MIN_MAX_AGGS.items()),
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("block", "span")
    preceding = series_window.rowsBetween(Window.unboundedPreceding, -1)
    bounds = (
        agg(name).over(preceding).alias(name) for name, agg in _MIN_MAX_AGGS.items()
    )
    carry = F.struct(_carry_from_earlier_blocks(span).alias("steps"), *bounds)
    return partials.select(*SERIES_KEYS, "block", "span", carry.alias("carry"))


def _carry_from_earlier_blocks(span: int) -> Column:
    """Sum the weighted values of earlier blocks, decayed to the end of this block's span."""
    by_block = Window.partitionBy(*SERIES_KEYS, "span").orderBy("block")
    by_span = Window.partitionBy(*SERIES_KEYS).orderBy("span")
    frames = [by_block.rowsBetween(Window.unboundedPreceding, -1)]
    for lag in range(1, _LOOKBACK_SPANS + 1):
        frames.append(by_span.rangeBetween(-lag * span, -lag * span))
    return sum_columns(
        F.coalesce(F.sum("step").over(frame), F.lit(0.0))
        * 0.5 ** (lag * _HALF_LIVES_PER_SPAN)
        for lag, frame in enumerate(frames)
    )
