"""Compress time series by piecewise linear approximation with a bounded error."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.clock import MICROS_PER_DAY, floor_div, slot
from windrow.operators.chains import ErrorBounds, find_shortest_paths, merge_bounds
from windrow.operators.points import SERIES_KEYS
from windrow.operators.skew import lookup_join
from windrow.settings import GROUP_ROWS
from windrow.sources.scratch import checkpoint, checkpoint_to_parquet

_SERIES_DAY_KEYS = (*SERIES_KEYS, "day")
_SIMPLIFIED_SCHEMA = (
    "metric string, series_key string, day long, size long, done boolean, "
    "time long, value double, low double, high double, corner boolean, anchor long"
)

# Below this size, simplification would barely shrink a chunk.
_MIN_CHUNK_SIZE = 256


def compress(readings: DataFrame, tolerance: float) -> DataFrame:
    """Return a subset of readings whose linear interpolation approximates all the others.

    The maximum error is ``tolerance`` times the series' full value range. The first and last
    reading of each UTC day are retained, so days can be stored and reconstructed independently.

    A day that fits in one task retains the fewest readings possible. Larger days are simplified in
    chunks. Each chunk emits its retained readings and a few error bounds that summarize the rest.
    These are simplified again in longer chunks, so chunk boundaries do not force extra readings.
    This repeats until the day is one chunk, or its segments are so short that boundaries have
    little effect.
    """
    pending = checkpoint_to_parquet(
        readings.select(
            *SERIES_KEYS,
            slot("ts", MICROS_PER_DAY).alias("day"),
            F.lit(None).cast("long").alias("size"),
            *(F.unix_micros("ts").alias(name) for name in ("time", "anchor")),
            "value",
            *(F.lit(None).cast("double").alias(name) for name in ("low", "high")),
            F.lit(True).alias("corner"),
        )
    )
    completed = []
    while not (completed and pending.isEmpty()):
        simplified = checkpoint_to_parquet(
            _split_into_chunks(pending, tolerance).mapInArrow(
                _simplify_chunks, _SIMPLIFIED_SCHEMA
            )
        )
        completed.append(simplified.where("done"))
        pending = simplified.where(~F.col("done"))
    retained = reduce(DataFrame.union, completed)
    return retained.select(
        *SERIES_KEYS, F.timestamp_micros("time").alias("ts"), "value"
    )


def _split_into_chunks(df: DataFrame, tolerance: float) -> DataFrame:
    """Return one row per series, day and size-limited chunk of error bounds.

    Chunks are split only before a vertex (a ``corner`` row).
    """
    chunk_size = max(GROUP_ROWS.of(df), _MIN_CHUNK_SIZE)
    anchor = F.col("anchor")
    row_count = F.count("*")
    series_window = Window.partitionBy(*SERIES_KEYS)
    value_range = F.max(F.max("value")).over(series_window) - F.min(
        F.min("value")
    ).over(series_window)
    daily_stats = df.groupBy(*_SERIES_DAY_KEYS).agg(
        (tolerance * value_range).alias("allowance"),
        F.min(anchor).alias("first"),
        (F.ceil(row_count / chunk_size) / (F.max(anchor) - F.min(anchor) + 1)).alias(
            "density"
        ),
        (
            (row_count <= chunk_size)
            | (row_count > 0.75 * F.max("size")).eqNullSafe(True)
        ).alias("done"),
        row_count.alias("size"),
    )
    daily_stats = checkpoint(daily_stats)
    daily_counts = daily_stats.withColumnRenamed("size", "n")
    value = F.col("value")
    max_error = F.col("allowance")
    bounds = {
        "low": F.nvl("low", value - max_error),
        "high": F.nvl("high", value + max_error),
    }
    # Equal time slices spread a dense day across tasks; a row limit splits bursts within a slice.
    slice_window = Window.partitionBy(*_SERIES_DAY_KEYS, "slice").orderBy(anchor)
    return (
        lookup_join(
            df.drop("size", "done"), daily_stats, _SERIES_DAY_KEYS, sizes=daily_counts
        )
        .withColumns(
            {**bounds, "slice": F.floor((anchor - F.col("first")) * F.col("density"))}
        )
        .withColumn("run", floor_div(F.rank().over(slice_window) - 1, 2 * chunk_size))
        .groupBy(*_SERIES_DAY_KEYS, "slice", "run", "size", "done")
        .agg(
            F.sort_array(F.collect_list(F.struct(*ErrorBounds._fields))).alias("piece")
        )
        .drop("slice", "run")
    )


def _simplify_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's retained vertices and, for unfinished days, the bounds between them."""
    for batch in batches:
        chunk_sizes = batch["piece"].value_lengths().to_numpy()
        fields = batch["piece"].flatten().flatten()
        bounds = ErrorBounds(
            *(field.to_numpy(zero_copy_only=False) for field in fields)
        )
        is_retained = find_shortest_paths(bounds, np.append(0, np.cumsum(chunk_sizes)))
        bounds, output_mask = merge_bounds(bounds, is_retained)

        chunk_indices = np.repeat(np.arange(len(chunk_sizes)), chunk_sizes)
        output_mask &= (
            is_retained | ~batch["done"].to_numpy(zero_copy_only=False)[chunk_indices]
        )
        anchors = bounds.time[is_retained][np.cumsum(is_retained) - 1]
        simplified = batch.drop_columns("piece").take(chunk_indices[output_mask])
        for name, values in {**bounds._asdict(), "anchor": anchors}.items():
            simplified = simplified.append_column(name, pa.array(values[output_mask]))
        yield simplified
