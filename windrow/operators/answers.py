"""Execute a table of requests as one batch job and report on the data they read."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions import layout
from windrow.functions.numbers import finite_or_null
from windrow.operators.cells import has_finite_value
from windrow.operators.points import SERIES_KEYS
from windrow.operators.requests import CANONICAL_COLUMNS, RequestTable
from windrow.operators.selection import (
    SLICE_KEYS,
    join_request_slices,
    join_request_slices_by_minute,
    aggregate_by_minute,
    match_request_slices,
    index_named_series,
    index_series,
    prune_cells,
    decode_sliced_points,
)
from windrow.operators.skew import lookup_join
from windrow.operators.spans import RequestSpans, merge_minutes_into_runs
from windrow.sources.scratch import checkpoint
from windrow.sources.sieve import split_by_bloom_filter


def execute_requests(requests: RequestTable, cells: DataFrame) -> DataFrame:
    """Return ``request_id, series_key, ts, value`` for every cell a runnable request selects.

    ``series_key`` is null if any of the cell's tags cannot be resolved to a name.
    """
    runnable = requests.runnable.select("request_id", *CANONICAL_COLUMNS)
    cells = prune_cells(cells, runnable)
    matches = match_request_slices(
        runnable, index_named_series(cells, requests.dictionary).drop("metric")
    )
    return join_request_slices(decode_sliced_points(cells), matches).select(
        "request_id", "series_key", "ts", "value"
    )


def summarise_requests(requests: RequestTable, cells: DataFrame) -> DataFrame:
    """Return each request's status and, if runnable, its result size, time range and value range.

    Duplicate requests are evaluated only once.
    """
    cells = prune_cells(cells, requests.distinct)
    finite_value = finite_or_null("value")
    partial_aggs = _count_and_range_aggs(
        F.lit(1), "ts", "ts", finite_value, finite_value
    )
    matches = match_request_slices(requests.distinct, index_series(cells))
    merge_aggs = _count_and_range_aggs(
        "n_points", "first_ts", "last_ts", "min_value", "max_value"
    )
    tag_set = layout.tag_pairs_to_hex(
        layout.split_tag_pairs(layout.series_tag_bytes(F.col("series_id")))
    )
    summaries = (
        join_request_slices_by_minute(
            decode_sliced_points(cells),
            matches,
            lambda points: aggregate_by_minute(points, *partial_aggs),
        )
        .groupBy("request_id", "series_id")
        .agg(*merge_aggs)
        .groupBy(F.col("request_id").alias("same_as"))
        .agg(F.count_distinct(tag_set).alias("n_series"), *merge_aggs)
    )
    joined = lookup_join(
        requests.with_same_as(), checkpoint(summaries), ["same_as"], "left"
    )
    rejected = requests.refused().select("request_id", F.col("reason").alias("status"))
    count_columns = ["n_points", "n_series"]
    range_columns = ["first_ts", "last_ts", "min_value", "max_value"]
    return (
        joined.withColumn("n_dropped", F.size("dropped"))
        .select("request_id", "status", "n_dropped", *count_columns, *range_columns)
        .fillna(0, count_columns)
        .unionByName(rejected, allowMissingColumns=True)
    )


def align_panels(requests: RequestTable, cells: DataFrame) -> DataFrame:
    """Return each request's count and mean at the timestamps common to all requests in its panel.

    Non-finite values and panels with a non-runnable request are excluded. Common timestamps are
    found by a count with map-side partial aggregation, so a large panel does not become a hot key.
    """
    panel_requests = requests.resolved.where(F.col("panel_id").isNotNull())
    panels = panel_requests.groupBy("panel_id").agg(
        F.count("*").alias("panel_size"),
        F.bool_and(F.col("status") == "ok").alias("runs"),
    )
    runnable = lookup_join(
        panel_requests, checkpoint(panels.where("runs")), ["panel_id"]
    )
    runnable = checkpoint(
        runnable.select("panel_id", "panel_size", "request_id", *CANONICAL_COLUMNS)
    )
    cells = prune_cells(cells, runnable)
    points = decode_sliced_points(cells.where(has_finite_value()))
    means = checkpoint(
        join_request_slices(points, match_request_slices(runnable, index_series(cells)))
        .groupBy("panel_id", "panel_size", "request_id", "ts")
        .agg(F.count("*").alias("n_points"), F.avg("value").alias("mean_value"))
    )
    common_ts = (
        means.groupBy("panel_id", "panel_size", "ts")
        .count()
        .where("count = panel_size")
    )
    common_ts = checkpoint(common_ts.select("panel_id", "ts"))
    aligned = lookup_join(means, common_ts, common_ts.columns, "left_semi")
    return aligned.select("panel_id", "request_id", "ts", "n_points", "mean_value")


def measure_demand(requests: RequestTable, cells: DataFrame) -> DataFrame:
    """Count each named series' stored points, the requests that read it and the points they read.

    Requests are merged into spans before the join, so per-series cost is independent of their count.
    """
    index = index_named_series(cells, requests.dictionary, count_points=True)
    index = index.where(F.isnotnull("series_key") & (F.col("n_points") > 0))
    spans = RequestSpans(requests.distinct)
    matches = checkpoint(
        match_request_slices(spans.merged(), index.select("series_id", "periods"))
    )
    candidates, _ = split_by_bloom_filter(
        decode_sliced_points(cells), matches.select(*SLICE_KEYS)
    )
    minute_counts = checkpoint(aggregate_by_minute(candidates, F.count("*").alias("n")))
    runs = merge_minutes_into_runs(join_request_slices(minute_counts, matches))
    # A series has one id per ordering of its tag pairs, but each request is counted only once.
    runs = checkpoint(
        runs.join(index.select("series_id", *SERIES_KEYS), "series_id").drop(
            "series_id"
        )
    )
    n_requests = F.max("copies") - F.zeroifnull(F.sum("n_missed"))
    return (
        index.select(*SERIES_KEYS, "n_points")
        .unionByName(runs, allowMissingColumns=True)
        .unionByName(spans.missed(runs, SERIES_KEYS), allowMissingColumns=True)
        .repartition(*SERIES_KEYS)
        .groupBy(*SERIES_KEYS, "span")
        .agg(n_requests.alias("n_requests"), *_sum_aggs("n_points", "n_points_read"))
        .groupBy(*SERIES_KEYS)
        .agg(*_sum_aggs("n_points", "n_requests", "n_points_read"))
    )


def _count_and_range_aggs(*columns: Column | str) -> list[Column]:
    """Build aggregates for the point count, first and last timestamp, and min and max value."""
    count, first_ts, last_ts, min_value, max_value = columns
    return [
        F.sum(count).alias("n_points"),
        F.min(first_ts).alias("first_ts"),
        F.max(last_ts).alias("last_ts"),
        F.min(min_value).alias("min_value"),
        F.max(max_value).alias("max_value"),
    ]


def _sum_aggs(*columns: str) -> list[Column]:
    return [F.zeroifnull(F.sum(name)).alias(name) for name in columns]
