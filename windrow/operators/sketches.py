"""Compute fleet-wide statistics from mergeable per-task sketches and partial aggregates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions import layout
from windrow.functions.clock import utc_day
from windrow.operators.decode import decode_raw_points
from windrow.sources.scratch import checkpoint

# HyperLogLog with 2 ** 14 registers: 16 KB at most, and a standard error of 0.8%.
_LOG_REGISTERS = 14


def sketch_series(cells: DataFrame) -> DataFrame:
    """Build a mergeable ``sketch`` of the distinct series per ``metric_uid`` and ``utc_day``."""
    series_days = decode_raw_points(cells).select(
        "series_id", utc_day("ts").alias("utc_day")
    )
    series_id = F.col("series_id")
    metric_uid = layout.metric_uid(series_id)
    tag_bytes = layout.series_tag_bytes(series_id)
    # The sketch ignores empty strings, so prefix the metric UID to count series without tags.
    series_hex = F.concat(
        F.hex(metric_uid), layout.tag_pairs_to_hex(layout.split_tag_pairs(tag_bytes))
    )
    valid_series_hex = F.when(layout.has_distinct_keys(tag_bytes), series_hex)
    return (
        series_days.groupBy(metric_uid.alias("metric_uid"), "utc_day")
        .agg(F.hll_sketch_agg(valid_series_hex, _LOG_REGISTERS).alias("sketch"))
        .where(F.hll_sketch_estimate("sketch") > 0)
    )


def estimate_series_counts(sketches: DataFrame) -> DataFrame:
    """Estimate ``n_series`` per metric and ``period``: each day, plus ``all`` days combined."""
    periods = F.explode(F.array(F.col("utc_day").cast("string"), F.lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("metric_uid", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_series"))
    )


def estimate_percentiles(
    points: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return each group's size ``n`` and, per fraction, an observed value within ``rank_error``."""
    percentiles = F.percentile_approx(
        "value", list(fractions.values()), round(1 / rank_error)
    )
    estimates = (percentiles[i].alias(name) for i, name in enumerate(fractions))
    return points.groupBy(*keys).agg(F.count("*").alias("n"), *estimates)


def find_frequent_tags(points: DataFrame, min_share: float) -> DataFrame:
    """Return the tag pairs present on at least ``min_share`` of all points, with exact counts.

    Counts are aggregated map-side, so each task shuffles only one row per distinct pair.
    """
    pairs = points.select(
        F.posexplode_outer("tags").alias("position", "tag_key", "tag_value")
    )
    is_first_of_point = F.coalesce("position", F.lit(0)) == 0
    counts = checkpoint(
        pairs.groupBy("tag_key", "tag_value").agg(
            F.count("*").alias("n_points"),
            F.count_if(is_first_of_point).alias("n_first"),
        )
    )
    total_points = counts.agg(F.sum("n_first")).scalar()
    is_frequent = F.col("tag_value").isNotNull() & (
        F.col("n_points") / total_points >= min_share
    )
    return counts.where(is_frequent).drop("n_first")
