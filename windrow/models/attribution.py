"""Attribute a fleet-wide drop in an additive metric to tag combinations."""

from collections.abc import Iterator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.clock import MICROS_PER_HOUR, bucket_start_time, utc_day
from windrow.functions.tags import drop_absent_tags, series_key
from windrow.operators.points import fed_readings, hourly_means
from windrow.operators.ranking import top_k
from windrow.operators.shapes import HOURS_PER_DAY
from windrow.operators.skew import lookup_join
from windrow.sources.scratch import checkpoint

# Minimum fraction of expected series that must report for an hour to be included. Lower coverage
# means the whole feed has ended or is down, which cannot be attributed to any tag.
_MIN_COVERAGE = 0.1


def compute_baselines(points: DataFrame, history_days: int, min_days: int) -> DataFrame:
    """Compute the ``actual`` and ``expected`` sums of hourly means per series and day.

    An hour's expected value is the mean for that hour of day over the previous ``history_days``,
    provided at least ``min_days`` of them have data. An expected hour with no reading contributes
    zero to ``actual`` and is counted in ``silent_hours``.
    """
    hour = F.col("hour")
    same_hour = Window.partitionBy("series_key", "hour_of_day").orderBy("hour")
    history = same_hour.rangeBetween(-history_days * HOURS_PER_DAY, -1)
    gap_fill_end = F.least(
        F.lead(hour).over(same_hour) - HOURS_PER_DAY,
        hour + history_days * HOURS_PER_DAY,
    )
    baseline = {
        "expected": F.avg("value").over(history),
        "days": F.count("value").over(history),
    }
    hourly = checkpoint(
        hourly_means(fed_readings(points), ["series_key"])
        .withColumn("hour_of_day", F.pmod(hour, F.lit(HOURS_PER_DAY)))
        .withColumns({"reported": hour, "last_missed": gap_fill_end})
        .withColumn(
            "hour",
            F.explode(F.sequence("reported", "last_missed", F.lit(HOURS_PER_DAY))),
        )
        .withColumn("value", F.when(hour == F.col("reported"), F.col("value")))
        .withColumns(baseline)
        .where(F.col("days") >= min_days)
        .select("series_key", "hour", "value", "expected")
    )
    coverage = hourly.groupBy("hour").agg(
        (F.count("value") / F.count("*")).alias("turnout")
    )
    return (
        lookup_join(
            hourly,
            coverage.where(F.col("turnout") >= _MIN_COVERAGE),
            ["hour"],
            "left_semi",
        )
        .groupBy(
            "series_key",
            utc_day(bucket_start_time("hour", MICROS_PER_HOUR)).alias("utc_day"),
        )
        .agg(
            F.sum(F.zeroifnull("value")).alias("actual"),
            F.sum("expected").alias("expected"),
            F.count_if(F.isnull("value")).alias("silent_hours"),
        )
    )


def explain_drop(
    points: DataFrame, baselines: DataFrame, count: int, day: date | None = None
) -> DataFrame:
    """Rank tag combinations of any size by how much they dropped relative to the rest of the fleet.

    ``day`` defaults to the day the fleet was furthest below its baseline.
    ``excess_drop`` is a combination's drop beyond its proportional share of the fleet-wide drop.
    ``score`` normalises it by the sizes of the combination and its complement, like a chi-square
    statistic, so it peaks when a combination covers exactly the affected series.
    Combinations that cover the same series are deduplicated, keeping the one with the fewest tags.
    """
    daily_totals = baselines.groupBy("utc_day").agg(*_sum_aggs())
    daily_totals = daily_totals.where(F.col("utc_day") == day) if day else daily_totals
    delta = F.col("actual") - F.col("expected")
    fleet = daily_totals.select(
        F.min(F.struct(delta, "utc_day", "actual", "expected"))
    ).scalar()
    tags = points.groupBy("series_key").agg(F.first("tags").alias("tags"))
    series = baselines.withColumn("fleet", fleet).where(
        F.col("utc_day") == F.col("fleet.utc_day")
    )
    tagged = checkpoint(series.join(tags, "series_key"))
    groups = _deduplicate_groups(
        reduce(DataFrame.unionByName, _tag_combinations(tagged))
    )

    expected = F.col("expected")
    actual = F.col("actual")
    weight = F.try_divide(expected, F.col("fleet.expected"))
    fleet_drop = F.col("fleet.expected") - F.col("fleet.actual")
    excess = expected - actual - weight * fleet_drop
    scored = groups.where((expected > 0) & (weight < 1 - 1e-9) & (excess > 0)).select(
        F.col("fleet.utc_day"),
        "tags_key",
        "n_series",
        "expected",
        "actual",
        "silent_hours",
        F.when(fleet_drop > 0, (expected - actual) / fleet_drop).alias("share_of_drop"),
        excess.alias("excess_drop"),
        (excess / F.sqrt(expected * (1 - weight))).alias("score"),
    )
    return top_k(scored, [-F.col("score"), "tags_key"], count)


def _sum_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("actual", "expected", "silent_hours")]


def _tag_combinations(series: DataFrame) -> Iterator[DataFrame]:
    """Yield totals for each tag ``combination``, adding one tag per iteration in key order.

    A combination is pruned when extending it cannot produce a new group: it covers only one
    series, or the same series as its parent (the combination without its last tag).
    """
    checksum = F.bit_xor(F.xxhash64("series_key")).alias("members")
    entries = F.map_entries(drop_absent_tags(F.col("tags")))
    last_key = F.try_element_at("combination", F.lit(-1))["key"]
    frontier = series.withColumns(
        {"combination": F.slice(entries, 1, 0), "n_before": F.lit(0)}
    )
    while True:
        extended = (
            frontier.withColumn("entry", F.explode(entries))
            .where(last_key.isNull() | (F.col("entry.key") > last_key))
            .withColumn("combination", F.concat("combination", F.array("entry")))
        )
        groups = extended.groupBy("combination", "fleet", "n_before")
        groups = checkpoint(
            groups.agg(F.count("*").alias("n_series"), checksum, *_sum_aggs())
        )
        yield groups.drop("n_before")
        extendable = groups.where("n_series > 1 AND n_series <> n_before")
        if extendable.isEmpty():
            return
        extendable = extendable.select(
            "combination", F.col("n_series").alias("n_before")
        )
        frontier = checkpoint(
            lookup_join(extended.drop("n_before"), extendable, ["combination"])
        )


def _deduplicate_groups(combinations: DataFrame) -> DataFrame:
    """Deduplicate combinations by the checksum of their series, keeping the shortest."""
    candidate = F.struct(
        F.size("combination").alias("n_tags"),
        series_key(F.map_from_entries("combination")).alias("tags_key"),
        "actual",
        "expected",
        "silent_hours",
    )
    return (
        combinations.groupBy("members", "n_series", "fleet")
        .agg(F.min(candidate).alias("simplest"))
        .select("fleet", "n_series", "simplest.*")
    )
