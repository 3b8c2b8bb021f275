"""Roll up expired readings into hourly and then daily aggregates, counting each reading once."""

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.clock import (
    MICROS_PER_DAY,
    epoch_micros,
    hour_start,
    timestamp_literal,
    slot,
    bucket_start_time,
)
from windrow.operators.points import SERIES_KEYS

RAW, HOURLY, DAILY = "raw", "hour", "day"

# Store sums instead of means, because sums can be merged without weighting.
TIERS_SCHEMA = (
    "metric string, series_key string, start_ts timestamp, n long, "
    "min_value double, max_value double, total double, tier string"
)


@dataclass(frozen=True)
class RetentionPolicy:
    """Readings stay raw until ``raw_days`` old, then hourly until ``hourly_days``, then daily."""

    raw_days: int
    hourly_days: int

    def __post_init__(self):
        if not 0 <= self.raw_days <= self.hourly_days:
            raise ValueError(f"need 0 <= raw_days <= hourly_days; got {self}")

    def age(self, tiers: DataFrame, as_of: date) -> DataFrame:
        """Apply the policy as of 00:00 UTC on ``as_of``. Rows never move back to a finer tier.

        Whole days expire at once, so expired rows never merge with retained rows and are the only
        ones shuffled. The rollup is idempotent, and running it incrementally gives the same result.
        """
        as_of_us = epoch_micros(datetime.combine(as_of, time()))
        tier, start = F.col("tier"), F.col("start_ts")
        target_tier = (
            F.when(
                (tier == DAILY)
                | (
                    start
                    < timestamp_literal(as_of_us - self.hourly_days * MICROS_PER_DAY)
                ),
                DAILY,
            )
            .when(
                start < timestamp_literal(as_of_us - self.raw_days * MICROS_PER_DAY),
                HOURLY,
            )
            .otherwise(tier)
        )
        day_start = bucket_start_time(slot(start, MICROS_PER_DAY), MICROS_PER_DAY)
        bucket_start = F.when(target_tier == DAILY, day_start).otherwise(
            hour_start(start)
        )
        rollups = (
            tiers.where(target_tier != tier)
            .groupBy(
                *SERIES_KEYS, target_tier.alias("tier"), bucket_start.alias("start_ts")
            )
            .agg(
                F.sum("n").alias("n"),
                F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
                F.sum("total").alias("total"),
            )
        )
        return tiers.where(target_tier == tier).unionByName(rollups)


def to_raw_tier(readings: DataFrame) -> DataFrame:
    """Convert each reading to a raw-tier aggregate row with a count of 1."""
    return readings.select(
        *SERIES_KEYS,
        F.col("ts").alias("start_ts"),
        F.lit(1).cast("long").alias("n"),
        *(F.col("value").alias(name) for name in ("min_value", "max_value", "total")),
        F.lit(RAW).alias("tier"),
    )


def with_means(tiers: DataFrame) -> DataFrame:
    """Replace the stored sum with ``mean_value`` for downstream consumers."""
    mean = (F.col("total") / F.col("n")).alias("mean_value")
    return tiers.select(
        *SERIES_KEYS, "tier", "start_ts", "n", "min_value", "max_value", mean
    )
