"""Decompose hourly means into trend, daily seasonality and residual components."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.clock import MICROS_PER_HOUR, bucket_start_time
from windrow.operators.points import SERIES_KEYS, hourly_means
from windrow.operators.shapes import HOURS_PER_DAY


def decompose(readings: DataFrame, min_hours: int) -> DataFrame:
    """Decompose each series' hourly ``mean_value`` into ``trend``, ``seasonal`` and ``residual``.

    The trend is a centred 24-hour moving average that requires data in ``min_hours`` of its 25
    hours. Summing the window frames with and without the two endpoints gives those half weight.
    """
    window = Window.partitionBy(*SERIES_KEYS).orderBy("hour")
    radius = HOURS_PER_DAY // 2
    outer = window.rangeBetween(-radius, radius)
    inner = window.rangeBetween(1 - radius, radius - 1)
    weighted_sum = F.sum("value").over(outer) + F.sum("value").over(inner)
    weight = F.count("*").over(outer) + F.count("*").over(inner)
    detrended = F.col("value") - F.col("trend")
    hour_of_day_window = Window.partitionBy(
        *SERIES_KEYS, F.pmod("hour", F.lit(HOURS_PER_DAY))
    )
    return (
        hourly_means(readings)
        .withColumn(
            "trend",
            F.when(F.count("*").over(outer) >= min_hours, weighted_sum / weight),
        )
        .withColumn("seasonal", F.avg(detrended).over(hour_of_day_window))
        .select(
            *SERIES_KEYS,
            bucket_start_time("hour", MICROS_PER_HOUR).alias("hour_start"),
            F.col("value").alias("mean_value"),
            "trend",
            "seasonal",
            (detrended - F.col("seasonal")).alias("residual"),
        )
    )
