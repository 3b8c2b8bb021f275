"""Deduplicate overlapping forecast runs and evaluate forecasts against observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.clock import MICROS_PER_DAY, floor_div, micros_between
from windrow.functions.specs import parse_date
from windrow.operators.skew import lookup_join
from windrow.sources.scratch import checkpoint


def issue_time(run: Column) -> Column:
    """Parse the issue time from a ``ddMMyyyyHH`` run name; null if it is invalid."""
    return parse_date(F.concat(run, F.lit(":00")))


def lead_time(unit_micros: int) -> Column:
    """Return the time from ``issued`` to ``ts`` in units of ``unit_micros``, rounded down."""
    return floor_div(micros_between("issued", "ts"), unit_micros)


def get_latest_runs(forecasts: DataFrame) -> DataFrame:
    """Return the latest run per ``metric, target_key, ts``, with the previous run's value."""
    latest_first_window = Window.partitionBy("ts", "metric", "target_key").orderBy(
        F.desc("issued")
    )
    unbounded_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = forecasts.withColumns(
        {
            "place": F.row_number().over(latest_first_window),
            "n_runs": F.count("*").over(unbounded_window),
            "previous_value": F.lead("value").over(latest_first_window),
        }
    )
    latest = ranked.where(F.col("place") == 1)
    return latest.select(
        "metric", "target_key", "ts", "n_runs", "run", "value", "previous_value"
    )


def join_observations(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Inner-join forecasts to the mean observation per ``site`` and ``ts``, as ``observed``."""
    observed_means = observations.groupBy("site", "ts").agg(
        F.avg("value").alias("observed")
    )
    return lookup_join(forecasts, checkpoint(observed_means), ["site", "ts"])


def compute_error_metrics(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and root mean squared error per site and lead day."""
    error = F.col("value") - F.col("observed")
    return (
        join_observations(forecasts.where(F.col("issued") <= F.col("ts")), observations)
        .groupBy("site", lead_time(MICROS_PER_DAY).alias("lead_day"))
        .agg(
            F.count("*").alias("n"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )
