"""Per-series regression models that forecast the next hour or estimate one metric from another."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.clock import MICROS_PER_HOUR, bucket_start_time
from windrow.models.linear import fit_linear, linear_score
from windrow.operators.points import hourly_means
from windrow.operators.skew import lookup_join


def build_lagged_examples(readings: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Return one metric's ``observed`` hourly means with lag features, dropping incomplete rows."""
    window = Window.partitionBy("series_key").orderBy("hour")
    lag_columns = (
        F.max("value").over(window.rangeBetween(-lag, -lag)).alias(f"lag_{lag}")
        for lag in lags
    )
    hourly_df = hourly_means(readings, ["series_key"])
    hour_start = bucket_start_time("hour", MICROS_PER_HOUR).alias("hour_start")
    observed = F.col("value").alias("observed")
    return hourly_df.select("series_key", hour_start, observed, *lag_columns).dropna()


def lag_features(lags: Sequence[int]) -> list[Column]:
    """Return the feature columns produced by ``build_lagged_examples``."""
    return [F.col(f"lag_{lag}") for lag in lags]


def train_per_series(
    examples: DataFrame, features: Sequence[Column], min_examples: int
) -> DataFrame:
    """Regress ``observed`` on ``features`` for each series with at least ``min_examples`` rows."""
    models = fit_linear(examples, ["series_key"], features, F.col("observed"))
    return models.where(F.col("n") >= min_examples)


def predict_per_series(
    examples: DataFrame, models: DataFrame, features: Sequence[Column]
) -> DataFrame:
    """Add a ``predicted`` column, dropping examples whose series has no model."""
    joined = lookup_join(examples, models, ["series_key"])
    return joined.select(*examples.columns, linear_score(features).alias("predicted"))
