"""Jobs that align, evaluate and model the weather forecasts in the store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.clock import MICROS_PER_HOUR
from windrow.functions.tags import series_key, tag
from windrow.models import weather
from windrow.operators import forecasts
from windrow.operators.aligning import align_series
from windrow.operators.points import last_written
from windrow.plans import fleet
from windrow.sources.outputs import publish
from windrow.sources.scratch import checkpoint, resolve_output_folder
from windrow.store import Store


def forecast_align_all(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Align the three forecast metrics for every site and run. Writes ``aligned``."""
    lead_hours = forecasts.lead_time(MICROS_PER_HOUR).alias("lead_hours")
    aligned = _align_forecasts(_load_forecast_points(spark, data_dir))
    result = aligned.select("series_key", "ts", "site", lead_hours, *fleet.FORECASTS)
    return publish(result, f"{resolve_output_folder(spark, out_dir)}/aligned")


def forecast_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous forecast for each target time across overlapping runs."""
    readings = Store.open(spark, data_dir).readings(
        F.col("metric").startswith(fleet.FORECAST_PREFIX),
        target_key=series_key(F.map_filter("tags", lambda key, _: key != fleet.RUN)),
        run=tag(fleet.RUN),
        issued=_run_issue_time(),
    )
    return forecasts.get_latest_runs(readings.dropna(subset="issued"))


def forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate temperature forecasts against observations, by site and lead time in days."""
    metric = F.col("metric")
    forecast_metric = fleet.FORECASTS["air_temp"]
    readings = Store.open(spark, data_dir).readings(
        metric.isin(forecast_metric, fleet.AIR_TEMP),
        site=tag(fleet.SITE),
        issued=_run_issue_time(),
    )
    readings = checkpoint(readings.drop("series_key", "written_at"))
    return forecasts.compute_error_metrics(
        readings.where(metric == forecast_metric),
        readings.where(metric != forecast_metric),
    )


def forecast_correction_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_until: str = "0303202500:00",
) -> DataFrame:
    """Train a temperature correction model and apply it to held-out forecasts. Writes ``model``."""
    train_df, test_df = _load_train_test_examples(spark, data_dir, train_until)
    model = publish(
        weather.train_correction(train_df),
        f"{resolve_output_folder(spark, out_dir)}/model",
    )
    corrected = weather.apply_correction(test_df, model).withColumnRenamed(
        "air_temp", "forecast"
    )
    return corrected.select("series_key", "ts", "forecast", "observed", "predicted")


def frost_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_until: str = "0303202500:00",
) -> DataFrame:
    """Train a frost probability classifier and score held-out forecasts. Writes ``model``."""
    train_df, test_df = _load_train_test_examples(spark, data_dir, train_until)
    model = publish(
        weather.train_frost(train_df), f"{resolve_output_folder(spark, out_dir)}/model"
    )
    label = weather.is_frost("observed").alias("frost")
    return weather.score_frost(test_df, model).select(
        "series_key", "ts", label, "probability"
    )


def _run_issue_time() -> Column:
    return forecasts.issue_time(tag(fleet.RUN))


def _load_forecast_points(
    spark: SparkSession, data_dir: str, *other_metrics: str
) -> DataFrame:
    metric_filter = F.col("metric").isin(*fleet.FORECASTS.values(), *other_metrics)
    columns = "metric", "series_key", fleet.site(), _run_issue_time().alias("issued")
    return Store.open(spark, data_dir).finite_points(*columns, metrics=metric_filter)


def _align_forecasts(points: DataFrame) -> DataFrame:
    return align_series(
        points, fleet.FORECASTS, ["series_key", "site", "issued"], "written_at"
    )


def _load_train_test_examples(
    spark: SparkSession, data_dir: str, train_until: str
) -> tuple[DataFrame, DataFrame]:
    """Join aligned forecasts to observed temperatures and return a ``(train, test)`` split.

    Rows strictly before ``train_until`` form the training set; the rest form the test set.
    """
    is_train = fleet.is_before(spark, "ts", train_until)
    points = _load_forecast_points(spark, data_dir, fleet.AIR_TEMP)
    observations = last_written(points.where(F.col("metric") == fleet.AIR_TEMP))
    examples = checkpoint(
        forecasts.join_observations(_align_forecasts(points), observations)
    )
    return examples.where(is_train), examples.where(~is_train)
