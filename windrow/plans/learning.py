"""Jobs that train per-series models on the feed and apply them to later readings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.models import attribution, joint, per_series
from windrow.operators.aligning import align_series
from windrow.plans import fleet
from windrow.sources.outputs import publish
from windrow.sources.scratch import checkpoint, resolve_output_folder

TRAIN_UNTIL = "1103202500:00"


def series_autoregression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    metric: str = fleet.AIR_TEMP,
    lags: Sequence[int] = (1, 2, 24),
    train_until: str = TRAIN_UNTIL,
    min_examples: int = 24,
) -> DataFrame:
    """Train an autoregressive model per series and forecast one hour ahead. Writes ``models``."""
    is_train = fleet.is_before(spark, "hour_start", train_until)
    readings = fleet.load_readings(spark, data_dir, metric)
    features = per_series.lag_features(lags)
    examples = checkpoint(per_series.build_lagged_examples(readings, lags))
    models = per_series.train_per_series(
        examples.where(is_train), features, min_examples
    )
    saved_models = publish(models, f"{resolve_output_folder(spark, out_dir)}/models")
    forecasts = per_series.predict_per_series(
        examples.where(~is_train), saved_models, features
    )
    return forecasts.select("series_key", "hour_start", "observed", "predicted")


def gap_imputation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_until: str = TRAIN_UNTIL,
    min_examples: int = 30,
) -> DataFrame:
    """Impute missing power from rotor speed, and predict on held-out data for evaluation.

    Fits one quadratic regression per turbine. Writes ``models``.
    """
    metrics = {"rpm": fleet.ROTOR_RPM, "observed": fleet.POWER}
    points = fleet.load_points(spark, data_dir)
    examples = checkpoint(align_series(points, metrics, optional=["observed"]))
    is_train = fleet.is_before(spark, "ts", train_until) & F.col("observed").isNotNull()
    features = [F.col("rpm"), F.col("rpm") * F.col("rpm")]
    models = per_series.train_per_series(
        examples.where(is_train), features, min_examples
    )
    saved_models = publish(models, f"{resolve_output_folder(spark, out_dir)}/models")
    estimates = per_series.predict_per_series(
        examples.where(~is_train), saved_models, features
    )
    return estimates.select(
        "series_key", "ts", "observed", F.col("predicted").alias("estimated")
    )


def joint_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_until: str = TRAIN_UNTIL,
    min_samples: int = 30,
    limit: float = 4.0,
) -> DataFrame:
    """Compute multivariate anomaly scores from power, rotor speed and gear temperature.

    Writes each turbine's means and covariances to ``models``.
    """
    metrics = {
        "power": fleet.POWER,
        "rotor_rpm": fleet.ROTOR_RPM,
        "gear_temp": fleet.GEAR_TEMP,
    }
    is_train = fleet.is_before(spark, "ts", train_until)
    samples = checkpoint(align_series(fleet.load_points(spark, data_dir), metrics))
    models = joint.train_joint(samples.where(is_train), list(metrics), min_samples)
    saved_models = publish(models, f"{resolve_output_folder(spark, out_dir)}/models")
    scored = joint.score_joint(samples.where(~is_train), saved_models, list(metrics))
    return scored.select(
        "series_key", "ts", "score", (F.col("score") > limit).alias("is_anomaly")
    )


def anomaly_attribution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    metric: str = fleet.POWER,
    day: str | None = None,
    history_days: int = 28,
    min_days: int = 3,
    count: int = 20,
) -> DataFrame:
    """Attribute a fleet-wide drop to the tag combinations furthest below their baselines.

    ``day`` is a ``yyyy-MM-dd`` date and defaults to the fleet's worst-performing day. Writes
    per-series baselines to ``baselines``.
    """
    points = fleet.load_points(spark, data_dir, metric)
    baselines = attribution.compute_baselines(points, history_days, min_days)
    saved_baselines = publish(
        baselines, f"{resolve_output_folder(spark, out_dir)}/baselines"
    )
    target_date = date.fromisoformat(day) if day else None
    return attribution.explain_drop(points, saved_baselines, count, target_date)
