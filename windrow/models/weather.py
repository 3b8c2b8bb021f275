"""Fleet-wide temperature correction and frost probability models, trained on aligned forecasts.

Each example holds the forecast ``air_temp``, ``wind_dir`` and ``air_pressure``, plus the
``observed`` temperature. Each model is a single-row DataFrame.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.models.linear import fit_linear, linear_score

# Prior standard deviation of each coefficient, in log-odds of frost per unit of the feature.
# Without these priors, small training sets would overfit on pressure and wind direction.
_PRIOR_SDS = (5.0, 0.01, 0.1, 0.1)

_VALIDATION_FRACTION = 0.3


def train_correction(examples: DataFrame) -> DataFrame:
    """Fit a linear model of the forecast error. With no examples, the correction is zero."""
    return fit_linear(examples, [], _features(), F.col("observed") - F.col("air_temp"))


def apply_correction(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``predicted`` temperature."""
    predicted = F.col("air_temp") + linear_score(_features())
    return _with_model(examples, model).select(
        *examples.columns, predicted.alias("predicted")
    )


def is_frost(temperature_column: str) -> Column:
    """Check whether a temperature column is below freezing."""
    return F.col(temperature_column) < 0


def train_frost(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression. Checkpoint ``examples`` first, as it is scanned several times.

    ``trust`` is the weight, from 0 to 1, given to the regression when blending it with the baseline
    forecast. It is chosen to minimise squared error on a chronological train/validation split.
    """
    ts_micros = F.unix_micros("ts")
    cutoff = examples.agg(
        F.percentile_approx(ts_micros, 1 - _VALIDATION_FRACTION)
    ).first()[0]
    is_train = ts_micros < F.lit(cutoff)
    validation_df = _with_model(
        examples.where(~is_train), _fit_frost(examples.where(is_train))
    )
    delta = _frost_adjustment()
    residual = is_frost("observed").cast("double") - _baseline_frost_probability()
    optimal_weight = F.zeroifnull(
        F.try_divide(F.sum(delta * residual), F.sum(delta * delta))
    )
    blend_weight = min(max(validation_df.agg(optimal_weight).first()[0], 0.0), 1.0)
    return _fit_frost(examples).withColumn("trust", F.lit(blend_weight))


def score_frost(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``probability`` of frost."""
    probability = _baseline_frost_probability() + F.col("trust") * _frost_adjustment()
    return _with_model(examples, model).select(
        *examples.columns, probability.alias("probability")
    )


def _fit_frost(examples: DataFrame) -> DataFrame:
    """Fit the classifier. Weights are null if a class is missing or the forecast is never wrong."""
    label = is_frost("observed")
    trainable_expr = (
        F.bool_or(label) & F.bool_or(~label) & F.bool_or(label != is_frost("air_temp"))
    )
    n, is_trainable = examples.agg(F.count("*"), trainable_expr).first()
    intercept, weights = None, None
    if is_trainable:
        scaled_features = F.array(
            *(feature * sd for feature, sd in zip(_features(), _PRIOR_SDS))
        )
        training_df = examples.select(
            array_to_vector(scaled_features), label.cast("double")
        )
        estimator = LogisticRegression(regParam=1 / n, standardization=False)
        model = estimator.fit(training_df.toDF("features", "label"))
        intercept = model.intercept
        weights = (model.coefficients.toArray() * _PRIOR_SDS).tolist()
    return examples.sparkSession.range(0, 1, 1, 1).select(
        F.lit(n).cast("long").alias("n"),
        F.lit(intercept).cast("double").alias("intercept"),
        F.lit(weights).cast("array<double>").alias("weights"),
    )


def _baseline_frost_probability() -> Column:
    return is_frost("air_temp").cast("double")


def _frost_adjustment() -> Column:
    """Return the model's probability minus the baseline, or zero if the weights are null."""
    return F.zeroifnull(
        1 / (1 + F.exp(-linear_score(_features()))) - _baseline_frost_probability()
    )


def _features() -> list[Column]:
    direction = F.radians("wind_dir")
    return [
        F.col("air_temp"),
        F.col("air_pressure"),
        F.sin(direction),
        F.cos(direction),
    ]


def _with_model(examples: DataFrame, model: DataFrame) -> DataFrame:
    model_subquery = model.select(F.struct(*model.drop("n").columns)).scalar()
    return examples.withColumn("model", model_subquery).select(
        *examples.columns, "model.*"
    )
