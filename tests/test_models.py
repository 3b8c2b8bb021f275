"""Models match a reference fit on held-out data and never leak that data into training."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import StoreBuilder, utc, write_tables
from tests.compare import (
    assert_same_rows,
    query_feed,
    load_readings,
    run_sql,
    to_pandas,
)
from windrow import read_published
from windrow.models.linear import fit_linear
from windrow.plans import fleet, forecasting, learning
from windrow.plans.forecasting_sql import FORECAST_EXAMPLES


def predict_least_squares(
    train_df: pd.DataFrame, test_df: pd.DataFrame, features: list[str]
) -> pd.Series:
    x_train, x_test = (df[features].assign(one=1.0) for df in (train_df, test_df))
    return x_test @ np.linalg.lstsq(x_train, train_df["observed"])[0]


def predict_per_series(
    examples: pd.DataFrame, features: list[str], min_examples: int
) -> pd.DataFrame:
    """Fit each series on its ``known`` rows and return the remaining rows with predictions."""
    predictions = [
        predict_least_squares(
            series[series["known"]], series[~series["known"]], features
        )
        for _, series in examples.groupby("series_key")
        if series["known"].sum() >= min_examples
    ]
    return examples.assign(fit=pd.concat(predictions)).dropna(subset="fit")


def rmse(df: pd.DataFrame, prediction_col: str) -> float:
    return math.sqrt(((df[prediction_col] - df["observed"]) ** 2).mean())


def load_forecast_examples(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    examples = run_sql(data_dir, FORECAST_EXAMPLES).to_pandas()
    angle = np.radians(examples["wind_dir"])
    examples = examples.assign(
        sin=np.sin(angle), cos=np.cos(angle), forecast=examples["air_temp"]
    )
    return (
        examples[examples["ts"] < "2025-03-03"],
        examples[examples["ts"] >= "2025-03-03"],
    )


def test_corrected_forecasts_match_reference_fit(spark, data_dir, tmp_path):
    train_df, test_df = load_forecast_examples(data_dir)
    result = forecasting.forecast_correction_model(spark, data_dir, str(tmp_path))
    assert_same_rows(
        result.drop("predicted"), test_df[["series_key", "ts", "forecast", "observed"]]
    )
    predictions = predict_least_squares(
        train_df, test_df, ["air_temp", "air_pressure", "sin", "cos"]
    )
    assert rmse(to_pandas(result), "predicted") == pytest.approx(
        rmse(test_df.assign(fit=predictions), "fit")
    )
    assert read_published(spark, f"{tmp_path}/model").first()["n"] == len(train_df)


def test_frost_classifier_is_no_worse_than_raw_forecast(spark, data_dir):
    _, test_df = load_forecast_examples(data_dir)
    test_df = test_df.assign(frost=test_df["observed"] < 0)
    result = forecasting.frost_classifier(spark, data_dir)
    assert_same_rows(result.drop("probability"), test_df[["series_key", "ts", "frost"]])
    scored = to_pandas(result)
    assert scored["probability"].between(0, 1).all()
    baseline_errors = (test_df["air_temp"] < 0) != test_df["frost"]
    assert (
        (scored["probability"] - scored["frost"]) ** 2
    ).mean() <= baseline_errors.mean()


def write_forecast_store(store_dir, start: str, observation_fn) -> str:
    """Write four days of forecasts for one site, with observations from ``observation_fn``."""
    builder, rng = StoreBuilder(), random.Random(3)
    for hour in range(96):
        ts = utc(start) + timedelta(hours=hour)
        forecast = float(rng.randint(-4, 4))
        values = forecast, rng.uniform(0, 360), rng.gauss(1000, 5)
        for metric, value in zip(fleet.FORECASTS.values(), values):
            builder.put(metric, {fleet.SITE: "a"}, ts, value)
        builder.put(
            fleet.AIR_TEMP,
            {fleet.SITE: "a"},
            ts,
            observation_fn(ts, forecast + rng.gauss(0, 2)),
        )
    return write_tables(store_dir, cells=builder.cells, uid_cells=builder.uid_cells)


@pytest.mark.parametrize(
    "job, estimate",
    [
        (forecasting.forecast_correction_model, "predicted"),
        (forecasting.frost_classifier, "probability"),
    ],
)
def test_held_out_observations_do_not_leak_into_forecast_models(
    spark, tmp_path, job, estimate
):
    cutoff = utc("2025-03-03")
    baseline_dir = write_forecast_store(
        tmp_path / "plain", "2025-03-01", lambda ts, value: value
    )
    shifted_dir = write_forecast_store(
        tmp_path / "warm", "2025-03-01", lambda ts, v: v + 30 * (ts >= cutoff)
    )
    assert_same_rows(
        *(
            job(spark, input_dir).select("ts", estimate)
            for input_dir in (baseline_dir, shifted_dir)
        )
    )


def test_models_fall_back_to_raw_forecast_without_training_data(spark, tmp_path):
    input_dir = write_forecast_store(tmp_path, "2025-03-03", lambda ts, value: value)
    corrected = to_pandas(
        forecasting.forecast_correction_model(spark, input_dir)
    ).sort_values("ts")
    frost = to_pandas(forecasting.frost_classifier(spark, input_dir)).sort_values("ts")
    assert len(corrected) == 96 and corrected["predicted"].equals(corrected["forecast"])
    assert list(frost["probability"]) == list(corrected["forecast"] < 0)


def test_frost_classifier_falls_back_to_raw_forecast_without_positive_labels(
    spark, tmp_path
):
    input_dir = write_forecast_store(
        tmp_path, "2025-03-01", lambda ts, value: abs(value)
    )
    assert set(
        to_pandas(forecasting.frost_classifier(spark, input_dir))["probability"]
    ) == {0, 1}


def test_frost_classifier_falls_back_to_raw_forecast_on_drift_during_training(
    spark, tmp_path
):
    bias_end = utc("2025-03-02 08:00")
    builder = StoreBuilder()
    for hour in range(96):
        ts = utc("2025-03-01") + timedelta(hours=hour)
        forecast = hour % 9 - 4.0
        for metric, value in zip(fleet.FORECASTS.values(), (forecast, 90.0, 1000.0)):
            builder.put(metric, {fleet.SITE: "a"}, ts, value)
        builder.put(
            fleet.AIR_TEMP, {fleet.SITE: "a"}, ts, forecast - 3 * (ts < bias_end)
        )
    input_dir = write_tables(tmp_path, cells=builder.cells, uid_cells=builder.uid_cells)
    scored = to_pandas(forecasting.frost_classifier(spark, input_dir))
    assert len(scored) == 48 and (scored["probability"] == scored["frost"]).all()


def test_autoregression_matches_reference_fits(spark, data_dir):
    hourly = query_feed(data_dir, f"FROM hourly WHERE metric = '{fleet.AIR_TEMP}'")
    means = hourly[["series_key", "hour", "value"]]
    examples = means.rename(columns={"value": "observed"})
    for lag in (1, 2, 24):
        lagged = means.assign(hour=means["hour"] + lag).rename(
            columns={"value": f"lag{lag}"}
        )
        examples = examples.merge(lagged)
    examples["hour_start"] = pd.to_datetime(examples["hour"], unit="h")
    examples["known"] = examples["hour_start"] < "2025-03-11"
    test_df = predict_per_series(examples, ["lag1", "lag2", "lag24"], 24)
    expected = test_df[["series_key", "hour_start", "observed"]].assign(
        predicted=test_df["fit"]
    )
    assert_same_rows(learning.series_autoregression(spark, data_dir), expected)


def test_imputed_power_matches_reference_quadratic_fits(spark, data_dir):
    wide = load_readings(data_dir).pivot(
        index=["series_key", "ts"], columns="metric", values="value"
    )
    rpm = wide[fleet.ROTOR_RPM].dropna()
    examples = (
        rpm.to_frame("rpm")
        .assign(square=rpm**2, observed=wide[fleet.POWER])
        .reset_index()
    )
    examples["known"] = (examples["ts"] < "2025-03-11") & examples["observed"].notna()
    test_df = predict_per_series(examples, ["rpm", "square"], 30)
    assert test_df["observed"].isna().any()
    result = learning.gap_imputation(spark, data_dir)
    assert_same_rows(
        result.drop("estimated"), test_df[["series_key", "ts", "observed"]]
    )
    joined = test_df.merge(to_pandas(result), on=["series_key", "ts"])
    np.testing.assert_allclose(joined["estimated"], joined["fit"], atol=1e-6)


def test_linear_fit_handles_constant_and_collinear_features(spark):
    x = F.col("id").cast("double")
    model = fit_linear(spark.range(50), [], [x, 2 * x, F.lit(7.0)], 3 * x + 1).first()
    w1, w2, w_constant = model["weights"]
    assert (w1 + 2 * w2, w_constant, model["intercept"]) == pytest.approx((3, 0, 1))


@pytest.mark.parametrize(
    "cause, tags_key",
    [
        ({"zone": "z1"}, "zone=z1"),
        ({"zone": "z2", "model": "m0"}, "model=m0,zone=z2"),
        ({"unit": "u17"}, "unit=u17"),
    ],
)
def test_injected_drop_is_attributed_to_affected_tags(spark, tmp_path, cause, tags_key):
    rng, rows = random.Random(2), []
    for unit in range(36):
        tags = {
            "zone": f"z{unit % 3}",
            "model": f"m{unit % 4}",
            "unit": f"u{unit}",
            "note": None,
        }
        for hour in range(7 * 24):
            is_affected = hour // 24 == 5 and cause.items() <= tags.items()
            baseline = (
                (50 + unit) * (2 + math.sin(hour * math.tau / 24)) * rng.gauss(1, 0.03)
            )
            ts = utc("2025-03-05") + timedelta(hours=hour)
            rows.append((fleet.POWER, tags, ts, baseline * (0.3 if is_affected else 1)))
    rows += [
        *rows[:50],
        (fleet.POWER, None, ts, math.nan),
        (fleet.POWER, None, None, 1.0),
    ]
    ranked = learning.anomaly_attribution(spark, write_tables(tmp_path, points=rows))
    top_row = ranked.where("place = 1").first()
    assert (top_row["utc_day"], top_row["tags_key"]) == (date(2025, 3, 10), tags_key)
    assert top_row["share_of_drop"] == pytest.approx(1, abs=0.2)


@pytest.mark.parametrize(
    "cause, silent",
    [({"a": "0", "b": "1", "c": "0"}, False), ({"b": "2"}, True)],
    ids=["three tags", "silence"],
)
def test_attribution_ranks_three_tag_or_missing_data_cause_first(
    spark, tmp_path, cause, silent
):
    rng, rows = random.Random(4), []
    for unit in range(24):
        tags = {
            "a": f"{unit % 2}",
            "b": f"{unit % 3}",
            "c": f"{unit // 12}",
            "unit": f"u{unit}",
        }
        for hour in range(6 * 24):
            is_affected = hour // 24 == 5 and cause.items() <= tags.items()
            ts = utc("2025-03-05") + timedelta(hours=hour)
            if not (is_affected and silent):
                rows.append(
                    (
                        fleet.POWER,
                        tags,
                        ts,
                        rng.gauss(100, 3) * (0.3 if is_affected else 1),
                    )
                )
    ranked = learning.anomaly_attribution(spark, write_tables(tmp_path, points=rows))
    top_row = ranked.where("place = 1").first()
    assert top_row["tags_key"] == ",".join(
        f"{key}={value}" for key, value in cause.items()
    )
    assert top_row["silent_hours"] == (8 * 24 if silent else 0)


def test_attribution_reports_totals_for_day_with_largest_fleet_drop(spark, data_dir):
    power_sql = (
        f"(SELECT series_key, hour, value FROM hourly WHERE metric = '{fleet.POWER}')"
    )
    daily_totals_sql = f"""
        SELECT series_key, DATE '1970-01-01' + floor(hour / 24)::INT AS utc_day,
               sum(coalesce(value, 0)) AS actual, sum(usual) AS expected
        FROM (SELECT * FROM (SELECT series_key, hour + 24 * ahead AS hour, avg(value) AS usual
                             FROM {power_sql}, range(1, 29) AS later(ahead)
                             GROUP BY 1, 2 HAVING count(*) >= 3)
              LEFT JOIN {power_sql} USING (series_key, hour)
              QUALIFY avg((value IS NOT NULL)::INT) OVER (PARTITION BY hour) >= 0.1)
        GROUP BY ALL"""
    totals = query_feed(data_dir, daily_totals_sql)
    worst_day = (
        (totals["actual"] - totals["expected"])
        .groupby(totals["utc_day"])
        .sum()
        .idxmin()
    )
    totals = totals[totals["utc_day"] == worst_day]
    ranked = to_pandas(learning.anomaly_attribution(spark, data_dir)).sort_values(
        "place"
    )
    assert len(ranked) and ranked["score"].is_monotonic_decreasing
    for row in ranked.itertuples():
        tag_pairs = set(row.tags_key.split(","))
        matched = totals[
            [tag_pairs <= set(key.split(",")) for key in totals["series_key"]]
        ]
        assert (row.utc_day, row.n_series) == (worst_day, len(matched))
        assert row.actual == pytest.approx(matched["actual"].sum())
        assert row.expected == pytest.approx(matched["expected"].sum())
