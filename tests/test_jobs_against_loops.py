"""Compare exact jobs that cannot be expressed in SQL with plain Python reference implementations."""

import math
import statistics
from fractions import Fraction
from functools import cache

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, query_feed, load_readings, load_day_shapes
from windrow.plans import fleet, learning, monitoring, signals, similarity

SERIES_KEY_COLUMNS = ["metric", "series_key"]


@pytest.mark.parametrize("half_life_s", [3600, 9, 0.1])
def test_exponential_smoothing_matches_recurrence(spark, data_dir, half_life_s):
    readings = load_readings(data_dir)
    state = {}
    smoothed = []
    for row in readings.itertuples():
        prev_us, level = state.get((row.metric, row.series_key), (row.us, row.value))
        weight = 0.5 ** ((row.us - prev_us) / 1e6 / half_life_s)
        smoothed.append(weight * level + (1 - weight) * row.value)
        state[row.metric, row.series_key] = row.us, smoothed[-1]
    expected = readings[[*SERIES_KEY_COLUMNS, "ts", "value"]].assign(smoothed=smoothed)
    result = signals.smooth_exponential(
        spark, data_dir, half_life_hours=half_life_s / 3600
    )
    assert_same_rows(result, expected)


def test_sigma_clipping_iterates_until_convergence(spark, data_dir):
    rows = []
    for key, values in load_readings(data_dir).groupby(SERIES_KEY_COLUMNS)["value"]:
        remaining, n_rounds = list(values), 0
        while len(values) >= 20:
            mean, sd = statistics.mean(remaining), statistics.stdev(remaining)
            inliers = [value for value in remaining if abs(value - mean) <= 3 * sd]
            if len(inliers) == len(remaining):
                rows.append((*key, len(values), n_rounds, len(remaining), mean, sd))
                break
            remaining, n_rounds = inliers, n_rounds + 1
    expected = pd.DataFrame(
        rows,
        columns=[*SERIES_KEY_COLUMNS, "n", "n_rounds", "n_kept", "mean_value", "sd"],
    )
    assert expected["n_rounds"].max() > 1
    assert_same_rows(monitoring.clipped_baseline(spark, data_dir), expected)


def split_at_change_points(hours: list, means: list[Fraction]) -> list[tuple]:
    def average(segment):
        return sum(segment) / len(segment)

    def sum_squared_errors(segment):
        return (
            sum(mean * mean for mean in segment) - len(segment) * average(segment) ** 2
        )

    candidates = range(12, len(means) - 11)
    split = min(
        candidates,
        key=lambda i: sum_squared_errors(means[:i]) + sum_squared_errors(means[i:]),
        default=None,
    )
    if split is None or abs(average(means[:split]) - average(means[split:])) < 5:
        return [(hours[0], hours[-1], len(means), float(average(means)))]
    return split_at_change_points(
        hours[:split], means[:split]
    ) + split_at_change_points(hours[split:], means[split:])


def test_level_shifts_match_binary_segmentation_in_exact_arithmetic(spark, data_dir):
    hourly = query_feed(data_dir, f"FROM hourly WHERE metric = '{fleet.GEAR_TEMP}'")
    hourly["hour"] = pd.to_datetime(hourly["hour"], unit="h")
    rows = [
        (key, *segment)
        for key, series in hourly.sort_values("hour").groupby("series_key")
        for segment in split_at_change_points(
            list(series["hour"]), list(map(Fraction, series["value"]))
        )
    ]
    columns = ["series_key", "first_hour", "last_hour", "n_hours", "level"]
    assert len(rows) > hourly["series_key"].nunique()
    assert_same_rows(
        monitoring.level_shifts(spark, data_dir), pd.DataFrame(rows, columns=columns)
    )


def dtw_distance(shape: np.ndarray) -> float:
    @cache
    def min_cost(i: int, j: int) -> float:
        if min(i, j) < 0 or abs(i - j) > 3:
            return 0.0 if i == j == -1 else math.inf
        prev_costs = min_cost(i - 1, j), min_cost(i, j - 1), min_cost(i - 1, j - 1)
        return min(prev_costs) + (shape[i] - (-1 if j < 12 else 1)) ** 2

    return math.sqrt(min_cost(23, 23))


def test_shape_search_ranks_by_dtw_distance(spark, data_dir):
    shapes = load_day_shapes(data_dir, fleet.POWER)
    distances = [
        (key, day, dtw_distance(shape)) for key, day, shape in shapes.to_numpy()
    ]
    nearest = sorted(
        distances, key=lambda row: (round(row[2], 9), row[0].encode(), row[1])
    )[:100]
    rows = [
        (key, day, rank, distance)
        for rank, (key, day, distance) in enumerate(nearest, 1)
    ]
    expected = pd.DataFrame(
        rows, columns=["series_key", "utc_day", "place", "distance"]
    )
    assert_same_rows(similarity.shape_search(spark, data_dir), expected)


def test_joint_scores_are_mahalanobis_distances(spark, data_dir):
    wide = load_readings(data_dir).pivot(
        index=["series_key", "ts"], columns="metric", values="value"
    )
    samples = wide[[fleet.POWER, fleet.ROTOR_RPM, fleet.GEAR_TEMP]].dropna()
    rows = []
    for _, series in samples.groupby("series_key"):
        is_train = series.index.get_level_values("ts") < "2025-03-11"
        train = series[is_train]
        if (
            len(train) < 30
            or train.std().min() < 1e-6
            or np.linalg.det(train.corr()) < 1e-6
        ):
            continue
        inv_cov = np.linalg.inv(train.cov())
        for key, offset in (series[~is_train] - train.mean()).iterrows():
            score = math.sqrt(offset @ inv_cov @ offset)
            rows.append((*key, score, score > 4))
    expected = pd.DataFrame(rows, columns=["series_key", "ts", "score", "is_anomaly"])
    assert len(expected)
    assert_same_rows(learning.joint_anomaly_scores(spark, data_dir), expected)
