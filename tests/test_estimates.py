"""Approximate jobs stay within their error bounds relative to brute-force results."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.compare import load_readings, run_sql, load_day_shapes, to_pandas
from windrow import read_published
from windrow.models.clusters import assign_clusters
from windrow.operators.neighbours import find_similar_shapes
from windrow.plans import fleet, signals, similarity, store_reports
from windrow.plans.terms_sql import utc_date_sql, build_store_query, spell

SHAPE_KEY_COLUMNS = ["series_key", "utc_day"]


def test_series_counts_are_within_five_percent(spark, data_dir, tmp_path):
    counts_sql = f"""
        SELECT metric_hex, period, count(DISTINCT list_sort(pairs)) AS truth
        FROM (SELECT *, unnest([{utc_date_sql("us")}::VARCHAR, 'all']) AS period FROM well_formed)
        GROUP BY ALL"""
    expected = run_sql(data_dir, build_store_query(counts_sql)).to_pandas()
    result = to_pandas(
        store_reports.approx_active_series(spark, data_dir, str(tmp_path))
    )
    joined = expected.merge(result, how="outer", validate="1:1")
    assert (
        (joined["n_series"] - joined["truth"]).abs()
        <= np.maximum(2, 0.05 * joined["truth"])
    ).all()
    sketches = read_published(spark, f"{tmp_path}/sketches")
    assert sketches.count() == (expected["period"] != "all").sum()


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    zone_key = spell("[t FOR t IN tag_list IF t.key = 'geo.zone']")
    groups_sql = f"""
        SELECT metric, {zone_key} AS zone_key, list(value) AS all_values
        FROM stored_points WHERE isfinite(value) GROUP BY ALL"""
    expected = run_sql(data_dir, build_store_query(groups_sql)).to_pandas()
    result = to_pandas(store_reports.approx_percentiles(spark, data_dir))
    for row in expected.merge(result, how="outer", validate="1:1").itertuples():
        assert row.n == len(row.all_values) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in row.all_values
            assert (row.all_values < estimate).mean() <= quantile + 0.005
            assert (row.all_values <= estimate).mean() >= quantile - 0.005


def min_vertex_count(times: np.ndarray, values: np.ndarray, tolerance: float) -> int:
    """Count vertices on the shortest path whose segments fit skipped readings within ``tolerance``."""
    min_counts = np.arange(1, len(times) + 1)
    for start in range(len(times) - 1):
        run = times[start + 1 :] - times[start]
        rise = values[start + 1 :] - values[start]
        min_slope = np.maximum.accumulate((rise - tolerance) / run)
        max_slope = np.minimum.accumulate((rise + tolerance) / run)
        ends = (
            start
            + 1
            + np.flatnonzero((min_slope <= rise / run) & (rise / run <= max_slope))
        )
        min_counts[ends] = np.minimum(min_counts[ends], min_counts[start] + 1)
    return min_counts[-1]


def test_compression_stays_within_tolerance_with_near_minimal_points(spark, data_dir):
    compressed = to_pandas(signals.series_compress(spark, data_dir))
    readings = load_readings(data_dir).merge(
        compressed, how="left", indicator=True, validate="1:1"
    )
    readings["kept"] = readings["_merge"] == "both"
    assert readings["kept"].sum() == len(compressed)
    min_vertices = 0
    for _, series in readings.groupby(["metric", "series_key"]):
        tolerance = 0.05 * np.ptp(series["value"]) + 1e-9
        for _, day in series.groupby("utc_day"):
            times = (day["us"] - day["us"].min()).to_numpy()
            values = day["value"].to_numpy()
            is_vertex = day["kept"].to_numpy()
            assert is_vertex[0] and is_vertex[-1]
            assert (
                np.abs(
                    np.interp(times, times[is_vertex], values[is_vertex]) - values
                ).max()
                <= tolerance
            )
            min_vertices += min_vertex_count(times, values, tolerance)
    assert len(compressed) <= 1.02 * min_vertices


def make_day_shapes(vectors: np.ndarray) -> pd.DataFrame:
    centred = vectors - vectors.mean(axis=1, keepdims=True)
    shapes = list(centred / centred.std(axis=1, keepdims=True))
    keys = [f"unit={i}" for i in range(len(shapes))]
    return pd.DataFrame(
        {"series_key": keys, "utc_day": date(2025, 3, 5), "shape": shapes}
    )


def check_neighbour_accuracy(neighbours: pd.DataFrame, shapes: pd.DataFrame) -> float:
    """Validate the result and return the fraction of rows within 1.25x the exact k-NN distance."""
    index = pd.MultiIndex.from_frame(shapes[SHAPE_KEY_COLUMNS])
    query_idx = index.get_indexer(
        pd.MultiIndex.from_frame(neighbours[SHAPE_KEY_COLUMNS])
    )
    match_idx = index.get_indexer(
        pd.MultiIndex.from_frame(neighbours[["other_series", "other_day"]])
    )
    vectors = np.stack(shapes["shape"])
    k = min(5, len(shapes) - 1)
    assert (
        len(set(zip(query_idx, match_idx))) == len(neighbours) == k * len(shapes)
        and (query_idx != match_idx).all()
    )
    np.testing.assert_allclose(
        neighbours["distance"],
        np.linalg.norm(vectors[query_idx] - vectors[match_idx], axis=1),
        atol=1e-9,
    )
    distances = (
        neighbours.assign(own=query_idx)
        .pivot(index="own", columns="place", values="distance")
        .to_numpy()
    )
    assert (np.diff(distances) >= 0).all()
    # All shapes have the same norm, so the nearest neighbours have the largest inner products.
    nearest_offsets = (
        vectors[np.argpartition(vectors @ -v, k)[: k + 1]] - v for v in vectors
    )
    exact_distances = [
        np.sort(np.linalg.norm(offsets, axis=1))[1:] for offsets in nearest_offsets
    ]
    return (distances <= 1.25 * np.array(exact_distances) + 1e-9).mean()


def test_approx_neighbours_are_accurate_on_fleet_data(spark, data_dir):
    neighbours = to_pandas(similarity.approx_similar_days(spark, data_dir))
    assert (
        check_neighbour_accuracy(neighbours, load_day_shapes(data_dir, fleet.AIR_TEMP))
        >= 0.9
    )


@pytest.mark.parametrize("size, run", [(4500, 32), (20_000, None)])
def test_approx_neighbours_are_accurate_on_large_input_with_duplicates(
    spark, size, run
):
    rng = np.random.default_rng(5)
    cycles = np.sin(np.linspace(0, 2 * np.pi, 24) + rng.uniform(0, 3, (size, 1)))
    vectors = cycles + rng.normal(size=cycles.shape) * rng.choice(
        [0.02, 0.5], (size, 1)
    )
    vectors[: size // 3] = vectors[0]
    shapes = make_day_shapes(vectors)
    neighbours = find_similar_shapes(
        spark.createDataFrame(pa.Table.from_pandas(shapes)), 5, run
    )
    assert check_neighbour_accuracy(to_pandas(neighbours), shapes) >= 0.9


@pytest.mark.parametrize("size", [1, 2, 4])
def test_neighbour_search_returns_all_pairs_when_fewer_than_k_shapes(spark, size):
    shapes = make_day_shapes(np.random.default_rng(size).normal(size=(size, 24)))
    neighbours = find_similar_shapes(
        spark.createDataFrame(pa.Table.from_pandas(shapes)), 5
    )
    assert neighbours.count() == size * (size - 1)


def optimal_clustering_cost(vectors: np.ndarray) -> float:
    rng, costs = np.random.default_rng(1), []
    for _ in range(60):
        centroids = vectors[rng.choice(len(vectors), 4, replace=False)]
        for _ in range(30):
            squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_clustering_converges_with_near_optimal_cost(spark, data_dir, tmp_path):
    result = to_pandas(similarity.daily_shape_clusters(spark, data_dir, str(tmp_path)))
    days = load_day_shapes(data_dir, fleet.POWER).merge(
        result, how="outer", validate="1:1"
    )
    vectors = np.stack(days["shape"])
    labels = days["cluster_id"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([vectors[labels == label].mean(axis=0) for label in range(4)])
    saved_centroids = to_pandas(
        read_published(spark, f"{tmp_path}/centres")
    ).sort_values("cluster_id")
    np.testing.assert_allclose(
        np.stack(saved_centroids["centre"]), centroids, atol=1e-9
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        days["distance"], distances[np.arange(len(labels)), labels], atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (days["distance"] ** 2).sum() <= 1.25 * optimal_clustering_cost(vectors)


@pytest.mark.parametrize("distinct", [1, 3, 4, 5])
def test_clustering_groups_duplicate_shapes_and_separates_rare_shapes(spark, distinct):
    unique_vectors = np.random.default_rng(distinct).normal(size=(distinct, 24))
    shapes = make_day_shapes(
        np.repeat(unique_vectors, [500] + [2] * (distinct - 1), axis=0)
    )
    assigned = to_pandas(
        assign_clusters(spark.createDataFrame(pa.Table.from_pandas(shapes)), 4)
    )
    assert assigned["cluster_id"].nunique() == min(distinct, 4)
    assert (
        len(set(zip(assigned["cluster_id"], assigned["shape"].map(tuple)))) == distinct
    )
