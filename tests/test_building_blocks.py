"""Tests that operators distributing hot keys and large groups across tasks return exact results."""

import random
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import make_df, utc
from tests.compare import assert_same_rows, run_sql, to_pandas
from windrow import align, align_asof, settings
from windrow.functions.clock import MICROS_PER_HOUR
from windrow.operators.aligning import pack_values_struct
from windrow.operators.components import connected_components
from windrow.operators.correlation import correlate_sites, group_correlated
from windrow.operators.intervals import sum_series
from windrow.operators.quantiles import exact_percentiles
from windrow.operators.skew import find_hot_keys, lookup_join
from windrow.operators.timeline import Timeline
from windrow.plans import fleet, similarity_sql
from windrow.sources.sizes import fits_broadcast

START = utc("2025-03-05")


def make_single_site_readings(spark, rows):
    return make_df(spark, "readings", rows).withColumn("site", F.lit("s"))


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows at seven-second intervals, with a third of them on key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 400 + 1)
    ts = F.timestamp_seconds(F.col("id") * 7)
    return spark.range(0, 9000, numPartitions=16).withColumns({"key": key, "ts": ts})


def test_detects_only_high_frequency_keys_as_hot(skewed, configure):
    assert not find_hot_keys(skewed, ["key"])
    configure(settings.HOT_KEY_ROWS.key, 5)
    hot_keys = find_hot_keys(skewed, ["key"])
    assert skewed.where(hot_keys.match(["key"])).count() == 3000 and hot_keys.ways > 8


def test_nested_values_count_towards_broadcast_limit(spark, configure):
    configure(settings.BROADCAST_BYTES.key, 10_000)
    text = F.repeat(F.lit("x"), 200)
    assert fits_broadcast(spark.range(100))
    for column in (text, F.array(text), F.create_map(F.lit(1), text), F.struct(text)):
        assert not fits_broadcast(spark.range(100).select(column.alias("a.b")))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(600).select(
        (F.col("id") % 300).cast("int").alias("key"), -F.col("id")
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["different", "copies"]
)
def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, as_if_large, configure, columns
):
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = lookup_join(
        skewed.select(columns), spark.range(401).toDF("key"), ["key"]
    )
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 2400


@pytest.mark.parametrize("span", [None, MICROS_PER_HOUR, 90_500_000])
def test_timeline_matches_window_partitioned_by_key(skewed, as_if_large, span):
    sparse_col = F.when(F.col("id") % 97 == 5, F.col("id"))
    timeline = Timeline.of(skewed, ["key"], span)
    assert (
        timeline.rows.groupBy(*timeline.block_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 30
    )
    key_window, span_window = (
        Window.partitionBy(*keys).orderBy("ts") for keys in (["key"], ["key", "span"])
    )
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = timeline.rows.select(
        "id",
        F.last(sparse_col, True).over(preceding_window).alias("seen"),
        F.sum("id").over(span_window).alias("sum"),
    )
    actual_df = timeline.earlier(seen=sparse_col).running_sums(sum=F.col("id")).rows
    assert_same_rows(actual_df.select("id", "seen", "sum"), expected_df)


def test_timeline_splits_one_minute_burst_into_small_blocks(
    spark, awkward_dir, as_if_large
):
    timeline = Timeline.of(
        fleet.load_readings(spark, awkward_dir),
        ["metric", "series_key"],
        3 * MICROS_PER_HOUR,
    )
    assert (
        timeline.rows.groupBy(*timeline.block_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 400
    )


def test_percentiles_are_exact_after_two_refinement_passes(spark, configure):
    configure(settings.GROUP_ROWS.key, 100)
    rng = np.random.default_rng(3)
    groups = {
        "spread": rng.standard_cauchy(40_000),
        "sorted": np.arange(20_001.0),
        "tied": np.where(rng.random(30_000) < 0.6, 0.0, rng.normal(size=30_000)),
        "halves": np.repeat([-1.0, 1.0], 5000),
        "barely large": rng.normal(size=101),
        "single": np.array([7.0]),
    }
    keys = np.repeat(list(groups), [len(values) for values in groups.values()])
    df = spark.createDataFrame(
        pa.table({"key": keys, "x": np.concatenate([*groups.values()])})
    )
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.999, "greatest": 1.0}
    result = exact_percentiles(df, ["key"], F.col("x"), quantiles).collect()
    assert len(result) == len(groups)
    for key, n, *actual in result:
        assert n == len(groups[key])
        assert actual == pytest.approx(
            np.quantile(groups[key], list(quantiles.values()))
        )


def test_connected_components_on_chain_and_star_graphs(spark):
    nodes = random.Random(6).sample(range(1000), 80)
    chain, star = nodes[:40], nodes[40:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (chain[1], chain[0]),
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    expected = {
        node: min(component)
        for component in (chain, star)
        for node in component
        if node != min(component)
    }
    assert sorted(connected_components(edges_df, "a", "b").collect()) == sorted(
        expected.items()
    )


def test_tiled_correlation_pairs_and_groups_match_reference_sql(spark, fleet_dir):
    readings_df = fleet.load_readings(spark, fleet_dir, fleet.POWER, fleet.site())
    expected_pairs = run_sql(fleet_dir, similarity_sql.SERIES_CORRELATION)
    assert_same_rows(correlate_sites(readings_df, 24, band=2), expected_pairs)
    expected_groups = run_sql(fleet_dir, similarity_sql.CORRELATED_GROUPS)
    assert_same_rows(group_correlated(readings_df, 24, 0.95, band=1), expected_groups)


def test_correlation_is_null_when_series_is_constant_in_overlapping_hours(spark):
    hours = [START + timedelta(hours=hour) for hour in range(60)]
    rows = [
        ("m", "a", ts, 1234.567 if i < 30 else 1e5 * i) for i, ts in enumerate(hours)
    ]
    rows += [("m", "b", ts, float(i)) for i, ts in enumerate(hours[:30])]
    pairs_df = correlate_sites(make_single_site_readings(spark, rows), 24)
    assert pairs_df.collect() == [("a", "b", "s", 30, None)]


def test_correlation_supports_history_longer_than_one_year(spark):
    x, noise = np.random.default_rng(8).normal(size=(2, 10_000))
    hours = [START + timedelta(hours=hour) for hour in range(len(x))]
    rows = [("m", "a", *reading) for reading in zip(hours, x)]
    rows += [("m", "b", *reading) for reading in zip(hours, x + noise)][::3]
    pair = correlate_sites(make_single_site_readings(spark, rows), 24).first()
    assert pair["n_hours"] == 3334
    assert pair["r"] == pytest.approx(np.corrcoef(x[::3], (x + noise)[::3])[0, 1])


def test_steep_slope_causes_no_rounding_error_in_later_totals(spark):
    microsecond = timedelta(microseconds=1)
    minute = timedelta(minutes=1)
    rows = [("m", "calm", START + offset * minute, 0.1) for offset in (0, 59)]
    rows += [("m", "probe", START + 50 * minute, 0.0)]
    rows += [
        ("m", "spike", START + 31 * minute + offset * microsecond, 1e6 / 3 * offset)
        for offset in (0, 3)
    ]
    readings_df = make_single_site_readings(spark, rows)
    totals_pdf = to_pandas(
        sum_series(readings_df, ["site"], timedelta(hours=2))
    ).sort_values("ts")
    assert list(totals_pdf["total"]) == pytest.approx(
        [0.1, 0.1, 1e6 + 0.1, 0.1, 0.1], rel=1e-13
    )


def test_asof_join_preserves_left_rows_and_does_not_match_null_keys(spark, as_if_large):
    ts = F.timestamp_seconds(F.col("id") * 20)
    site = F.when(F.col("id") % 2 == 0, "s")
    left_df = spark.range(400).withColumns(
        {"ts": ts, "site": site, "block": F.lit("mine")}
    )
    right_df = left_df.where("id < 2").withColumn("value", F.lit(7.0))
    joined_df = align_asof(left_df, right_df, "site", timedelta(hours=1))
    assert_same_rows(joined_df.select(left_df.columns), left_df)
    matched_rows = joined_df.where("match_value = 7").select("id").collect()
    assert sorted(row["id"] for row in matched_rows) == list(range(0, 181, 2))


def test_align_fans_out_duplicate_keys_and_supports_dotted_names(spark):
    def make_series_df(n_rows: int):
        rows = [("m", "", START, float(value)) for value in range(n_rows)]
        return make_df(spark, "readings", rows).select("ts", "value")

    aligned_df = align(
        {"a.x": make_series_df(2), "b.y": make_series_df(3), "c": make_series_df(1)}
    )
    assert (
        aligned_df.columns == ["ts", "a.x", "b.y", "c"]
        and aligned_df.distinct().count() == 6
    )
    packed_df = pack_values_struct(aligned_df, aligned_df.columns[1:])
    assert packed_df.schema["values"].dataType.names == ["a.x", "b.y", "c"]
    assert align({"a": make_series_df(2), "b": make_series_df(0)}).isEmpty()
    with pytest.raises(ValueError, match="shared columns"):
        align({name: make_series_df(1).withColumn("tags", F.lit("")) for name in "ab"})
