"""Filters are pushed down, and the main code paths avoid Python UDFs and unnecessary shuffles."""

import re

import pytest

from windrow import Request, Store, read_points, select_points, write_points
from windrow.operators.summaries import summarise_hours
from windrow.plans import fleet
from windrow.plans.catalog import all_jobs


@pytest.fixture
def plan_of(spark, fleet_dir, capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    # Use as many input splits as a large table would have, so no scan needs repartitioning.
    configure("spark.sql.files.maxPartitionBytes", "32k")

    def explain(job_or_df) -> str:
        (
            all_jobs()[job_or_df](spark, fleet_dir)
            if isinstance(job_or_df, str)
            else job_or_df
        ).explain()
        return capsys.readouterr().out

    return explain


def extract_scan_filters(plan: str, filter_type: str = "PushedFilters") -> str:
    return " ".join(
        re.findall(rf"{filter_type}: (.*?), (?:PushedFilters|ReadSchema)", plan)
    )


@pytest.mark.parametrize("job", ["metric_query", "tags_wildcard", "cells_key_range"])
def test_row_key_bounds_are_pushed_down_to_cell_scan(plan_of, job):
    filters = extract_scan_filters(plan_of(job))
    assert "GreaterThanOrEqual(row_key" in filters and "LessThan(row_key" in filters


def test_metric_and_time_filters_are_pushed_down_to_feed_scan(plan_of):
    filters = extract_scan_filters(plan_of("tags_all"))
    assert "EqualTo(metric,turbine.power)" in filters
    assert "GreaterThanOrEqual(ts" in filters and "LessThan(ts" in filters


def test_query_on_exported_points_prunes_partitions(
    spark, awkward_dir, tmp_path, plan_of
):
    points = fleet.load_points(spark, awkward_dir)
    write_points(points, str(tmp_path))
    for metric in (fleet.POWER, "Turbine.Power"):
        request = Request(metric, "*", "0603202500:00", "0803202500:00")
        selected = select_points(read_points(spark, str(tmp_path)), request)
        filters = extract_scan_filters(plan_of(selected), "PartitionFilters")
        assert all(
            part in filters for part in (metric, ">= 2025-03-06", "<= 2025-03-07")
        )
        assert selected.count() == select_points(points, request).count() > 0


@pytest.mark.parametrize(
    "job, shuffles",
    [
        ("metric_query", 0),
        ("tags_wildcard", 0),
        ("tags_all", 0),
        ("decode_fields", 0),
        ("wide_rows_decode", 0),
        ("requests_tags", 0),
        ("align_many", 1),
        ("top_series", 2),
    ],
)
def test_jobs_avoid_unnecessary_shuffles_of_large_table(plan_of, job, shuffles):
    plan = plan_of(job)
    assert len(re.findall(r"\bExchange\b", plan)) == shuffles
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("job", ["resample_linear", "moving_stats", "counter_rate"])
def test_window_jobs_shuffle_feed_once_without_checkpointing(plan_of, job):
    plan = plan_of(job)
    assert len(re.findall(r"\bExchange\b", plan)) == 1 and "ExistingRDD" not in plan


def test_hourly_summaries_shuffle_points_once(spark, fleet_dir, plan_of):
    plan = plan_of(summarise_hours(Store.open(spark, fleet_dir).readings_by_hour()))
    assert len(re.findall(r"\bExchange\b", plan)) == 1


def test_top_series_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("top_series"))


def test_table_above_threshold_is_not_broadcast(plan_of, as_if_large):
    assert "Broadcast" not in plan_of("wide_rows_decode")
