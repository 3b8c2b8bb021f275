"""Test that jobs on large tables keep task size, shuffle volume and output size bounded."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.bulky import N_ROWS
from tests.compare import assert_same_rows, run_sql
from tests.test_jobs_against_sql import JOBS, get_reference_sql
from tests.work import measured
from windrow.sources.sieve import split_by_bloom_filter
from windrow.sources.tasks import sized_for

# Use a few large tasks unless a job requests more, and lower the thresholds so that the test
# tables count as large.
SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": 2,
    "spark.sql.files.minPartitionNum": 4,
    "spark.sql.files.openCostInBytes": 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.windrow.broadcastBytes": 10_000,
    "spark.windrow.hotKeyRows": 1000,
    "spark.windrow.taskRows": 2000,
}


@pytest.fixture(scope="module")
def work_of(spark, bulky_dir):
    """Provide a function that runs a job once and returns its cached execution metrics.

    The job's output is checked against its reference SQL, if it has any.
    """
    session, metrics_by_job = spark.newSession(), {}
    for key, value in SCALED_DOWN_CONF.items():
        session.conf.set(key, value)

    def get_job_metrics(job_name: str) -> Counter:
        if job_name not in metrics_by_job:
            with measured(session) as metrics:
                result = JOBS[job_name](session, bulky_dir).localCheckpoint()
            if reference_sql := get_reference_sql(job_name):
                assert_same_rows(result, run_sql(bulky_dir, reference_sql))
            metrics_by_job[job_name] = metrics
        return metrics_by_job[job_name]

    return get_job_metrics


SIZED_JOBS = [
    "stream_apply_edits",
    "cells_merge_edits",
    "points_incremental_load",
    "result_export",
    "clipped_baseline",
    "plot_reduce",
    "rollup_by_tags",
    "daily_percentiles",
    "robust_outliers",
    "store_repair",
    "points_bulk_load",
    "series_compress",
    "store_retention",
    "requests_report",
    "downsample_hourly",
    "stream_requests",
    "stream_dedup",
    "store_key_order",
    "approx_percentiles",
    "stuck_sensors",
    "moving_stats",
    "series_gaps",
]


@pytest.mark.parametrize("job", SIZED_JOBS)
def test_rows_per_task_are_bounded_on_large_tables(work_of, job):
    assert 0 < work_of(job)["task_rows"] < N_ROWS * 0.4


def test_task_sizing_keeps_smaller_split_size_and_restores_conf(
    spark, bulky_dir, configure
):
    split_size_key = "spark.sql.files.maxPartitionBytes"
    partitions_key = "spark.sql.shuffle.partitions"
    configure("spark.windrow.taskRows", 1000)
    configure(split_size_key, "2KB")
    original_conf = spark.conf.getAll
    with sized_for(
        spark, f"{bulky_dir}/cells.parquet", f"{bulky_dir}/missing"
    ) as is_large:
        assert is_large and spark.conf.get(split_size_key) == "2KB"
        assert int(spark.conf.get(partitions_key)) >= N_ROWS / 1000
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("limit, most", [(0, 20_001), (20_000, 1500)])
def test_bloom_filter_split_preserves_rows_without_false_negatives(
    spark, configure, limit, most
):
    configure("spark.windrow.broadcastBytes", limit)
    df = spark.range(20_001).select(F.nullif("id", F.lit(20_000)).alias("id"))
    is_match = F.isnull("id") | (F.col("id") % 20 == 0)
    candidates_df, unmatched_df = split_by_bloom_filter(df, df.where(is_match))
    assert (
        candidates_df.where(is_match).count() == 1001
        and unmatched_df.where(is_match).isEmpty()
    )
    assert 20_001 - unmatched_df.count() == candidates_df.count() <= most


def test_apply_edits_shuffles_snapshot_once(work_of):
    assert work_of("stream_apply_edits")["rows_shuffled"] < 1.5 * N_ROWS


def test_merge_edits_shuffles_hashes_and_cells_once_each(work_of):
    assert work_of("cells_merge_edits")["rows_shuffled"] < 2.5 * N_ROWS


def test_incremental_load_shuffles_only_for_name_lookup_and_aggregation(work_of):
    assert work_of("points_incremental_load")["rows_shuffled"] < 2.5 * N_ROWS


def test_three_export_formats_total_less_than_one_plain_text_copy(work_of):
    assert 0 < work_of("result_export")["bytes_written"] < 80 * N_ROWS


def test_bulk_load_shuffles_only_for_aggregation_name_lookup_and_sort(work_of):
    assert work_of("points_bulk_load")["rows_shuffled"] < 3.5 * N_ROWS


def test_top_series_uses_small_input_splits(work_of):
    assert 0 < work_of("top_series")["task_rows"] < N_ROWS / 8


def test_hex_export_is_no_larger_than_raw_cells(work_of):
    assert 0 < work_of("cells_hex_export")["bytes_written"] < 26 * N_ROWS


def test_retention_tiers_are_built_without_extra_shuffle(work_of):
    assert work_of("store_retention")["rows_shuffled"] < 2.5 * N_ROWS


def test_requests_report_shuffles_points_once(work_of):
    assert work_of("requests_report")["rows_shuffled"] < 1.7 * N_ROWS


def test_skewed_series_does_not_reshuffle_other_series(work_of):
    assert work_of("moving_stats")["rows_shuffled"] < 2 * N_ROWS
