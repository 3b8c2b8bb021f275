"""End-to-end scan and shuffle costs of jobs, including checkpoints and auxiliary tables."""

import pytest

from tests.work import measured
from windrow import Store
from windrow.plans.catalog import all_jobs
from windrow.sources.exports import POINT_PARTITION_COLUMNS, with_partition_columns


@pytest.fixture(autouse=True)
def many_splits(configure):
    """Simulate a large table's input split count so that no scan needs repartitioning."""
    configure("spark.sql.files.maxPartitionBytes", "64k")


def write_to_noop_sink(df) -> None:
    df.write.format("noop").mode("overwrite").save()


@pytest.mark.parametrize(
    "job, table, reads, shuffles",
    [
        ("decode_fields", "cells", 1, 0),
        ("decode_points", "cells", 4, 1),
        ("downsample_hourly", "cells", 3, 1),
        ("resample_linear", "points", 2, 1),
        ("moving_stats", "points", 2, 1),
        ("smooth_exponential", "points", 2, 1),
        ("time_weighted_mean", "points", 2, 1),
        ("series_gaps", "points", 5, 1),
    ],
)
def test_rows_read_and_shuffled_per_input_row(
    spark, fleet_dir, job, table, reads, shuffles
):
    """Read counts include the job's materialized results. The 0.1 margin covers small tables."""
    n_rows = spark.read.parquet(f"{fleet_dir}/{table}.parquet").count()
    with measured(spark) as stats:
        write_to_noop_sink(all_jobs()[job](spark, fleet_dir))
    assert 1 <= stats["rows_read"] / n_rows < reads + 0.1
    assert stats["rows_shuffled"] / n_rows < shuffles + 0.1


def test_points_are_repartitioned_before_name_lookup(spark, fleet_dir):
    decoding = Store.open(spark, fleet_dir).decode()
    with measured(spark) as shuffle_first_stats:
        write_to_noop_sink(decoding.partitioned_points())
    with measured(spark) as lookup_first_stats:
        write_to_noop_sink(
            with_partition_columns(decoding.points()).hint(
                "rebalance", *POINT_PARTITION_COLUMNS
            )
        )
    assert (
        shuffle_first_stats["bytes_shuffled"]
        < 0.75 * lookup_first_stats["bytes_shuffled"]
    )
