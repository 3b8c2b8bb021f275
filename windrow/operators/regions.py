"""Split a cell table into regions: balanced, sorted row key ranges."""

import math
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from windrow.operators.cells import CELL_KEY_COLUMNS
from windrow.operators.skew import lookup_join
from windrow.sources.outputs import ROWS_PER_FILE, range_partition_and_sort
from windrow.sources.schemas import TIMED_CELLS
from windrow.sources.scratch import checkpoint

# The maximum caps the number of split keys to broadcast. Beyond it, each region spans more files.
MIN_REGIONS, MAX_REGIONS = 16, 100_000


def assign_regions(cells: DataFrame, region_rows: int = ROWS_PER_FILE) -> DataFrame:
    """Deduplicate cells, sort them by key and assign consecutive ``region`` numbers from 0.

    Split keys come from exact ranks, so a region exceeds its target only by its last key's rows.
    The sort is range-partitioned by the full cell key, so a very wide row is spread across tasks.
    """
    if region_rows < 1:
        raise ValueError(f"region_rows must be positive; got {region_rows}")
    distinct_cells = TIMED_CELLS.check(cells).select(*TIMED_CELLS.columns).distinct()
    id_cols = {
        "block": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    sorted_cells = checkpoint(
        range_partition_and_sort(distinct_cells, CELL_KEY_COLUMNS).withColumns(id_cols)
    )
    partition_stats = sorted_cells.groupBy("block").agg(
        F.count("*").alias("n"),
        F.min("place").alias("first_place"),
        F.min("row_key").alias("first_key"),
        F.max("row_key").alias("last_key"),
    )
    partitions = sorted(partition_stats.collect())
    split_keys = _find_split_keys(sorted_cells, partitions, region_rows)

    def get_partition_splits(part: Row) -> tuple:
        first, last = (
            bisect_left(split_keys, key) for key in (part.first_key, part.last_key)
        )
        return part.block, first, split_keys[first:last]

    split_lookup = cells.sparkSession.createDataFrame(
        [get_partition_splits(part) for part in partitions],
        "block int, first int, borders array<binary>",
    )
    region_offset = F.size(
        F.filter("borders", lambda split_key: split_key < F.col("row_key"))
    )
    return (
        sorted_cells.join(F.broadcast(split_lookup), "block")
        .select(*TIMED_CELLS.columns, (F.col("first") + region_offset).alias("region"))
        .sortWithinPartitions("region", *CELL_KEY_COLUMNS)
    )


def with_positions(scan_df: DataFrame) -> DataFrame:
    """Add each row's 1-based ``position`` within its region to a scan of written region files."""
    with_metadata = scan_df.select("*", "_metadata.file_name", "_metadata.row_index")
    file_keys = ["region", "file_name"]
    row_counts = with_metadata.groupBy(*file_keys).agg(F.count("*").alias("n"))
    # Sort by name length first: Spark numbers files by task, and numbers can exceed their padding.
    file_window = W.partitionBy("region").orderBy(F.length("file_name"), "file_name")
    offsets = row_counts.select(
        *file_keys, (F.sum("n").over(file_window) - F.col("n") + 1).alias("start")
    )
    position = (F.col("start") + F.col("row_index")).alias("position")
    return lookup_join(with_metadata, checkpoint(offsets), file_keys).select(
        *scan_df.columns, position
    )


def _find_split_keys(
    sorted_cells: DataFrame, partitions: list[Row], region_rows: int
) -> list[bytes]:
    """Return each region's last row key in ascending order, taken at evenly spaced ranks."""
    *rows_before, total = accumulate((part.n for part in partitions), initial=0)
    n_regions = min(max(math.ceil(total / region_rows), MIN_REGIONS), MAX_REGIONS)
    rank_offsets = sorted_cells.sparkSession.createDataFrame(
        [
            (part.block, offset + 1 - part.first_place)
            for part, offset in zip(partitions, rows_before)
        ],
        "block int, shift long",
    )
    rank = F.col("place") + F.col("shift")
    step = max(math.ceil(total / n_regions), 1)
    boundary_rows = sorted_cells.join(F.broadcast(rank_offsets), "block").where(
        rank % step == 0
    )
    return sorted(
        {bytes(row.row_key) for row in boundary_rows.select("row_key").collect()}
    )
