"""Approximate nearest-neighbour search over daily shapes, in near-linear time.

Shapes are sorted by a locality-sensitive hash (LSH) so that similar ones are close together, then
searched exhaustively within small blocks. Several independent orderings recover the neighbours
that any single one misses. Blocks are sized by row count, so neither dense clusters nor
duplicate shapes cause task skew.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrow.operators.shapes import HOURS_PER_DAY, SHAPE_KEYS
from windrow.sources.scratch import checkpoint

_CODE_BITS = 62
_RUNS_PER_TASK = 64
_NEIGHBOURS_SCHEMA = "series_key string, utc_day date, other_series string, other_day date, distance double"


def find_similar_shapes(
    shapes: DataFrame, k: int, block_size: int | None = None
) -> DataFrame:
    """Return the ``k`` approximate nearest neighbours of each shape, with exact distances.

    One ordering is added each time the number of shapes doubles. A larger ``block_size`` improves
    recall at a higher cost; by default it grows with the squared logarithm of the shape count.
    """
    shapes = checkpoint(shapes)
    n_shapes = shapes.count()
    block_size = block_size or k + math.ceil(math.log(n_shapes + 2) ** 2)
    if block_size <= k:
        raise ValueError("a run must hold more shapes than the neighbours wanted")
    n_orderings = 2 + math.ceil(math.log2(1 + n_shapes / block_size))
    n_partitions = max(1, math.ceil(n_shapes / (block_size * _RUNS_PER_TASK)))

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_nearest_in_run(block, k) for block in _iter_runs(batches, block_size))

    candidate_dfs = (
        _sort_by_lsh_code(shapes, pivots, n_partitions).mapInPandas(
            search_partition, _NEIGHBOURS_SCHEMA
        )
        for pivots in _sample_pivots(shapes, n_orderings)
    )
    rank_window = Window.partitionBy(*SHAPE_KEYS).orderBy(
        "distance", "other_series", "other_day"
    )
    return (
        reduce(DataFrame.unionByName, candidate_dfs)
        .repartition(*SHAPE_KEYS)
        .groupBy(*SHAPE_KEYS, "other_series", "other_day")
        .agg(F.min("distance").alias("distance"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= k)
        .select(*SHAPE_KEYS, "place", "other_series", "other_day", "distance")
    )


def _sample_pivots(shapes: DataFrame, n_orderings: int) -> np.ndarray:
    """Sample two shapes per ordering and hash bit, so hyperplanes fall where the data is dense."""
    size = (n_orderings, 2, _CODE_BITS)
    sample = shapes.orderBy(F.xxhash64(*SHAPE_KEYS)).limit(math.prod(size)).collect()
    vectors = np.array([row["shape"] for row in sample] or [[0.0] * HOURS_PER_DAY])
    return vectors[np.random.default_rng(0).integers(len(vectors), size=size)]


def _sort_by_lsh_code(
    shapes: DataFrame, pivots: np.ndarray, n_partitions: int
) -> DataFrame:
    """Sort by LSH code. Each bit marks the nearer pivot; equal norms reduce this to a sign test."""
    normals = (pivots[0] - pivots[1]).T

    @F.pandas_udf("long")
    def lsh_code_udf(batch: pd.Series) -> pd.Series:
        return pd.Series((np.stack(batch) @ normals > 0) @ (1 << np.arange(_CODE_BITS)))

    sort_cols = ["code", *SHAPE_KEYS]
    hashed_shapes = shapes.withColumn("code", lsh_code_udf("shape"))
    return hashed_shapes.repartitionByRange(
        n_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)


def _iter_runs(
    batches: Iterator[pd.DataFrame], block_size: int
) -> Iterator[pd.DataFrame]:
    """Yield consecutive blocks of ``block_size`` rows. The last block includes the remainder."""
    buffer = None
    for batch in batches:
        buffer = pd.concat([buffer, batch])
        while len(buffer) >= 2 * block_size:
            yield buffer.iloc[:block_size]
            buffer = buffer.iloc[block_size:]
    if buffer is not None and len(buffer) > 1:
        yield buffer


def _nearest_in_run(block: pd.DataFrame, k: int) -> pd.DataFrame:
    shapes = np.stack(block["shape"])
    k = min(k, len(block) - 1)
    dissimilarity = -shapes @ shapes.T
    np.fill_diagonal(dissimilarity, np.inf)
    query_idx = np.repeat(np.arange(len(block)), k)
    neighbour_idx = np.argpartition(dissimilarity, k - 1, axis=1)[:, :k].ravel()
    keys = block["series_key"].to_numpy()
    days = block["utc_day"].to_numpy()
    return pd.DataFrame(
        {
            "series_key": keys[query_idx],
            "utc_day": days[query_idx],
            "other_series": keys[neighbour_idx],
            "other_day": days[neighbour_idx],
            "distance": np.linalg.norm(
                shapes[query_idx] - shapes[neighbour_idx], axis=1
            ),
        }
    )
