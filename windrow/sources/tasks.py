"""Scale the task count with input size to keep rows per task bounded.

Spark sizes tasks by compressed bytes, and a stored point takes only a few. A default-sized input
split or shuffle partition therefore holds millions of rows, which exhaust task memory and spill.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from windrow.settings import SHUFFLE_PARTITIONS, TASK_ROWS, session_settings
from windrow.sources.filesystem import get_filesystem_and_path
from windrow.sources.schemas import TableSchema
from windrow.sources.scratch import checkpoint_to_parquet

# Approximate size of one cell or point in a Parquet file.
_STORED_ROW_BYTES = 8


def sized_by(
    *tables: TableSchema, finish: bool = False
) -> Callable[[Callable], Callable]:
    """Decorate a job to run under ``sized_for``, based on ``tables`` in its ``data_dir``.

    A lazy plan reads its partition sizes from the session at execution time. Set ``finish`` if the
    job returns an expensive plan: for large inputs, it is then materialized before the job returns.
    """

    def decorator(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(job)
        def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
            paths = (f"{data_dir}/{table.name}.parquet" for table in tables)
            with sized_for(spark, *paths) as is_large:
                result = job(spark, data_dir, *args, **kwargs)
                return checkpoint_to_parquet(result) if finish and is_large else result

        return wrapper

    return decorator


@contextmanager
def sized_for(spark: SparkSession, *paths: str) -> Iterator[bool]:
    """Tune scan and shuffle partitions for ``paths``; yield whether multiple tasks are needed.

    Session settings that already produce smaller tasks are left unchanged.
    """
    task_bytes = TASK_ROWS.in_session(spark) * _STORED_ROW_BYTES
    n_tasks = estimate_task_count(spark, *paths)
    if n_tasks <= 1:
        yield False
        return
    byte_limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // 32,
        # Shuffle data is less compact than Parquet.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * task_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": task_bytes // 4,
    }
    overrides = {
        key: limit
        for key, limit in byte_limits.items()
        if limit < _get_conf_bytes(spark, key)
    }
    overrides[SHUFFLE_PARTITIONS.key] = max(
        n_tasks, SHUFFLE_PARTITIONS.in_session(spark)
    )
    with session_settings(spark, {key: str(value) for key, value in overrides.items()}):
        yield True


def estimate_task_count(spark: SparkSession, *paths: str) -> int:
    """Estimate the number of tasks needed to process the files under ``paths``."""
    n_rows = sum(_stored_bytes(spark, path) for path in paths) / _STORED_ROW_BYTES
    return math.ceil(n_rows / TASK_ROWS.in_session(spark))


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys`` with enough tasks for about ``n_rows`` rows, even if run later."""
    n_tasks = math.ceil(n_rows / TASK_ROWS.of(df))
    default_tasks = min(
        SHUFFLE_PARTITIONS.of(df), df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_tasks, *keys)
        if n_tasks > default_tasks
        else df.repartition(*keys)
    )


def _stored_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of matching files, or 0 if listing fails (the reader reports it)."""
    try:
        filesystem, path = get_filesystem_and_path(spark, pattern)
        matches = filesystem.globStatus(path) or []
        return sum(
            filesystem.getContentSummary(match.getPath()).getLength()
            for match in matches
        )
    except (PySparkException, Py4JJavaError):
        return 0


def _get_conf_bytes(spark: SparkSession, key: str) -> float:
    match = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", (spark.conf.get(key, None) or "").strip().lower()
    )
    return int(match[1]) * 1024 ** " kmgtp".index(match[2]) if match else math.inf
