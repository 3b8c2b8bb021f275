"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import atexit
import shutil
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from windrow.errors import WindrowError
from windrow.settings import session_settings
from windrow.sources.filesystem import get_filesystem_and_path

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to shared storage so it survives executor loss."""
    sc = table.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_shared_root(table.sparkSession))
    return table.checkpoint()


def checkpoint_to_parquet(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` as compressed Parquet, which suits large or wide tables.

    Downstream reads benefit from column pruning, and upstream shuffle files are cleaned up
    immediately. The checkpoint is deleted when the application exits.
    """
    spark = table.sparkSession
    return spark.read.schema(table.schema).parquet(write_parquet_checkpoint(table))


def write_parquet_checkpoint(table: DataFrame) -> str:
    """Write the files that ``checkpoint_to_parquet`` reads and return their directory."""
    folder = create_temp_folder(table.sparkSession)
    with session_settings(table.sparkSession, _SHUFFLE_CLEANUP_CONF):
        table.write.parquet(folder, mode="append", compression="zstd")
    return folder


def create_temp_folder(spark: SparkSession) -> str:
    """Create a directory in shared storage that is deleted when the application exits."""
    folder = new_scratch_path(spark)
    filesystem, path = get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage."""
    return f"{_shared_root(spark).rstrip('/')}/windrow-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new scratch path."""
    return out_dir or new_scratch_path(spark)


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise WindrowError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_root()


@cache
def _local_root() -> str:
    folder = tempfile.mkdtemp(prefix="windrow-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
