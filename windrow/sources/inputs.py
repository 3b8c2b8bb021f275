"""Batch and streaming readers for input tables that fail fast on an invalid path or schema."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from windrow.errors import SourceError
from windrow.sources.schemas import TableSchema


def read_table(
    spark: SparkSession,
    data_dir: str,
    schema: TableSchema,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the file or folder ``<data_dir>/<table name>.<format>`` and validate its schema."""
    path = f"{data_dir}/{schema.name}.{file_format}"
    try:
        df = spark.read.format(file_format).load(path)
    except (PySparkException, Py4JJavaError) as error:
        raise SourceError(f"cannot read table {schema.name} from {path}") from error
    return schema.check(df)


def stream_table(
    spark: SparkSession, data_dir: str, schema: TableSchema, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a Parquet table with an explicit schema. At least one file must already exist."""
    read_table(spark, data_dir, schema)
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    return (
        spark.readStream.schema(schema.ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(f"{data_dir}/{{{schema.name}.parquet}}")
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions to use half of them.

    Time series compress so well that a single file split can hold millions of rows. A large table
    already has enough partitions and is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= parallelism:
        return df
    # Hash partitioning on a few columns avoids the sort that round-robin partitioning requires.
    partition_columns = (
        name for name in ("row_key", "qualifier", "ts", "value") if name in df.columns
    )
    return df.repartition(parallelism, *partition_columns)
