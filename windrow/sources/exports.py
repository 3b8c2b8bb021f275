"""Lossless export of points and other results to Parquet, JSON Lines or CSV."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from windrow.errors import check_choice
from windrow.functions.clock import utc_day
from windrow.functions.tags import drop_absent_tags
from windrow.sources.outputs import publish, read_published
from windrow.sources.schemas import POINTS

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# By default Spark truncates timestamps to milliseconds, trims CSV fields and splits on newlines.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false", "mode": "FAILFAST"},
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    },
}

# Text formats repeat names on every line, so even the fastest gzip level compresses them well.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

POINT_PARTITION_COLUMNS = ("metric_dir", "utc_day")

_SCHEMA_BY_FORMAT = {
    "parquet": POINTS.plus(metric_dir="string", utc_day="date"),
    "json": POINTS,
    "csv": POINTS.plus(tags="string"),
}


def metric_dir(metric: Column) -> Column:
    """Return a metric's partition value: its name, sanitized and hash-suffixed if not path-safe.

    Empty or long names, and names that differ only in case or accents, are not portable folder
    names across file systems. The original name is therefore also stored in the data files.
    """
    sanitized_name = F.regexp_replace(
        F.substring(metric, 1, 80), "[^A-Za-z0-9._-]", "_"
    )
    name_with_hash = F.concat(sanitized_name, F.lit("~"), F.hex(F.xxhash64(metric)))
    return F.when(metric.rlike(r"\A[a-z][a-z0-9._-]{0,99}\z"), metric).otherwise(
        name_with_hash
    )


def with_partition_columns(points: DataFrame) -> DataFrame:
    """Add the ``metric_dir`` and ``utc_day`` partition columns."""
    return points.withColumns(
        {"metric_dir": metric_dir(F.col("metric")), "utc_day": utc_day("ts")}
    )


def export(
    df: DataFrame, folder: str, file_format: str = "parquet", gzip: bool = False
) -> DataFrame:
    """Publish a DataFrame and return it as stored. For CSV, nested columns are serialized to JSON.

    ``gzip`` compresses JSON and CSV files; Parquet is always compressed.
    """
    check_choice("file_format", file_format, *FORMAT_OPTIONS)
    if file_format == "csv":
        nested_types = (ArrayType, MapType, StructType)
        nested_columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, nested_types)
        ]
        df = df.withColumns({name: F.to_json(name) for name in nested_columns})
    options = FORMAT_OPTIONS[file_format] | (
        _GZIP_OPTIONS if gzip and file_format != "parquet" else {}
    )
    return publish(df, folder, file_format=file_format, options=options)


def write_points(
    points: DataFrame, folder: str, file_format: str = "parquet", gzip: bool = True
) -> DataFrame:
    """Publish points and return them as read back. Each must have a metric and a timestamp.

    Parquet is partitioned by metric and day. JSON and CSV are compressed unless ``gzip`` is False.
    """
    df = POINTS.check(points).select(*POINTS.columns)
    df = df.withColumn("tags", drop_absent_tags(F.col("tags")))
    if file_format == "parquet":
        return publish(with_partition_columns(df), folder, POINT_PARTITION_COLUMNS)
    return _restore_points_schema(export(df, folder, file_format, gzip), file_format)


def read_points(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the output of ``write_points`` with an explicit schema."""
    check_choice("file_format", file_format, *FORMAT_OPTIONS)
    schema = _SCHEMA_BY_FORMAT[file_format].ddl
    options = FORMAT_OPTIONS[file_format]
    return _restore_points_schema(
        read_published(spark, folder, schema, file_format, options), file_format
    )


def _restore_points_schema(stored_df: DataFrame, file_format: str) -> DataFrame:
    if file_format != "csv":
        return stored_df
    # CSV reads empty fields as null. Metrics are never null, so restore the empty string.
    return stored_df.withColumns(
        {
            "metric": F.coalesce("metric", F.lit("")),
            "tags": F.from_json("tags", POINTS.columns["tags"]),
        }
    )
