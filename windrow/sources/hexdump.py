r"""Read and write cell hex dumps: one JSON object per cell, with bytes escaped as ``\xNN``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.hextext import from_escaped, to_escaped
from windrow.sources.exports import export
from windrow.sources.schemas import CELLS, HEX_LINES

_BYTE_FIELDS = ("row_key", "qualifier", "value")

# Variants preserve each field's JSON type; a string field would also accept numbers and objects.
_RECORD_SCHEMA = (
    "struct<row_key variant, family variant, qualifier variant, value variant>"
)


def write_dump(cells: DataFrame, folder: str, gzip: bool = True) -> DataFrame:
    """Publish cells as JSON Lines and return the hex-escaped records as read back.

    Each byte takes five characters, so the files are compressed unless ``gzip`` is False.
    """
    validated_df = CELLS.check(cells).select(*CELLS.columns)
    escaped_df = validated_df.withColumns(
        {name: to_escaped(F.col(name)) for name in _BYTE_FIELDS}
    )
    return export(escaped_df, folder, "json", gzip)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the dump files under ``path`` as one row per line, with the source file path."""
    lines = spark.read.text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def parse_dump(lines: DataFrame) -> DataFrame:
    """Parse each line, adding a ``status`` and the four cell columns (null unless ``ok``).

    ``bad_record`` means the line is not a single JSON object with the expected fields.
    ``bad_hex`` means one of its binary fields has invalid hex encoding.
    """
    record = F.col("record")
    field_types = {name: F.schema_of_variant(record[name]) for name in CELLS.columns}
    has_valid_types = F.coalesce(field_types.pop("value"), F.lit("VOID")).isin(
        "STRING", "VOID"
    )
    for field_type in field_types.values():
        has_valid_types &= field_type.eqNullSafe("STRING")
    raw_fields = {name: record[name].cast("string") for name in CELLS.columns}
    has_invalid_hex = F.greatest(
        *(raw_fields[name].isNotNull() & F.isnull(name) for name in _BYTE_FIELDS)
    )
    status = (
        F.when(~has_valid_types, "bad_record")
        .when(has_invalid_hex, "bad_hex")
        .otherwise("ok")
    )
    return (
        HEX_LINES.check(lines)
        .withColumn("record", _parse_record_strict(F.col("line")))
        .withColumns(
            {
                **raw_fields,
                **{name: from_escaped(raw_fields[name]) for name in _BYTE_FIELDS},
            }
        )
        .withColumn("status", status)
        .withColumns(
            {name: F.when(F.col("status") == "ok", F.col(name)) for name in raw_fields}
        )
        .drop("record")
    )


def select_valid_cells(parsed_df: DataFrame) -> DataFrame:
    """Return the cells from valid lines, keeping any columns that identify the source line."""
    return parsed_df.where(F.col("status") == "ok").drop("line", "status")


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and a ``reason`` column."""
    rejected_df = parsed_df.where(F.col("status") != "ok").drop(*CELLS.columns)
    return rejected_df.withColumnRenamed("status", "reason")


def _parse_record_strict(line: Column) -> Column:
    """Parse a line as one JSON record, returning null if it is malformed or has trailing content.

    ``from_json`` stops after the first value and would accept two concatenated records. To detect
    this, wrap the line in an array and require the second element to be a sentinel holding the
    line's hash.
    """
    sentinel = F.xxhash64(line).cast("string")
    wrapped_json = F.concat(
        F.lit("["), line, F.lit(',{"family":"'), sentinel, F.lit('"}]')
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    records = F.from_json(wrapped_json, f"array<{_RECORD_SCHEMA}>", strict_options)
    return F.when(
        F.get(records, 1)["family"].cast("string") == sentinel, F.get(records, 0)
    )
