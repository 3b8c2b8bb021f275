"""Jobs that filter raw cells and inspect their fields without converting them to points."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions import layout
from windrow.functions.hextext import binary_columns_to_hex
from windrow.operators.cells import filter_data_cells, explode_wide_rows
from windrow.operators.decode import decode_cell_fields
from windrow.plans import fleet
from windrow.sources.inputs import read_table
from windrow.sources.schemas import WIDE_ROWS
from windrow.store import Store

_BYTES = ("row_key", "qualifier", "value")


def cells_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cell table, validate its schema and filter to the data column family."""
    return binary_columns_to_hex(
        filter_data_cells(fleet.load_cells(spark, data_dir)).select(*_BYTES)
    )


def cells_key_range(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = fleet.GRID_FREQUENCY,
    start: str = "2602202512:05",
    end: str = "0303202509:00",
) -> DataFrame:
    """Select raw cells by row key range (metric and base time), keeping whole store rows."""
    return binary_columns_to_hex(
        Store.open(spark, data_dir).key_slice(metric, start, end).select(*_BYTES)
    )


def cells_tag_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    tags: str = fleet.COASTAL_K2,
    match: str = "all",
) -> DataFrame:
    """Select the raw cells that match the given tags, across all metrics."""
    return binary_columns_to_hex(
        Store.open(spark, data_dir).tagged_cells(tags, match).select(*_BYTES)
    )


def cells_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested archive into one row per raw cell."""
    return binary_columns_to_hex(
        explode_wide_rows(read_table(spark, data_dir, WIDE_ROWS))
    )


def decode_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each data cell's base time, offset, flags and value where possible."""
    return binary_columns_to_hex(decode_cell_fields(fleet.load_cells(spark, data_dir)))


def decode_base_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each data cell's base time in epoch seconds; null for a truncated row key."""
    fields = decode_cell_fields(fleet.load_cells(spark, data_dir))
    return binary_columns_to_hex(fields.select("row_key", "qualifier", "base_s"))


def decode_offset_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the offset, in seconds, of the data cells with a two-byte qualifier."""
    return _decode_single_field(
        spark, data_dir, "qualifier", 2, offset_s=layout.short_offset_seconds
    )


def decode_offset_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the offset, in milliseconds, of the data cells with a four-byte qualifier."""
    return _decode_single_field(
        spark, data_dir, "qualifier", 4, offset_ms=layout.long_offset_millis
    )


def decode_value_byte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the value of the data cells that hold a one-byte integer."""
    return _decode_single_field(spark, data_dir, "value", 1, value=layout.byte_value)


def decode_value_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the value of the data cells that hold a four-byte float."""
    return _decode_single_field(spark, data_dir, "value", 4, value=layout.float_value)


def _decode_single_field(
    spark: SparkSession,
    data_dir: str,
    source: str,
    width: int,
    **read: Callable[[Column], Column],
) -> DataFrame:
    cells = filter_data_cells(fleet.load_cells(spark, data_dir)).where(
        F.length(source) == width
    )
    fields = (decoder(F.col(source)).alias(name) for name, decoder in read.items())
    return binary_columns_to_hex(cells.select("row_key", "qualifier", *fields))
