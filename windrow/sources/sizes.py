"""Estimate a table's uncompressed size before broadcasting it.

Spark's own estimate uses compressed file size, which greatly underestimates tag data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from windrow.functions.numbers import sum_columns
from windrow.settings import BROADCAST_BYTES


def fits_broadcast(table: DataFrame) -> bool:
    """Scan the table and return whether its uncompressed size is within the broadcast limit."""
    total_bytes = table.agg(
        F.sum(_uncompressed_bytes(F.struct("*"), table.schema))
    ).first()[0]
    return (total_bytes or 0) <= BROADCAST_BYTES.of(table)


def _uncompressed_bytes(column: Column, dtype: DataType) -> Column:
    if isinstance(dtype, (StringType, BinaryType)):
        size = F.octet_length(column) + 8
    elif isinstance(dtype, StructType):
        size = sum_columns(
            _uncompressed_bytes(column[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, MapType):
        size = _uncompressed_bytes(F.map_keys(column), ArrayType(dtype.keyType))
        size += _uncompressed_bytes(F.map_values(column), ArrayType(dtype.valueType))
    elif isinstance(dtype, ArrayType):
        size = F.aggregate(
            column,
            F.lit(16),
            lambda acc, item: acc + _uncompressed_bytes(item, dtype.elementType),
        )
    else:
        return F.lit(8)
    return F.coalesce(size, F.lit(0)) + 8
