"""Encode cells in the canonical form of the binary format that ``layout`` decodes.

Rows start on the UTC hour, tag pairs are sorted, flags are zero, and fields use the minimum width.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from windrow.functions import layout
from windrow.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    floor_div,
    slot,
)
from windrow.functions.numbers import is_finite

MICROS_PER_MILLISECOND = MICROS_PER_SECOND // 1000

# Unsigned 32-bit epoch seconds overflow in early 2106.
_STORABLE_TIME_END_US = epoch_micros(datetime(2106, 1, 1))


def encode_unsigned(number: Column, width: int) -> Column:
    """Encode an unsigned integer as big-endian bytes. It must fit in ``width`` bytes."""
    return F.unhex(F.lpad(F.hex(number.cast("long")), 2 * width, "0"))


def is_storable_time(ts: Column) -> Column:
    """Check whether the timestamp falls in the years 1970 to 2105."""
    return F.unix_micros(ts).between(0, _STORABLE_TIME_END_US - 1)


def is_storable_value(value: Column) -> Column:
    """Check whether the value is finite when cast to float32; false for null."""
    return value.isNotNull() & is_finite(value.cast("float"))


def canonicalize_series_id(series: Column) -> Column:
    """Sort the tag pairs of a series id in unsigned byte order."""
    pairs = layout.split_tag_pairs(layout.series_tag_bytes(series))
    return F.concat(layout.metric_uid(series), F.unhex(layout.tag_pairs_to_hex(pairs)))


def row_key(series: Column, ts: Column) -> Column:
    """Build the row key for a series id and the hour containing ``ts``."""
    base_time = encode_unsigned(
        slot(ts, MICROS_PER_HOUR) * (MICROS_PER_HOUR // MICROS_PER_SECOND),
        layout.TIME_BYTES,
    )
    return F.concat(
        layout.metric_uid(series), base_time, layout.series_tag_bytes(series)
    )


def qualifier(ts: Column) -> Column:
    """Encode the offset within the hour: two bytes for whole seconds, four for milliseconds."""
    offset_ms = F.pmod(
        slot(ts, MICROS_PER_MILLISECOND),
        F.lit(MICROS_PER_HOUR // MICROS_PER_MILLISECOND),
    )
    short_qualifier = encode_unsigned(F.shiftleft(floor_div(offset_ms, 1000), 4), 2)
    long_qualifier = encode_unsigned(F.shiftleft(offset_ms, 6), 4)
    return F.when(offset_ms % 1000 == 0, short_qualifier).otherwise(long_qualifier)


def encode_value_bytes(value: Column) -> Column:
    """Encode a storable value: one byte for integers from 0 to 255, else the nearest float32."""
    is_byte = value.between(0, 255) & (value == F.rint(value))
    float_bytes = encode_unsigned(_float32_bits(value), 4)
    return F.when(is_byte, encode_unsigned(value, 1)).otherwise(float_bytes)


def _float32_bits(value: Column) -> Column:
    """Compute the float32 bit pattern arithmetically, since Spark has no bitcast.

    The significand's leading one is added into the exponent field. This handles subnormals, as
    well as ``log2`` results that are slightly too low at a power of two.
    """
    magnitude = F.abs(value.cast("float").cast("double"))
    exponent = F.greatest(F.floor(F.log2(magnitude)), F.lit(-126))
    significand = (magnitude * F.pow(2.0, 23 - exponent)).cast("long")
    return (
        F.shiftleft((value < 0).cast("long"), 31)
        + F.shiftleft(exponent + 126, 23)
        + significand
    )
