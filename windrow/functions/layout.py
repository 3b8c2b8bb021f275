"""The binary layout of a cell. All numbers are unsigned and big-endian.

row key    metric UID (3 bytes), base time in epoch seconds (4 bytes), then tag pairs
tag pair   key UID (3 bytes), value UID (3 bytes)
qualifier  2 bytes: offset in seconds (12 bits), flags (4 bits)
           4 bytes: flags (4 bits), offset in milliseconds (22 bits), flags (6 bits)
value      1 byte: an integer; 4 bytes: an IEEE-754 float32

All decoders return null for malformed input instead of raising an error.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DATA_FAMILY = "t"

UID_BYTES = 3
TIME_BYTES = 4
PAIR_BYTES = 2 * UID_BYTES
KEY_PREFIX_BYTES = UID_BYTES + TIME_BYTES

MAX_BASE_S = (1 << 32) - 1
MAX_OFFSET_MS = (1 << 22) - 1
MAX_OFFSET_S = math.ceil(MAX_OFFSET_MS / 1000)

_MAX_FAST_PATH_PAIRS = 8


def decode_unsigned(raw: Column, width: int) -> Column:
    """Decode an unsigned integer of exactly ``width`` bytes; ``width`` must be less than eight."""
    # Keep the length check innermost so that Spark converts once for all expressions using it.
    return F.conv(F.hex(F.when(F.length(raw) == width, raw)), 16, 10).cast("long")


def split_bytes(raw: Column, width: int, step: int | None = None) -> Column:
    """Split ``raw`` into ``width``-byte chunks, one every ``step`` bytes (default ``width``)."""
    stride = step or width
    placeholders = F.array_repeat(F.lit(0), (F.length(raw) / stride).cast("int"))
    return F.transform(
        placeholders, lambda _, index: F.substring(raw, index * stride + 1, width)
    )


def metric_uid(key: Column) -> Column:
    """Extract the metric UID prefix from a row key or series id."""
    return F.substring(key, 1, UID_BYTES)


def base_seconds(row_key: Column) -> Column:
    """Decode the row's base time as unsigned epoch seconds, which do not overflow in 2038."""
    return decode_unsigned(F.substring(row_key, UID_BYTES + 1, TIME_BYTES), TIME_BYTES)


def row_key_tag_bytes(row_key: Column) -> Column:
    """Extract the tag pair bytes from a row key."""
    return F.substr(row_key, F.lit(KEY_PREFIX_BYTES + 1))


def series_id(row_key: Column) -> Column:
    """Return the row key without its base time. Each tag pair ordering gives a different id."""
    return F.concat(metric_uid(row_key), row_key_tag_bytes(row_key))


def series_tag_bytes(series: Column) -> Column:
    """Extract the tag pair bytes from a series id."""
    return F.substr(series, F.lit(UID_BYTES + 1))


def split_tag_pairs(tag_bytes: Column) -> Column:
    """Split ``tag_bytes`` into six-byte pairs, in stored order."""
    return split_bytes(tag_bytes, PAIR_BYTES)


def tag_pairs_to_hex(pairs: Column) -> Column:
    """Sort tag pairs in unsigned byte order and concatenate them as upper-case hex."""
    return F.array_join(F.sort_array(F.transform(pairs, F.hex)), "")


def has_whole_pairs(row_key: Column) -> Column:
    """Check whether the row key is a full prefix followed by zero or more complete tag pairs."""
    tags_length = F.length(row_key) - KEY_PREFIX_BYTES
    return (tags_length >= 0) & (tags_length % PAIR_BYTES == 0)


def has_distinct_keys(tag_bytes: Column) -> Column:
    """Check whether all tag key UIDs are unique."""
    keys = split_bytes(tag_bytes, UID_BYTES, PAIR_BYTES)
    return F.size(F.array_distinct(keys)) * PAIR_BYTES == F.length(tag_bytes)


def has_ascending_keys(row_key: Column) -> Column:
    """Check whether the row key has at most eight tag pairs, with strictly ascending tag keys.

    Assumes complete pairs. Stores write row keys in this valid, canonical form, and this fast
    path detects it without the cost of splitting the key into an array.
    """
    length = F.length(row_key)
    max_length = KEY_PREFIX_BYTES + _MAX_FAST_PATH_PAIRS * PAIR_BYTES
    ascending = length <= max_length
    for offset in range(max_length - PAIR_BYTES, KEY_PREFIX_BYTES, -PAIR_BYTES):
        prev_key, key = (
            F.substring(row_key, start + 1, UID_BYTES)
            for start in (offset - PAIR_BYTES, offset)
        )
        ascending = (length <= offset) | ((prev_key < key) & ascending)
    return ascending


def has_qualifier_width(qualifier: Column) -> Column:
    """Check whether the qualifier is two or four bytes long; false for null."""
    return qualifier.isNotNull() & F.length(qualifier).isin(2, 4)


def has_value_width(value: Column) -> Column:
    """Check whether the value is one or four bytes long; false for null."""
    return value.isNotNull() & F.length(value).isin(1, 4)


def is_finite_value(value: Column) -> Column:
    """Check whether the bytes represent a finite number, without decoding them."""
    plus_infinity = b"\x7f\x80"
    minus_zero = b"\x80"
    minus_infinity = b"\xff\x80"
    is_finite_float = (value < plus_infinity) | (
        (value >= minus_zero) & (value < minus_infinity)
    )
    return (F.length(value) == 1) | ((F.length(value) == 4) & is_finite_float)


def short_offset_seconds(qualifier: Column) -> Column:
    """Decode the offset in seconds from a two-byte qualifier."""
    return F.shiftright(decode_unsigned(qualifier, 2), 4)


def long_offset_millis(qualifier: Column) -> Column:
    """Decode the offset in milliseconds from a four-byte qualifier."""
    return F.shiftright(decode_unsigned(qualifier, 4), 6).bitwiseAND(MAX_OFFSET_MS)


def offset_millis(qualifier: Column) -> Column:
    """Decode the offset in milliseconds from a qualifier of either width."""
    return F.coalesce(
        short_offset_seconds(qualifier) * 1000, long_offset_millis(qualifier)
    )


def high_flags(qualifier: Column) -> Column:
    """Extract the flag bits before the offset, which only four-byte qualifiers have."""
    return F.shiftright(decode_unsigned(qualifier, 4), 28).cast("int")


def low_flags(qualifier: Column) -> Column:
    """Extract the flag bits after the offset."""
    short_flags = decode_unsigned(qualifier, 2).bitwiseAND(0xF)
    long_flags = decode_unsigned(qualifier, 4).bitwiseAND(0x3F)
    return F.coalesce(short_flags, long_flags).cast("int")


def decode_timestamp(row_key: Column, qualifier: Column) -> Column:
    """Return the row's base time plus the qualifier's offset as a timestamp."""
    return F.timestamp_millis(base_seconds(row_key) * 1000 + offset_millis(qualifier))


def byte_value(value: Column) -> Column:
    """Decode a one-byte value (0 to 255) as a double."""
    return decode_unsigned(value, 1).cast("double")


def float_value(value: Column) -> Column:
    """Decode a float32 value as a double, without loss of precision.

    Spark cannot cast bytes to a float, so the number is reconstructed from its bit fields.
    Subnormals, negative zero, infinities and NaN are all preserved.
    """
    bits = decode_unsigned(value, 4)
    sign = 1.0 - 2.0 * F.shiftright(bits, 31)
    exponent = F.shiftright(bits, 23).bitwiseAND(0xFF)
    fraction = bits.bitwiseAND(0x7FFFFF).cast("double")
    significand = (
        F.when(exponent == 0, fraction)
        .when(exponent < 0xFF, fraction + (1 << 23))
        .when(fraction == 0, math.inf)
        .otherwise(math.nan)
    )
    return sign * significand * F.pow(2.0, F.greatest(exponent, F.lit(1)) - 150)


def point_value(value: Column) -> Column:
    """Decode a value as a float32 or a one-byte integer, based only on its width."""
    return F.coalesce(float_value(value), byte_value(value))
