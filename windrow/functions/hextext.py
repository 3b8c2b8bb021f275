r"""Hex encoding of binary data: plain upper-case hex for reports, ``\xNN`` escapes for dumps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEX_ESCAPE_PREFIX = r"\x"


def binary_columns_to_hex(table: DataFrame) -> DataFrame:
    """Convert every binary column to upper-case hex and rename it to ``<name>_hex``."""
    binary_columns = [name for name, dtype in table.dtypes if dtype == "binary"]
    hex_df = table.withColumns({name: F.hex(name) for name in binary_columns})
    return hex_df.withColumnsRenamed({name: f"{name}_hex" for name in binary_columns})


def to_escaped(raw: Column) -> Column:
    r"""Format bytes as hex escapes such as ``\x00\xab``; empty input becomes ``\x``."""
    escaped = F.regexp_replace(F.lower(F.hex(raw)), "..", r"\\x$0")
    return F.when(F.length(raw) == 0, HEX_ESCAPE_PREFIX).otherwise(escaped)


def from_escaped(text: Column) -> Column:
    """Parse plain or escaped hex into bytes; null for invalid hex or an odd digit count."""
    digits = F.replace(text, F.lit(HEX_ESCAPE_PREFIX), F.lit(""))
    return F.when(F.octet_length(digits) % 2 == 0, F.unhex(digits))
