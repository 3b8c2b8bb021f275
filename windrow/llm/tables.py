"""Corpus table schemas and column expressions shared across operators."""

import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.sources.schemas import TableSchema

DOCUMENTS = TableSchema("documents", {"doc_id": "bigint", "text": "string"})
LABELS = TableSchema("labels", {"doc_id": "bigint", "toxic": "int"})
BENCHMARK = TableSchema("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = TableSchema("pages", {"page_id": "bigint", "url": "string", "html": "string"})


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[str]], *names: str
) -> DataFrame:
    """Create a small DataFrame from string literals in the query plan, avoiding Python workers."""
    literal = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(F.inline(literal)).toDF(*names)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # ``lower`` is much faster, but also changes non-ASCII letters, so use it only on ASCII text.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text."""
    return F.unhex(F.sha2(text, 256))


def in_fold(n_folds: int, fold: int, key: str = "doc_id") -> Column:
    """Check if the key string's CRC-32 modulo ``n_folds`` equals ``fold``. False for null keys."""
    return (F.crc32(F.col(key).cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def nest_input_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns`` and nest the input row in a ``row`` struct to avoid name collisions."""
    aliased = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def unnest_input_row(df: DataFrame) -> DataFrame:
    """Restore the input columns nested by ``nest_input_row``."""
    return df.select("row.*")
