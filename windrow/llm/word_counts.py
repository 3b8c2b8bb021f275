"""Exact word counts for a corpus whose vocabulary may not fit on a single machine."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.llm.ragged import slice_batches
from windrow.sources.scratch import checkpoint_to_parquet

# Counts are binned on a log2 scale, which limits the histogram to a few hundred bins.
_BINS_PER_DOUBLING = 4
_ENTRY_OVERHEAD_BYTES = 12
_SLICE_BYTES = 14 << 20


@dataclass(frozen=True)
class WordCounts:
    """Corpus word counts. ``table`` holds each ``word``, its count ``n`` and a ``frequent`` flag.

    The set of frequent words is sized to fit in a broadcast. Looking them up map-side removes the
    hot keys, and most of the rows, from the join on the remaining words.
    """

    table: DataFrame
    n_texts: int
    n_words: int
    n_distinct: int

    @cached_property
    def frequent(self) -> pa.Table:
        """``word`` and ``n`` for the frequent words, collected as an Arrow table."""
        return self.table.where("frequent").drop("frequent").toArrow().combine_chunks()

    def rare(self) -> DataFrame:
        """Return ``word`` and ``n`` for the words not flagged as frequent."""
        return self.table.where(~F.col("frequent")).drop("frequent")


def count_words(texts: DataFrame, max_broadcast_bytes: int) -> WordCounts:
    """Count the ASCII-lowercased words in the ``text`` column, which must not contain nulls."""
    partial_df = texts.select("text").mapInArrow(_count_batches, "word string, n long")
    counts = checkpoint_to_parquet(
        partial_df.groupBy("word").agg(F.sum("n").alias("n"))
    )
    level = F.floor(_BINS_PER_DOUBLING * F.log2("n"))
    histogram = counts.groupBy(level.alias("level")).agg(
        F.sum(F.octet_length("word") + _ENTRY_OVERHEAD_BYTES).alias("size"),
        F.sum("n").alias("words"),
        F.count("*").alias("distinct"),
    )
    bins = sorted(histogram.collect(), reverse=True)
    total_bytes, frequent_levels = 0, []
    for row in bins:
        total_bytes += row.size
        if total_bytes <= max_broadcast_bytes:
            frequent_levels.append(row.level)
    return WordCounts(
        counts.withColumn("frequent", level.isin(*frequent_levels)),
        texts.count(),
        sum(row.words for row in bins),
        sum(row.distinct for row in bins),
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, limit=_SLICE_BYTES):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"])).flatten()
        words, counts = pc.value_counts(tokens).flatten()
        yield pa.record_batch({"word": words, "n": counts}).filter(
            pc.not_equal(words, "")
        )
