"""Pre-filter rows against a large key set with a Bloom filter, without shuffling the rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.settings import BROADCAST_BYTES
from windrow.sources.scratch import checkpoint

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4

# Memory footprint of one 64-bit word in a broadcast table.
_WORD_BYTES = 64


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` and rows that definitely do not.

    ``keys`` must have a subset of the columns of ``df``, with the same types. Matching is
    null-safe. The keys are broadcast as a Bloom filter capped at the broadcast limit, so exceeding
    its capacity only raises the false positive rate.
    """
    n_words = max(
        1, min(keys.count() // _KEYS_PER_WORD, BROADCAST_BYTES.of(df) // _WORD_BYTES)
    )
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(
        F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY), F.lit(n_words)
    ).alias("_word")
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = checkpoint(
        keys.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    )
    probed = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word", "left")
    may_match = F.col("_bits").bitwiseOR(mask).eqNullSafe(F.zeroifnull("_bits"))
    return probed.where(may_match).select(*df.columns), probed.where(~may_match).select(
        *df.columns
    )
