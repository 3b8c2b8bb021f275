"""Bloom filters and filter cascades as column expressions.

See Larisch et al., "CRLite: A Scalable System for Pushing All TLS Revocations to All Browsers"
(2017). Spark aggregates the bit array, which is then embedded in the query plan as a literal.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.sources.scratch import checkpoint

# Each level is sized for one false positive per this many inserted keys, so levels shrink quickly.
_SHRINK_FACTOR = 8


@dataclass(frozen=True)
class BloomFilter:
    """A bit array in 64-bit words, in which each key sets ``n_hashes`` bits."""

    words: tuple[int, ...]
    n_hashes: int
    seed: int

    @classmethod
    def build(
        cls, keys: DataFrame, n_keys: int, n_non_members: int, seed: int
    ) -> "BloomFilter":
        """Build a filter on column ``key``, sized for lookups of ``n_non_members`` absent keys."""
        n_hashes, n_words = _filter_dimensions(n_keys, n_non_members)
        positions = _bit_positions(F.col("key"), n_hashes, n_words, seed)
        bits = keys.select(F.explode(F.array(*positions)).alias("position"))
        word = F.bit_or(F.expr("shiftleft(1L, int(position % 64))"))
        words_by_index = dict(
            bits.groupBy(F.shiftright("position", 6)).agg(word).collect()
        )
        return cls(
            tuple(words_by_index.get(index, 0) for index in range(n_words)),
            n_hashes,
            seed,
        )

    def might_contain(self, key: Column) -> Column:
        """Test membership, with possible false positives but no false negatives."""
        # One string reaches the JVM in one call, and Catalyst folds it into an array constant.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<long>")
        all_bits_set = F.lit(True)
        for position in _bit_positions(key, self.n_hashes, len(self.words), self.seed):
            word = F.get(words, F.shiftright(position, 6).cast("int"))
            all_bits_set &= F.getbit(word, (position % 64).cast("int")) == 1
        return all_bits_set


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade that tests membership exactly for every key of a known universe.

    The first level holds the members, the second the non-members that pass the first, the third
    the members that pass the second, and so on until no false positives remain.
    """

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, n_universe: int
    ) -> "BloomCascade":
        """Build a cascade from two DataFrames with a non-null ``key`` column.

        Keys may be duplicated and may appear in both inputs. ``n_universe`` is the estimated
        distinct key count of ``universe``, which is scanned once.
        """
        included = checkpoint(members.select("key").distinct())
        excluded = universe.select("key")
        n_excluded = n_universe
        levels: list[BloomFilter] = []
        while n_included := included.count():
            level = BloomFilter.build(
                included, n_included, n_excluded, seed=len(levels)
            )
            positives = excluded.where(level.might_contain(F.col("key")))
            false_positives = (
                positives if levels else _subtract_keys(positives, included)
            )
            included, excluded, n_excluded = (
                checkpoint(false_positives),
                included,
                n_included,
            )
            levels.append(level)
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership. Exact for keys in the universe; others may be false positives."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member


def estimate_cascade_bytes(n_members: int, n_universe: int) -> int:
    """Conservatively estimate a cascade's size, which is logarithmic in the universe size."""
    _, n_words = _filter_dimensions(max(n_members, 1), n_universe)
    return 2 * 8 * n_words


def _filter_dimensions(n_keys: int, n_non_members: int) -> tuple[int, int]:
    n_hashes = math.ceil(math.log2(max(2, _SHRINK_FACTOR * n_non_members / n_keys)))
    return n_hashes, math.ceil(n_keys * n_hashes / math.log(2) / 64)


def _bit_positions(key: Column, n_hashes: int, n_words: int, seed: int) -> list[Column]:
    hashes = (
        F.xxhash64(F.lit(seed), F.lit(hash_index), key)
        for hash_index in range(n_hashes)
    )
    return [F.pmod(value, F.lit(64 * n_words)) for value in hashes]


def _subtract_keys(keys: DataFrame, to_remove: DataFrame) -> DataFrame:
    """Compute a set difference by aggregation, so hot keys are combined before the shuffle."""
    flagged = keys.withColumn("wanted", F.lit(True)).union(
        to_remove.select("key", F.lit(False))
    )
    aggregated = flagged.groupBy("key").agg(F.every("wanted").alias("wanted"))
    return aggregated.where("wanted").select("key")
