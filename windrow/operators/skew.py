"""Detect hot keys and join skewed data without overloading individual tasks."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.settings import GROUP_ROWS, HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from windrow.sources.scratch import checkpoint
from windrow.sources.sizes import fits_broadcast
from windrow.sources.tasks import repartition_by_row_count

# A key is hot when it alone would fill more than a quarter of an average shuffle partition.
_SHARES_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """A table's hot key hashes, the number of splits its largest key needs, and its row count."""

    hashes: tuple[int, ...]
    ways: int
    table_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def overflows(self) -> bool:
        """Whether the largest key alone exceeds an average shuffle partition."""
        return self.ways > _SHARES_PER_PARTITION

    def match(self, keys: Sequence[Column | str]) -> Column:
        """Test whether a row's key is hot. A hash collision only causes an unnecessary split."""
        return F.xxhash64(*keys).isin(*self.hashes) if self else F.lit(False)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find hot keys by row count. At most four keys per shuffle partition can be hot."""
    return _select_hot_keys(
        rows.groupBy(F.xxhash64(*keys).alias("key")).agg(F.count("*").alias("n"))
    )


def find_hot_keys_from_counts(sizes: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find hot keys from a table with a precomputed row count ``n`` per key."""
    return _select_hot_keys(sizes.select(F.xxhash64(*keys).alias("key"), "n"))


def _select_hot_keys(counts: DataFrame) -> HotKeys:
    max_hot_keys = _SHARES_PER_PARTITION * SHUFFLE_PARTITIONS.of(counts)
    largest = counts.orderBy(F.desc("n")).limit(max_hot_keys)
    total = counts.agg(F.lit(None).alias("key"), F.sum("n").alias("n"))
    sizes = dict(largest.union(total).collect())
    table_rows = sizes.pop(None) or 0
    threshold = max(HOT_KEY_ROWS.of(counts), table_rows / max_hot_keys)
    hot_counts = {key: n for key, n in sizes.items() if n > threshold}
    n_splits = math.ceil(max(hot_counts.values()) / threshold) if hot_counts else 1
    return HotKeys(tuple(sorted(hot_counts)), n_splits, table_rows)


def apply_partitioned_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with a single shuffle. Each of its groups must lie within one key.

    Rows are co-located by ``keys``, which keeps the shuffle compact. Hot keys skip this and rely on
    the shuffles in ``transform``, which combine duplicates map-side and distribute the rest.
    """
    is_hot = hot.match(keys)
    non_hot_result = transform(
        repartition_by_row_count(rows.where(~is_hot), keys, hot.table_rows)
    )
    return (
        non_hot_result.unionByName(transform(rows.where(is_hot)))
        if hot
        else non_hot_result
    )


def find_large_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys and row count ``n`` of the groups that are too large to fit in memory."""
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    return checkpoint(sizes.where(F.col("n") > GROUP_ROWS.of(rows)))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    fits: bool | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join large, possibly skewed ``rows`` to a smaller ``table`` that also grows with the data.

    The table is broadcast if its measured size allows; pass ``fits`` if that is already known.
    Otherwise both sides are shuffled, with the rows of each hot key salted across several tasks.
    Measuring evaluates the table, so checkpoint it if it is expensive to compute. ``how`` must be
    ``inner`` or a left join type. Pass ``sizes``, the row count ``n`` per key, to avoid an extra
    counting pass over ``rows``.
    """
    if fits_broadcast(table) if fits is None else fits:
        return rows.join(F.broadcast(table), list(on), how)
    hot = (
        find_hot_keys(rows, on)
        if sizes is None
        else find_hot_keys_from_counts(sizes, on)
    )
    if not hot:
        return rows.join(table.hint("merge"), list(on), how)
    # Hashing the partition ID spreads even exact duplicates and is stable across task retries.
    hashable_columns = [
        rows[i] for i, (_, dtype) in enumerate(rows.dtypes) if "map<" not in dtype
    ]
    row_hash = F.hash(F.spark_partition_id(), *hashable_columns)
    salt = F.when(hot.match(on), F.pmod(row_hash, F.lit(hot.ways))).otherwise(0)
    table_keys = [F.col(key).cast(rows.schema[key].dataType) for key in on]
    max_salt = F.when(hot.match(table_keys), hot.ways - 1).otherwise(0)
    salted_table = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    ).hint("merge")
    return (
        rows.withColumn("_salt", salt)
        .join(salted_table, [*on, "_salt"], how)
        .drop("_salt")
    )
