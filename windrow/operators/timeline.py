"""Time-ordered window operations over series of any size.

A window partitioned by series sends a dense series to a single task. A timeline instead splits
hot series into one-minute blocks, subdivides any minute that is still hot, and runs the window
within each block. State from earlier blocks is carried over through a summary with one row per
block, which stays small because the time range bounds the number of blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from windrow.functions.clock import MICROS_PER_MINUTE, MICROS_PER_SECOND, floor_to
from windrow.operators.points import SERIES_KEYS
from windrow.operators.skew import HotKeys, find_hot_keys
from windrow.sources.scratch import checkpoint
from windrow.sources.tasks import repartition_by_row_count

_BURST_BLOCK = MICROS_PER_SECOND // 50

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class Timeline:
    """Rows with a ``ts``, partitioned into blocks. Null keys carry no state between blocks.

    ``rows`` gains three columns: ``hot`` (the key is split), ``span`` and ``block`` (the starts
    of the row's span and block in epoch microseconds). All spans of a key are split identically.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    has_hot: bool
    has_spans: bool
    ties: tuple[str, ...]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        span: int | None = None,
        ties: Sequence[str] = (),
    ) -> "Timeline":
        """Split every key at multiples of ``span`` microseconds, if given, and subdivide hot keys.

        ``ties`` names the tiebreaker columns for rows with the same key and timestamp.
        """
        rows = checkpoint(rows)
        return cls._cut(rows, keys, find_hot_keys(rows, keys), span, ties)

    @classmethod
    def of_series(
        cls,
        points: DataFrame,
        span: int | None = None,
        hot: HotKeys | None = None,
        allow_repeats: bool = False,
    ) -> "Timeline":
        """Build a timeline keyed by series from a scan of finite points, without checkpointing.

        Points are deduplicated per timestamp, keeping the greatest ``value``. This reuses the
        shuffle into blocks, unless a series exceeds a whole partition: its rows may be duplicates,
        which splitting by time cannot separate. Pass ``hot`` if the hot series are already known.
        ``allow_repeats`` lets duplicates remain, which saves each task a hash table of its rows.
        """
        hot = find_hot_keys(points, SERIES_KEYS) if hot is None else hot
        timeline = cls._cut(points, SERIES_KEYS, hot, span, ())
        repartitioned = repartition_by_row_count(
            timeline.rows, timeline.block_keys if hot else SERIES_KEYS, hot.table_rows
        )
        if allow_repeats and not hot.overflows:
            return replace(timeline, rows=repartitioned)
        rows = timeline.rows if hot.overflows else repartitioned
        group_keys = [name for name in rows.columns if name != "value"]
        return replace(
            timeline, rows=rows.groupBy(*group_keys).agg(F.max("value").alias("value"))
        )

    @classmethod
    def _cut(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        hot: HotKeys,
        span: int | None,
        ties: Sequence[str],
    ) -> "Timeline":
        start = floor_to(F.unix_micros("ts"), span) if span else F.lit(0)
        elapsed = F.unix_micros("ts") - start
        offset = F.when(
            hot.match(keys), floor_to(elapsed, MICROS_PER_MINUTE)
        ).otherwise(0)
        if hot.overflows:
            bursts = find_hot_keys(rows.withColumn("offset", offset), [*keys, "offset"])
            in_burst = hot.match(keys) & bursts.match([*keys, offset])
            offset = F.when(in_burst, floor_to(elapsed, _BURST_BLOCK)).otherwise(offset)
        with_blocks = rows.withColumns(
            {"hot": hot.match(keys), "span": start, "block": start + offset}
        )
        return cls(with_blocks, tuple(keys), bool(hot), bool(span), tuple(ties))

    @property
    def block_keys(self) -> list[str]:
        """The columns that identify a block."""
        return [*self.keys, "block"]

    @property
    def so_far(self) -> WindowSpec:
        """The cumulative window from the start of the block through the current row."""
        return self._in_block.rowsBetween(*_CUMULATIVE_FRAME)

    @property
    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(*self.block_keys).orderBy("ts", *self.ties)

    def where(self, condition: Column) -> "Timeline":
        """Filter the rows without changing their block assignments."""
        return replace(self, rows=self.rows.where(condition))

    def with_previous(self) -> "Timeline":
        """Add ``previous_ts`` and ``previous_value``, both null on a key's first reading."""
        return self.earlier(previous_ts=F.col("ts"), previous_value=F.col("value"))

    def earlier(self, **exprs: Column) -> "Timeline":
        """Add each expression's last non-null value among the key's strictly earlier rows."""
        preceding_rows = self._in_block.rowsBetween(*_PRECEDING_FRAME)
        rows = self.rows.withColumns(
            {
                name: F.last(expr, ignorenulls=True).over(preceding_rows)
                for name, expr in exprs.items()
            }
        )
        if not (self.has_hot or self.has_spans):
            return replace(self, rows=rows)
        sort_key = F.struct("ts", *self.ties) if self.ties else F.col("ts")
        last_values = {
            name: F.max_by(expr, F.when(expr.isNotNull(), sort_key))
            for name, expr in exprs.items()
        }
        preceding_blocks = (
            Window.partitionBy(*self.keys)
            .orderBy("block")
            .rowsBetween(*_PRECEDING_FRAME)
        )
        carry_fields = (
            F.last(value, True).over(preceding_blocks).alias(name)
            for name, value in last_values.items()
        )
        split_rows = self.rows if self.has_spans else self.rows.where("hot")
        carry = split_rows.groupBy(*self.block_keys).agg(
            F.struct(*carry_fields).alias("carry")
        )
        filled = {name: F.coalesce(name, f"carry.{name}") for name in exprs}
        return self._with_carry(rows, carry, filled)

    def running_sums(self, **terms: Column) -> "Timeline":
        """Add each term's running sum from the start of the span through the current row."""
        rows = self.rows.withColumns(
            {name: F.sum(term).over(self.so_far) for name, term in terms.items()}
        )
        if not self.has_hot:
            return replace(self, rows=rows)
        preceding_blocks = (
            Window.partitionBy(*self.keys, "span")
            .orderBy("block")
            .rowsBetween(*_PRECEDING_FRAME)
        )
        carry_fields = (
            F.sum(F.sum(term)).over(preceding_blocks).alias(name)
            for name, term in terms.items()
        )
        blocks = self.rows.where("hot").groupBy(*self.block_keys, "span")
        carry = blocks.agg(F.struct(*carry_fields).alias("carry")).drop("span")
        totals = {
            name: F.col(name) + F.coalesce(f"carry.{name}", F.lit(0)) for name in terms
        }
        return self._with_carry(rows, carry, totals)

    def _with_carry(
        self, rows: DataFrame, carry: DataFrame, columns: dict[str, Column]
    ) -> "Timeline":
        joined = rows.join(carry.hint("merge"), self.block_keys, "left")
        return replace(self, rows=joined.withColumns(columns).drop("carry"))
