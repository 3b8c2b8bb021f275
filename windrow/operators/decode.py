"""Decode binary cells into named, typed points, and report the cells that fail to decode."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.errors import UndecodableCellError
from windrow.functions import layout
from windrow.functions.clock import timestamp_literal, utc_day
from windrow.operators.cells import (
    cell_series,
    cell_time,
    cell_value,
    filter_data_cells,
    has_finite_value,
    has_valid_widths,
)
from windrow.operators.dictionary import BAD_KEY, Dictionary
from windrow.operators.skew import HotKeys, find_hot_keys_from_counts, lookup_join
from windrow.sources.exports import POINT_PARTITION_COLUMNS, metric_dir
from windrow.sources.schemas import CELLS
from windrow.sources.scratch import checkpoint
from windrow.sources.sizes import fits_broadcast
from windrow.sources.tasks import repartition_by_row_count


def decode_cell_fields(cells: DataFrame) -> DataFrame:
    """Decode each data cell's base time, offset, flags and value on a best-effort basis."""
    qualifier = F.col("qualifier")
    return filter_data_cells(cells).select(
        "row_key",
        "qualifier",
        layout.base_seconds(F.col("row_key")).alias("base_s"),
        layout.offset_millis(qualifier).alias("offset_ms"),
        layout.high_flags(qualifier).alias("high_flags"),
        layout.low_flags(qualifier).alias("low_flags"),
        cell_value().alias("value"),
    )


def decode_raw_points(cells: DataFrame) -> DataFrame:
    """Decode data cells with valid widths to ``series_id, ts, value``, keeping extra columns."""
    valid_cells = filter_data_cells(cells).where(has_valid_widths())
    return valid_cells.select(
        cell_series(),
        # ts is never null here. Making it non-nullable stops joins re-decoding it for a null check.
        F.coalesce(cell_time(), timestamp_literal(0)).alias("ts"),
        cell_value().alias("value"),
        *(name for name in cells.columns if name not in CELLS.columns),
    )


def filter_well_formed_series(summaries: DataFrame) -> DataFrame:
    """Checkpoint per-series summaries and keep those whose ``series_id`` has no duplicate tag key.

    The predicate is materialized as a column. Spark would push a plain filter below the aggregate
    and across later joins, evaluating it for every cell.
    """
    is_well_formed = layout.has_distinct_keys(
        layout.series_tag_bytes(F.col("series_id"))
    )
    return (
        checkpoint(summaries.withColumn("sound", is_well_formed))
        .where("sound")
        .drop("sound")
    )


class DecodedCells:
    """A cell table split into points and rejects; every data cell is in exactly one of them.

    A first pass reads only the row keys to resolve names and count cells for each distinct series.
    A single lookup join then attaches the names, using those counts to detect hot series. If
    ``keep``, a predicate on ``metric`` or ``tags``, is given, only matching series produce points.
    """

    def __init__(
        self, cells: DataFrame, dictionary: Dictionary, keep: Column | None = None
    ):
        self._cells = filter_data_cells(cells)
        valid_key_cells = self._cells.where(layout.has_whole_pairs(F.col("row_key")))
        cell_counts = valid_key_cells.groupBy(cell_series()).agg(
            F.count("*").alias("n")
        )
        self._series = checkpoint(dictionary.name_series(cell_counts))
        self._keep = F.isnull("fault") if keep is None else F.isnull("fault") & keep

    def points(self, *labels: Column | str, finite: bool = False) -> DataFrame:
        """Return the points, including duplicates, with extra cell columns such as ``written_at``.

        ``labels`` are computed once per series from ``metric``, ``tags`` and ``series_key``,
        and default to those three columns. ``finite`` excludes NaN and infinite values.
        """
        return self._points_of(self._series.where(self._keep), labels, finite)

    def reduce_series(self, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``aggregate`` to the finite points.

        Its grouping keys must include ``metric`` and ``series_key``. Points are partitioned by
        series, so ``aggregate`` needs no shuffle of its own and the repeated names take little
        space. Hot series skip this step and rely on ``aggregate`` to combine and distribute them.
        """
        keys = ("metric", "series_key")
        series = self._series.where(self._keep)
        hot_keys = find_hot_keys_from_counts(
            series.groupBy(*keys).agg(F.sum("n").alias("n")), keys
        )
        regular_points = self._points_of(
            series.where(~hot_keys.match(keys)), keys, finite=True
        )
        aggregated = aggregate(
            repartition_by_row_count(regular_points, keys, hot_keys.table_rows)
        )
        if not hot_keys:
            return aggregated
        hot_points = self._points_of(
            series.where(hot_keys.match(keys)), keys, finite=True
        )
        return aggregated.unionByName(aggregate(hot_points))

    def _points_of(
        self, resolved_series: DataFrame, labels: Sequence[Column | str], finite: bool
    ) -> DataFrame:
        series = resolved_series.select(
            "series_id", *(labels or ("metric", "tags", "series_key"))
        )
        points = decode_raw_points(
            self._cells.where(has_finite_value()) if finite else self._cells
        )
        joined = lookup_join(points, series, ["series_id"], sizes=self._series)
        return joined.select(*series.columns[1:], *points.columns[1:])

    def partitioned_points(self) -> DataFrame:
        """Return the points with ``POINT_PARTITION_COLUMNS`` added, rebalanced by those columns.

        If the names can be broadcast, they are joined after the shuffle, so that only series ids,
        timestamps and values are shuffled.
        """
        labels = (
            "metric",
            "tags",
            "series_key",
            metric_dir(F.col("metric")).alias("metric_dir"),
        )
        series = self._series.where(self._keep).select("series_id", *labels)
        points = decode_raw_points(self._cells).withColumn("utc_day", utc_day("ts"))
        join_names = partial(
            lookup_join, table=series, on=["series_id"], sizes=self._series
        )
        if fits_broadcast(series):
            with_metric_uid = points.withColumn(
                "metric_uid", F.substring("series_id", 1, layout.UID_BYTES)
            )
            joined = join_names(
                with_metric_uid.hint("rebalance", "metric_uid", "utc_day"), fits=True
            )
        else:
            joined = join_names(points, fits=False).hint(
                "rebalance", *POINT_PARTITION_COLUMNS
            )
        return joined.select(*series.columns[1:], *points.columns[1:])

    def cells_with_points(
        self, select_cells: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the selected cells with ``metric, series_key, ts`` and a decoded ``value``.

        All four are null for a rejected cell. ``select_cells`` receives the cells with their
        ``series_id`` and groups within it, so the selection and the name lookup share one shuffle,
        which happens before the names are attached.
        """
        series_names = self._series.where(self._keep).select(
            "series_id", "metric", "series_key"
        )
        hot_keys = self.hot_series()
        cells = self._cells.select(cell_series(), "*")
        is_hot = hot_keys.match(["series_id"])
        repartitioned = repartition_by_row_count(
            cells.where(~is_hot), ["series_id"], hot_keys.table_rows
        )
        joined = select_cells(repartitioned).join(
            series_names.hint("merge"), "series_id", "left"
        )
        if hot_keys:
            hot_names = F.broadcast(series_names.where(is_hot))
            joined = joined.unionByName(
                select_cells(cells.where(is_hot)).join(hot_names, "series_id", "left")
            )
        is_point = F.isnotnull("metric") & has_valid_widths()
        masked_columns = {
            name: F.when(is_point, F.col(name)) for name in joined.columns
        }
        decoded_columns = {
            "metric": masked_columns["metric"],
            "series_key": masked_columns["series_key"],
            "ts": layout.decode_timestamp(
                F.col("row_key"), masked_columns["qualifier"]
            ),
            "value": layout.point_value(masked_columns["value"]),
        }
        return joined.withColumns(decoded_columns).drop("series_id")

    def hot_series(self) -> HotKeys:
        """Return the series with enough cells to cause data skew."""
        return find_hot_keys_from_counts(self._series, ["series_id"])

    def rejects(self) -> DataFrame:
        """Return the undecodable data cells, bytes intact, with the first matching ``reason``."""
        row_key, fault = F.col("row_key"), F.col("fault")
        is_bad_key = (
            row_key.isNull() | ~layout.has_whole_pairs(row_key) | (fault == BAD_KEY)
        )
        reason = (
            F.when(is_bad_key, BAD_KEY)
            .when(~layout.has_qualifier_width(F.col("qualifier")), "bad_qualifier")
            .when(~layout.has_value_width(F.col("value")), "bad_value")
            .otherwise(fault)
        )
        invalid_series = self._series.where(fault.isNotNull()).select(
            "series_id", "fault"
        )
        cells = self._cells.select("*", cell_series())
        return (
            lookup_join(
                cells, invalid_series, ["series_id"], "left", sizes=self._series
            )
            .select(*self._cells.columns, reason.alias("reason"))
            .where(F.col("reason").isNotNull())
        )

    def require_clean(self) -> None:
        """Raise ``UndecodableCellError`` if any cell is rejected."""
        first_reject = (
            self.rejects()
            .select(F.hex("row_key"), F.hex("qualifier"), "reason")
            .first()
        )
        if first_reject:
            raise UndecodableCellError("row {}, qualifier {}: {}".format(*first_reject))
