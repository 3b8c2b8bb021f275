"""Entry point for querying a binary store: a cell table and its UID dictionary."""

import os
import warnings
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.errors import (
    UnknownMetricError,
    UnknownTagError,
    UnknownTagWarning,
    check_choice,
)
from windrow.functions.clock import hour_start
from windrow.functions.specs import WILDCARD, KEY_VALUE_SEPARATOR
from windrow.operators.aligning import align
from windrow.operators.answers import execute_requests
from windrow.operators.cells import (
    CELL_KEY_COLUMNS,
    cell_series,
    filter_data_cells,
    has_pairs,
    has_point_in,
    in_key_range,
    is_well_formed,
    push_down_key_ranges,
    explode_wide_rows,
)
from windrow.operators.decode import DecodedCells, decode_raw_points
from windrow.operators.dictionary import (
    BAD_KEY,
    METRICS,
    TAG_KEYS,
    TAG_VALUES,
    Dictionary,
)
from windrow.operators.points import SERIES_KEYS, to_epoch_values, last_written
from windrow.operators.requests import RequestTable
from windrow.operators.skew import lookup_join
from windrow.operators.upkeep import drop_tombstones
from windrow.request import Bound, Request, Tags, parse_tag_spec
from windrow.sources.inputs import read_table
from windrow.sources.outputs import read_published
from windrow.sources.schemas import CELLS, TIMED_CELLS, UID_CELLS, WIDE_ROWS
from windrow.sources.scratch import checkpoint


class Store:
    """Query interface for a cell table and its dictionary, loaded from any Spark source.

    A tag filter whose key or value is not in the dictionary is ignored, which broadens the result.
    ``unknown_tags`` controls whether to ``"warn"`` or ``"fail"`` in that case.
    """

    def __init__(
        self, cells: DataFrame, uid_cells: DataFrame, unknown_tags: str = "warn"
    ):
        check_choice("unknown_tags", unknown_tags, "warn", "fail")
        self.cells = filter_data_cells(cells)
        self.dictionary = Dictionary(uid_cells)
        self._unknown_tags = unknown_tags
        self._spark = cells.sparkSession

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        unknown_tags: str = "warn",
        file_format: str = "parquet",
    ) -> "Store":
        """Open ``cells.<format>`` and ``uid_cells.<format>`` in ``data_dir``."""
        tables = (
            read_table(spark, data_dir, schema, file_format)
            for schema in (CELLS, UID_CELLS)
        )
        return cls(*tables, unknown_tags)

    @classmethod
    def open_published(
        cls, cells_dir: str, uid_cells: DataFrame, unknown_tags: str = "warn"
    ) -> "Store":
        """Open the ``cells`` directory published by a consolidation, import or edit merge job."""
        cells = read_published(uid_cells.sparkSession, cells_dir)
        return cls(drop_tombstones(cells), uid_cells, unknown_tags)

    def query(
        self,
        metric: str,
        tags: Tags = WILDCARD,
        start: Bound = WILDCARD,
        end: Bound = WILDCARD,
        *,
        match: str = "all",
        tz: str = "UTC",
    ) -> DataFrame:
        """Return one metric's points as ``metric, tags, series_key, ts, value``; see ``Request``.

        ``tags`` and ``series_key`` are null for a series with an unresolved tag UID.
        """
        [predicate] = self._conditions([Request(metric, tags, start, end, match, tz)])
        points = self._named_points(self.cells.where(predicate))
        return points.select(
            F.lit(metric).alias("metric"), "tags", "series_key", "ts", "value"
        )

    def query_with_archive(self, request: Request, wide_rows: DataFrame) -> DataFrame:
        """Return ``source, series_key, ts, value`` from both live cells and archived wide rows.

        A live cell, even a malformed one, overrides archived entries with the same cell key. The
        request filters only on cell keys, so it is applied to both tables before the join.
        """
        [predicate] = self._conditions([request])
        live_cells = self.cells.where(predicate).select(*CELLS.columns)
        live_keys = live_cells.select(*CELL_KEY_COLUMNS).distinct()
        archived_cells = lookup_join(
            explode_wide_rows(wide_rows).where(predicate),
            live_keys,
            CELL_KEY_COLUMNS,
            "left_anti",
        )
        cells = live_cells.withColumn("source", F.lit(CELLS.name)).unionByName(
            archived_cells.withColumn("source", F.lit(WIDE_ROWS.name))
        )
        return self._named_points(cells).select("source", "series_key", "ts", "value")

    def values(self, request: Request) -> DataFrame:
        """Return the requested points as ``epoch_s, value``, using a single scan and no joins."""
        return self._values([request])[0]

    def align(self, requests: Mapping[str, Request]) -> DataFrame:
        """Join results on ``epoch_s``, with a column per request and a row per point combination."""
        return align(
            dict(zip(requests, self._values(list(requests.values())))), on=["epoch_s"]
        )

    def run(self, requests: DataFrame, tz: str = "UTC") -> DataFrame:
        """Execute a table of requests in one job. Invalid requests return no rows."""
        return execute_requests(RequestTable(requests, self.dictionary, tz), self.cells)

    def decode(self) -> DecodedCells:
        """Decode the whole store into points and rejected cells."""
        return DecodedCells(self.cells, self.dictionary)

    def finite_points(
        self, *labels: Column | str, metrics: Column | None = None
    ) -> DataFrame:
        """Return the given series labels and ``ts, value, written_at`` for all finite points.

        ``metrics`` is a predicate on the ``metric`` column, pushed down to skip other metrics.
        """
        cells = TIMED_CELLS.check(self.cells).select(*TIMED_CELLS.columns)
        if metrics is not None:
            unbounded = F.lit(None).cast("long")
            ranges = self.dictionary.entries.where(F.col("kind") == METRICS).select(
                F.col("name").alias("metric"),
                F.col("uid").alias("metric_uid"),
                unbounded.alias("start_s"),
                unbounded.alias("end_s"),
            )
            cells = push_down_key_ranges(cells, ranges.where(metrics))
        return DecodedCells(cells, self.dictionary, keep=metrics).points(
            *labels, finite=True
        )

    def readings(self, metrics: Column | None = None, **labels: Column) -> DataFrame:
        """Return the last-written finite value per series and timestamp, with extra ``labels``."""
        label_columns = (label.alias(name) for name, label in labels.items())
        return last_written(
            self.finite_points(*SERIES_KEYS, *label_columns, metrics=metrics)
        )

    def reduce_readings(self, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Run ``aggregate`` in the tasks that produce the readings. It must group within series."""
        cells = TIMED_CELLS.check(self.cells).select(*TIMED_CELLS.columns)
        decoded = DecodedCells(cells, self.dictionary)
        return decoded.reduce_series(lambda points: aggregate(last_written(points)))

    def readings_by_hour(
        self, aggregate: Callable[[DataFrame], DataFrame] = lambda readings: readings
    ) -> DataFrame:
        """Return all readings with ``hour_start``, optionally applying a per-series ``aggregate``.

        Aggregation needs no extra shuffle, except for hot series, which are spread across tasks.
        """
        return self.reduce_readings(
            lambda readings: aggregate(
                readings.withColumn("hour_start", hour_start("ts"))
            )
        )

    def key_slice(
        self, metric: str, start: Bound = WILDCARD, end: Bound = WILDCARD
    ) -> DataFrame:
        """Return a metric's raw cells, selecting whole rows by base time; empty if it is unknown."""
        time_range = Request(metric, WILDCARD, start, end).time_range(self._spark)
        uid = self.dictionary.find([metric]).get((METRICS, metric))
        return self.cells.where(
            in_key_range(uid, *time_range.seconds) if uid else F.lit(False)
        )

    def tagged_cells(self, tags: Tags, match: str = "all") -> DataFrame:
        """Return the raw cells that match ``tags``, across all metrics."""
        tag_filters = parse_tag_spec(self._spark, tags)
        uids = self.dictionary.find([*tag_filters, *tag_filters.values()])
        return self.cells.where(has_pairs(self._known_pairs(tag_filters, uids), match))

    def _values(self, requests: Sequence[Request]) -> list[DataFrame]:
        filtered_dfs = (
            self.cells.where(predicate) for predicate in self._conditions(requests)
        )
        return [
            to_epoch_values(decode_raw_points(cells.where(is_well_formed())))
            for cells in filtered_dfs
        ]

    def _named_points(self, cells: DataFrame) -> DataFrame:
        series_ids = cells.select(cell_series()).distinct()
        series_names = self.dictionary.name_series(series_ids).select(
            "series_id", "tags", "series_key", "fault"
        )
        series_names = checkpoint(series_names).where(
            ~F.col("fault").eqNullSafe(BAD_KEY)
        )
        return lookup_join(decode_raw_points(cells), series_names, ["series_id"])

    def _conditions(self, requests: Sequence[Request]) -> Iterator[Column]:
        """Yield a cell key predicate for each request's metric, tags and time range.

        All UIDs are resolved in one dictionary scan and inlined as literals in the predicates.
        """
        tag_sets = [parse_tag_spec(self._spark, request.tags) for request in requests]
        tag_names = {
            name for tags in tag_sets for pair in tags.items() for name in pair
        }
        uids = self.dictionary.find(
            {request.metric for request in requests} | tag_names
        )
        for request, tag_filters in zip(requests, tag_sets):
            time_range = request.time_range(self._spark)
            if (METRICS, request.metric) not in uids:
                raise UnknownMetricError(f"no such metric: {request.metric!r}")
            in_range = has_point_in(uids[METRICS, request.metric], time_range)
            yield in_range & has_pairs(
                self._known_pairs(tag_filters, uids), request.match
            )

    def _known_pairs(
        self, tag_filters: Mapping[str, str], uids: Mapping[tuple[str, str], bytes]
    ) -> list[bytes]:
        uid_pairs, unresolved_tags = [], []
        for key, value in sorted(tag_filters.items()):
            if (TAG_KEYS, key) in uids and (TAG_VALUES, value) in uids:
                uid_pairs.append(uids[TAG_KEYS, key] + uids[TAG_VALUES, value])
            else:
                unresolved_tags.append(f"{key}{KEY_VALUE_SEPARATOR}{value}")
        if unresolved_tags:
            message = f"unknown tags: {', '.join(unresolved_tags)}"
            if self._unknown_tags == "fail":
                raise UnknownTagError(message)
            package_dirs = (os.path.dirname(__file__),)
            warnings.warn(
                f"ignoring {message}",
                UnknownTagWarning,
                skip_file_prefixes=package_dirs,
            )
        return uid_pairs
