"""Streaming jobs that process data points from loggers."""

from collections.abc import Iterator, Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windrow.functions.clock import micros_between, slot, bucket_width_micros
from windrow.functions.numbers import is_finite
from windrow.functions.tags import tag
from windrow.operators.points import SERIES_KEYS, fed_points, has_metric_and_time
from windrow.operators.skew import lookup_join
from windrow.sources.outputs import AppendTable, UpsertTable
from windrow.sources.schemas import POINTS
from windrow.sources.scratch import checkpoint
from windrow.sources.sizes import fits_broadcast
from windrow.streaming.history import (
    LAYOUT_COLUMNS,
    POINT_SCHEMA,
    open_history_table,
    read_matching_buckets,
    with_bucket_columns,
)
from windrow.streaming.sink import BatchSink


class DistinctPointsSink(BatchSink):
    """Deduplicate and append points, regardless of how late duplicates arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.points = open_history_table(spark, f"{folder}/points")
        quarantine_schema = POINTS.plus(reason="string")
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", quarantine_schema.ddl
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        reason = F.when(F.isnull("metric"), "no_metric").otherwise("no_ts")
        self.quarantine.append(
            batch_df.where(~has_metric_and_time()).withColumn("reason", reason),
            batch_id,
        )
        incoming_df = with_bucket_columns(fed_points(batch_df)).distinct()
        self.points.append(
            self._unseen(checkpoint(incoming_df)) if batch_id else incoming_df, batch_id
        )

    def read(self) -> DataFrame:
        return self.points.read().drop(*LAYOUT_COLUMNS)

    def _unseen(self, incoming_df: DataFrame) -> DataFrame:
        """Return the incoming points that are not already stored.

        Only matching buckets are scanned. For a small batch, a broadcast semi-join filters them
        first to avoid shuffling entire buckets.
        """
        existing_df, keys_df = read_matching_buckets(
            self.points, incoming_df
        ), incoming_df.select(*SERIES_KEYS, "ts")
        if fits_broadcast(keys_df):
            existing_df = existing_df.join(
                F.broadcast(keys_df), keys_df.columns, "left_semi"
            )
        existing_df = existing_df.toDF(
            *(f"held_{name}" for name in existing_df.columns)
        ).hint("merge")
        join_conditions = [
            F.col(name).eqNullSafe(F.col(f"held_{name}"))
            for name in incoming_df.columns
        ]
        return incoming_df.join(existing_df, join_conditions, "left_anti")


class AlignedPairsSink(BatchSink):
    """Join the finite points of two metrics on tags and timestamp, and append each pair.

    ``metrics`` maps the two output column names to metric names. Each batch is joined with itself
    and with the earlier points in ``seen``, reading only the matching buckets.
    """

    def __init__(self, spark: SparkSession, folder: str, metrics: Mapping[str, str]):
        super().__init__(folder)
        self._metrics = dict(metrics)
        left_col, right_col = metrics
        pairs_schema = f"series_key string, ts timestamp, `{left_col}` double, `{right_col}` double"
        self.pairs = AppendTable(spark, f"{folder}/pairs", pairs_schema)
        self.seen = open_history_table(spark, f"{folder}/seen")

    def narrow(self, stream: DataFrame) -> DataFrame:
        return stream.where(F.col("metric").isin(*self._metrics.values()))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(
            with_bucket_columns(fed_points(batch_df).where(is_finite("value")))
        )
        join_points = partial(
            lookup_join, on=["series_key", "ts"], fits=fits_broadcast(incoming_df)
        )
        left_df, right_df = self._sides(incoming_df)
        pairs_df = join_points(left_df, right_df)
        if self.seen.next_batch():
            existing_left_df, existing_right_df = self._sides(
                read_matching_buckets(self.seen, incoming_df)
            )
            pairs_df = pairs_df.unionByName(
                join_points(existing_left_df, right_df)
            ).unionByName(join_points(existing_right_df, left_df))
        # Write pairs before updating `seen`, so a retried batch is never paired with its stored copy.
        self.pairs.append(pairs_df, batch_id)
        self.seen.append(incoming_df, batch_id)

    def read(self) -> DataFrame:
        return self.pairs.read()

    def _sides(self, points_df: DataFrame) -> Iterator[DataFrame]:
        for col_name, metric in self._metrics.items():
            metric_df = points_df.where(F.col("metric") == metric)
            yield metric_df.select("series_key", "ts", F.col("value").alias(col_name))


class LatestValuesSink(BatchSink):
    """Keep the two latest readings per series, by event time rather than arrival time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.latest = UpsertTable(
            spark, f"{folder}/latest", POINT_SCHEMA, SERIES_KEYS, self._merge
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.upsert(fed_points(batch_df).where(is_finite("value")), batch_id)

    def read(self) -> DataFrame:
        has_previous = F.count("*") == 2
        return (
            self.latest.read()
            .groupBy(*SERIES_KEYS)
            .agg(
                F.max("ts").alias("last_ts"),
                F.max_by("value", "ts").alias("last_value"),
                F.when(has_previous, F.min("ts")).alias("previous_ts"),
                F.when(has_previous, F.min_by("value", "ts")).alias("previous_value"),
            )
        )

    @staticmethod
    def _merge(points_df: DataFrame) -> DataFrame:
        """Return the two latest readings per series, taking the maximum value per timestamp.

        Spark applies the rank limit within each task, so a dense series is not shuffled in full.
        """
        readings_df = points_df.groupBy(*SERIES_KEYS, "ts").agg(
            F.max("value").alias("value")
        )
        recency_rank = F.row_number().over(
            Window.partitionBy(*SERIES_KEYS).orderBy(F.desc("ts"))
        )
        return (
            readings_df.withColumn("age", recency_rank)
            .where(F.col("age") <= 2)
            .drop("age")
        )


class SessionsSink(BatchSink):
    """Sessionize points by tag value, starting a new session when a gap exceeds ``max_gap``."""

    _SCHEMA = "unit string, start_ts timestamp, end_ts timestamp, n_points long"

    def __init__(
        self, spark: SparkSession, folder: str, tag_key: str, max_gap: timedelta
    ):
        super().__init__(folder)
        self._tag_key = tag_key
        self._max_gap = bucket_width_micros(max_gap)
        self.sessions = UpsertTable(
            spark, f"{folder}/sessions", self._SCHEMA, ["unit"], self._merge
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Points in the same time bucket of width `max_gap` always share a session. Pre-aggregating
        # by bucket reduces each unit to a few rows per day, regardless of how many points it sends.
        points_df = (
            fed_points(batch_df)
            .withColumn("unit", tag(self._tag_key))
            .dropna(subset="unit")
        )
        intervals_df = points_df.groupBy("unit", slot("ts", self._max_gap)).agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_points"),
        )
        self.sessions.upsert(intervals_df, batch_id)

    def read(self) -> DataFrame:
        return self.sessions.read()

    def _merge(self, intervals_df: DataFrame) -> DataFrame:
        unit_window = Window.partitionBy("unit").orderBy("start_ts", "end_ts")
        max_previous_end = F.max("end_ts").over(
            unit_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals_df.withColumn(
                "opens", micros_between(max_previous_end, "start_ts") > self._max_gap
            )
            .withColumn("session", F.count_if("opens").over(unit_window))
            .groupBy("unit", "session")
            .agg(
                F.min("start_ts").alias("start_ts"),
                F.max("end_ts").alias("end_ts"),
                F.sum("n_points").alias("n_points"),
            )
            .drop("session")
        )
