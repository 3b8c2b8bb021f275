"""Streaming sinks for newly written cells."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windrow.functions.clock import hour_start, duration_micros, micros_between
from windrow.operators.cells import has_finite_value
from windrow.operators.decode import DecodedCells
from windrow.operators.dictionary import Dictionary
from windrow.operators.points import SERIES_KEYS
from windrow.operators.requests import CANONICAL_COLUMNS, RequestTable
from windrow.operators.selection import (
    SLICE_KEYS,
    join_request_slices_by_minute,
    aggregate_by_minute,
    match_request_slices,
    index_series,
    decode_sliced_points,
)
from windrow.sources.outputs import AppendTable, UpsertTable
from windrow.sources.schemas import POINTS, TIMED_CELLS
from windrow.streaming.sink import BatchSink

_READING_COLUMNS = ("ts", "value")


class DecodedPointsSink(BatchSink):
    """Append decoded cells to ``points`` and rejected cells, with a reason, to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str, dictionary: Dictionary):
        super().__init__(folder)
        self._dictionary = dictionary
        points_schema = POINTS.plus(series_key="string", written_at="timestamp")
        self.points = AppendTable(spark, f"{folder}/points", points_schema.ddl)
        quarantine_schema = TIMED_CELLS.plus(reason="string")
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", quarantine_schema.ddl
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        decoded = DecodedCells(batch_df, self._dictionary)
        self.quarantine.append(decoded.rejects(), batch_id)
        self.points.append(decoded.points(), batch_id)

    def read(self) -> DataFrame:
        return self.points.read()


class SavedRequestStatsSink(BatchSink):
    """Maintain the count, mean and latest value of finite points matching each saved request."""

    _SCHEMA = "request_id long, n_points long, total double, latest struct<ts:timestamp,value:double>"

    def __init__(self, spark: SparkSession, folder: str, requests: RequestTable):
        super().__init__(folder)
        self._requests = requests.runnable.select("request_id", *CANONICAL_COLUMNS)
        self.answers = UpsertTable(
            spark, f"{folder}/answers", self._SCHEMA, ["request_id"], self._merge
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        points = decode_sliced_points(batch_df.where(has_finite_value()))
        matched_slices = match_request_slices(self._requests, index_series(batch_df))
        matched_slices = matched_slices.withColumn(
            "until", F.timestamp_seconds("end_s")
        )
        # max() on a struct would sort every minute of every request. A slice's latest point is in
        # the last minute that the request matches, so its fields can be aggregated as scalars.
        is_last = F.isnull("next_ts") | (F.col("next_ts") >= F.col("until"))
        latest_fields = (
            F.max(F.when(is_last, F.col(f"latest.{name}"))).alias(name)
            for name in _READING_COLUMNS
        )
        slice_stats = (
            join_request_slices_by_minute(points, matched_slices, self._minutes)
            .groupBy("request_id", *SLICE_KEYS)
            .agg(
                F.sum("n_points").alias("n_points"),
                F.sum("total").alias("total"),
                F.struct(*latest_fields).alias("latest"),
            )
        )
        self.answers.upsert(slice_stats, batch_id)

    def read(self) -> DataFrame:
        return self.answers.read().select(
            "request_id",
            "n_points",
            (F.col("total") / F.col("n_points")).alias("mean_value"),
            F.col("latest.ts").alias("last_ts"),
            F.col("latest.value").alias("last_value"),
        )

    @staticmethod
    def _minutes(points: DataFrame) -> DataFrame:
        minute_stats = aggregate_by_minute(
            points,
            F.count("*").alias("n_points"),
            F.sum("value").alias("total"),
            F.max(F.struct(*_READING_COLUMNS)).alias("latest"),
        )
        slice_window = Window.partitionBy(*SLICE_KEYS).orderBy("ts")
        return minute_stats.withColumn("next_ts", F.lead("ts").over(slice_window))

    @staticmethod
    def _merge(partial_stats: DataFrame) -> DataFrame:
        return partial_stats.groupBy("request_id").agg(
            F.sum("n_points").alias("n_points"),
            F.sum("total").alias("total"),
            F.max("latest").alias("latest"),
        )


class HourlyRollupSink(BatchSink):
    """Maintain hourly statistics per metric, routing late points to ``late_points`` instead.

    Lateness is a cell's write time minus its event time, so it is independent of processing time.
    """

    _KEYS = ("metric", "hour_start")
    _HOURS = (
        "metric string, hour_start timestamp, n long, n_late long,"
        " min_value double, max_value double, total double"
    )
    _LATE = "metric string, series_key string, ts timestamp, value double, written_at timestamp"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionary: Dictionary,
        late_after: timedelta,
    ):
        super().__init__(folder)
        self._dictionary = dictionary
        self._late_after = late_after
        self.hours = UpsertTable(
            spark, f"{folder}/hours", self._HOURS, self._KEYS, self._merge
        )
        self.late_points = AppendTable(spark, f"{folder}/late_points", self._LATE)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        points = DecodedCells(batch_df, self._dictionary).points(
            *SERIES_KEYS, finite=True
        )
        is_late = micros_between("ts", "written_at") > duration_micros(self._late_after)
        self.late_points.append(points.where(is_late), batch_id)
        on_time_value = F.when(~is_late, F.col("value"))
        rollup_columns = {
            "hour_start": hour_start("ts"),
            "n": (~is_late).cast("long"),
            "n_late": is_late.cast("long"),
            **dict.fromkeys(("min_value", "max_value", "total"), on_time_value),
        }
        self.hours.upsert(points.withColumns(rollup_columns), batch_id)

    def read(self) -> DataFrame:
        return (
            self.hours.read()
            .withColumn("mean_value", F.try_divide("total", "n"))
            .drop("total")
        )

    def _merge(self, partial_stats: DataFrame) -> DataFrame:
        return partial_stats.groupBy(*self._KEYS).agg(
            *(F.sum(name).alias(name) for name in ("n", "n_late", "total")),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
