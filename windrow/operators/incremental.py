"""Incrementally load newly written cells into a decoded points table, one write day at a time."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.clock import epoch_micros, timestamp_literal, utc_day
from windrow.operators.cells import CELL_KEY_COLUMNS, filter_data_cells
from windrow.operators.decode import DecodedCells
from windrow.operators.dictionary import Dictionary
from windrow.operators.points import SERIES_KEYS, last_written
from windrow.sources.outputs import AppendTable, UpsertTable, publish
from windrow.sources.schemas import TIMED_CELLS
from windrow.sources.scratch import checkpoint, create_temp_folder

_POINTS_SCHEMA = (
    "metric string, series_key string, ts timestamp, value double, written_at timestamp, "
    "utc_day date"
)
_REJECTS_SCHEMA = TIMED_CELLS.plus(reason="string").ddl
_LEDGER_SCHEMA = "write_day date, n_cells bigint, last_written timestamp"


class IncrementalLoad:
    """A daily load that maintains points, quarantine and ledger tables under one base path.

    A day is recorded in the ledger only after its points are written, and loading a day is
    idempotent, so an interrupted load can simply be rerun. The ledger also records each day's
    cell count; a day that has grown since is reloaded. Points are partitioned by event date,
    so a large increment is merged only with the partitions it affects.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        keys = (*SERIES_KEYS, "ts")
        self.points = UpsertTable(
            spark,
            f"{base_path}/points",
            _POINTS_SCHEMA,
            keys,
            last_written,
            partition_by=["utc_day"],
        )
        self.quarantine = UpsertTable(
            spark,
            f"{base_path}/quarantine",
            _REJECTS_SCHEMA,
            CELL_KEY_COLUMNS,
            lambda rejects: rejects.distinct(),
        )
        self.ledger = AppendTable(spark, f"{base_path}/increments", _LEDGER_SCHEMA)

    def read(self) -> DataFrame:
        """Return the points loaded so far."""
        return self.points.read().drop("utc_day")

    def run(
        self,
        cells: DataFrame,
        dictionary: Dictionary,
        through: date | None = None,
        since: date | None = None,
    ) -> list[date]:
        """Load the pending write days from ``since`` to ``through`` inclusive, and return them.

        With ``since``, files of older cells are skipped. Without it, the write times of all cells
        are scanned, which also detects cells backfilled into much earlier days.
        """
        cells = filter_data_cells(TIMED_CELLS.check(cells)).select(*TIMED_CELLS.columns)
        cells = cells.where(_written_since(since)) if since else cells
        cells = cells.withColumn("write_day", utc_day("written_at"))
        write_day = F.col("write_day")
        pending = self._pending(cells.where(write_day <= through) if through else cells)
        days = sorted(day for (day,) in pending.select("write_day").collect())
        if not days:
            return days

        decoded = DecodedCells(
            cells.where(_written_since(days[0]) & write_day.isin(days)), dictionary
        )
        self.quarantine.upsert(decoded.rejects(), self.quarantine.next_batch())
        # Decode the backlog once and stage it by write day to avoid a rescan per day. On-time
        # points get their own partition, so they and the rest can be read independently.
        points = decoded.reduce_series(last_written)
        is_on_time = utc_day("ts") == write_day
        partition_columns = ["write_day", "timely"]
        sorted_points = points.sortWithinPartitions(
            "write_day", is_on_time, *SERIES_KEYS, "ts"
        )
        # Add the column after the sort to keep the sorted rows narrow.
        sorted_points = sorted_points.withColumn("timely", is_on_time)
        points = publish(
            sorted_points,
            create_temp_folder(self._spark),
            partition_columns,
            keep_order=True,
        )
        for day in days:
            increment = _partition_by_point_day(points.where(write_day == day))
            self.points.upsert(
                increment, self.points.next_batch(), reduced=True, keep_order=True
            )
            self.ledger.append(
                pending.where(write_day == day), self.ledger.next_batch()
            )
        return days

    def _pending(self, cells: DataFrame) -> DataFrame:
        daily_stats = cells.groupBy("write_day").agg(
            F.count("*").alias("n_cells"), F.max("written_at").alias("last_written")
        )
        return checkpoint(
            daily_stats.join(self.ledger.read(), daily_stats.columns, "left_anti")
        )


def _partition_by_point_day(increment: DataFrame) -> DataFrame:
    """Add ``utc_day`` and rebalance by it, except on-time points, which keep their partitioning."""
    with_day = increment.withColumn("utc_day", utc_day("ts"))
    is_on_time = F.col("timely")
    return with_day.where(is_on_time).unionByName(
        with_day.where(~is_on_time).hint("rebalance", "utc_day")
    )


def _written_since(day: date) -> Column:
    """Build a filter directly on ``written_at``, so predicate pushdown can skip older files."""
    return F.col("written_at") >= timestamp_literal(
        epoch_micros(datetime.combine(day, time.min))
    )
