"""Apply a change stream of puts and deletes to a table of decoded points."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.operators.cells import CELL_KEY_COLUMNS
from windrow.operators.decode import DecodedCells
from windrow.operators.dictionary import Dictionary
from windrow.operators.points import SERIES_KEYS
from windrow.operators.upkeep import (
    cells_to_versions,
    edits_to_versions,
    find_unsupported_edits,
    winning_versions,
)
from windrow.sources.outputs import AppendTable, UpsertTable
from windrow.sources.schemas import CELL_EDITS
from windrow.streaming.sink import BatchSink

_VERSIONS_SCHEMA = (
    "row_key binary, family string, qualifier binary, written_at timestamp, edit_id long,"
    " metric string, series_key string, ts timestamp, value double"
)


class EditedPointsSink(BatchSink):
    """Maintain the latest decoded version for each cell key.

    Deletes and undecodable values are retained as tombstones (versions without a point), so they
    supersede any older put that arrives out of order.
    """

    def __init__(self, spark: SparkSession, folder: str, dictionary: Dictionary):
        super().__init__(folder)
        self._dictionary = dictionary
        self.points = UpsertTable(
            spark,
            f"{folder}/points",
            _VERSIONS_SCHEMA,
            CELL_KEY_COLUMNS,
            winning_versions,
        )
        quarantine_schema = CELL_EDITS.plus(reason="string")
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", quarantine_schema.ddl
        )

    def start_from(self, cells: DataFrame) -> None:
        """Load the initial snapshot as batch 0 unless it is already committed."""
        if self.points.next_batch() == 0:
            self.points.upsert(self._decode(cells_to_versions(cells)), 0, reduced=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(find_unsupported_edits(batch_df), batch_id)
        self.points.upsert(
            self._decode(edits_to_versions(batch_df)), batch_id + 1, reduced=True
        )

    def read(self) -> DataFrame:
        active_points = self.points.read().where(F.col("metric").isNotNull())
        return active_points.select(*SERIES_KEYS, "ts", "value", "written_at")

    def _decode(self, versions: DataFrame) -> DataFrame:
        deduplicate = partial(winning_versions, within=["series_id"])
        return DecodedCells(versions, self._dictionary).cells_with_points(deduplicate)
