"""Base class for streaming jobs that update a folder of tables one micro-batch at a time."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from windrow.sources.inputs import spread


class BatchSink(ABC):
    """A sink that keeps its tables and streaming checkpoint in one folder so they move together."""

    def __init__(self, folder: str):
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. A batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of the batches processed so far."""

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Filter the input stream. Only filters applied here can be pushed down to the file scan."""
        return stream

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query.

        ``every`` is a trigger interval such as ``"1 minute"``. If omitted, the query processes all
        available data and then stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.narrow(stream)
            .writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(spread(batch_df), batch_id)
            )
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        self.start(stream).awaitTermination()
        return self.read()
