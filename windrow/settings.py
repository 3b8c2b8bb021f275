"""Size thresholds for partitioning, broadcasts and skew handling, read from the session config."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting with a default."""

    key: str
    default: int

    def of(self, table: DataFrame) -> int:
        """Return the effective value in the session that ``table`` belongs to."""
        return self.in_session(table.sparkSession)

    def in_session(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Built-in Spark setting, used as the baseline for detecting key skew.
SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)

# Maximum size in bytes of a lookup table that can be broadcast.
BROADCAST_BYTES = IntSetting("spark.windrow.broadcastBytes", 64 << 20)

# Keys with at most this many rows are not worth splitting, regardless of skew.
HOT_KEY_ROWS = IntSetting("spark.windrow.hotKeyRows", 50_000)

# Maximum number of values per group that a task may hold in memory at once.
GROUP_ROWS = IntSetting("spark.windrow.groupRows", 100_000)

# Target rows per task when sorting or aggregating a large table. Larger inputs use more tasks.
TASK_ROWS = IntSetting("spark.windrow.taskRows", 500_000)


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``values`` to the session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
