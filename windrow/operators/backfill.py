"""Encode typed points as cells and assign UIDs to names that are not yet in the dictionary."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from windrow.errors import DictionaryFullError
from windrow.functions import encoding, layout
from windrow.functions.clock import slot, bucket_start_time
from windrow.functions.tags import drop_absent_tags, series_key
from windrow.operators.cells import (
    CELL_KEY_COLUMNS,
    cell_series,
    filter_data_cells,
    has_valid_widths,
)
from windrow.operators.dictionary import ENTRY_FAMILY, Dictionary, uid_kind
from windrow.operators.points import SERIES_KEYS, fed_points, fed_readings
from windrow.operators.skew import lookup_join
from windrow.sources.schemas import POINTS, TIMED_CELLS
from windrow.sources.scratch import checkpoint

MAX_UID = (1 << 8 * layout.UID_BYTES) - 1

# Number of hash buckets per kind used to index names and free UIDs.
_BUCKETS = 256


class Backfill:
    """Validate and encode input rows for the store. Names are resolved once per series."""

    def __init__(self, rows: DataFrame):
        self._rows = POINTS.check(rows).select(*POINTS.columns)
        self._storable = self._rows.where(_reject_reason().isNull())
        tag_columns = F.map_keys("tags").alias("keys"), F.map_values("tags").alias(
            "values"
        )
        raw_series_counts = self._storable.groupBy("metric", *tag_columns).count()
        tags = drop_absent_tags(F.map_from_arrays("keys", "values"))
        series = raw_series_counts.select(
            "metric",
            series_key(tags).alias("series_key"),
            F.sort_array(F.map_entries(tags)).alias("pairs"),
            "count",
        )
        self._series = checkpoint(
            series.groupBy(*SERIES_KEYS, "pairs").agg(F.sum("count").alias("n"))
        )
        tag_names = F.flatten(
            F.transform("pairs", lambda pair: F.array(pair.key, pair.value))
        )
        names = F.posexplode(F.concat(F.array("metric"), tag_names)).alias(
            "position", "name"
        )
        parts = self._series.select(*SERIES_KEYS, names)
        self._parts = parts.withColumn("kind", uid_kind(F.col("position")))

    def rejects(self) -> DataFrame:
        """Return the rows that cannot be stored, with the first failed check as ``reason``."""
        return self._rows.withColumn("reason", _reject_reason()).dropna(subset="reason")

    def new_entries(self, dictionary: Dictionary, cells: DataFrame) -> DataFrame:
        """Build dictionary cells for names that have no entry yet.

        Only UIDs unused by both ``dictionary`` and ``cells`` are assigned, so existing cells still
        decode the same way. Raises ``DictionaryFullError`` if a kind has too few free UIDs.
        """
        names = self._parts.select("kind", "name").distinct()
        names = checkpoint(
            lookup_join(names, dictionary.entries, ["kind", "name"], "left_anti")
        )
        free_uids = checkpoint(
            _find_free_uids(_uids_in_use(dictionary, cells), _count_by_kind(names))
        )
        assignments = _index_distinct_values(names, "name").join(
            _index_distinct_values(free_uids, "uid").hint("merge"), ["kind", "turn"]
        )
        return assignments.select(
            F.col("name").cast("binary").alias("row_key"),
            F.lit(ENTRY_FAMILY).alias("family"),
            F.col("kind").cast("binary").alias("qualifier"),
            F.col("uid").alias("value"),
        )

    def encode(self, dictionary: Dictionary) -> DataFrame:
        """Encode the max value per series and millisecond ``ts`` as ``row_key, qualifier, value``.

        ``dictionary`` must contain every name.
        """
        uids = F.sort_array(
            F.collect_list(F.struct("position", F.hex("uid").alias("uid")))
        )["uid"]
        series_ids = (
            dictionary.with_uids(self._parts)
            .groupBy(*SERIES_KEYS)
            .agg(F.unhex(F.array_join(uids, "")).alias("series_id"))
            .withColumn(
                "series_id", encoding.canonicalize_series_id(F.col("series_id"))
            )
        )
        truncated_ts = bucket_start_time(
            slot("ts", encoding.MICROS_PER_MILLISECOND), encoding.MICROS_PER_MILLISECOND
        )
        readings = fed_readings(
            fed_points(self._storable).withColumn("ts", truncated_ts)
        )
        return lookup_join(
            readings, checkpoint(series_ids), SERIES_KEYS, sizes=self._series
        ).select(
            *SERIES_KEYS,
            "ts",
            encoding.row_key(F.col("series_id"), F.col("ts")).alias("row_key"),
            encoding.qualifier(F.col("ts")).alias("qualifier"),
            encoding.encode_value_bytes(F.col("value")).alias("value"),
        )


def to_cell_table(encoded_points: DataFrame) -> DataFrame:
    """Sort and deduplicate encoded points by cell key, since names that share a UID can collide.

    ``written_at`` is the point's timestamp, so a correction made in the store takes precedence.
    """
    # Exclude the constant column, or Spark would miss that range partitioning co-locates each group.
    key_columns = [name for name in CELL_KEY_COLUMNS if name != "family"]
    partitioned = encoded_points.withColumnRenamed(
        "ts", "written_at"
    ).repartitionByRange(*key_columns)
    # Sort by value last, so it is only decoded to break ties between duplicate cells.
    value_desc = F.desc(layout.point_value(F.col("value"))), F.desc("value")
    ordered = partitioned.sortWithinPartitions(*key_columns, "written_at", *value_desc)
    deduplicated = ordered.groupBy(*key_columns, "written_at").agg(
        F.first("value").alias("value")
    )
    cells = deduplicated.sortWithinPartitions(*key_columns).withColumn(
        "family", F.lit(layout.DATA_FAMILY)
    )
    return cells.select(*TIMED_CELLS.columns)


def _reject_reason() -> Column:
    return (
        F.when(F.isnull("metric"), "no_metric")
        .when(F.isnull("ts"), "no_time")
        .when(~encoding.is_storable_time(F.col("ts")), "time_out_of_range")
        .when(~encoding.is_storable_value(F.col("value")), "not_finite")
    )


def _count_by_kind(rows: DataFrame) -> dict[str, int]:
    return dict(rows.groupBy("kind").count().collect())


def _uids_in_use(dictionary: Dictionary, cells: DataFrame) -> DataFrame:
    series = (
        filter_data_cells(cells)
        .where(has_valid_widths())
        .select(cell_series())
        .distinct()
    )
    uids = layout.split_bytes(F.col("series_id"), layout.UID_BYTES)
    parts = series.select(F.posexplode(uids).alias("position", "uid"))
    stored_uids = parts.select(uid_kind(F.col("position")).alias("kind"), "uid")
    return checkpoint(
        stored_uids.union(dictionary.entries.select("kind", "uid")).distinct()
    )


def _find_free_uids(used_uids: DataFrame, required_counts: dict[str, int]) -> DataFrame:
    """Return enough unused ``kind, uid`` rows to cover ``required_counts``, filling gaps first.

    With u UIDs in use, at least n of the first u + n are free.
    """
    used_counts = _count_by_kind(used_uids)
    candidates = [used_uids.limit(0)]
    for kind, count in required_counts.items():
        max_candidate = used_counts.get(kind, 0) + count
        if max_candidate > MAX_UID:
            raise DictionaryFullError(
                f"{count} new names of kind {kind} do not fit the free UIDs"
            )
        uid = encoding.encode_unsigned(F.col("id"), layout.UID_BYTES)
        candidates.append(
            used_uids.sparkSession.range(1, max_candidate + 1).select(F.lit(kind), uid)
        )
    return reduce(DataFrame.union, candidates).join(
        used_uids.hint("merge"), used_uids.columns, "left_anti"
    )


def _index_distinct_values(rows: DataFrame, column: str) -> DataFrame:
    """Index each kind's distinct values from 1, using hash buckets to avoid a single-task sort."""
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(column), F.lit(_BUCKETS)))
    offset = F.sum("count").over(W.partitionBy("kind").orderBy("bucket")) - F.col(
        "count"
    )
    bucket_offsets = rows.groupBy("kind", "bucket").count().withColumn("before", offset)
    index_in_bucket = F.row_number().over(
        W.partitionBy("kind", "bucket").orderBy(column)
    )
    with_offsets = rows.join(F.broadcast(bucket_offsets), ["kind", "bucket"])
    return with_offsets.select(
        "kind", column, (F.col("before") + index_in_bucket).alias("turn")
    )
