"""Compact a cell table into nested rows with canonical keys and one value per point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions import encoding, layout
from windrow.operators.cells import (
    cell_series,
    cell_time,
    cell_value,
    filter_data_cells,
    has_finite_value,
)
from windrow.operators.dictionary import BAD_KEY
from windrow.operators.skew import lookup_join
from windrow.sources.schemas import TIMED_CELLS
from windrow.sources.scratch import checkpoint, checkpoint_to_parquet
from windrow.sources.sieve import split_by_bloom_filter

# Grouping by these keys sorts the cells. Putting the timestamp first short-circuits most comparisons.
_POINT_KEYS = ("ts", "series_id")

# Base times below this prefix are before August 2105, so the range check can skip decoding them.
_LATE_BASE = b"\xff"


class Repair:
    """Split a cell table into deduplicated cells with canonical keys, and rejected cells.

    Cells with the same metric, tag set and timestamp are the same point, regardless of encoding.
    The latest write wins, with ties broken by the greatest value. Exact duplicates count once.
    """

    def __init__(self, cells: DataFrame):
        cells = filter_data_cells(TIMED_CELLS.check(cells)).select(*TIMED_CELLS.columns)
        row_key = F.col("row_key")
        # Already sorted tag keys need no array operations, so their branch gets whole-stage codegen.
        is_sorted = F.coalesce(layout.has_ascending_keys(row_key), F.lit(False))
        has_distinct_keys = layout.has_distinct_keys(layout.row_key_tag_bytes(row_key))
        validated = _validate_cells(
            cells.where(is_sorted), F.lit(True), cell_series()
        ).unionByName(
            _validate_cells(
                cells.where(~is_sorted),
                has_distinct_keys,
                encoding.canonicalize_series_id(cell_series()),
            )
        )
        # Hash the point keys to find possible duplicates. Only those cells are materialised for
        # comparison, along with the invalid cells, which have a null hash.
        validated = validated.withColumn(
            "digest", F.when(F.isnull("reason"), F.xxhash64(*_POINT_KEYS))
        )
        flagged_hashes = (
            validated.groupBy("digest")
            .count()
            .where((F.col("count") > 1) | F.isnull("digest"))
        )
        flagged_cells, self._unrivalled = split_by_bloom_filter(
            validated, checkpoint(flagged_hashes.select("digest"))
        )
        self._aside = checkpoint_to_parquet(flagged_cells.drop("digest"))
        decoded_value = cell_value().alias("number")
        version = F.struct("written_at", decoded_value, "row_key", "qualifier", "value")
        self._claims = self._aside.where(F.isnull("reason")).select(
            *_POINT_KEYS, version.alias("claim")
        )
        latest, earliest = F.max("claim"), F.min("claim")
        agg_exprs = latest.alias("winner"), (latest != earliest).alias("contested")
        self._winners = checkpoint_to_parquet(
            self._claims.groupBy(*_POINT_KEYS).agg(*agg_exprs)
        )

    def wide_rows(self) -> DataFrame:
        """Return ``row_key, cell_map`` in key order. Map size is capped by milliseconds per hour."""
        ts = F.col("ts")
        latest_cells = self._winners.select(*_POINT_KEYS, "winner.value")
        cells = latest_cells.unionByName(
            self._unrivalled.select(*latest_cells.columns)
        ).select(
            encoding.row_key(F.col("series_id"), ts).alias("row_key"),
            F.struct(encoding.qualifier(ts), "value").alias("cell"),
        )
        cell_map = F.map_from_entries(F.sort_array(F.collect_list("cell"))).alias(
            "cell_map"
        )
        wide_df = cells.repartitionByRange("row_key").groupBy("row_key").agg(cell_map)
        return wide_df.sortWithinPartitions("row_key")

    def rejects(self) -> DataFrame:
        """Return invalid or superseded data cells with their original bytes and a ``reason``."""
        invalid_cells = self._aside.drop(*_POINT_KEYS).dropna(subset="reason")
        conflicts = lookup_join(
            self._claims, self._winners.where("contested"), _POINT_KEYS
        )
        superseded = (
            conflicts.where(F.col("claim") != F.col("winner"))
            .select("claim.*")
            .drop("number")
        )
        literal_cols = {
            "family": F.lit(layout.DATA_FAMILY),
            "reason": F.lit("superseded"),
        }
        return invalid_cells.unionByName(superseded.withColumns(literal_cols))


def _validate_cells(
    cells: DataFrame, has_distinct_keys: Column, series_id: Column
) -> DataFrame:
    """Add each cell's canonical ``series_id``, ``ts`` and rejection ``reason`` (null if valid)."""
    row_key = F.col("row_key")
    base_time = F.substring(row_key, layout.UID_BYTES + 1, layout.TIME_BYTES)
    reason = (
        F.when(
            row_key.isNull() | ~(layout.has_whole_pairs(row_key) & has_distinct_keys),
            BAD_KEY,
        )
        .when(~layout.has_qualifier_width(F.col("qualifier")), "bad_qualifier")
        .when(~layout.has_value_width(F.col("value")), "bad_value")
        .when(~has_finite_value(), "not_finite")
        .when(
            (base_time >= _LATE_BASE) & ~encoding.is_storable_time(cell_time()),
            "time_out_of_range",
        )
    )
    return cells.withColumns(
        {"reason": reason, "series_id": series_id, "ts": cell_time()}
    )
