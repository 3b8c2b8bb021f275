"""Maintain cell tables: consolidate overlapping copies and merge in an edit log."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.operators.cells import CELL_KEY_COLUMNS, filter_data_cells
from windrow.sources.outputs import UpsertTable
from windrow.sources.schemas import CELL_EDITS, CELLS, TIMED_CELLS
from windrow.sources.scratch import checkpoint
from windrow.sources.sieve import split_by_bloom_filter

PUT, DELETE = "put", "delete"

_VERSIONS_SCHEMA = TIMED_CELLS.plus(edit_id="bigint", deleted="boolean")


def consolidate(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicate data cells by cell key, preferring the first of the named ``sources`` with it.

    Within a source the greatest value is kept. ``n_copies`` counts the key's rows in all sources.
    """
    ranked = (
        filter_data_cells(cells).select(*CELLS.columns, F.lit(-rank).alias("trust"))
        for rank, cells in enumerate(sources.values())
    )
    preferred = F.max(F.struct("trust", "value"))
    return (
        reduce(DataFrame.unionByName, ranked)
        .groupBy(*CELL_KEY_COLUMNS)
        .agg(
            preferred["value"].alias("value"),
            F.lit(list(sources))[-preferred["trust"]].alias("source"),
            F.count("*").alias("n_copies"),
        )
    )


def cells_to_versions(cells: DataFrame) -> DataFrame:
    """Convert a snapshot's cells to versions with a null ``edit_id``."""
    snapshot = TIMED_CELLS.check(cells).select(*TIMED_CELLS.columns)
    return snapshot.withColumns(
        {"edit_id": F.lit(None).cast("long"), "deleted": F.lit(False)}
    )


def edits_to_versions(edits: DataFrame) -> DataFrame:
    """Convert a log's puts and deletes to versions. Deletes become tombstones with a null value."""
    changes = CELL_EDITS.check(edits).where(_is_put_or_delete())
    is_delete = F.col("op") == DELETE
    versions = changes.withColumns(
        {"value": F.when(~is_delete, F.col("value")), "deleted": is_delete}
    )
    return versions.select(*_VERSIONS_SCHEMA.columns)


def find_unsupported_edits(edits: DataFrame) -> DataFrame:
    """Return the log rows that are neither a put nor a delete, with a ``reason``."""
    return (
        CELL_EDITS.check(edits)
        .where(~_is_put_or_delete())
        .withColumn("reason", F.lit("unknown_op"))
    )


def winning_versions(versions: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest version per cell key. Ties prefer edits, then the highest ``edit_id``.

    ``within`` names columns derived from the cell key that the rows may be partitioned by.
    """
    keys = (*within, *CELL_KEY_COLUMNS)
    payload = F.struct(*(name for name in versions.columns if name not in keys))
    latest = F.max_by(payload, F.struct("written_at", "edit_id")).alias("winner")
    return versions.groupBy(*keys).agg(latest).select(*keys, "winner.*")


class EditedCells:
    """A copy of a cell table that supports idempotent, order-independent merging of edits.

    Deleted keys are kept as tombstones so that an older put cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(
            spark, path, _VERSIONS_SCHEMA.ddl, CELL_KEY_COLUMNS, winning_versions
        )

    def start_from(self, cells: DataFrame) -> None:
        """Load the initial snapshot, unless the table is already initialised.

        Duplicate keys are detected by hash, so the other cells are copied without a shuffle.
        """
        if self.table.next_batch() == 0:
            versions = cells_to_versions(cells).withColumn(
                "digest", F.xxhash64(*CELL_KEY_COLUMNS)
            )
            duplicate_hashes = (
                versions.groupBy("digest").count().where(F.col("count") > 1)
            )
            possible_duplicates, unique = split_by_bloom_filter(
                versions, checkpoint(duplicate_hashes.select("digest"))
            )
            self.table.upsert(
                unique.unionByName(winning_versions(possible_duplicates)),
                0,
                reduced=True,
            )

    def merge(self, edits: DataFrame) -> None:
        """Apply a log's inserts, updates and deletes. Skip the write if none takes effect."""
        cell_key = F.struct(*CELL_KEY_COLUMNS).alias("address")
        version = F.struct("written_at", "edit_id")
        incoming = checkpoint(
            winning_versions(edits_to_versions(edits)).select("*", cell_key)
        )
        candidates, _ = split_by_bloom_filter(
            self.table.read(), incoming.select(*CELL_KEY_COLUMNS)
        )
        existing = candidates.select(cell_key, version.alias("held")).hint("merge")
        is_newer = F.col("held").isNull() | (version > F.col("held"))
        upserts = checkpoint(incoming.join(existing, "address", "left").where(is_newer))
        if not upserts.isEmpty():
            self.table.upsert(upserts, self.table.next_batch(), reduced=True)

    def read(self) -> DataFrame:
        """Return the current cells, excluding tombstones."""
        return drop_tombstones(self.table.read())


def drop_tombstones(cells: DataFrame) -> DataFrame:
    """Remove the tombstones from a cell table, if it has any."""
    if "deleted" not in cells.columns:
        return cells
    return cells.where(~F.col("deleted")).select(*TIMED_CELLS.columns)


def _is_put_or_delete() -> Column:
    return F.col("op").isNotNull() & F.col("op").isin(PUT, DELETE)
