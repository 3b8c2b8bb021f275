"""Maintenance jobs that load, merge, repair and downsample cell and points tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions import layout
from windrow.functions.hextext import binary_columns_to_hex
from windrow.operators.backfill import Backfill, to_cell_table
from windrow.operators.cells import CELL_KEY_COLUMNS, cell_value, explode_wide_rows
from windrow.operators.dictionary import Dictionary
from windrow.operators.incremental import IncrementalLoad
from windrow.operators.regions import assign_regions, with_positions
from windrow.operators.repair import Repair
from windrow.operators.retention import (
    TIERS_SCHEMA,
    RetentionPolicy,
    to_raw_tier,
    with_means,
)
from windrow.operators.upkeep import EditedCells, consolidate, find_unsupported_edits
from windrow.plans import fleet
from windrow.settings import session_settings
from windrow.sources.hexdump import (
    select_rejected_lines,
    select_valid_cells,
    parse_dump,
)
from windrow.sources.inputs import read_table, spread
from windrow.sources.outputs import (
    ROWS_PER_FILE,
    range_partition_and_sort,
    is_published,
    publish,
    published_path,
    read_published,
)
from windrow.sources.schemas import (
    CELLS,
    CELL_EDITS,
    HEX_LINES,
    POINTS,
    UID_CELLS,
    WIDE_ROWS,
)
from windrow.sources.scratch import (
    checkpoint,
    resolve_output_folder,
    checkpoint_to_parquet,
)
from windrow.sources.tasks import sized_by, sized_for
from windrow.store import Store

# With many small groups, object hash aggregation falls back to sorting and the rows get sorted
# three times. Disable it so they are sorted only once.
_COLLECT_BY_SORTING = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def store_consolidate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the snapshot, wide-row archive and hex dump, in that order of precedence.

    Writes ``cells`` sorted by key and sends malformed dump lines to ``quarantine``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    snapshot = fleet.load_cells(spark, data_dir)
    archive = read_table(spark, data_dir, WIDE_ROWS)
    dump = checkpoint(parse_dump(spread(read_table(spark, data_dir, HEX_LINES))))
    publish(select_rejected_lines(dump), f"{out_dir}/quarantine")
    sources = {
        "cells": snapshot,
        "wide_rows": explode_wide_rows(archive),
        "hex_lines": select_valid_cells(dump),
    }
    cells = range_partition_and_sort(consolidate(sources), CELL_KEY_COLUMNS)
    return binary_columns_to_hex(publish(cells, f"{out_dir}/cells").drop("family"))


@sized_by(CELLS, CELL_EDITS)
def cells_merge_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the change log of puts and deletes to a copy of the cell table.

    Maintains the copy in ``cells``, compacted and sorted by key. Log rows with an unsupported
    operation are written to ``quarantine``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    snapshot = fleet.load_cells(spark, data_dir)
    edits = read_table(spark, data_dir, CELL_EDITS)
    target = EditedCells(spark, f"{out_dir}/cells")
    target.start_from(snapshot)
    publish(find_unsupported_edits(edits), f"{out_dir}/quarantine")
    target.merge(edits)
    target.table.compact()
    return binary_columns_to_hex(target.read())


@sized_by(CELLS)
def points_incremental_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: str | None = None,
) -> DataFrame:
    """Load each day's newly written cells into a points table, upserting late corrections.

    Maintains ``points``, ``quarantine`` and ``increments``, which tracks processed days. Set
    ``since`` (``yyyy-MM-dd``) on daily runs to skip cells written before that date.
    """
    loader = IncrementalLoad(spark, resolve_output_folder(spark, out_dir))
    cells = fleet.load_cells(spark, data_dir)
    dictionary = fleet.load_dictionary(spark, data_dir)
    loader.run(cells, dictionary, since=date.fromisoformat(since) if since else None)
    return loader.read()


@sized_by(CELLS)
def store_key_order(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    region_rows: int = ROWS_PER_FILE,
) -> DataFrame:
    """Rewrite the cell table as balanced, sorted key ranges to enable partition pruning.

    Writes ``cells`` partitioned by region; pass its path to ``metric_query`` as ``cells_dir``.
    """
    cells = assign_regions(fleet.load_cells(spark, data_dir), region_rows)
    published = publish(
        cells,
        f"{resolve_output_folder(spark, out_dir)}/cells",
        ["region"],
        keep_order=True,
    )
    return binary_columns_to_hex(with_positions(published))


@sized_by(CELLS)
def store_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate points and compact the store into one wide row per series and hour.

    Writes ``wide_rows`` and sends invalid and superseded cells to ``quarantine``. Returns the
    written points, each with the cell count of its row.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    repair = Repair(spread(fleet.load_cells(spark, data_dir)))
    publish(repair.rejects(), f"{out_dir}/quarantine")
    with session_settings(spark, _COLLECT_BY_SORTING):
        wide_rows = publish(repair.wide_rows(), f"{out_dir}/wide_rows")
    with_counts = wide_rows.withColumn("row_cells", F.size("cell_map").cast("long"))
    cells = with_counts.select(
        "row_key", "row_cells", F.explode("cell_map").alias("qualifier", "value")
    )
    offset = layout.offset_millis(F.col("qualifier")).alias("offset_ms")
    return binary_columns_to_hex(
        cells.select("row_key", offset, cell_value().alias("value"), "row_cells")
    )


@sized_by(POINTS, CELLS)
def points_bulk_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the store by encoding the entire feed as cells and assigning UIDs to new names.

    Writes the updated dictionary to ``uid_cells`` before writing ``cells``. Rows that cannot be
    stored go to ``quarantine``. Reruns reuse the published dictionary, so UIDs are stable. No
    other writer may assign UIDs until the store has switched to that dictionary.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    uid_cells = read_table(spark, data_dir, UID_CELLS).select(*UID_CELLS.columns)
    snapshot = fleet.load_cells(spark, data_dir)
    dictionary_dir = f"{out_dir}/uid_cells"
    backfill = Backfill(fleet.load_feed(spark, data_dir))
    if is_published(spark, dictionary_dir):
        published = read_published(spark, dictionary_dir, UID_CELLS.ddl)
        new_uid_cells = uid_cells.join(
            published.hint("merge"), list(CELL_KEY_COLUMNS), "left_anti"
        )
        uid_cells = published.unionByName(new_uid_cells)
    entries = backfill.new_entries(Dictionary(uid_cells), snapshot)
    dictionary = Dictionary(publish(uid_cells.unionByName(entries), dictionary_dir))
    publish(backfill.rejects(), f"{out_dir}/quarantine")
    encoded = checkpoint_to_parquet(backfill.encode(dictionary))
    publish(to_cell_table(encoded), f"{out_dir}/cells")
    return binary_columns_to_hex(encoded)


@sized_by(CELLS)
def store_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: str = "2025-03-05",
    first_as_of: str = "2025-03-03",
    raw_days: int = 2,
    hourly_days: int = 6,
) -> DataFrame:
    """Downsample expired raw readings to hourly and then daily rollups, as of a UTC date.

    Maintains ``tiers``, partitioned by tier, and replaces all three partitions together. The first
    run bootstraps them from the store as of ``first_as_of``. Later runs apply the retention policy
    to the existing tiers without reading the store.
    """
    policy = RetentionPolicy(raw_days, hourly_days)
    as_of_date = date.fromisoformat(as_of)
    tiers_dir = f"{resolve_output_folder(spark, out_dir)}/tiers"
    if not is_published(spark, tiers_dir):
        initial_date = min(date.fromisoformat(first_as_of), as_of_date)
        store = Store.open(spark, data_dir)
        tiers = store.reduce_readings(
            lambda readings: policy.age(to_raw_tier(readings), initial_date)
        )
        publish(tiers, tiers_dir, ["tier"], keep_order=True)
    with sized_for(spark, published_path(spark, tiers_dir)):
        updated_tiers = policy.age(
            read_published(spark, tiers_dir, TIERS_SCHEMA), as_of_date
        )
        return with_means(publish(updated_tiers, tiers_dir, ["tier"], keep_order=True))
