"""Job outputs can be located, read and queried without rerunning the jobs."""

import json
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import StoreBuilder, make_df, utc, write_tables
from tests.compare import assert_same_rows
from windrow import Store, read_published
from windrow.errors import SourceError
from windrow.functions.hextext import binary_columns_to_hex
from windrow.operators.cells import push_down_key_ranges, explode_wide_rows
from windrow.plans import alignment, decoding, delivery, fleet, maintenance
from windrow.sources.commits import POINTER_FILE, list_active_commits
from windrow.sources.outputs import AppendTable, publish, published_path


def test_pointer_file_resolves_current_version_without_spark(spark, tmp_path):
    for size in (5, 2):
        publish(spark.range(size), str(tmp_path))
        assert (
            pq.read_table(
                tmp_path / (tmp_path / POINTER_FILE).read_text().strip()
            ).num_rows
            == size
        )


def test_append_table_compacts_batches_and_rejects_partial_reads(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), "id long, odd int", ["odd"], max_commits=3
    )
    for batch_id in [*range(8), 2]:
        table.append(
            spark.range(batch_id, batch_id + 1).withColumn("odd", F.lit(batch_id % 2)),
            batch_id,
        )
    assert 1 < len(list_active_commits(spark, str(tmp_path))) <= 3
    assert sorted(table.read().collect()) == [(i, i % 2) for i in range(8)]
    with pytest.raises(SourceError, match="several batches"):
        read_published(spark, str(tmp_path))


def test_merge_edits_publishes_single_table_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    merged_df = maintenance.cells_merge_edits(spark, awkward_dir, str(tmp_path))
    paths_before = set((tmp_path / "cells").iterdir())
    maintenance.cells_merge_edits(spark, awkward_dir, str(tmp_path))
    assert set((tmp_path / "cells").iterdir()) == paths_before
    active_df = read_published(spark, f"{tmp_path}/cells").where("NOT deleted")
    assert_same_rows(
        binary_columns_to_hex(active_df.drop("edit_id", "deleted")), merged_df
    )


@pytest.mark.parametrize(
    "job",
    [
        maintenance.store_consolidate,
        maintenance.cells_merge_edits,
        delivery.cells_hex_import,
    ],
)
def test_cell_tables_are_sorted_by_row_key_and_queryable(
    spark, fleet_dir, tmp_path, job
):
    job(spark, fleet_dir, str(tmp_path))
    files = sorted(Path(published_path(spark, f"{tmp_path}/cells")).glob("*.parquet"))
    keys = [key for file in files for key in pq.read_table(file)["row_key"].to_pylist()]
    assert all(prev_key <= next_key for prev_key, next_key in pairwise(keys))
    uid_cells = spark.read.parquet(f"{fleet_dir}/uid_cells.parquet")
    assert (
        Store.open_published(f"{tmp_path}/cells", uid_cells).query(fleet.POWER).count()
        > 0
    )


def test_hex_import_writes_valid_cells_and_quarantines_malformed_lines(spark, tmp_path):
    # Synthetic dump lines, two of them deliberately malformed.
    record = {"row_key": r"\x01\xAB", "family": "t", "qualifier": "02"}
    lines = [
        json.dumps(record | extra)
        for extra in ({}, {"x": float("nan")}, {"value": "0"})
    ]
    input_dir = write_tables(tmp_path / "in", hex_lines=enumerate(lines))
    delivery.cells_hex_import(spark, input_dir, str(tmp_path))
    [cell] = read_published(spark, f"{tmp_path}/cells").collect()
    assert (cell.row_key, cell.qualifier, cell.value) == (b"\x01\xab", b"\x02", None)
    quarantine_df = read_published(spark, f"{tmp_path}/quarantine").select(
        "line", "reason"
    )
    assert dict(quarantine_df.collect()) == {
        lines[1]: "bad_record",
        lines[2]: "bad_hex",
    }


def test_every_nested_cell_is_decoded_or_quarantined(spark, awkward_dir, tmp_path):
    n_decoded = decoding.wide_rows_decode(spark, awkward_dir, str(tmp_path)).count()
    n_rejected = (
        read_published(spark, f"{tmp_path}/quarantine").dropna(subset="reason").count()
    )
    cell_maps = pq.read_table(f"{awkward_dir}/wide_rows.parquet")[
        "cell_map"
    ].to_pylist()
    assert n_rejected > 0 and n_decoded + n_rejected == sum(
        len(cells or ()) for cells in cell_maps
    )


def test_key_range_filter_is_pushed_down_to_wide_row_scan(
    spark, fleet_dir, configure, capsys
):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    cells = explode_wide_rows(spark.read.parquet(f"{fleet_dir}/wide_rows.parquet"))
    points = Store(cells, spark.read.parquet(f"{fleet_dir}/uid_cells.parquet")).query(
        fleet.POWER
    )
    points.explain()
    assert (
        "GreaterThanOrEqual(row_key" in capsys.readouterr().out and points.count() > 0
    )


def test_key_range_pushdown_handles_many_metrics(spark):
    uids = [i.to_bytes(3) for i in (*range(1000), 0xFFFFFF)]
    requested_uids = [*uids[100:200], uids[-1]]
    cells = make_df(
        spark, "cells", [(uid + b"\xff" * 4, "t", b"", b"", None) for uid in uids]
    )
    ranges = [(uid, None, None) for uid in requested_uids]
    ranges = spark.createDataFrame(
        ranges, "metric_uid binary, start_s long, end_s long"
    )
    assert (
        sorted(row.row_key[:3] for row in push_down_key_ranges(cells, ranges).collect())
        == requested_uids
    )


def test_forecast_align_accepts_arbitrary_metrics(spark, tmp_path):
    builder = StoreBuilder()
    for metric, value in (("cpu.load", 1), ("disk.load", 2)):
        builder.put(metric, {"host": "a"}, utc("2025-03-01"), value)
    input_dir = write_tables(tmp_path, cells=builder.cells, uid_cells=builder.uid_cells)
    requests = ["cpu.load;host->a;*;*", "disk.load;host->a;2802202506:00;0303202500:00"]
    [row] = alignment.forecast_align(spark, input_dir, requests=requests).collect()
    assert (row.cpu_load, row.disk_load) == (1, 2)
