"""Output writes are idempotent, recover from interruptions and preserve unrelated files."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.builders import StoreBuilder, make_df, utc
from tests.compare import assert_same_rows, run_sql
from tests.faults import Stopped, stop_after_write
from windrow import Store, export, read_points, read_published, write_points
from windrow.errors import SourceError, WindrowError
from windrow.operators.dictionary import Dictionary
from windrow.operators.incremental import IncrementalLoad
from windrow.operators.points import fed_points
from windrow.plans import decoding_sql, fleet, maintenance_sql
from windrow.plans.catalog import all_jobs
from windrow.plans.terms_sql import build_requests_query
from windrow.sources.commits import list_active_commits, superseded
from windrow.sources.hexdump import (
    select_valid_cells,
    parse_dump,
    read_lines,
    write_dump,
)
from windrow.sources.outputs import AppendTable, UpsertTable, publish, published_path
from windrow.sources.schemas import CELLS
from windrow.sources.scratch import new_scratch_path


def ids(table) -> list[int]:
    return sorted(row["id"] for row in table.collect())


def test_republish_replaces_table_and_preserves_unrelated_files(spark, tmp_path):
    output_dir = str(tmp_path)
    unrelated_file = tmp_path / "note.txt"
    unrelated_file.write_text("not ours")
    with pytest.raises(SourceError):
        read_published(spark, output_dir)
    publish(spark.range(5), output_dir)
    first_path = published_path(spark, output_dir)
    publish(spark.range(2), output_dir)
    assert ids(read_published(spark, output_dir)) == [0, 1]
    assert superseded(spark, output_dir) == [first_path] and unrelated_file.exists()


def test_failed_write_preserves_previous_version(spark, tmp_path):
    publish(spark.range(2), str(tmp_path))
    failing_col = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(Exception, match="made-up failure"):
        publish(spark.range(8).select(failing_col.alias("id")), str(tmp_path))
    assert ids(read_published(spark, str(tmp_path))) == [0, 1]
    assert ids(publish(spark.range(3), str(tmp_path))) == [0, 1, 2]


def test_append_is_idempotent_and_ignores_uncommitted_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    assert ids(table.read()) == []
    table.append(spark.range(2), 0)
    table.append(spark.range(2), 0)
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    spark.range(9).write.options(**no_success_marker).parquet(
        f"{tmp_path}/batch=000001-000001-00000000"
    )
    assert ids(table.read()) == [0, 1]
    table.append(spark.range(1, 3), 1)
    assert ids(table.read()) == [0, 1, 1, 2]


def test_upsert_merges_rows_and_limits_active_commits(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = UpsertTable(
        spark, str(tmp_path), "id long, n long", ["id"], sum_by_id, max_commits=3
    )
    table.upsert(spark.range(100_000).withColumn("n", F.lit(0)), 0)
    base_commit = list_active_commits(spark, str(tmp_path))[0]
    for batch_id in (1, 2, 2, 3, 4, 5, 1):
        table.upsert(spark.range(batch_id).withColumn("n", F.lit(1)), batch_id)
    active_commits = list_active_commits(spark, str(tmp_path))
    assert len(active_commits) <= 3 and active_commits[0] == base_commit
    expected = {0: 5, 1: 4, 2: 3, 3: 2, 4: 1}
    assert dict(table.read().where("n > 0").collect()) == expected
    table.compact()
    compacted = read_published(spark, str(tmp_path))
    assert (
        compacted.count() == 100_000
        and dict(compacted.where("n > 0").collect()) == expected
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(WindrowError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark)


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_points_round_trip(spark, awkward_dir, tmp_path, file_format):
    points = fleet.load_points(spark, awkward_dir)
    write_points(points, str(tmp_path), file_format)
    columns = "metric", "series_key", "ts", F.col("value").cast("string")
    reloaded = fed_points(read_points(spark, str(tmp_path), file_format))
    assert_same_rows(reloaded.select(*columns), points.select(*columns))


def test_csv_export_serializes_nested_columns_as_json(spark, tmp_path):
    df = spark.range(1).select(F.struct("id").alias("record"))
    assert export(df, str(tmp_path), "csv").first()["record"] == '{"id":0}'


def test_cells_round_trip_through_hex_dump(spark, awkward_dir, tmp_path):
    cells = fleet.load_cells(spark, awkward_dir).select(*CELLS.columns)
    write_dump(cells, str(tmp_path))
    lines = read_lines(spark, published_path(spark, str(tmp_path)))
    assert_same_rows(select_valid_cells(parse_dump(lines)).drop("file"), cells)


@pytest.mark.parametrize(
    "name, statement",
    [
        ("decode_points", decoding_sql.DECODE_POINTS),
        ("store_consolidate", maintenance_sql.STORE_CONSOLIDATE),
        ("cells_merge_edits", maintenance_sql.CELLS_MERGE_EDITS),
    ],
    ids=["decode", "consolidate", "merge"],
)
def test_reruns_are_idempotent_after_interruption(
    spark, awkward_dir, tmp_path, name, statement
):
    job = all_jobs()[name]
    expected = run_sql(awkward_dir, statement)
    with stop_after_write(), pytest.raises(Stopped):
        job(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(job(spark, awkward_dir, str(tmp_path)), expected)
    assert (
        read_published(spark, f"{tmp_path}/quarantine").dropna(subset="reason").count()
        > 0
    )


def test_requests_run_reports_rejected_requests_and_dropped_tags(
    spark, awkward_dir, tmp_path
):
    all_jobs()["requests_run"](spark, awkward_dir, str(tmp_path))
    rejected_sql = (
        "SELECT request_id, status AS reason FROM resolved WHERE status <> 'ok'"
    )
    dropped_sql = (
        "SELECT request_id, tag_key, tag_value FROM wanted_uids WHERE NOT kept"
    )
    for table, query in (("refused", rejected_sql), ("dropped_pairs", dropped_sql)):
        expected = run_sql(awkward_dir, build_requests_query(query))
        actual = read_published(spark, str(Path(tmp_path, table)))
        assert_same_rows(actual.select(*expected.column_names), expected)


def test_interrupted_load_resumes_from_first_uncommitted_day(
    spark, awkward_dir, tmp_path
):
    store = Store.open(spark, awkward_dir)
    load = IncrementalLoad(spark, str(tmp_path))
    assert (
        load.run(store.cells, store.dictionary, through=date(2025, 2, 28))[-1].day == 28
    )
    with stop_after_write(2), pytest.raises(Stopped):
        load.run(store.cells, store.dictionary)
    assert load.run(store.cells, store.dictionary) == [
        date(2025, 3, 1),
        date(2025, 3, 2),
    ]
    assert load.run(store.cells, store.dictionary) == []
    expected = run_sql(awkward_dir, maintenance_sql.POINTS_INCREMENTAL_LOAD)
    assert_same_rows(load.read(), expected)
    assert_same_rows(load.quarantine.read(), store.decode().rejects().distinct())


def test_day_with_late_arriving_cells_is_reloaded(spark, tmp_path):
    builder = StoreBuilder()
    load = IncrementalLoad(spark, str(tmp_path))
    for hour, (tags, value) in enumerate(
        [({"a": "1", "b": "2"}, 9), ({"b": "2", "a": "1"}, 4)]
    ):
        builder.put(
            "cpu", tags, utc("2020-01-01"), value, utc(f"2025-03-01 0{hour}:00")
        )
        dictionary = Dictionary(make_df(spark, "uid_cells", builder.uid_cells))
        assert load.run(make_df(spark, "cells", builder.cells), dictionary) == [
            date(2025, 3, 1)
        ]
        assert [row["value"] for row in load.points.read().collect()] == [value]
