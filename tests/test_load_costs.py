"""Upserts merge only the affected partitions, and daily incremental loads skip older cells."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from tests.builders import StoreBuilder, make_df, utc
from tests.work import measured
from windrow import read_published, settings
from windrow.operators.dictionary import Dictionary
from windrow.operators.incremental import IncrementalLoad
from windrow.sources.outputs import UpsertTable


def test_large_upsert_merges_only_affected_partitions(spark, tmp_path, configure):
    def sum_by_key(df):
        return df.groupBy("id", "day").agg(F.sum("n").alias("n"))

    def make_batch(start: int, end: int):
        return spark.range(start, end).selectExpr("id", "1L AS n", "id div 1000 AS day")

    schema = "id long, n long, day long"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["id"], sum_by_key, partition_by=["day"]
    )
    table.upsert(make_batch(0, 20_000), 0)
    table.upsert(make_batch(19_500, 20_500), 1)
    configure(settings.BROADCAST_BYTES.key, 1000)
    with measured(spark) as stats:
        assert dict(table.read().groupBy("n").count().collect()) == {1: 20_000, 2: 500}
    assert 0 < stats["rows_shuffled"] < 2500
    table.compact()
    assert read_published(spark, str(tmp_path)).agg(F.sum("n")).first()[0] == 21_000


def test_daily_load_skips_files_from_earlier_days(spark, tmp_path):
    builder = StoreBuilder()
    cells_path = str(tmp_path / "cells")
    builder.put("cpu", {"a": "1"}, utc("2025-02-01"), 1, utc("2025-02-01"))
    builder.put("cpu", {"a": "1"}, utc("2025-02-01"), 2, utc("2025-03-01"))
    make_df(spark, "cells", builder.cells[:1] * 5000).write.parquet(cells_path)
    dictionary = Dictionary(make_df(spark, "uid_cells", builder.uid_cells))
    load = IncrementalLoad(spark, str(tmp_path / "out"))
    load.run(spark.read.parquet(cells_path), dictionary)

    make_df(spark, "cells", builder.cells[1:]).write.parquet(cells_path, mode="append")
    with measured(spark) as stats:
        loaded_days = load.run(
            spark.read.parquet(cells_path), dictionary, since=date(2025, 3, 1)
        )
    assert loaded_days == [date(2025, 3, 1)] and 0 < stats["rows_read"] < 100
    assert [row.value for row in load.read().collect()] == [2]


def test_backfill_rereads_its_output_only_once(spark, tmp_path):
    builder = StoreBuilder()
    cells_path = str(tmp_path / "cells")
    n_cells = 3000
    for i in range(n_cells):
        ts = utc("2025-03-01") + timedelta(minutes=i)
        builder.put("cpu", {"a": "1"}, ts, 1, ts + timedelta(days=i % 100 == 0))
    make_df(spark, "cells", builder.cells).write.parquet(cells_path)
    dictionary = Dictionary(make_df(spark, "uid_cells", builder.uid_cells))
    load = IncrementalLoad(spark, str(tmp_path / "out"))
    with measured(spark) as stats:
        load.run(spark.read.parquet(cells_path), dictionary)
    # Four scans of the cells (for days, names, rejects and points), plus one of the points.
    assert stats["rows_read"] < 5.1 * n_cells
    with measured(spark) as stats:
        points = load.read()
    assert stats["rows_read"] < 0.1 * n_cells
    assert points.count() == n_cells


def test_upsert_handles_null_and_special_character_partition_values(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("id", "zone", "day").agg(F.sum("n").alias("n"))

    schema = "id long, n long, zone string, day long"
    zones = [None, "a/b=c", "*", "x y%20", "{é}"]
    table = UpsertTable(
        spark, str(tmp_path), schema, ["id"], sum_by_key, partition_by=["zone", "day"]
    )
    rows = [(row_id, 1, zone, row_id % 2) for row_id, zone in enumerate(zones)]
    for batch_id, upserts in enumerate([rows, [], rows * 2 + [(9, 1, "new", None)]]):
        table.upsert(spark.createDataFrame(upserts, schema), batch_id)
    merged = [(row_id, 3, zone, day) for row_id, _, zone, day in rows]
    assert sorted(table.read().collect()) == [*merged, (9, 1, "new", None)]
