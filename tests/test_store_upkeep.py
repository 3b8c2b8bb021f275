"""Test store rewrite, repair, backfill and retention against Python references and known results."""

import math
import struct
from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import StoreBuilder, long, encode_short_qualifier, utc, write_tables
from tests.compare import assert_same_rows, run_sql
from windrow import Store, read_published
from windrow.cli import main
from windrow.errors import DictionaryFullError, UnknownMetricWarning, UnknownTagWarning
from windrow.functions import encoding
from windrow.operators import backfill
from windrow.plans import alignment, maintenance, querying
from windrow.plans.terms_sql import at, build_feed_query
from windrow.sources.outputs import published_path

NOON = utc("2025-03-01T12:00")


def read_published_rows(spark, table_dir: Path) -> list[dict]:
    return pq.read_table(published_path(spark, str(table_dir))).to_pylist()


def test_regions_are_balanced_sorted_and_do_not_split_row_keys(
    spark, tmp_path, as_if_large, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    keys = [
        b"",
        b"\x00",
        b"\x00\x00",
        *(bytes([byte, 255 - byte]) for byte in range(256)),
    ]
    cells = [(key, family, b"q", None, NOON) for key in keys for family in "tu"]
    cells += [
        (b"\x80", "t", encode_short_qualifier(second), b"\x01", NOON)
        for second in range(300)
    ]
    input_dir = write_tables(tmp_path / "in", cells=cells + cells[:1] * 500)
    result = maintenance.store_key_order(spark, input_dir, str(tmp_path))
    rows = result.orderBy("region", "position").collect()
    cell_keys = [(bytes.fromhex(row[0]), row[1], bytes.fromhex(row[2])) for row in rows]
    assert cell_keys == sorted(cell[:3] for cell in cells)
    regions = [
        list(region_rows) for _, region_rows in groupby(rows, lambda row: row.region)
    ]
    assert all(
        prev[-1].row_key_hex != curr[0].row_key_hex for prev, curr in pairwise(regions)
    )
    for region_id, region_rows in enumerate(regions):
        assert [row[-2:] for row in region_rows] == [
            (region_id, i + 1) for i in range(len(region_rows))
        ]
        assert len(region_rows) <= len(cells) / 8 + max(
            Counter(row[0] for row in region_rows).values()
        )
        region_dir = Path(
            published_path(spark, f"{tmp_path}/cells"), f"region={region_id}"
        )
        tables = map(pq.read_table, sorted(region_dir.glob("*.parquet")))
        stored_qualifiers = [
            raw.as_py().hex().upper() for table in tables for raw in table["qualifier"]
        ]
        assert stored_qualifiers == [row.qualifier_hex for row in region_rows]


def test_query_on_regions_skips_most_rows(spark, fleet_dir, tmp_path):
    n_cells = maintenance.store_key_order(spark, fleet_dir, str(tmp_path)).count()
    result = querying.metric_query(spark, fleet_dir, cells_dir=f"{tmp_path}/cells")
    assert result.collect()
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < n_cells / 4
    assert_same_rows(
        result.distinct(), querying.metric_query(spark, fleet_dir).distinct()
    )


def test_repair_deduplicates_points_and_quarantines_rejected_cells(spark, tmp_path):
    builder = StoreBuilder()
    later = NOON + timedelta(hours=1)
    builder.put("m", {"a": "1", "b": "2"}, NOON, 9)
    builder.put("m", {"b": "2", "a": "1"}, NOON, 2.5, later)
    builder.put(
        "m", {"a": "1", "b": "2"}, NOON, 1, later, base=NOON - timedelta(minutes=5)
    )
    builder.put("m", {}, NOON, math.nan)
    builder.put("m", {}, utc("2106-01-01"), 1)
    input_dir = write_tables(tmp_path / "in", cells=[*builder.cells, builder.cells[1]])
    for _ in range(2):
        [point] = maintenance.store_repair(spark, input_dir, str(tmp_path)).collect()
        assert point == (builder.cells[0][0].hex().upper(), 0, 2.5, 1)
    reasons = {
        0: "superseded",
        2: "superseded",
        3: "not_finite",
        4: "time_out_of_range",
    }
    rejects = sorted(
        tuple(row.values())
        for row in read_published_rows(spark, tmp_path / "quarantine")
    )
    assert rejects == sorted(
        (*builder.cells[i], reason) for i, reason in reasons.items()
    )


def test_value_encoding_matches_struct_pack(spark):
    rng = np.random.default_rng(0)
    powers = [2.0**exponent for exponent in range(-152, 128)]
    values = [
        power * factor for power in powers for factor in (1, -1, 1 - 2**-24, 1 + 2**-24)
    ]
    values += (rng.normal(size=2000) * 10.0 ** rng.integers(-47, 37, 2000)).tolist()
    values += [0.0, -0.0, 255.0, 256.0, 7 + 1e-12, 3.4028235e38]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    for value, encoded in df.select(
        "value", encoding.encode_value_bytes(F.col("value"))
    ).collect():
        is_byte = value.is_integer() and 0 <= value <= 255
        assert encoded == (
            bytes([int(value)]) if is_byte else struct.pack(">f", value)
        ), value


def test_backfill_round_trips_feed_points(spark, fleet_dir, tmp_path):
    result = maintenance.points_bulk_load(spark, fleet_dir, str(tmp_path))
    query = f"""
        SELECT metric, series_key, make_timestamp(us // 1000 * 1000) AS ts,
               max(value)::FLOAT::DOUBLE AS value
        FROM fed_points
        WHERE us >= 0 AND us < {at("2106-01-01")} AND isfinite(TRY_CAST(value AS FLOAT))
        GROUP BY ALL"""
    expected = run_sql(fleet_dir, build_feed_query(query))
    assert_same_rows(
        result.select("metric", "series_key", "ts"), expected.drop_columns("value")
    )
    uid_cells = read_published(spark, f"{tmp_path}/uid_cells")
    store = Store.open_published(f"{tmp_path}/cells", uid_cells)
    decoded = store.decode().points("metric").drop("written_at")
    assert_same_rows(decoded, expected.drop_columns("series_key"))


def test_new_names_get_unused_uids_that_are_stable_across_runs(
    spark, tmp_path, as_if_large
):
    uid_1, uid_2 = (1).to_bytes(3), (2).to_bytes(3)
    existing_entries = [
        (b"old", "id", b"metrics", b"\xff" * 3),
        (b"z", "id", b"tagk", uid_1),
    ]
    orphan_cells = [
        (
            uid_1 + bytes(4) + uid_2 + uid_1,
            "t",
            encode_short_qualifier(0),
            b"\x01",
            NOON,
        )
    ]
    ts = NOON + timedelta(microseconds=1_500_900)
    points = [
        ("old", {"a": "", "z": "", "gone": None}, ts, 0.5),
        ("old", {"z": "", "a": ""}, ts - timedelta(microseconds=1), 7.0),
        ("new", None, NOON, -1.0),
        (None, None, NOON, 1.0),
        ("unused", None, utc("1969-12-31"), 1.0),
        ("unused", None, NOON, 1e39),
    ]
    base_hex = struct.pack(">I", int(NOON.timestamp())).hex().upper()
    new_points = [(f"m{i}", {f"k{i}": "v"}, NOON, 1.0) for i in range(5)]
    runs = []
    for extra_points in ([], new_points):
        tables = {
            "points": points + extra_points,
            "uid_cells": existing_entries,
            "cells": orphan_cells,
        }
        input_dir = write_tables(tmp_path / f"in{len(extra_points)}", **tables)
        rows = maintenance.points_bulk_load(spark, input_dir, str(tmp_path)).collect()
        runs.append({row.metric: row[3:] for row in rows})
        assert (
            len(read_published_rows(spark, tmp_path / "cells"))
            == len(rows)
            == 2 + len(extra_points)
        )
    dictionary = [
        tuple(row.values())
        for row in read_published_rows(spark, tmp_path / "uid_cells")
    ]
    assert (
        set(existing_entries) < set(dictionary) and runs[0].items() <= runs[1].items()
    )
    orphan_uids = {(b"metrics", uid_1), (b"tagk", uid_2), (b"tagv", uid_1)}
    assert orphan_uids.isdisjoint(entry[2:] for entry in dictionary)
    uids = {name.decode(): value.hex().upper() for name, _, _, value in dictionary}
    assert runs[0] == {
        "old": (
            f"FFFFFF{base_hex}000001{uids['']}{uids['a']}{uids['']}",
            f"{1500 * 64:08X}",
            "07",
        ),
        "new": (uids["new"] + base_hex, "0000", "BF800000"),
    }
    assert len({entry[2:] for entry in dictionary}) == len(dictionary) == 16
    reasons = sorted(
        row["reason"] for row in read_published_rows(spark, tmp_path / "quarantine")
    )
    assert reasons == ["no_metric", "not_finite", "time_out_of_range"]


def test_backfill_raises_when_uids_are_exhausted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(backfill, "MAX_UID", 1)
    points = [(metric, None, NOON, 1.0) for metric in "ab"]
    input_dir = write_tables(tmp_path, points=points, uid_cells=[], cells=[])
    with pytest.raises(DictionaryFullError):
        maintenance.points_bulk_load(spark, input_dir)


def test_retention_rolls_up_without_source_and_counts_each_reading_once(
    spark, tmp_path
):
    builder = StoreBuilder()
    times = (
        "03-03",
        "03-02T23:59",
        "02-27",
        "02-26T23:59",
        "02-26T23:01",
        "02-26T01:00",
    )
    for value, time in enumerate(times):
        builder.put("m", {}, utc(f"2025-{time}"), value * value)
    input_dir = write_tables(
        tmp_path / "in", cells=builder.cells * 2, uid_cells=builder.uid_cells
    )

    def run_retention(data_dir: str, **options: str) -> list[tuple]:
        result = maintenance.store_retention(spark, data_dir, str(tmp_path), **options)
        return result.orderBy("start_ts").select("tier", "n", "mean_value").collect()

    expected = [("day", 3, 50 / 3), ("hour", 1, 4), ("hour", 1, 1), ("raw", 1, 0)]
    assert (
        run_retention(input_dir)
        == run_retention("nowhere")
        == run_retention("nowhere", as_of="2025-01-01")
        == expected
    )
    expected_next_day = [
        ("day", 3, 50 / 3),
        ("day", 1, 4),
        ("hour", 1, 1),
        ("hour", 1, 0),
    ]
    assert run_retention("nowhere", as_of="2025-03-06") == expected_next_day


@pytest.mark.parametrize(
    "job", ["store_key_order", "store_repair", "points_bulk_load", "store_retention"]
)
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    input_dir = write_tables(tmp_path, cells=[], uid_cells=[], points=[])
    assert getattr(maintenance, job)(spark, input_dir).collect() == []


def test_live_cell_overrides_archive_only_for_same_cell_key(spark, tmp_path):
    builder = StoreBuilder()
    key = builder.key("m", int(NOON.timestamp()), {"a": "1"})
    cells = [
        (key, "t", encode_short_qualifier(0), b"\x01", NOON),
        (key, "t", encode_short_qualifier(1), None, NOON),
    ]
    columns = {
        encode_short_qualifier(0): b"\x02",
        encode_short_qualifier(1): b"\x03",
        long(0): b"\x04",
    }
    archive = {
        "wide_rows": [(key, columns), (key, columns), (key, None)],
        "uid_cells": builder.uid_cells,
    }

    def query_archive(input_dir: str, **options) -> list[tuple]:
        points = querying.archive_query(
            spark, input_dir, metric="m", start="*", end="*", **options
        )
        return sorted(points.select("source", "value").collect())

    with pytest.warns(UnknownTagWarning):
        merged = query_archive(
            write_tables(tmp_path / "both", cells=cells, **archive), tags="b->2"
        )
    assert merged == [("cells", 1), ("wide_rows", 4), ("wide_rows", 4)]
    archive_only = query_archive(
        write_tables(tmp_path / "alone", **archive), tags="a->1", live=False
    )
    assert [value for _, value in archive_only] == [2, 2, 3, 3, 4, 4]


def test_alignment_applies_tag_filters_per_request(spark, tmp_path):
    builder = StoreBuilder()
    for value, host in enumerate(("a", "b;c")):
        builder.put("load", {"host": host}, NOON, value)
    input_dir = write_tables(tmp_path, cells=builder.cells, uid_cells=builder.uid_cells)
    requests = ["load;host->a;*;*", "load;host->b;c;0103202512:00;*"]
    [row] = alignment.forecast_align(spark, input_dir, requests=requests).collect()
    assert (row.load_1, row.load_2) == (0, 1)


def test_unknown_metric_warns_in_api_and_fails_in_cli(spark, tmp_path, capsys):
    input_dir = write_tables(tmp_path, cells=[], uid_cells=[], wide_rows=[])
    output_dir = tmp_path / "out"
    with pytest.warns(UnknownMetricWarning):
        assert alignment.forecast_align(spark, input_dir, str(output_dir)).isEmpty()
    with pytest.warns(UnknownMetricWarning):
        assert querying.archive_query(spark, input_dir).isEmpty()
    assert main(["forecast_align", input_dir, "--out", str(output_dir)]) == 1
    assert main(["archive_query", input_dir, "--result", str(output_dir)]) == 1
    assert "no such metric" in capsys.readouterr().err and not output_dir.exists()


def test_repair_handles_row_keys_with_any_tag_count_and_order(
    spark, tmp_path, as_if_large
):
    prefix = (1).to_bytes(3) + struct.pack(">I", int(NOON.timestamp()))
    tag_pairs = [(0x3FFFFF + 0x100000 * i).to_bytes(3) + bytes(3) for i in range(11)]
    cells = []
    for n_tags in range(2, len(tag_pairs) + 1):
        *leading, pair_a, pair_b = tag_pairs[:n_tags]
        for value, trailing in enumerate(
            [(pair_a, pair_b), (pair_b, pair_a), (pair_a, pair_a[:5] + b"\x01")]
        ):
            cells.append(
                (
                    b"".join([prefix, *leading, *trailing]),
                    "t",
                    encode_short_qualifier(0),
                    bytes([value]),
                    NOON,
                )
            )
    input_dir = write_tables(tmp_path / "in", cells=cells)
    points = maintenance.store_repair(spark, input_dir, str(tmp_path)).collect()
    assert sorted(points) == [(cell[0].hex().upper(), 0, 1, 1) for cell in cells[::3]]
    reasons = Counter(
        row["reason"] for row in read_published_rows(spark, tmp_path / "quarantine")
    )
    assert reasons == {"superseded": 10, "bad_key": 10}


def test_backfill_keeps_max_value_for_duplicate_cell_keys(spark):
    values = [struct.pack(">f", -9.5), b"\x07", struct.pack(">f", 2.5)]
    rows = [
        (b"key", encode_short_qualifier(offset), values[(offset + shift) % 3], NOON)
        for shift in range(3)
        for offset in range(3)
    ]
    encoded = spark.createDataFrame(rows, ["row_key", "qualifier", "value", "ts"])
    cells = backfill.to_cell_table(encoded).select("qualifier", "value").collect()
    assert cells == [(encode_short_qualifier(offset), b"\x07") for offset in range(3)]
