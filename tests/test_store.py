"""Tests for the query semantics of the binary store."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    StoreBuilder,
    make_df,
    encode_short_qualifier,
    utc,
    write_tables,
)
from tests.compare import assert_same_rows
from windrow import Request, Store, select_points
from windrow.errors import (
    InvalidRequestError,
    SchemaError,
    SourceError,
    UndecodableCellError,
    UnknownMetricError,
    UnknownTagError,
    UnknownTagWarning,
)
from windrow.plans.decoding import decode_points

NOON = utc("2025-03-01 12:00")


def open_store(spark, builder: StoreBuilder, **options) -> Store:
    tables = make_df(spark, "cells", builder.cells), make_df(
        spark, "uid_cells", builder.uid_cells
    )
    return Store(*tables, **options)


def values(store: Store, *request_args, **options) -> list[float]:
    return sorted(
        row["value"]
        for row in store.values(Request(*request_args, **options)).collect()
    )


@pytest.fixture
def machines() -> StoreBuilder:
    builder = StoreBuilder()
    builder.put("cpu", {"a": "1", "b": "2", "c": "3"}, NOON, 1)
    builder.put("cpu", {"c": "3", "a": "1"}, NOON, 2)
    builder.put("cpu", {"a": "1"}, NOON, 3)
    builder.put("cpu", {"c": "3", "a": "2"}, NOON + timedelta(minutes=45), 4)
    builder.put("cpu", {}, NOON, 5)
    builder.put("cpu.user", {"a": "1"}, NOON, 6)
    return builder


def test_tags_match_in_any_position_and_order(spark, machines):
    store = open_store(spark, machines)
    assert values(store, "cpu", "a->1, c->3") == [1, 2]
    assert values(store, "cpu", {"c": "3", "a": "1"}) == [1, 2]
    assert values(store, "cpu", "a->1, c->3", match="any") == [1, 2, 3, 4]
    assert values(store, "cpu") == [1, 2, 3, 4, 5]


def test_bytes_spanning_two_tag_pairs_do_not_match(spark):
    builder = StoreBuilder()
    builder.put("cpu", {"a": "1", "b": "2"}, NOON, 1)
    misaligned_pair = builder.uid("tagk", "a") + builder.uid("tagv", "2")
    assert misaligned_pair in builder.cells[0][0]
    assert values(open_store(spark, builder), "cpu", "a->2") == []


@pytest.mark.parametrize("metric", ["cp", "CPU", "cpu.*", "cpu ", "a"])
def test_metric_name_must_match_exactly(spark, machines, metric):
    with pytest.raises(UnknownMetricError):
        open_store(spark, machines).query(metric)


@pytest.mark.parametrize("unknown", ["rack->1", "b->9", "b->*", "1->a"])
def test_unknown_tags_are_ignored_with_warning_or_raise(spark, machines, unknown):
    with pytest.warns(UnknownTagWarning, match="unknown tags"):
        assert values(open_store(spark, machines), "cpu", f"c->3, {unknown}") == [
            1,
            2,
            4,
        ]
    with pytest.raises(UnknownTagError):
        open_store(spark, machines, unknown_tags="fail").query("cpu", unknown)


@pytest.mark.parametrize(
    "specs", [("a", "*", "*"), ("*", "today", "*"), ("*", "*", "")]
)
def test_query_rejects_malformed_specs(spark, machines, specs):
    with pytest.raises(InvalidRequestError):
        open_store(spark, machines).query("cpu", *specs)


def test_time_bounds_apply_to_point_timestamp_not_row_base_time(spark, machines):
    store = open_store(spark, machines)
    assert values(store, "cpu", "*", "0103202512:30") == [4]
    assert values(store, "cpu", "*", "0103202512:00", "0103202512:45") == [1, 2, 3, 5]
    assert values(store, "cpu", "*", "0103202513:30", tz="Europe/Oslo") == [4]
    assert values(store, "cpu", "*", "0203202500:00", "0103202500:00") == []
    assert store.key_slice("cpu", "0103202512:30").isEmpty()
    assert store.key_slice("cpu", "*", "0103202512:01").count() == 5
    assert store.key_slice("disk").isEmpty()


def test_adjacent_time_ranges_have_no_gaps_or_overlap(spark):
    builder = StoreBuilder()
    max_offset = timedelta(milliseconds=(1 << 22) - 1)
    max_base_time = utc("1970-01-01") + timedelta(seconds=(1 << 32) - 1)
    base_times = [utc("1970-01-01"), NOON, utc("2038-01-19 03:14:08"), max_base_time]
    times = [
        (base + offset, base)
        for base in base_times
        for offset in (timedelta(0), max_offset)
    ]
    for i, (ts, base) in enumerate(times):
        builder.put("cpu", {}, ts, i, base=base)
    store = open_store(spark, builder)
    microsecond = timedelta(microseconds=1)
    for n_before, (ts, _) in enumerate(times):
        for boundary, count in ((ts, n_before), (ts + microsecond, n_before + 1)):
            assert values(store, "cpu", "*", "0101190000:00", boundary) == list(
                range(count)
            )
            assert values(store, "cpu", "*", boundary, "*") == list(
                range(count, len(times))
            )


def test_key_range_handles_max_metric_uid(spark):
    cells = [(b"\xff" * 7, "t", encode_short_qualifier(0), b"\x01", NOON)]
    uid_cells = [(b"top", "id", b"metrics", b"\xff\xff\xff")]
    store = Store(
        make_df(spark, "cells", cells), make_df(spark, "uid_cells", uid_cells)
    )
    assert values(store, "top") == values(store, "top", "*", "0101210000:00") == [1]
    assert values(store, "top", "*", "0101300000:00") == []


def test_three_metrics_from_raw_bytes_align_on_common_timestamp(spark):
    names = [("metrics", "temp", 1), ("metrics", "wind", 2), ("metrics", "pressure", 3)]
    names += [
        ("tagk", "place", 1),
        ("tagk", "run", 2),
        ("tagv", "fjord", 1),
        ("tagv", "r14", 2),
    ]
    rows = [
        ("000001 53C533E0", "000B", "41AC0000"),
        ("000002 53C533E0", "0000", "B4"),
        ("000003 53C533E0", "000B", "447D5000"),
        ("000001 53C541F0", "03CB", "C0500000"),
        ("000001 53C8D400", "0000", "2A"),
        ("000002 53C8D400", "0000", "FF"),
        ("000003 53C8D400", "000B", "447D5000"),
    ]
    unhex = bytes.fromhex
    cells = [
        (unhex(f"{prefix} 000001000001 000002000002"), "t", unhex(q), unhex(v))
        for prefix, q, v in rows
    ]
    uid_cells = [
        (name.encode(), "id", kind.encode(), uid.to_bytes(3))
        for kind, name, uid in names
    ]
    store = Store(
        make_df(spark, "cells", cells), make_df(spark, "uid_cells", uid_cells)
    )
    tags = "place->fjord, run->r14"
    time_range = ("1507201414:00", "1807201408:00")
    requests = {name: Request(name, tags, *time_range) for name in ("wind", "pressure")}
    aligned = store.align({"temp": Request("temp", tags), **requests})
    assert values(store, "temp", tags) == [-3.25, 21.5, 42]
    assert aligned.collect() == [(1405432800, 21.5, 180.0, 1013.25)]


def test_query_request_table_and_decoded_points_return_same_rows(spark, awkward_dir):
    store = Store.open(spark, awkward_dir)
    request = (
        "turbine.power",
        "geo.zone->coast, unit.model->k2",
        "2602202514:30",
        "0103202508:30",
    )
    columns = "series_key", "ts", "value"
    query_df = store.query(*request).select(*columns)
    assert query_df.count() > 100
    requests_df = make_df(
        spark, "requests", [(1, *request), (2, "no such metric", *request[1:])]
    )
    assert_same_rows(store.run(requests_df).select(*columns), query_df)
    decoded_df = select_points(store.decode().points(), Request(*request))
    assert_same_rows(decoded_df.select(*columns), query_df.dropna(subset="series_key"))


def test_store_opens_orc_tables(spark, machines, tmp_path):
    for name, rows in (("cells", machines.cells), ("uid_cells", machines.uid_cells)):
        make_df(spark, name, rows).write.orc(f"{tmp_path}/{name}.orc")
    assert values(
        Store.open(spark, str(tmp_path), file_format="orc"), "cpu", "a->1"
    ) == [1, 2, 3]


def test_store_rejects_invalid_schemas_and_unreadable_sources(
    spark, machines, tmp_path
):
    cells = make_df(spark, "cells", machines.cells)
    with pytest.raises(
        SchemaError, match="cells: qualifier must be binary but is missing"
    ):
        Store(cells.drop("qualifier"), cells)
    with pytest.raises(
        SchemaError, match="uid_cells: value must be binary but is string"
    ):
        Store(cells, cells.withColumn("value", F.hex("value")))
    with pytest.raises(SourceError):
        Store.open(spark, str(tmp_path))
    (tmp_path / "cells.parquet").write_text("made up for the test, and not Parquet")
    with pytest.raises(SourceError):
        Store.open(spark, str(tmp_path))


def test_decode_in_fail_mode_raises_before_writing_output(spark, machines, tmp_path):
    clean_dir = write_tables(
        tmp_path / "clean", cells=machines.cells, uid_cells=machines.uid_cells
    )
    assert decode_points(spark, clean_dir, on_error="fail").count() == len(
        machines.cells
    )
    machines.cells.append(
        (machines.cells[0][0], "t", encode_short_qualifier(1), b"\1\2", NOON)
    )
    dirty_dir = write_tables(
        tmp_path / "dirty", cells=machines.cells, uid_cells=machines.uid_cells
    )
    with pytest.raises(UndecodableCellError, match="bad_value"):
        decode_points(spark, dirty_dir, str(tmp_path / "out"), on_error="fail")
    assert not (tmp_path / "out").exists()
