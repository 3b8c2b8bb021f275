"""Overlapping requests share computation, and each counts only for series where it matches a point."""

import random
from datetime import timedelta

import pytest

from tests.builders import StoreBuilder, utc, write_tables
from tests.compare import assert_same_rows, run_sql
from tests.work import measured
from windrow.plans.saved_requests import series_demand
from windrow.plans.saved_requests_sql import SERIES_DEMAND

START = utc("2025-03-01")


def spec(minute: int | None) -> str:
    return "*" if minute is None else f"{START + timedelta(minutes=minute):%d%m%Y%H:%M}"


def write_store(path, points, requests) -> str:
    """Write store tables from ``(tags, minute)`` points and ``(id, tags, start, end)`` requests."""
    builder = StoreBuilder()
    for tags, minute in points:
        builder.put("cpu", tags, START + timedelta(minutes=minute), 1)
    rows = [
        (request_id, "cpu", tags, spec(start), spec(end), None)
        for request_id, tags, start, end in requests
    ]
    return write_tables(
        path, cells=builder.cells, uid_cells=builder.uid_cells, requests=rows
    )


def test_shuffle_size_does_not_scale_with_wildcard_request_count(spark, tmp_path):
    points = [
        ({"unit": str(unit)}, minute) for unit in range(300) for minute in (100, 400)
    ]
    rows_shuffled = {}
    for n_requests in (2, 60):
        requests = [(i, "*", i, 500 + i) for i in range(n_requests)]
        input_dir = write_store(tmp_path / str(n_requests), points, requests)
        with measured(spark) as stats:
            rows = series_demand(spark, input_dir).collect()
        assert [row[2:] for row in rows] == [(2, n_requests, 2)] * 300
        rows_shuffled[n_requests] = stats["rows_shuffled"]
    assert rows_shuffled[60] < 1.5 * rows_shuffled[2]


@pytest.mark.parametrize("large", [False, True])
def test_requests_within_data_gaps_are_not_counted(spark, tmp_path, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng, points, requests = random.Random(0), [], []
    for unit in range(40):
        tag_pairs = [("unit", str(unit)), ("zone", str(unit % 2))]
        for _ in range(rng.choice([1, 3, 30])):
            points.append(
                (dict(rng.sample(tag_pairs, 2)), rng.randrange(0, 3000, 10) + 0.5)
            )
    for i in range(400):
        tags = rng.choice(["*", "zone->1", "unit->7"])
        start = rng.randrange(0, 3000, 10)
        end = start + rng.choice([-10, 0, 1 if tags == "*" else 40, 50, 300])
        requests.append(
            (i, tags, None if i % 50 == 0 else start, None if i % 70 == 0 else end)
        )
    input_dir = write_store(tmp_path, points, requests)
    assert_same_rows(series_demand(spark, input_dir), run_sql(input_dir, SERIES_DEMAND))


@pytest.mark.parametrize(
    "requests, n_requests, n_read",
    [
        ([], 0, 0),
        (
            [(1, None, 0, 60), (None, "*", 0, 60), (2, "*", 10, 10), (3, "*", 11, 50)],
            0,
            0,
        ),
        ([(1, "*", 0, 20), (1, "*", 5, 60), (2, "*", 15, 30), (3, "*", 25, 55)], 2, 2),
    ],
    ids=["none", "null and empty", "repeated id"],
)
def test_request_edge_cases(spark, tmp_path, requests, n_requests, n_read):
    input_dir = write_store(tmp_path, [({}, 10), ({}, 50)], requests)
    assert series_demand(spark, input_dir).collect() == [
        ("cpu", "", 2, n_requests, n_read)
    ]


def test_ignores_undecodable_cells_and_unresolved_uids(spark, tmp_path):
    builder = StoreBuilder()
    for unit in "aab":
        builder.put("cpu", {"unit": unit}, START, 1)
    uid_cells = builder.uid_cells
    builder.put("cpu", {"unit": "unnamed"}, START, 1)
    # Synthetic cells with null values; unit b has no other cells.
    null_value_cells = [(*cell[:3], None, START) for cell in builder.cells[1:3]]
    cells = [*builder.cells[:2], builder.cells[3], *null_value_cells]
    requests = [(1, "cpu", "*", "*", "*", None)]
    input_dir = write_tables(
        tmp_path, cells=cells, uid_cells=uid_cells, requests=requests
    )
    assert series_demand(spark, input_dir).collect() == [("cpu", "unit=a", 2, 1, 2)]
