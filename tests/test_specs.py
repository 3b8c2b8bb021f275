"""Tests for tag spec parsing, date spec parsing and series keys."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, utc
from windrow.errors import InvalidRequestError
from windrow.functions.specs import parse_tags
from windrow.functions.tags import series_key
from windrow.request import parse_time_bound, parse_tag_spec

TRIM_CHARS = "".join(map(chr, range(0x21)))


@pytest.mark.parametrize(
    "spec, tags",
    [
        ("*", {}),
        ("\t* \n", {}),
        ("b -> 2,a->1", {"a": "1", "b": "2"}),
        ("a->2,a->1,, ", {"a": "1"}),
        ("a->*", {"a": "*"}),
        ("a-->>b", {"a-": ">b"}),
        ("a-> b", {"a": " b"}),
        ("it's->${x} :y", {"it's": "${x} :y"}),
        ({"a,b": " c->d "}, {"a,b": " c->d "}),
    ],
)
def test_parses_valid_tag_specs(spark, spec, tags):
    assert parse_tag_spec(spark, spec) == tags


@pytest.mark.parametrize(
    "spec", [None, "", " ", ",", "a", "a->", "->b", "a->b->c", ",a->b", "*,"]
)
def test_rejects_malformed_tag_specs(spark, spec):
    with pytest.raises(InvalidRequestError):
        parse_tag_spec(spark, spec)


def reference_parse_tags(spec: str) -> dict | None:
    text = spec.strip(TRIM_CHARS)
    if text == "*":
        return {}
    entries = text.rstrip(",").split(",")
    pairs = [
        [part.strip(TRIM_CHARS) for part in entry.split("->")] for entry in entries
    ]
    return dict(pairs) if all(len(pair) == 2 and all(pair) for pair in pairs) else None


def test_random_tag_specs_match_reference_parser(spark):
    rng = random.Random(4)
    tokens = [
        "a->1,",
        "a->2,",
        "b -> 1,",
        "é->*",
        "a",
        "->",
        ",",
        " ",
        "\x00",
        "*",
        "-",
        ">",
    ]
    weights = [6, 6, 6, 3, 1, 1, 1, 2, 1, 1, 1, 1]
    specs = [
        "".join(rng.choices(tokens, weights, k=rng.randint(0, 6))) for _ in range(3000)
    ]
    parsed = spark.createDataFrame(pa.table({"spec": specs})).select(
        parse_tags(F.col("spec"))
    )
    assert [row[0] for row in parsed.collect()] == [
        reference_parse_tags(spec) for spec in specs
    ]


@pytest.mark.parametrize(
    "bound, tz, moment",
    [
        ("1507201414:00", "UTC", "2014-07-15 14:00"),
        ("1507201414:00", "Europe/Oslo", "2014-07-15 12:00"),
        ("2902202423:59", "UTC", "2024-02-29 23:59"),
        ("0101000100:00", "UTC", "0001-01-01"),
        ("1010158200:00", "UTC", "1582-10-10"),
        ("3112999923:59", "UTC", "9999-12-31 23:59"),
        (datetime(2025, 1, 1), "Asia/Tokyo", "2024-12-31 15:00"),
        (datetime(2025, 1, 1, tzinfo=timezone.utc), "Asia/Tokyo", "2025-01-01"),
    ],
)
def test_parses_time_bounds_to_epoch_micros(spark, bound, tz, moment):
    expected = (utc(moment) - utc("1970-01-01")) // timedelta(microseconds=1)
    assert parse_time_bound(spark, bound, tz) == expected


@pytest.mark.parametrize(
    "spec",
    [
        "",
        " *",
        "3207201414:00",
        "2902202500:00",
        "0113202500:00",
        "0101000000:00",
        "0101202524:00",
        "0101202500:60",
        "101202500:00",
        "0101202500:00\n",
        "٠١01202500:00",
    ],
)
def test_rejects_invalid_dates_without_rollover(spark, spec):
    with pytest.raises(InvalidRequestError):
        parse_time_bound(spark, spec)


@pytest.mark.parametrize("bound", ["0101202500:00", datetime(2025, 1, 1)])
def test_unknown_time_zone_raises_time_zone_error(spark, bound):
    with pytest.raises(ValueError, match="no such time zone"):
        parse_time_bound(spark, bound, "Mars/Base")


def test_series_keys_sort_by_key_and_escape_separators(spark):
    tags_by_key = {
        "a=1,a.b=2,b=3": [("b", "3"), ("a.b", "2"), ("gone", None), ("a", "1")],
        r"a=1\,b\=2": [("a", "1,b=2")],
        r"=,\\=x": [("\\", "x"), ("", "")],
        "": None,
    }
    points = make_df(
        spark, "points", [("m", tags, None, None) for tags in tags_by_key.values()]
    )
    assert [
        row[0] for row in points.select(series_key(F.col("tags"))).collect()
    ] == list(tags_by_key)
