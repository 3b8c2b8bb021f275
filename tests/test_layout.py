"""Test binary layout decoding against literal bytes and ``struct``."""

import math
import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from windrow.functions import layout
from windrow.functions.hextext import from_escaped, to_escaped


def apply(spark, column_fn, inputs) -> list:
    df = spark.createDataFrame(pa.table({"input": inputs}))
    return df.select(column_fn(F.col("input"))).toArrow()[0].to_pylist()


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            layout.base_seconds,
            {
                "00000153C533E0": 1405432800,
                "000001F48648F0AA": 4102441200,
                "00000153C533": None,
            },
        ),
        (
            layout.offset_millis,
            {
                "E0FB": 3_599_000,
                "FFFF": 4_095_000,
                "F001770B": 1500,
                "FDBB9FC0": 3_599_999,
                "FFFFFFFF": 4_194_303,
                "": None,
                "FFFFFF": None,
                "FFFFFFFFFFFFFFFF": None,
            },
        ),
        (layout.low_flags, {"E0FB": 0xB, "F001772B": 0x2B, "01": None}),
        (layout.high_flags, {"E0FB": None, "A001772B": 0xA}),
        (
            layout.point_value,
            {
                "00": 0.0,
                "FF": 255.0,
                "41AC0000": 21.5,
                "C0500000": -3.25,
                "3DCCCCCD": 0.10000000149011612,
                "00000001": 2.0**-149,
                "FF800000": -math.inf,
                "": None,
                "010E": None,
                "4035800000000000": None,
            },
        ),
        (
            layout.has_whole_pairs,
            {"00": False, "00" * 7: True, "00" * 12: False, "00" * 19: True},
        ),
        (
            layout.has_distinct_keys,
            {
                "": True,
                "000001000002000002000002": True,
                "000001000002000001000003": False,
            },
        ),
        (
            lambda tags: layout.tag_pairs_to_hex(layout.split_tag_pairs(tags)),
            {"": "", "00008000000100007F000002": "00007F000002000080000001"},
        ),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decodes_literal_bytes(spark, configure, ansi, function, cases):
    configure("spark.sql.ansi.enabled", ansi)
    assert apply(spark, function, [bytes.fromhex(text) for text in cases]) == list(
        cases.values()
    )


def test_float32_widens_losslessly_for_every_sign_and_exponent(spark):
    rng = random.Random(1)
    packed_floats = [
        struct.pack(">I", sign_and_exponent << 23 | mantissa)
        for sign_and_exponent in range(512)
        for mantissa in (0, 1, 0x7FFFFF, rng.getrandbits(23))
    ]
    expected = [struct.unpack(">f", packed)[0] for packed in packed_floats]
    assert list(map(repr, apply(spark, layout.float_value, packed_floats))) == list(
        map(repr, expected)
    )
    assert apply(spark, layout.is_finite_value, packed_floats) == list(
        map(math.isfinite, expected)
    )


def test_escaped_hex_round_trips(spark):
    assert apply(spark, to_escaped, [b"\x00\xab", b"", None]) == [
        r"\x00\xab",
        r"\x",
        None,
    ]
    values = [b"", bytes(range(256)), b"\\x" * 30_000, None]
    assert apply(spark, lambda raw: from_escaped(to_escaped(raw)), values) == values


def test_malformed_hex_decodes_to_null(spark):
    # Synthetic inputs: odd lengths, invalid escapes, extra whitespace and non-ASCII digits.
    malformed = [r"\xabc", "0", "0g", r"\X00", "00 ", "00\n", " 0", "é", "٠٠"]
    assert apply(spark, from_escaped, malformed) == [None] * len(malformed)
    assert apply(spark, from_escaped, ["aB", r"\xA\xb", ""]) == [b"\xab", b"\xab", b""]
