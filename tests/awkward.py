"""Generate a small fleet dataset with exact boundary values and frequent edge cases.

All data is synthetic, including the deliberately malformed cells and lines.
"""

import json
import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import (
    StoreBuilder,
    encode_value,
    encode_short_qualifier,
    utc,
    write_tables,
)

MAIN_SITE_TAGS = {"geo.zone": "coast", "geo.site": "velmorqua-0"}
STATION_TAGS = [
    MAIN_SITE_TAGS,
    {**MAIN_SITE_TAGS, "mast.level": "80"},
    {"geo.zone": "Coast", "geo.site": "a,b=c\\"},
    {"geo.site": ""},
]
TURBINE_TAGS = [
    {**MAIN_SITE_TAGS, "unit.id": "wt-2", "unit.model": "k2"},
    {**MAIN_SITE_TAGS, "unit.id": "wt-￮", "unit.model": "k2"},
    {**MAIN_SITE_TAGS, "unit.id": "wt-\U0001f32c", "unit.model": "m5"},
    {**STATION_TAGS[2], "unit.id": "wt-7", "unit.model": "k2"},
    {"geo.zone": "coast", "unit.id": "wt-8"},
    {},
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    " turbine.power ",
    "Turbine.Power",
    "turbine.power.limit",
    "a/b%20c=d",
    'say "so",\\',
    "two\nlines",
    "old\r\nline\rends",
    "# \t\x00",
    "null",
    "007",
    "__HIVE_DEFAULT_PARTITION__",
    "lüfter 点検",
    "x" * 300,
]
EDGE_CASE_VALUES = [math.nan, math.inf, -math.inf, -0.0]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all seven edge-case tables to ``output_dir``."""
    rng = random.Random(11)
    store = _build_store(rng)
    # The archive overlaps the store's oldest row: one cell key is in both, one is archive-only.
    oldest_key = store.key(
        "wx.observed.air_temp", int(utc("2025-02-25").timestamp()), MAIN_SITE_TAGS
    )
    overlapping_row = (
        oldest_key,
        {
            encode_short_qualifier(0): encode_value(2),
            encode_short_qualifier(60): encode_value(3),
        },
    )
    write_tables(
        output_dir,
        cells=[
            *store.cells,
            (
                oldest_key,
                "t",
                encode_short_qualifier(0),
                encode_value(1),
                utc("2025-02-28"),
            ),
        ],
        uid_cells=store.uid_cells + _edge_case_uid_rows(store),
        wide_rows=[*_generate_wide_rows(rng, store.cells), overlapping_row],
        hex_lines=enumerate(_generate_hex_lines(rng, store.cells)),
        cell_edits=_generate_cell_edits(rng, store.cells),
        points=_generate_feed_rows(rng),
        requests=_requests(rng),
    )


def _timestamp_range(start: str, days: float, step_minutes: float) -> list[datetime]:
    steps = range(int(days * 1440 / step_minutes))
    return [utc(start) + timedelta(minutes=step * step_minutes) for step in steps]


def _sine_wave(ts: datetime, period_hours: float) -> float:
    return math.sin(ts.timestamp() / 3600 / period_hours * math.tau)


def _generate_weather_values(rng: random.Random, ts: datetime) -> dict[str, float]:
    return {
        "air_temp": 1
        + 4 * _sine_wave(ts, 24)
        + 2 * _sine_wave(ts, 61)
        + rng.gauss(0, 0.7),
        "wind_dir": float(rng.choice([350, 10, 370, -20, 0, 95])),
        "air_pressure": 1000 + 9 * _sine_wave(ts, 83) + rng.gauss(0, 1),
        "humidity": float(round(60 + 1.4 * _sine_wave(ts, 50))),
        "wind_speed": 7 + 5 * _sine_wave(ts, 31) + rng.gauss(0, 0.3),
    }


def _generate_turbine_values(rng: random.Random, ts: datetime) -> dict[str, float]:
    rpm = 9 + 6 * _sine_wave(ts, 31) + rng.gauss(0, 0.4)
    return {
        "rotor_rpm": rpm,
        "power": max(0.0, 9 * rpm**2 - 150 + rng.gauss(0, 30)),
        "gear_temp": float(
            round(57 + math.copysign(4, _sine_wave(ts, 100)) + rng.gauss(0, 2))
        ),
        "energy": float(ts.timestamp() // 7200 % 37),
        "state": float(rng.random() < 0.9),
    }


def _generate_clean_feed_rows(rng: random.Random) -> Iterator[tuple]:
    for tags in STATION_TAGS:
        for ts in _timestamp_range("2025-03-05", 8, 60):
            for name, value in _generate_weather_values(rng, ts).items():
                yield f"wx.observed.{name}", tags, ts, value
    for i, tags in enumerate(TURBINE_TAGS):
        clock_skew = timedelta(microseconds=[0, 1, 420_000_001][i % 3])
        for ts in _timestamp_range("2025-03-05", 8, 30):
            if not (ts.day == 7 and 3 < ts.hour < 5 + i):
                for name, value in _generate_turbine_values(rng, ts).items():
                    yield f"turbine.{name}", tags, ts + clock_skew, value
    for ts in _timestamp_range("2025-03-08 21:00", 0.3, 0.1):
        yield "grid.frequency", {"unit.id": "meter"}, ts, 50 + rng.gauss(
            0, 0.02
        ) / rng.random()
    # A burst of thousands of readings within seconds, plus some exactly three hours later.
    for step in range(3500):
        ts = utc("2025-03-08 23:59:59") + timedelta(microseconds=281 * step)
        for delay in [timedelta(0)] + [timedelta(hours=3)] * (step % 90 == 0):
            yield "grid.frequency", {"unit.id": "meter"}, ts + delay, rng.gauss(
                50, 0.05
            )
    # A high-frequency turbine series whose alarms and runs span many minute boundaries.
    for ts in _timestamp_range("2025-03-06 23:00", 0.1, 0.1):
        yield "turbine.gear_temp", TURBINE_TAGS[0], ts, round(
            60 + 4 * _sine_wave(ts, 0.4), 1
        )
    for ts in _timestamp_range("2025-03-06 20:00", 0.6, 0.5):
        yield "wx.observed.humidity", {"geo.site": "dense"}, ts, float(ts.hour < 4)
    gaps = [
        timedelta(minutes=90),
        timedelta(hours=2),
        timedelta(hours=3),
        timedelta(days=12),
    ]
    ts = utc("1969-12-31 20:00")
    for gap in [
        gap + timedelta(microseconds=offset_us)
        for gap in gaps
        for offset_us in (0, 1, -1)
    ]:
        ts += gap
        yield "turbine.power", {
            "geo.site": "edges",
            "unit.id": "edges",
        }, ts, rng.uniform(-5, 5)
    for text in EDGE_CASE_STRINGS:
        for ts in (utc("2025-03-06 00:00:00.000001"), utc("2079-12-01 10:00")):
            yield text, {text: text, "unit.id": text}, ts, rng.choice(
                [5e-324, 1e150, -2.5]
            )


def _generate_feed_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for metric, tags, ts, value in _generate_clean_feed_rows(rng):
        tag_pairs = rng.sample(list(tags.items()), len(tags)) + [("owner", None)] * (
            rng.random() < 0.1
        )
        row = metric, tag_pairs or rng.choice([None, []]), ts, value
        rows += [row] * rng.choices([0, 1, 2], [1, 150, 6])[0]
        if rng.random() < 0.04:
            rows.append(
                (*row[:3], rng.choice([None, value - 1, *EDGE_CASE_VALUES[:3]]))
            )
        if rng.random() < 0.004:
            rows += [(None, *row[1:]), (*row[:2], None, value)]
    rows += [
        ("zero", None, utc("2025-03-06"), value) for value in (0.0, -0.0, None, None)
    ]
    rng.shuffle(rows)
    return rows


def _generate_clean_store_points(rng: random.Random) -> Iterator[tuple]:
    forecast_runs = [
        "2702202506",
        "2802202506",
        "0103202506",
        "0203202518",
        "3102202506",
        None,
    ]
    for tags in STATION_TAGS[:3]:
        for ts in _timestamp_range("2025-02-27", 6, 120):
            yield "wx.observed.air_temp", tags, ts, _generate_weather_values(rng, ts)[
                "air_temp"
            ]
            for run in rng.sample(forecast_runs, 3):
                forecast = _generate_weather_values(rng, ts)
                run_tags = {**tags, "fc.run": run} if run else tags
                for name in ("air_temp", "wind_dir", "air_pressure"):
                    yield f"wx.forecast.{name}", run_tags, ts, forecast[name]
    for tags in TURBINE_TAGS:
        for ts in _timestamp_range("2025-02-26", 4, 30):
            yield "turbine.power", tags, ts, rng.choice(
                [rng.randrange(256), rng.uniform(-9, 2000)]
            )
    for ts in _timestamp_range("2025-02-26 11:30", 0.1, 0.1001):
        yield "grid.frequency", {"unit.id": "meter", "status": "meter"}, ts, rng.gauss(
            50, 0.02
        )
    for text in EDGE_CASE_STRINGS:
        yield text, {text: text}, utc("1970-01-01"), 1e-45
    yield "wx.observed.air_temp", MAIN_SITE_TAGS, utc("2106-02-07 06:59"), 3.0


def _build_store(rng: random.Random) -> StoreBuilder:
    store = StoreBuilder()
    delays = [
        timedelta(hours=h, microseconds=us) for h in (0, 0, 0, 1, 6) for us in (0, 1)
    ]
    min_written_at = utc("2025-02-28")
    max_written_at = utc("2025-03-02 12:00")
    for metric, tags, ts, value in _generate_clean_store_points(rng):
        written_at = min(max(ts + rng.choice(delays), min_written_at), max_written_at)
        store.put(metric, tags, ts, value, written_at)
        if rng.random() < 0.1:
            # Duplicate the point under another row key: tags reversed, base over an hour earlier.
            base = max(
                ts.replace(microsecond=0) - timedelta(seconds=4000), utc("1970-01-01")
            )
            duplicate_value = rng.choice([value, 7, *EDGE_CASE_VALUES])
            rewritten_at = written_at + timedelta(seconds=rng.choice([-1, 0, 1]))
            store.put(
                metric,
                dict(reversed(tags.items())),
                ts,
                duplicate_value,
                rewritten_at,
                base,
            )
    for key, _, qualifier, value, written_at in rng.sample(store.cells, 60):
        unknown_uid = b"\xee\xee\xee"
        invalid_keys = [
            b"",
            key[:2],
            key[:5],
            key[:-1],
            key + key[-6:],
            unknown_uid + key[3:],
        ]
        invalid_keys += [
            key + unknown_uid + key[-3:],
            key + store.uid("tagk", "job.id") + unknown_uid,
        ]
        store.cells += [
            (rng.choice(invalid_keys), "t", qualifier, value, written_at),
            (
                rng.choice(invalid_keys),
                "t",
                encode_short_qualifier(1),
                rng.choice([value, None]),
                written_at,
            ),
            (key, rng.choice("mT"), qualifier, value, written_at),
            (
                key,
                "t",
                rng.choice([b"", b"\1", b"\xff" * 3, b"\xff" * 8]),
                value,
                written_at,
            ),
            (
                key,
                "t",
                encode_short_qualifier(9),
                rng.choice([None, b"", b"\1\2", b"\xff" * 8]),
                written_at,
            ),
        ]
    cells_by_key = {cell[:3]: cell for cell in store.cells}
    store.cells = [
        *cells_by_key.values(),
        *rng.sample(list(cells_by_key.values()), 200),
    ]
    rng.shuffle(store.cells)
    return store


def _edge_case_uid_rows(store: StoreBuilder) -> list[tuple]:
    return [
        (b"shore", "id", b"tagv", store.uid("tagv", "coast")),
        (b"M5", "id", b"tagv", store.uid("tagv", "m5")),
        (b"zone", "id", b"tagk", store.uid("tagk", "geo.zone")),
        (b"watts", "id", b"metrics", store.uid("metrics", "turbine.power")),
        (b"status", "id", b"metrics", b"\xff\xff\xff"),
        (b"wt-4\n", "id", b"tagv", b"\xff\xff\xff"),
        (b"\xff\xfe", "id", b"tagv", b"\xee\xee\xee"),
        (b"\x00", "id", b"tagv", bytes(8)),
        (b"turbine.yaw", "id", b"metrics", None),
        (b"coast", "id", b"TAGV", b"\0\0\1"),
        (b"coast", "name", b"tagk", b"\0\0\1"),
    ]


def _generate_wide_rows(rng: random.Random, cells: list[tuple]) -> list[tuple]:
    cell_maps = {}
    for key, _, qualifier, value, _ in rng.sample(cells, 900):
        cell_maps.setdefault((key, rng.random() < 0.2), {})[qualifier] = rng.choice(
            [value, b"\x09"]
        )
    rows = [(key, list(cell_map.items())) for (key, _), cell_map in cell_maps.items()]
    conflicting_rows = [
        (b"twin", [(b"q", value)]) for value in (None, b"\x7f", b"\x80", b"")
    ]
    return [
        *rows,
        *rows[:20],
        *conflicting_rows,
        (cells[0][0], None),
        (cells[1][0], []),
    ]


def _generate_hex_lines(rng: random.Random, cells: list[tuple]) -> Iterator[str | None]:
    def hex_escape(raw: bytes | None) -> str | None:
        return None if raw is None else "".join(f"\\x{byte:02x}" for byte in raw)

    for key, family, qualifier, value, _ in rng.sample(cells, 150):
        record = {
            "row_key": hex_escape(key),
            "family": family,
            "value": hex_escape(value),
        }
        record["qualifier"] = rng.choice([hex_escape(qualifier), "ABCD", "\\x"])
        yield json.dumps(record)
        malformed_value = rng.choice(
            [None, 12, True, ["00"], "0", "\\X00", "0g", "00 ", "٠٠"]
        )
        yield json.dumps({**record, rng.choice([*record, "Family"]): malformed_value})
    line = json.dumps({"row_key": "00", "family": "t", "qualifier": "01"})
    yield from (
        line,
        f" {line}\t",
        line[:-3],
        line + line,
        f"{line},{line}",
        f"[{line}]",
    )
    yield from (
        f"{line} x",
        line.replace('"', "'"),
        None,
        "",
        " ",
        "null",
        "{}",
        "# note",
    )


def _generate_cell_edits(rng: random.Random, cells: list[tuple]) -> list[tuple]:
    edits = []
    for key, family, qualifier, _, written_at in rng.sample(cells, 150) * 3:
        op = rng.choice(["put", "put", "put", "delete", "delete", "PUT", None])
        cell_key = (
            key,
            family,
            rng.choice([qualifier, qualifier, encode_short_qualifier(77)]),
        )
        value = rng.choice([encode_value(rng.random()), b"\x05", b"\1\2", None])
        edited_at = written_at + timedelta(seconds=rng.choice([-1, 0, 0, 1]))
        edits.append((len(edits) - 5, op, *cell_key, value, edited_at))
    return rng.sample(edits + edits[:40], len(edits) + 40)


def _requests(rng: random.Random) -> list[tuple]:
    metrics = ["turbine.power", "watts", "wx.observed.air_temp", "grid.frequency"] * 5
    metrics += ["status", "turbine.yaw", "turbine", "coast", "", None]
    tag_specs = [
        "*",
        "\t* ",
        "geo.zone->coast",
        "zone->shore, geo.zone->coast",
        "unit.model -> k2 ,geo.zone->coast,,",
        "unit.id->nobody, unit.id->wt-2",
        "unit.id->wt-2, unit.id->nobody",
        "unit.id->meter",
        "unit.id->coast",
        "geo.site->*, rack->r9",
    ] * 3
    tag_specs += [None, "", ",", "a", "a->", "a->b->c", "a->b, ", "*,a->b"]
    edge_case_dates = [
        None,
        "",
        " *",
        "2902202500:00",
        "0101000000:00",
        "2702202524:00",
    ]
    start_specs = [
        "*",
        "2602202512:05",
        "2702202506:00",
        "3112196923:59",
        "0101000100:00",
    ] * 9
    end_specs = [
        "*",
        "2602202512:06",
        "2702202506:00",
        "0103202508:30",
        "3112999923:59",
    ] * 9
    specs = (
        metrics,
        tag_specs,
        start_specs + edge_case_dates,
        end_specs + edge_case_dates,
    )
    return [
        (
            request_id,
            *map(rng.choice, specs),
            rng.choice([None, request_id // 3, request_id // 3]),
        )
        for request_id in range(240)
    ]
