"""Generate synthetic tables with many equally sized series and one high-frequency series."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import StoreBuilder, make_arrow_table, utc

METRIC = "wx.observed.air_temp"
N_ROWS = 24_000
N_EDITS = 600


def write_large_tables(output_dir: Path) -> None:
    """Write the same points in store and feed formats, with small row groups for finer splits."""
    rng = random.Random(0)
    store = StoreBuilder()
    points = []
    start = utc("2025-03-01T20:00")
    series_specs = [(f"site-{i}", 200, 600) for i in range(100)] + [("dense", 4000, 1)]
    for site, n_points, step_s in series_specs:
        for i in range(n_points):
            ts = start + timedelta(seconds=i * step_s)
            value = rng.gauss(10, 3)
            tags = {"geo.zone": "coast", "geo.site": site}
            store.put(METRIC, tags, ts, value, ts + timedelta(seconds=rng.random()))
            points.append((METRIC, tags, ts, value))
    edits = [
        (
            edit_id,
            "put" if edit_id % 2 else "delete",
            *cell[:3],
            b"\x07",
            utc("2025-03-09"),
        )
        for edit_id, cell in enumerate(store.cells[:: N_ROWS // N_EDITS])
    ]
    end_specs = [f"0203202512:{minute:02d}" for minute in range(20)]
    tables = {
        "cells": store.cells,
        "uid_cells": store.uid_cells,
        "cell_edits": edits,
        "points": points,
        "requests": [
            (i, METRIC, "*", "*", end, None) for i, end in enumerate(end_specs)
        ],
        "wide_rows": [],
        "hex_lines": [],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rows),
            output_dir / f"{name}.parquet",
            row_group_size=500,
        )
