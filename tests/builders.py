"""Builders for small test tables. Cells are encoded with ``struct``, not with library code."""

import struct
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_TIMESTAMP = pa.timestamp("us", "UTC")
_TEXT, _BYTES = pa.string(), pa.binary()
_CELL_FIELDS = {
    "row_key": _BYTES,
    "family": _TEXT,
    "qualifier": _BYTES,
    "value": _BYTES,
}
_SPEC_FIELDS = dict.fromkeys(("metric", "tag_spec", "start_spec", "end_spec"), _TEXT)

SCHEMAS = {
    "cells": {**_CELL_FIELDS, "written_at": _TIMESTAMP},
    "uid_cells": _CELL_FIELDS,
    "wide_rows": {"row_key": _BYTES, "cell_map": pa.map_(_BYTES, _BYTES)},
    "hex_lines": {"line_id": pa.int64(), "line": _TEXT},
    "cell_edits": {
        "edit_id": pa.int64(),
        "op": _TEXT,
        **_CELL_FIELDS,
        "written_at": _TIMESTAMP,
    },
    "points": {
        "metric": _TEXT,
        "tags": pa.map_(_TEXT, _TEXT),
        "ts": _TIMESTAMP,
        "value": pa.float64(),
    },
    "requests": {"request_id": pa.int64(), **_SPEC_FIELDS, "panel_id": pa.int64()},
    "readings": {
        "metric": _TEXT,
        "series_key": _TEXT,
        "ts": _TIMESTAMP,
        "value": pa.float64(),
    },
}


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows, using the named schema in ``SCHEMAS``."""
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows, using the named schema in ``SCHEMAS``."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write each table as a single Parquet file and return the output directory."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def encode_short_qualifier(offset_s: int, flags: int = 0xB) -> bytes:
    """Encode an offset in seconds as a two-byte qualifier."""
    return struct.pack(">H", offset_s * 16 + flags)


def long(offset_ms: int, flags: int = 0x2B) -> bytes:
    """Encode an offset in milliseconds as a four-byte qualifier."""
    return struct.pack(">I", 0xF0000000 + offset_ms * 64 + flags)


def encode_value(value: int | float) -> bytes:
    """Encode an integer as one byte or a float as four bytes."""
    return bytes([value]) if isinstance(value, int) else struct.pack(">f", value)


class StoreBuilder:
    """Collects cells and assigns UIDs, spaced so the low byte quickly crosses 0x80 and 0xFF."""

    def __init__(self):
        self.cells: list[tuple] = []
        self._uids: dict[str, dict[str, bytes]] = {
            "metrics": {},
            "tagk": {},
            "tagv": {},
        }

    def uid(self, kind: str, name: str) -> bytes:
        """Return the UID for a name, assigning one on first use."""
        uids_by_name = self._uids[kind]
        return uids_by_name.setdefault(
            name, (0x7F + 0x40 * len(uids_by_name)).to_bytes(3)
        )

    def key(self, metric: str, base_s: int, tags: Mapping[str, str]) -> bytes:
        """Build a row key, preserving the given tag order."""
        pairs = (
            self.uid("tagk", key) + self.uid("tagv", value)
            for key, value in tags.items()
        )
        return self.uid("metrics", metric) + struct.pack(">I", base_s) + b"".join(pairs)

    def put(
        self,
        metric: str,
        tags: Mapping[str, str],
        ts: datetime,
        value: int | float,
        written_at: datetime | None = None,
        base: datetime | None = None,
    ) -> None:
        """Add a data point. The row's ``base`` time defaults to ``ts`` truncated to the hour."""
        base = base or ts.replace(minute=0, second=0, microsecond=0)
        offset_ms = round((ts - base).total_seconds() * 1000)
        qualifier = (
            long(offset_ms)
            if offset_ms % 1000
            else encode_short_qualifier(offset_ms // 1000)
        )
        row_key = self.key(metric, int(base.timestamp()), tags)
        self.cells.append(
            (row_key, "t", qualifier, encode_value(value), written_at or ts)
        )

    @property
    def uid_cells(self) -> list[tuple]:
        """The UID lookup rows for every name used so far."""
        return [
            (name.encode(), "id", kind.encode(), uid)
            for kind, uids_by_name in self._uids.items()
            for name, uid in uids_by_name.items()
        ]
