"""Builders for small corpus tables. All text in these tests is synthetic."""

import random
import string
import zlib
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {"doc_id": _ID, "text": _TEXT},
    "labels": {"doc_id": _ID, "toxic": pa.int32()},
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
    "rules": {"host": _TEXT, "path": _TEXT, "verdict": _TEXT},
    "files": {"doc_id": _ID, "path": _TEXT, "text": _TEXT},
}

# Column names the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row digest key ids first size words score terms content locator keeper group_size set_id "
    "position host rule turns license directory n _salt _metadata"
).split()


def table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows, using the named schema in ``SCHEMAS``."""
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    """Build a DataFrame with the named schema, adding any missing ``CONFLICTING_COLUMN_NAMES``."""
    arrow_table = table(table_name, rows)
    for column in CONFLICTING_COLUMN_NAMES:
        if column not in arrow_table.column_names:
            arrow_table = arrow_table.append_column(
                column, pa.repeat(column, len(arrow_table))
            )
    return spark.createDataFrame(arrow_table)


def write_tables(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write each table as a single Parquet file and return the output directory."""
    for name, rows in tables.items():
        pq.write_table(table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def read(data_dir: str, table_name: str) -> pa.Table:
    """Read a Parquet table from ``data_dir``."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet"))


def run_sql(query: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the given Arrow tables."""
    with duckdb.connect() as conn:
        for name, arrow_table in tables.items():
            conn.register(name, arrow_table)
        return pa.table(conn.sql(query))


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count rows grouped by the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def is_held_out(doc_id: int | None, n_folds: int) -> bool:
    """Return whether the jobs assign a document to the holdout set."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == 2


def generate_random_words(count: int, seed: int) -> list[str]:
    """Generate random seven-letter lowercase strings."""
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(count)]


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (None, "a text that has no id at all"),
    (None, None),
    (9004, "The same row twice"),
    (9004, "The same row twice"),
    (9005, "one id"),
    (9005, "with two texts"),
    (9006, "THE SAME ROW TWICE"),
    (
        9007,
        "Ünïcödé ΣΊΣΥΦΟΣ İstanbul 日本語のテキスト 😀 no\u00a0break \x00 \x1c \u2028",
    ),
    (
        9008,
        "ünïcödé ΣΊΣΥΦΟΣ İstanbul 日本語のテキスト 😀 no\u00a0break \x00 \x1c \u2028",
    ),
    (-9009, "x" * 100_000),
    (2**62, " ".join(generate_random_words(30_000, seed=9010))),
]
