"""Compare Spark results with reference results computed in DuckDB or plain Python."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from windrow.plans.terms_sql import build_feed_query

TABLES = (
    "cells",
    "uid_cells",
    "wide_rows",
    "hex_lines",
    "cell_edits",
    "points",
    "requests",
)


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(query))


def query_feed(data_dir: str, query: str) -> pd.DataFrame:
    """Query the feed CTEs, such as ``fed_readings`` or ``hourly``, into a pandas DataFrame."""
    return run_sql(data_dir, build_feed_query(query)).to_pandas()


def load_readings(data_dir: str) -> pd.DataFrame:
    """Load the feed readings in time order, with both ``ts`` and epoch microseconds (``us``)."""
    columns = "metric, series_key, make_timestamp(us) AS ts, value, us, utc_day"
    return query_feed(data_dir, f"SELECT {columns} FROM fed_readings").sort_values("us")


def load_day_shapes(data_dir: str, metric: str) -> pd.DataFrame:
    """Load the ``day_shapes`` rows for a metric."""
    query = (
        f"SELECT series_key, utc_day, shape FROM day_shapes WHERE metric = '{metric}'"
    )
    return query_feed(data_dir, query)


def to_arrow(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to Arrow, with naive UTC timestamps to match the reference SQL."""
    table = df.toArrow()
    naive_type = pa.timestamp("us")
    fields = [
        (f.name, naive_type if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a DataFrame to pandas, with naive UTC timestamps."""
    return to_arrow(df).to_pandas()


def assert_same_rows(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table | pd.DataFrame
):
    """Assert equal columns, types and rows, ignoring row order, with a 1e-9 float tolerance."""
    actual = to_arrow(result) if isinstance(result, DataFrame) else result
    if isinstance(expected, DataFrame):
        expected = to_arrow(expected)
    elif isinstance(expected, pd.DataFrame):
        assert list(expected.columns) == actual.column_names
        expected = pa.Table.from_pandas(expected, actual.schema, preserve_index=False)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            diff_idx = next(
                i for i, (a, b) in enumerate(zip(actual_col, expected_col)) if a != b
            )
            rows = (
                actual.slice(diff_idx, 1).to_pylist(),
                expected.slice(diff_idx, 1).to_pylist(),
            )
            raise AssertionError("got {}, expected {}".format(*rows))


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that rounding errors do not affect row order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.take(
        pc.sort_indices(table, [(field.name, "ascending") for field in fields])
    )
