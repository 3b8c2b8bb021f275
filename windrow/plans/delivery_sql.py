"""DuckDB reference queries for the ``delivery`` jobs."""

from windrow.plans.terms_sql import build_feed_query, build_store_query


def _hex_escape_expr(column: str) -> str:
    hex_pairs = f"regexp_extract_all(lower(hex({column})), '..')"
    return rf"'\x' || array_to_string({hex_pairs}, '\x') AS {column}_text"


RESULT_EXPORT = build_feed_query("""
    SELECT unnest(['parquet', 'json', 'csv']) AS file_format, *
    FROM (SELECT metric, series_key, count(*) AS n_points,
                 count(*) FILTER (value IS NULL) AS n_null,
                 count(*) FILTER (isfinite(value)) AS n_finite,
                 make_timestamp(min(us)) AS first_ts, make_timestamp(max(us)) AS last_ts,
                 coalesce(sum(abs(value)) FILTER (isfinite(value)), 0) AS abs_sum
          FROM fed_points GROUP BY ALL)""")

CELLS_HEX_EXPORT = f"""
    SELECT {_hex_escape_expr("row_key")}, family, {_hex_escape_expr("qualifier")}, {_hex_escape_expr("value")} FROM cells"""

CELLS_HEX_IMPORT = build_store_query("""
    SELECT line_id,
           CASE WHEN row_key_hex IS NOT NULL THEN 'ok'
                WHEN typed THEN 'bad_hex' ELSE 'bad_record' END AS status,
           row_key_hex, dumped_cells.family, qualifier_hex, value_hex
    FROM dump_fields LEFT JOIN dumped_cells USING (line_id)""")
