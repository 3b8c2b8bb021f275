"""DuckDB reference queries for the ``raw_cells`` jobs."""

from windrow.plans.terms_sql import (
    SECOND_US,
    at,
    has_tags_sql,
    build_store_query,
    uid_lookup_sql,
)

_SELECT_RAW_CELLS = "SELECT row_key_hex, qualifier_hex, value_hex FROM fields"
_GRID_FREQUENCY_UID = uid_lookup_sql("metrics", "grid.frequency")

CELLS_SCAN = build_store_query(_SELECT_RAW_CELLS)

CELLS_KEY_RANGE = build_store_query(
    f"""
    {_SELECT_RAW_CELLS}
    WHERE row_key_hex >= {_GRID_FREQUENCY_UID} || hex({at("2025-02-26 12:05:00")} // {SECOND_US})
      AND row_key_hex < {_GRID_FREQUENCY_UID} || hex({at("2025-03-03 09:00:00")} // {SECOND_US})"""
)

CELLS_TAG_FILTER = build_store_query(
    f"""
    {_SELECT_RAW_CELLS} WHERE whole_pairs AND {has_tags_sql([("geo.zone", "coast"), ("unit.model", "k2")])}"""
)

CELLS_UNNEST = build_store_query(
    "SELECT row_key_hex, 't' AS family, qualifier_hex, value_hex FROM fields",
    "archived_cells",
)

DECODE_FIELDS = build_store_query("""
    SELECT row_key_hex, qualifier_hex, base_s, offset_ms,
           CASE len(qualifier_hex)
                WHEN 8 THEN ('0x' || qualifier_hex[1])::INTEGER END AS high_flags,
           CASE len(qualifier_hex)
                WHEN 4 THEN ('0x' || qualifier_hex[4])::INTEGER
                WHEN 8 THEN ('0x' || qualifier_hex[7:8])::INTEGER % 64 END AS low_flags,
           value
    FROM fields""")

DECODE_BASE_TIME = build_store_query(
    "SELECT row_key_hex, qualifier_hex, base_s FROM fields"
)

DECODE_OFFSET_SHORT = build_store_query("""
    SELECT row_key_hex, qualifier_hex, offset_ms // 1000 AS offset_s
    FROM fields WHERE len(qualifier_hex) = 4""")

DECODE_OFFSET_LONG = build_store_query(
    """
    SELECT row_key_hex, qualifier_hex, offset_ms FROM fields WHERE len(qualifier_hex) = 8"""
)

DECODE_VALUE_BYTE = build_store_query("""
    SELECT row_key_hex, qualifier_hex, value FROM fields WHERE len(value_hex) = 2""")

DECODE_VALUE_FLOAT = build_store_query("""
    SELECT row_key_hex, qualifier_hex, value FROM fields WHERE len(value_hex) = 8""")
