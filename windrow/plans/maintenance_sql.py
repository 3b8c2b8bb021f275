"""DuckDB reference queries for the ``maintenance`` jobs."""

from windrow.plans.terms_sql import (
    DAY_US,
    HOUR_US,
    SECOND_US,
    at,
    floor_to_interval_sql,
    build_store_query,
)

STORE_CONSOLIDATE = build_store_query(
    """
    WITH candidates(row_key_hex, qualifier_hex, value_hex, source, place) AS (
        SELECT hex(row_key), hex(qualifier), hex(value), 'cells', 1 FROM cells WHERE family = 't'
        UNION ALL
        SELECT hex(row_key), hex(qualifier), hex(value), 'wide_rows', 2 FROM archived_cells
        UNION ALL
        SELECT row_key_hex, qualifier_hex, value_hex, 'hex_lines', 3
        FROM dumped_cells WHERE family = 't')
    SELECT * EXCLUDE (place), count(*) OVER (PARTITION BY row_key_hex, qualifier_hex) AS n_copies
    FROM candidates
    QUALIFY 1 = row_number() OVER (
        PARTITION BY row_key_hex, qualifier_hex ORDER BY place, value_hex DESC NULLS LAST)"""
)

CELLS_MERGE_EDITS = build_store_query("""
    SELECT hex(row_key) AS row_key_hex, family, hex(qualifier) AS qualifier_hex,
           hex(value) AS value_hex, make_timestamp(epoch_us(written_at)) AS written_at
    FROM edited_cells""")

POINTS_INCREMENTAL_LOAD = build_store_query("""
    SELECT metric, series_key, make_timestamp(us) AS ts, value,
           make_timestamp(written_us) AS written_at
    FROM stored_readings""")

STORE_REPAIR = build_store_query(
    f"""
    SELECT *, count(*) OVER (PARTITION BY row_key_hex) AS row_cells
    FROM (
        SELECT metric_hex || printf('%08X', {floor_to_interval_sql("us", HOUR_US)} // {SECOND_US})
                   || coalesce(array_to_string(list_sort(pairs), ''), '') AS row_key_hex,
               us % {HOUR_US} // 1000 AS offset_ms, value
        FROM well_formed WHERE isfinite(value) AND us < {at("2106-01-01")}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY metric_hex, list_sort(pairs), us ORDER BY written_us DESC, value DESC))"""
)

STORE_RETENTION = build_store_query(f"""
    SELECT metric, series_key, tier,
           make_timestamp(CASE tier WHEN 'raw' THEN us WHEN 'hour' THEN {floor_to_interval_sql("us", HOUR_US)}
                                    ELSE {floor_to_interval_sql("us", DAY_US)} END) AS start_ts,
           count(*) AS n, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
    FROM (SELECT *, CASE WHEN us >= {at("2025-03-03")} THEN 'raw'
                         WHEN us >= {at("2025-02-27")} THEN 'hour' ELSE 'day' END AS tier
          FROM stored_readings)
    GROUP BY ALL""")
