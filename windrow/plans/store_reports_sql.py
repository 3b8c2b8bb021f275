"""DuckDB reference queries for the ``store_reports`` jobs that have exact results."""

from windrow.plans.terms_sql import (
    HOUR_US,
    utc_date_sql,
    build_feed_query,
    build_store_query,
)

SERIES_CATALOG = build_store_query("""
    SELECT metric, series_key, array_to_string(list_sort(pairs), '') AS tags_hex,
           len(pairs)::INTEGER AS n_tags, count(*) AS n_points,
           make_timestamp(min(us)) AS first_ts, make_timestamp(max(us)) AS last_ts
    FROM stored_points GROUP BY ALL""")

TAG_CARDINALITY = build_store_query("""
    WITH series AS (
        SELECT metric, series_key, any_value(tag_list) AS tag_list,
               count(*) OVER (PARTITION BY metric) AS n_all
        FROM stored_points GROUP BY metric, series_key),
    counts AS (
        SELECT metric, n_all, tag.key AS tag_key, tag.value AS tag_value, count(*) AS n
        FROM (SELECT metric, n_all, unnest(tag_list) AS tag FROM series) GROUP BY ALL)
    SELECT metric, tag_key, sum(n)::BIGINT AS n_series, (max(n_all) - sum(n))::BIGINT AS n_without,
           count(*) AS n_values, first(tag_value ORDER BY n DESC, tag_value) AS top_value,
           max(n) AS top_series
    FROM counts GROUP BY ALL""")

POINTS_CONFLICTS = build_store_query("""
    SELECT metric, series_key, make_timestamp(us) AS ts, count(*) AS n_points,
           count(DISTINCT value) AS n_values,
           min(value) FILTER (isfinite(value)) AS min_value,
           max(value) FILTER (isfinite(value)) AS max_value,
           make_timestamp(max(written_us)) AS last_written
    FROM stored_points GROUP BY ALL HAVING n_values > 1""")

DICTIONARY_AUDIT = build_store_query("""
    WITH uses AS (
        SELECT 'metrics' AS kind, metric_hex AS uid FROM well_formed
        UNION ALL SELECT 'tagk', unnest([pair[:6] FOR pair IN pairs]) FROM well_formed
        UNION ALL
        SELECT 'tagv', unnest(list_distinct([pair[7:] FOR pair IN pairs])) FROM well_formed)
    SELECT kind, uid AS uid_hex,
           CASE WHEN named IS NULL THEN 'unnamed' WHEN named > 1 THEN 'shared'
                WHEN used IS NULL THEN 'unused' END AS problem,
           name, coalesce(named, 0) AS n_names, coalesce(used, 0) AS n_cells
    FROM (SELECT kind, uid, count(*) AS used FROM uses GROUP BY ALL)
    FULL JOIN (SELECT kind, uid, min(name) AS name, count(*) AS named FROM entries GROUP BY ALL)
        USING (kind, uid)
    WHERE problem IS NOT NULL""")

STORE_USAGE = build_store_query(
    f"""
    WITH counted AS (
        SELECT *, count(*) OVER (PARTITION BY row_key_hex, write_day) AS width
        FROM (SELECT DISTINCT *, {utc_date_sql("written_us")} AS write_day
              FROM judged WHERE len(row_key_hex) >= 6))
    SELECT metric_hex, write_day, name AS metric, count(*) AS n_cells,
           count(DISTINCT row_key_hex) AS n_keys, max(width) AS widest_key,
           sum(len(concat(row_key_hex, qualifier_hex, value_hex)) // 2)::BIGINT AS n_bytes,
           count(*) FILTER (NOT sound) AS n_malformed,
           count(*) FILTER (sound AND written_us - us > {HOUR_US}) AS n_late
    FROM counted LEFT JOIN uid_names ON kind = 'metrics' AND uid = metric_hex GROUP BY ALL"""
)

APPROX_HEAVY_TAGS = build_feed_query("""
    SELECT tag.key AS tag_key, tag.value AS tag_value, count(*) AS n_points
    FROM (SELECT unnest(map_entries(tags)) AS tag FROM fed_points) WHERE tag.value IS NOT NULL
    GROUP BY ALL HAVING 200 * n_points >= (SELECT count(*) FROM fed_points)""")
