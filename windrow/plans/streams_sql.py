"""DuckDB reference queries for the results of the ``streams`` jobs after all input is processed."""

from windrow.plans.terms_sql import (
    HOUR_US,
    floor_to_interval_sql,
    build_feed_query,
    build_requests_query,
    build_store_query,
)

_POINTS = """
    SELECT metric, series_key, make_timestamp(us) AS ts, value,
           make_timestamp(written_us) AS written_at
    FROM stored_points"""

STREAM_DECODE = build_store_query(_POINTS)

STREAM_APPLY_EDITS = build_store_query(_POINTS, "edited_cells")

STREAM_REQUESTS = build_requests_query("""
    SELECT request_id, count(*) AS n_points, avg(value) AS mean_value,
           make_timestamp(max(us)) AS last_ts,
           first(value ORDER BY us DESC, value DESC) AS last_value
    FROM selected WHERE isfinite(value) GROUP BY ALL""")

STREAM_HOURLY_ROLLUP = build_store_query(f"""
    SELECT metric, make_timestamp({floor_to_interval_sql("us", HOUR_US)}) AS hour_start, count(timely) AS n,
           count(*) - count(timely) AS n_late,
           min(timely) AS min_value, max(timely) AS max_value, avg(timely) AS mean_value
    FROM (SELECT metric, us, CASE WHEN written_us - us <= 6 * {HOUR_US} THEN value END AS timely
          FROM stored_points WHERE isfinite(value))
    GROUP BY ALL""")

STREAM_DEDUP = build_feed_query(
    """
    SELECT DISTINCT metric, series_key, make_timestamp(us) AS ts, value FROM fed_points"""
)

STREAM_ALIGN = build_feed_query("""
    SELECT series_key, make_timestamp(us) AS ts, p.value AS power, r.value AS rotor_rpm
    FROM fed_points p JOIN fed_points r USING (series_key, us)
    WHERE p.metric = 'turbine.power' AND r.metric = 'turbine.rotor_rpm'
      AND isfinite(p.value) AND isfinite(r.value)""")

STREAM_LATEST_VALUES = build_feed_query("""
    SELECT metric, series_key, make_timestamp(us) AS last_ts, value AS last_value,
           make_timestamp(us0) AS previous_ts, value0 AS previous_value
    FROM stretches QUALIFY us = max(us) OVER (PARTITION BY metric, series_key)""")

STREAM_SESSIONS = build_feed_query(f"""
    WITH moments AS (
        SELECT tags['unit.id'] AS unit, us, count(*) AS n
        FROM fed_points WHERE unit IS NOT NULL GROUP BY ALL),
    numbered AS (
        SELECT *,
               count(*) FILTER (gap > 1.5 * {HOUR_US}) OVER (PARTITION BY unit ORDER BY us) AS number
        FROM (SELECT *, us - lag(us) OVER (PARTITION BY unit ORDER BY us) AS gap FROM moments))
    SELECT unit, make_timestamp(min(us)) AS start_ts, make_timestamp(max(us)) AS end_ts,
           sum(n)::BIGINT AS n_points
    FROM numbered GROUP BY unit, number""")
