"""DuckDB reference queries for the ``rollups`` jobs."""

from windrow.plans.terms_sql import (
    DAY_US,
    HOUR_US,
    utc_date_sql,
    floor_to_interval_sql,
    build_feed_query,
    build_store_query,
    spell,
)

_ZONE = "{'key': 'geo.zone', 'value': zone}"
_SITE = "{'key': 'geo.site', 'value': site}"

DOWNSAMPLE_HOURLY = build_store_query(f"""
    SELECT metric, series_key, make_timestamp({floor_to_interval_sql("us", HOUR_US)}) AS hour_start, count(*) AS n,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
           arg_min(value, us) AS open_value, arg_max(value, us) AS close_value
    FROM stored_readings GROUP BY ALL""")

ROLLUP_BY_TAGS = build_feed_query(f"""
    SELECT metric, utc_day, level, group_key, count(DISTINCT series_key) AS n_series, count(*) AS n,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
    FROM (SELECT *, unnest(['site', 'zone', 'fleet']) AS level,
                 unnest([{spell(f"[{_ZONE}, {_SITE}]")}, {spell(f"[{_ZONE}]")}, '']) AS group_key
          FROM fed_readings)
    GROUP BY ALL""")

TIME_WEIGHTED_MEAN = build_feed_query(f"""
    WITH holds AS (
        SELECT metric, series_key, value0, us0, least(us, us0 + 2 * {HOUR_US}) AS us1
        FROM stretches WHERE us0 IS NOT NULL),
    parts AS (
        SELECT *, least(us1, midnight + {DAY_US}) - greatest(us0, midnight) AS held
        FROM (SELECT *, unnest(range({floor_to_interval_sql("us0", DAY_US)}, us1, {DAY_US})) AS midnight FROM holds))
    SELECT metric, series_key, {utc_date_sql("midnight")} AS utc_day, sum(held) / 1e6 AS covered_s,
           sum(value0 * held) / sum(held) AS mean_value
    FROM parts GROUP BY ALL""")

DIRECTION_MEAN = build_feed_query("""
    SELECT series_key, utc_day, n, sqrt(x * x + y * y) AS steadiness,
           CASE WHEN steadiness < 1e-6 THEN NULL WHEN abs(degrees(atan2(x, y))) <= 1e-6 THEN 0
                ELSE (degrees(atan2(x, y)) + 360) % 360 END AS mean_deg
    FROM (SELECT series_key, utc_day, count(*) AS n,
                 avg(sin(radians(value % 360))) AS x, avg(cos(radians(value % 360))) AS y
          FROM fed_readings WHERE metric = 'wx.observed.wind_dir' GROUP BY ALL)""")

TOP_SERIES = build_feed_query("""
    SELECT metric, utc_day,
           (row_number() OVER ranking)::INTEGER AS place,
           series_key, peak, peak_ts
    FROM (SELECT metric, utc_day, series_key, max(value) AS peak,
                 make_timestamp(first(us ORDER BY value DESC, us)) AS peak_ts
          FROM fed_readings GROUP BY ALL)
    WINDOW ranking AS (PARTITION BY metric, utc_day ORDER BY peak DESC, series_key)
    QUALIFY place <= 10""")

DAILY_PERCENTILES = build_feed_query("""
    SELECT metric, utc_day, count(*) AS n, quantile_cont(value, 0.5) AS p50,
           quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99
    FROM fed_readings GROUP BY ALL""")
