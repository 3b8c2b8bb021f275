"""DuckDB reference queries for the ``signals`` jobs that have exact results."""

from windrow.plans.terms_sql import HOUR_US, floor_to_interval_sql, build_feed_query

_QUARTER_HOUR_US = "900000000"

RESAMPLE_LINEAR = build_feed_query(f"""
    SELECT metric, series_key, make_timestamp(us) AS ts, value, false AS interpolated
    FROM fed_readings WHERE us % {_QUARTER_HOUR_US} = 0
    UNION ALL
    SELECT metric, series_key, make_timestamp(grid),
           value0 + (value - value0) * (grid - us0) / (us - us0), true
    FROM (SELECT *, unnest(range({floor_to_interval_sql("us0", _QUARTER_HOUR_US)} + {_QUARTER_HOUR_US}, us, {_QUARTER_HOUR_US})) AS grid
          FROM stretches WHERE us - us0 <= 2 * {HOUR_US})""")

SUM_INTERPOLATED = build_feed_query(f"""
    WITH power AS (FROM stretches WHERE metric = 'turbine.power' AND site IS NOT NULL),
    shares AS (
        SELECT site, us AS moment, value, true AS exact FROM power
        UNION ALL
        SELECT site, moment, value0 + (value - value0) * (moment - us0) / (us - us0), false
        FROM power JOIN (SELECT DISTINCT site, us AS moment FROM power) USING (site)
        WHERE us0 < moment AND moment < us AND us - us0 <= 2 * {HOUR_US})
    SELECT site, make_timestamp(moment) AS ts, sum(value) AS total, count(*) AS n_series,
           count(*) FILTER (exact) AS n_exact
    FROM shares GROUP BY ALL""")

COUNTER_RATE = build_feed_query("""
    SELECT series_key, make_timestamp(us) AS ts, value < value0 AS is_reset,
           CASE WHEN is_reset THEN value ELSE value - value0 END AS increase,
           increase / ((us - us0) / 1e6) AS rate_per_s
    FROM stretches WHERE metric = 'turbine.energy' AND us0 IS NOT NULL""")

MOVING_STATS = build_feed_query(f"""
    SELECT metric, series_key, make_timestamp(us) AS ts, count(*) OVER recent AS n,
           avg(value) OVER recent AS mean_value, min(value) OVER recent AS min_value,
           max(value) OVER recent AS max_value
    FROM fed_readings
    WINDOW recent AS (PARTITION BY metric, series_key ORDER BY us
                      RANGE BETWEEN 3 * {HOUR_US} - 1 PRECEDING AND CURRENT ROW)""")

SEASONAL_DECOMPOSE = build_feed_query(f"""
    WITH means AS (FROM hourly WHERE metric = 'wx.observed.air_temp'),
    trends AS (
        SELECT series_key, hour, mean_value,
               CASE WHEN count(*) >= 20 THEN sum(weight * near) / sum(weight) END AS trend
        FROM (SELECT series_key, a.hour, a.value AS mean_value, b.value AS near,
                     CASE WHEN abs(a.hour - b.hour) = 12 THEN 0.5 ELSE 1 END AS weight
              FROM means a JOIN means b USING (series_key) WHERE abs(a.hour - b.hour) <= 12)
        GROUP BY ALL)
    SELECT series_key, make_timestamp(hour * {HOUR_US}) AS hour_start, mean_value, trend,
           avg(mean_value - trend) OVER (PARTITION BY series_key, hour(hour_start)) AS seasonal,
           mean_value - trend - seasonal AS residual
    FROM trends""")

PLOT_REDUCE = build_feed_query(f"""
    SELECT metric, series_key, make_timestamp(us) AS ts, value,
           row_number() OVER (bucket ORDER BY us) = 1 AS is_first,
           row_number() OVER (bucket ORDER BY us DESC) = 1 AS is_last,
           row_number() OVER (bucket ORDER BY value, us) = 1 AS is_min,
           row_number() OVER (bucket ORDER BY value DESC, us) = 1 AS is_max
    FROM fed_readings
    WINDOW bucket AS (PARTITION BY metric, series_key, {floor_to_interval_sql("us", f"(6 * {HOUR_US})")})
    QUALIFY is_first OR is_last OR is_min OR is_max""")
