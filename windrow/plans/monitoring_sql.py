"""DuckDB reference queries for the non-iterative ``monitoring`` jobs."""

from windrow.plans.terms_sql import HOUR_US, build_feed_query

SERIES_GAPS = build_feed_query("""
    SELECT metric, series_key, make_timestamp(us0) AS gap_start, make_timestamp(us) AS gap_end,
           (us - us0) / 1e6 AS gap_s, usual / 1e6 AS usual_s
    FROM stretches
    JOIN (SELECT metric, series_key, median((us - us0)::DOUBLE) AS usual
          FROM stretches GROUP BY ALL) USING (metric, series_key)
    WHERE us - us0 > 3 * usual""")

THRESHOLD_EPISODES = build_feed_query("""
    WITH closed AS (
        SELECT series_key, us, value,
               min(us) FILTER (value < 58) OVER (PARTITION BY series_key ORDER BY us DESC) AS end_us
        FROM fed_readings WHERE metric = 'turbine.gear_temp'),
    raised AS (
        FROM closed WHERE value >= 58
        QUALIFY us >= min(us) FILTER (value >= 62) OVER (PARTITION BY series_key, end_us))
    SELECT series_key, make_timestamp(min(us)) AS start_ts, make_timestamp(end_us) AS end_ts,
           count(*) AS n, max(value) AS peak
    FROM raised GROUP BY ALL""")

STUCK_SENSORS = build_feed_query(
    f"""
    SELECT metric, series_key, make_timestamp(min(us)) AS start_ts,
           make_timestamp(max(us)) AS end_ts, value, count(*) AS n
    FROM (SELECT *, row_number() OVER (PARTITION BY metric, series_key ORDER BY us)
                    - row_number() OVER (PARTITION BY metric, series_key, value ORDER BY us) AS run
          FROM fed_readings WHERE starts_with(metric, 'wx.observed.'))
    GROUP BY metric, series_key, value, run HAVING n >= 5 AND max(us) - min(us) >= 6 * {HOUR_US}"""
)

ROBUST_OUTLIERS = build_feed_query("""
    WITH centred AS (
        FROM fed_readings
        JOIN (SELECT metric, series_key, median(value) AS centre
              FROM fed_readings GROUP BY ALL HAVING count(*) >= 20) USING (metric, series_key))
    SELECT metric, series_key, make_timestamp(us) AS ts, value, centre, mad,
           (value - centre) / (1.4826 * mad) AS score
    FROM centred
    JOIN (SELECT metric, series_key, median(abs(value - centre)) AS mad FROM centred GROUP BY ALL)
        USING (metric, series_key)
    WHERE mad > 0 AND abs(score) > 3""")
