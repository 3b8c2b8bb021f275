"""DuckDB reference queries for the correlation jobs in ``similarity``."""

from windrow.plans.terms_sql import HOUR_US, floor_to_interval_sql, build_feed_query

_CORRELATION_EXPR = """CASE WHEN stddev_pop(a.value) >= 1e-6 AND stddev_pop(b.value) >= 1e-6
             THEN corr(a.value, b.value) END AS r"""

_POWER_CTE = (
    "power AS (FROM hourly WHERE metric = 'turbine.power' AND site IS NOT NULL)"
)

_PAIRS_CTE = f"""pairs AS (
    SELECT a.series_key AS series_a, b.series_key AS series_b, site, count(*) AS n_hours, {_CORRELATION_EXPR}
    FROM power a JOIN power b USING (site, hour) WHERE a.series_key < b.series_key
    GROUP BY ALL HAVING n_hours >= 24)"""

SERIES_CORRELATION = build_feed_query(f"WITH {_POWER_CTE}, {_PAIRS_CTE} FROM pairs")

CORRELATED_GROUPS = build_feed_query(
    f"""
    WITH RECURSIVE {_POWER_CTE}, {_PAIRS_CTE},
    links AS MATERIALIZED (
        SELECT unnest([series_a, series_b]) AS one, unnest([series_b, series_a]) AS other
        FROM pairs WHERE r >= 0.95),
    reach AS (
        SELECT series_key, series_key AS reached FROM power
        UNION SELECT series_key, other FROM reach JOIN links ON one = reached)
    SELECT series_key, min(reached) AS group_key, count(*) AS group_size FROM reach GROUP BY ALL"""
)

LAGGED_CORRELATION = build_feed_query(f"""
    WITH {_POWER_CTE},
    wind AS (
        SELECT site, {floor_to_interval_sql("us", HOUR_US)} // {HOUR_US} AS hour, avg(value) AS value
        FROM fed_readings WHERE metric = 'wx.observed.wind_speed' GROUP BY ALL)
    SELECT series_key, (a.hour - b.hour)::INTEGER AS lag_hours, count(*) AS n_hours, {_CORRELATION_EXPR}
    FROM power a JOIN wind b USING (site) WHERE abs(a.hour - b.hour) <= 6
    GROUP BY ALL HAVING n_hours >= 24""")
