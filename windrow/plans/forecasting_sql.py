"""DuckDB reference queries for the ``forecasting`` jobs that have exact results."""

from windrow.plans.terms_sql import (
    DAY_US,
    HOUR_US,
    parse_date_us_sql,
    floor_to_interval_sql,
    build_store_query,
    spell,
)

_COMMON_CTES = f"""
    WITH runs AS (
        SELECT *, tags['geo.site'] AS site, tags['fc.run'] AS run,
               {parse_date_us_sql("(tags['fc.run'] || ':00')")} AS issued_us
        FROM stored_readings WHERE starts_with(metric, 'wx.forecast.')),
    aligned AS (
        SELECT series_key, us, t.site, t.issued_us,
               t.value AS air_temp, w.value AS wind_dir, p.value AS air_pressure
        FROM runs t JOIN runs w USING (series_key, us) JOIN runs p USING (series_key, us)
        WHERE t.metric = 'wx.forecast.air_temp' AND w.metric = 'wx.forecast.wind_dir'
          AND p.metric = 'wx.forecast.air_pressure'),
    observations AS (
        SELECT tags['geo.site'] AS site, us, avg(value) AS observed
        FROM stored_readings WHERE metric = 'wx.observed.air_temp' GROUP BY ALL)"""

FORECAST_ALIGN_ALL = build_store_query(f"""{_COMMON_CTES}
    SELECT series_key, make_timestamp(us) AS ts, site,
           {floor_to_interval_sql("us - issued_us", HOUR_US)} // {HOUR_US} AS lead_hours,
           air_temp, wind_dir, air_pressure
    FROM aligned""")

FORECAST_LATEST = build_store_query(f"""{_COMMON_CTES}
    SELECT metric, target_key, make_timestamp(us) AS ts, count(*) AS n_runs,
           arg_max(run, issued_us) AS run, arg_max(value, issued_us) AS value,
           list(value ORDER BY issued_us DESC)[2] AS previous_value
    FROM (SELECT *, {spell("[t FOR t IN tag_list IF t.key <> 'fc.run']")} AS target_key FROM runs)
    WHERE issued_us IS NOT NULL GROUP BY ALL""")

FORECAST_VERIFICATION = build_store_query(f"""{_COMMON_CTES}
    SELECT site, (us - issued_us) // {DAY_US} AS lead_day, count(*) AS n,
           avg(value - observed) AS bias, avg(abs(value - observed)) AS mae,
           sqrt(avg((value - observed) ** 2)) AS rmse
    FROM runs JOIN observations USING (site, us)
    WHERE metric = 'wx.forecast.air_temp' AND issued_us <= us GROUP BY ALL""")

# Training and test examples for the two forecast models.
FORECAST_EXAMPLES = build_store_query(f"""{_COMMON_CTES}
    SELECT series_key, make_timestamp(us) AS ts, air_temp, wind_dir, air_pressure, observed
    FROM aligned JOIN observations USING (site, us)""")
