"""DuckDB reference queries for the ``alignment`` jobs."""

from windrow.plans.terms_sql import (
    HOUR_US,
    SECOND_US,
    at,
    has_tags_sql,
    build_feed_query,
    build_store_query,
    uid_lookup_sql,
)

_WINDOW = f"us >= {at('2025-02-28 06:00:00')} AND us < {at('2025-03-03 00:00:00')}"


def _forecast_subquery(name: str, time_filter: str) -> str:
    return f"""(
        SELECT us // {SECOND_US} AS epoch_s, value AS {name} FROM well_formed
        WHERE metric_hex = {uid_lookup_sql("metrics", f"wx.forecast.{name}")} AND {time_filter}
          AND {has_tags_sql([("geo.site", "velmorqua-0"), ("fc.run", "2702202506")])})"""


def _metric_subquery(source: str, metric: str) -> str:
    alias = metric.rpartition(".")[2]
    return f"(SELECT series_key, us, value AS {alias} FROM {source} WHERE metric = '{metric}')"


def _latest_value_expr(name: str) -> str:
    return f"arg_max(value, us) FILTER (metric = 'wx.observed.{name}') OVER recent AS {name}"


FORECAST_ALIGN = build_store_query(f"""
    FROM {_forecast_subquery("air_temp", "true")}
    JOIN {_forecast_subquery("wind_dir", _WINDOW)} USING (epoch_s)
    JOIN {_forecast_subquery("air_pressure", _WINDOW)} USING (epoch_s)""")

ALIGN_PAIR = build_feed_query("""
    SELECT make_timestamp(us) AS ts, p.series_key AS power_series, t.series_key AS temp_series,
           p.value AS power, t.value AS air_temp
    FROM fed_points p JOIN fed_points t USING (us)
    WHERE p.metric = 'turbine.power'
      AND t.metric = 'wx.observed.air_temp' AND t.site = 'velmorqua-0'""")

ALIGN_FLATTEN = build_feed_query(
    f"""
    SELECT series_key, make_timestamp(us) AS ts, air_temp, wind_dir, air_pressure
    FROM {_metric_subquery("fed_points", "wx.observed.air_temp")}
    JOIN {_metric_subquery("fed_points", "wx.observed.wind_dir")} USING (series_key, us)
    JOIN {_metric_subquery("fed_points", "wx.observed.air_pressure")} USING (series_key, us)"""
)

ALIGN_MANY = build_feed_query(f"""
    SELECT series_key, make_timestamp(us) AS ts, power, rotor_rpm, gear_temp, energy, state
    FROM {_metric_subquery("fed_readings", "turbine.power")}
    JOIN {_metric_subquery("fed_readings", "turbine.rotor_rpm")} USING (series_key, us)
    JOIN {_metric_subquery("fed_readings", "turbine.gear_temp")} USING (series_key, us)
    JOIN {_metric_subquery("fed_readings", "turbine.energy")} USING (series_key, us)
    JOIN {_metric_subquery("fed_readings", "turbine.state")} USING (series_key, us)""")

ALIGN_ASOF = build_feed_query(f"""
    SELECT p.series_key, make_timestamp(p.us) AS ts, p.value AS power,
           make_timestamp(w.us) AS wind_ts, w.value AS wind_speed
    FROM (FROM fed_readings WHERE metric = 'turbine.power') p
    LEFT JOIN (FROM fed_readings WHERE metric = 'wx.observed.wind_speed') w
        ON w.site = p.site AND w.us BETWEEN p.us - {HOUR_US} AND p.us
    QUALIFY 1 = row_number() OVER (
        PARTITION BY p.series_key, p.us ORDER BY w.us DESC, w.value DESC)""")

ALIGN_OUTER = build_feed_query(
    f"""
    SELECT DISTINCT series_key, make_timestamp(us) AS ts,
           (count(*) OVER (PARTITION BY series_key, us))::INTEGER AS n_present,
           {_latest_value_expr("air_temp")}, {_latest_value_expr("air_pressure")}, {_latest_value_expr("humidity")}
    FROM fed_readings
    WHERE metric IN ('wx.observed.air_temp', 'wx.observed.air_pressure', 'wx.observed.humidity')
    WINDOW recent AS (
        PARTITION BY series_key ORDER BY us RANGE BETWEEN 3 * {HOUR_US} PRECEDING AND CURRENT ROW)"""
)
