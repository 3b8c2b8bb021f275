"""DuckDB reference queries for the ``querying`` jobs."""

from windrow.plans.terms_sql import (
    SECOND_US,
    at,
    has_tags_sql,
    floor_to_interval_sql,
    build_feed_query,
    build_store_query,
    uid_lookup_sql,
)

_POINTS = "SELECT series_key, make_timestamp(us) AS ts, value FROM fed_points"

METRIC_QUERY = build_store_query(f"""
    SELECT us // {SECOND_US} AS epoch_s, value FROM well_formed
    WHERE metric_hex = {uid_lookup_sql("metrics", "turbine.power")}
      AND {has_tags_sql([("geo.zone", "coast"), ("unit.model", "k2")])}
      AND us >= {at("2025-02-26 14:30:00")} AND us < {at("2025-03-01 08:30:00")}""")

TAGS_WILDCARD = build_store_query(f"""
    SELECT series_key, make_timestamp(us) AS ts, value
    FROM well_formed LEFT JOIN named_tails USING (tail)
    WHERE metric_hex = {uid_lookup_sql("metrics", "wx.observed.air_temp")}
      AND us >= {at("2025-03-01 12:05:00")}""")

METRIC_FILTER = build_feed_query(f"{_POINTS} WHERE metric = 'turbine.power'")

TAGS_ALL = build_feed_query(f"""
    {_POINTS}
    WHERE metric = 'turbine.power' AND tags['geo.zone'] = 'coast' AND tags['unit.model'] = 'k2'
      AND us >= {at("2025-03-06 14:30:00")} AND us < {at("2025-03-09 08:30:00")}""")

TAGS_ANY = build_feed_query(f"""
    {_POINTS}
    WHERE metric = 'turbine.power' AND (tags['geo.zone'] = 'coast' OR tags['unit.model'] = 'k2')
      AND us < {at("2025-03-10 08:55:00")}""")

TIME_RANGE = build_feed_query(f"""
    {_POINTS} WHERE metric = 'grid.frequency'
      AND us >= {at("2025-03-06 12:05:00")} AND us < {at("2025-03-11 08:55:00")}""")

TIME_RANGE_OPEN = build_feed_query(
    f"""
    {_POINTS} WHERE metric = 'wx.observed.wind_speed' AND us >= {at("2025-03-06 12:05:00")}"""
)

POINTS_PROJECT = build_feed_query(
    f"""
    SELECT {floor_to_interval_sql("us", SECOND_US)} // {SECOND_US} AS epoch_s, value FROM fed_points"""
)

SERIES_KEY = build_feed_query(
    "SELECT metric, series_key, make_timestamp(us) AS ts, value FROM fed_points"
)

ARCHIVE_QUERY = build_store_query(
    f"""
    SELECT if(written_us IS NULL, 'wide_rows', 'cells') AS source, series_key,
           make_timestamp(us) AS ts, value
    FROM well_formed LEFT JOIN named_tails USING (tail)
    WHERE metric_hex = {uid_lookup_sql("metrics", "wx.observed.air_temp")}
      AND {has_tags_sql([("geo.zone", "coast")])}
      AND us >= {at("2025-02-24 14:30:00")} AND us < {at("2025-02-25 08:30:00")}""",
    cells="visible_cells",
)
