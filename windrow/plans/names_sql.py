"""DuckDB reference queries for the ``names`` jobs."""

from windrow.plans.terms_sql import build_feed_query, build_store_query

_FEED_TAGS_SOURCE = "(SELECT unnest(map_entries(tags)) AS tag FROM fed_points) WHERE tag.value IS NOT NULL"


def _build_uid_lookup_query(name_expr: str, source: str, kind: str) -> str:
    return build_feed_query(f"""
        SELECT name, n_uses, uid AS uid_hex
        FROM (SELECT {name_expr} AS name, count(*) AS n_uses FROM {source} GROUP BY ALL)
        LEFT JOIN (FROM entries WHERE kind = '{kind}') USING (name)""")


UID_SCAN = build_store_query("SELECT kind, name, uid AS uid_hex FROM entries")

UID_SEARCH = build_store_query(r"""
    SELECT kind, name, uid AS uid_hex,
           name IN ('status', 'turbine.power', 'coast', 'wx.observed.air_temp', 'turbine.yaw')
               AS by_name,
           regexp_full_match(name, 'wx\.[a-z]+\.air_[a-z]+|wt-[0-9]*[02468]|job-[0-7][0-9a-f]+')
               AS by_pattern
    FROM entries WHERE by_name OR by_pattern""")

UID_METRIC = _build_uid_lookup_query("metric", "fed_points", "metrics")

UID_TAGK = _build_uid_lookup_query("tag.key", _FEED_TAGS_SOURCE, "tagk")

UID_TAGV = _build_uid_lookup_query("tag.value", _FEED_TAGS_SOURCE, "tagv")
