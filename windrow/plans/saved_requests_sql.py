"""DuckDB reference queries for the ``saved_requests`` jobs."""

from windrow.plans.terms_sql import SECOND_US, build_requests_query, spell


def _bound_columns_sql(bound: str) -> str:
    return f"""
        CASE WHEN {bound}_spec = '*' THEN 'open'
             WHEN {bound}_us IS NOT NULL THEN 'set' ELSE 'invalid' END AS {bound}_state,
        {bound}_us // {SECOND_US} AS {bound}_s"""


REQUESTS_TAGS = build_requests_query(f"""
    SELECT request_id, valid,
           CASE WHEN valid THEN coalesce(len(tag_list), 0)::INTEGER END AS n_pairs,
           CASE WHEN valid THEN {spell("tag_list")} END AS tags_key
    FROM parsed_requests
    LEFT JOIN (SELECT request_id, list({{'key': tag_key, 'value': tag_value}}) AS tag_list
               FROM wanted GROUP BY ALL) USING (request_id)""")

REQUESTS_BOUNDS = build_requests_query(f"""
    SELECT request_id, {_bound_columns_sql("start")}, {_bound_columns_sql("end")},
           coalesce(start_us >= end_us, false) AS is_empty
    FROM parsed_requests""")

TAGS_RESOLVE = build_requests_query("FROM wanted_uids")

METRICS_MISSING = build_requests_query(
    "SELECT request_id, metric FROM resolved WHERE metric_hex IS NULL"
)

REQUESTS_RESOLVE = build_requests_query(f"""
    SELECT *, min(request_id) OVER (PARTITION BY metric_hex, tags_hex, start_s, end_s) AS same_as
    FROM (SELECT request_id, metric_hex, array_to_string(list_sort(known_pairs), '') AS tags_hex,
                 start_us // {SECOND_US} AS start_s, end_us // {SECOND_US} AS end_s
          FROM runnable)""")

REQUESTS_RUN = build_requests_query("""
    SELECT request_id, series_key, make_timestamp(us) AS ts, value
    FROM selected LEFT JOIN named_tails USING (tail)""")

REQUESTS_REPORT = build_requests_query("""
    SELECT request_id, status, n_dropped, count(us) AS n_points,
           count(DISTINCT list_sort(pairs)) AS n_series,
           make_timestamp(min(us)) AS first_ts, make_timestamp(max(us)) AS last_ts,
           min(value) FILTER (isfinite(value)) AS min_value,
           max(value) FILTER (isfinite(value)) AS max_value
    FROM runnable LEFT JOIN selected USING (request_id) GROUP BY ALL
    UNION ALL BY NAME SELECT request_id, status FROM resolved WHERE status <> 'ok'""")

PANELS_ALIGN = build_requests_query("""
    WITH answers AS (
        SELECT panel_id, request_id, us, count(*) AS n_points, avg(value) AS mean_value
        FROM selected JOIN requests USING (request_id) WHERE isfinite(value) GROUP BY ALL)
    SELECT panel_id, request_id, make_timestamp(us) AS ts, n_points, mean_value
    FROM answers
    JOIN (SELECT panel_id, count(*) AS size FROM requests GROUP BY ALL) USING (panel_id)
    QUALIFY count(*) OVER (PARTITION BY panel_id, us) = size""")

SERIES_DEMAND = build_requests_query(
    """
    WITH moments AS (
        SELECT metric, series_key, metric_hex, tail, us, count(*) AS n
        FROM stored_points GROUP BY ALL),
    readers AS (
        SELECT metric, series_key, count(DISTINCT request_id) AS n_requests
        FROM moments JOIN selected USING (metric_hex, tail, us) GROUP BY ALL),
    covered AS (
        SELECT metric, series_key, sum(n) AS n_read
        FROM moments SEMI JOIN selected USING (metric_hex, tail, us) GROUP BY ALL)
    SELECT metric, series_key, n_points, coalesce(n_requests, 0) AS n_requests,
           coalesce(n_read, 0)::BIGINT AS n_points_read
    FROM (SELECT metric, series_key, sum(n)::BIGINT AS n_points FROM moments GROUP BY ALL)
    LEFT JOIN readers USING (metric, series_key) LEFT JOIN covered USING (metric, series_key)"""
)
