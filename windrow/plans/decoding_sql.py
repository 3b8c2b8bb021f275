"""DuckDB reference queries for the ``decoding`` jobs."""

from windrow.plans.terms_sql import build_store_query

_POINTS_QUERY = (
    "SELECT metric, series_key, make_timestamp(us) AS ts, value FROM stored_points"
)

DECODE_POINTS = build_store_query(_POINTS_QUERY)

WIDE_ROWS_DECODE = build_store_query(_POINTS_QUERY, "archived_cells")

DECODE_REJECTS = build_store_query("""
    WITH held AS (SELECT DISTINCT tail, unnest(pairs) AS pair FROM well_formed),
    reasons AS (
        SELECT row_key_hex, qualifier_hex, value_hex,
            CASE WHEN NOT whole_pairs OR list_unique([pair[:6] FOR pair IN pairs]) < len(pairs)
                     THEN 'bad_key'
                 WHEN offset_ms IS NULL THEN 'bad_qualifier'
                 WHEN value IS NULL THEN 'bad_value'
                 WHEN metric_hex NOT IN (SELECT uid FROM entries WHERE kind = 'metrics')
                     THEN 'unknown_metric'
                 WHEN tail IN (SELECT tail FROM held
                               WHERE pair[:6] NOT IN (SELECT uid FROM entries WHERE kind = 'tagk'))
                     THEN 'unknown_tagk'
                 WHEN tail IN (SELECT tail FROM held
                               WHERE pair[7:] NOT IN (SELECT uid FROM entries WHERE kind = 'tagv'))
                     THEN 'unknown_tagv' END AS reason
        FROM judged)
    FROM reasons WHERE reason IS NOT NULL""")
