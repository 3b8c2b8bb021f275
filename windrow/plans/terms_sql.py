"""Shared DuckDB common table expressions (CTEs) for the jobs' reference queries.

They define the expected results, favor simplicity over scalability, and share no code with the
Spark jobs. Binary values are handled as hex strings and timestamps as epoch microseconds (``us``).
"""

from collections.abc import Sequence

SECOND_US = "1000000"
HOUR_US = "3600000000"
DAY_US = "86400000000"


def floor_to_interval_sql(epoch_us: str, interval_us: str) -> str:
    """Return SQL that rounds ``epoch_us`` down to a multiple of ``interval_us``."""
    return f"(({epoch_us}) - ((({epoch_us}) % {interval_us}) + {interval_us}) % {interval_us})"


def utc_date_sql(epoch_us: str) -> str:
    """Return SQL that converts epoch microseconds to a UTC date."""
    return f"make_timestamp({epoch_us})::DATE"


def spell(entries: str) -> str:
    """Return SQL that builds a series key from a list of ``key, value`` structs."""
    key, value = (
        rf"regexp_replace(e.{field}, '([\\,=])', '\\\1', 'g')"
        for field in ("key", "value")
    )
    pairs = f"[{key} || '=' || {value} FOR e IN list_sort({entries}) IF e.value IS NOT NULL]"
    return f"coalesce(array_to_string({pairs}, ','), '')"


def parse_date_us_sql(spec: str) -> str:
    """Return SQL that parses ``ddMMyyyyHH:mm`` to epoch microseconds, or null if invalid."""
    pattern = r"(\d\d)(\d\d)(\d\d\d\d)([01]\d|2[0-3]):([0-5]\d)"
    iso = rf"regexp_replace({spec}, '{pattern}', '\3-\2-\1 \4:\5:00')"
    return f"""CASE WHEN regexp_full_match({spec}, '{pattern}') AND substr({spec}, 5, 4) <> '0000'
        THEN epoch_us(TRY_CAST({iso} AS TIMESTAMP)) END"""


def at(timestamp: str) -> str:
    """Return SQL that converts a UTC timestamp literal to epoch microseconds."""
    return f"epoch_us(TIMESTAMP '{timestamp}')"


def uid_lookup_sql(kind: str, name: str) -> str:
    """Return a scalar subquery for a name's UID, which is null if the name is unknown."""
    return f"(SELECT uid FROM entries WHERE kind = '{kind}' AND name = '{name}')"


def has_tags_sql(tags: Sequence[tuple[str, str]]) -> str:
    """Return SQL that checks ``pairs`` contains all tags, ignoring any not in the dictionary."""
    uid_pairs = (
        f"{uid_lookup_sql('tagk', key)} || {uid_lookup_sql('tagv', value)}"
        for key, value in tags
    )
    return " AND ".join(
        f"coalesce(list_contains(pairs, {pair}), true)" for pair in uid_pairs
    )


def _trim_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


_DICTIONARY_CTES = """
entries AS (
    SELECT try(decode(qualifier)) AS kind, try(decode(row_key)) AS name, hex(value) AS uid
    FROM uid_cells
    WHERE family = 'id' AND octet_length(value) = 3 AND try(decode(row_key)) IS NOT NULL
      AND try(decode(qualifier)) IN ('metrics', 'tagk', 'tagv')),
uid_names AS (SELECT kind, uid, min(name) AS name FROM entries GROUP BY ALL)"""

_CELL_SOURCE_CTES = r"""
archived_cells AS (
    SELECT row_key, 't' AS family, unnest(map_keys(cell_map)) AS qualifier,
           unnest(map_values(cell_map)) AS value, NULL::TIMESTAMPTZ AS written_at
    FROM wide_rows),
visible_cells AS (
    SELECT row_key, family, qualifier, value, written_at FROM cells
    UNION ALL FROM archived_cells ANTI JOIN cells USING (row_key, family, qualifier)),
edited_cells AS (
    FROM (SELECT *, 'put' AS op FROM cells
          UNION ALL BY NAME SELECT * FROM cell_edits WHERE op IN ('put', 'delete'))
    QUALIFY op = 'put' AND 1 = row_number() OVER (
        PARTITION BY row_key, family, qualifier ORDER BY written_at DESC, edit_id DESC NULLS LAST)),
dump_fields AS (
    SELECT line_id, CASE WHEN json_valid(line) THEN line END AS record,
           json_type(record, '$.row_key') = 'VARCHAR' AND json_type(record, '$.family') = 'VARCHAR'
               AND json_type(record, '$.qualifier') = 'VARCHAR'
               AND coalesce(json_type(record, '$.value'), 'NULL') IN ('VARCHAR', 'NULL') AS typed,
           record ->> '$.family' AS family,
           replace(record ->> '$.row_key', '\x', '') AS k,
           replace(record ->> '$.qualifier', '\x', '') AS q,
           replace(record ->> '$.value', '\x', '') AS v
    FROM hex_lines),
dumped_cells AS (
    SELECT line_id, upper(k) AS row_key_hex, family, upper(q) AS qualifier_hex,
           upper(v) AS value_hex
    FROM dump_fields
    WHERE typed AND list_bool_and(
        [regexp_full_match(digits, '([0-9a-fA-F]{2})*') FOR digits IN [k, q, v]]))"""


def _build_decode_ctes(cells: str) -> str:
    return f"""
fields AS (
    SELECT hex(row_key) AS row_key_hex, hex(qualifier) AS qualifier_hex, hex(c.value) AS value_hex,
           epoch_us(written_at) AS written_us, row_key_hex[:6] AS metric_hex,
           regexp_extract_all(row_key_hex[15:], '.{{12}}') AS pairs,
           octet_length(row_key) >= 7 AND octet_length(row_key) % 6 = 1 AS whole_pairs,
           CASE WHEN octet_length(row_key) >= 7
                THEN ('0x' || row_key_hex[7:14])::BIGINT END AS base_s,
           CASE octet_length(qualifier)
                WHEN 2 THEN ('0x' || qualifier_hex)::BIGINT // 16 * 1000
                WHEN 4 THEN ('0x' || qualifier_hex[2:])::BIGINT // 64 END AS offset_ms,
           CASE octet_length(c.value)
                WHEN 1 THEN ('0x' || value_hex)::INTEGER::DOUBLE
                WHEN 4 THEN c.value::BIT::FLOAT::DOUBLE END AS value
    FROM {cells} c WHERE family = 't'),
judged AS (
    SELECT *, (base_s * 1000 + offset_ms) * 1000 AS us, row_key_hex[15:] AS tail,
           whole_pairs AND offset_ms IS NOT NULL AND value IS NOT NULL
               AND list_unique([pair[:6] FOR pair IN pairs]) = len(pairs) AS sound
    FROM fields),
well_formed AS (FROM judged WHERE sound),
tag_sets AS (
    SELECT tail, list({{'key': k.name, 'value': v.name}}) AS tag_list
    FROM (SELECT DISTINCT tail, unnest(pairs) AS pair FROM well_formed)
    LEFT JOIN uid_names k ON k.kind = 'tagk' AND k.uid = pair[:6]
    LEFT JOIN uid_names v ON v.kind = 'tagv' AND v.uid = pair[7:]
    GROUP BY tail HAVING count(k.name || v.name) = count(*)
    UNION ALL SELECT '', []),
named_tails AS (
    SELECT *, map_from_entries(tag_list) AS tags, {spell("tag_list")} AS series_key FROM tag_sets),
stored_points AS (
    SELECT m.name AS metric, * EXCLUDE (kind, uid, name)
    FROM well_formed JOIN named_tails USING (tail)
    JOIN uid_names m ON m.kind = 'metrics' AND m.uid = metric_hex),
stored_readings AS (
    SELECT metric, series_key, tags, tag_list, us, value, written_us
    FROM stored_points WHERE isfinite(value)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY metric, series_key, us ORDER BY written_us DESC, value DESC))"""


_FEED_CTES = f"""
fed_points AS (
    SELECT metric, tags, {spell("map_entries(tags)")} AS series_key, tags['geo.site'] AS site,
           epoch_us(ts) AS us, value
    FROM points WHERE metric IS NOT NULL AND ts IS NOT NULL),
fed_readings AS (
    SELECT metric, series_key, site, tags['geo.zone'] AS zone, us, {utc_date_sql("us")} AS utc_day,
           max(value) AS value
    FROM fed_points WHERE isfinite(value) GROUP BY ALL),
stretches AS (
    SELECT *, lag(us) OVER series AS us0, lag(value) OVER series AS value0
    FROM fed_readings WINDOW series AS (PARTITION BY metric, series_key ORDER BY us)),
hourly AS (
    SELECT metric, series_key, site, utc_day, {floor_to_interval_sql("us", HOUR_US)} // {HOUR_US} AS hour,
           avg(value) AS value
    FROM fed_readings GROUP BY ALL),
day_shapes AS (
    SELECT metric, series_key, utc_day, [(m - centre) / sd FOR m IN means] AS shape
    FROM (SELECT metric, series_key, utc_day, list(value ORDER BY hour) AS means,
                 avg(value) AS centre, stddev_pop(value) AS sd
          FROM hourly GROUP BY ALL)
    WHERE len(means) = 24 AND sd >= 1e-6)"""

_REQUEST_CTES = f"""
spec_pieces AS (
    SELECT request_id, generate_subscripts(pieces, 1) AS place,
           unnest([[{_trim_sql("side")} FOR side IN split(piece, '->')] FOR piece IN pieces]) AS sides
    FROM (SELECT request_id, split(rtrim({_trim_sql("tag_spec")}, ','), ',') AS pieces
          FROM requests WHERE {_trim_sql("tag_spec")} <> '*')),
parsed_requests AS (
    SELECT *, {parse_date_us_sql("start_spec")} AS start_us, {parse_date_us_sql("end_spec")} AS end_us,
           tag_spec IS NOT NULL AND request_id NOT IN (
               SELECT request_id FROM spec_pieces
               WHERE len(sides) <> 2 OR list_contains(sides, '')) AS valid
    FROM requests),
wanted AS (
    SELECT request_id, sides[1] AS tag_key, arg_max(sides[2], place) AS tag_value
    FROM spec_pieces JOIN parsed_requests USING (request_id) WHERE valid GROUP BY ALL),
wanted_uids AS (
    SELECT wanted.*, k.uid AS tagk_hex, v.uid AS tagv_hex, k.uid || v.uid IS NOT NULL AS kept
    FROM wanted
    LEFT JOIN entries k ON k.kind = 'tagk' AND k.name = tag_key
    LEFT JOIN entries v ON v.kind = 'tagv' AND v.name = tag_value),
resolved AS (
    SELECT r.*, m.uid AS metric_hex, coalesce(known, []) AS known_pairs,
           coalesce(dropped, 0)::INTEGER AS n_dropped,
           CASE WHEN NOT valid THEN 'bad_tags'
                WHEN m.uid IS NULL THEN 'unknown_metric'
                WHEN (start_spec = '*' OR start_us IS NOT NULL)
                 AND (end_spec = '*' OR end_us IS NOT NULL) THEN 'ok'
                ELSE 'bad_time' END AS status
    FROM parsed_requests r
    LEFT JOIN entries m ON m.kind = 'metrics' AND m.name = r.metric
    LEFT JOIN (SELECT request_id, list(DISTINCT tagk_hex || tagv_hex) FILTER (kept) AS known,
                      count(*) FILTER (NOT kept) AS dropped
               FROM wanted_uids GROUP BY ALL) USING (request_id)),
runnable AS (FROM resolved WHERE status = 'ok'),
matching_series AS MATERIALIZED (
    SELECT request_id, start_us, end_us, metric_hex, tail
    FROM runnable JOIN (SELECT DISTINCT metric_hex, tail, pairs FROM well_formed) USING (metric_hex)
    WHERE list_has_all(pairs, known_pairs)),
selected AS (
    SELECT request_id, metric_hex, tail, pairs, us, value
    FROM matching_series JOIN well_formed USING (metric_hex, tail)
    WHERE (start_us IS NULL OR us >= start_us) AND (end_us IS NULL OR us < end_us))"""


def build_store_query(query: str, cells: str = "cells") -> str:
    """Wrap ``query`` with the store CTEs, decoding the table or CTE named by ``cells``."""
    return f"WITH {_DICTIONARY_CTES}, {_CELL_SOURCE_CTES}, {_build_decode_ctes(cells)}\nFROM ({query})"


def build_requests_query(query: str) -> str:
    """Wrap ``query`` with the CTEs for the store and its saved requests."""
    return f"WITH {_DICTIONARY_CTES}, {_build_decode_ctes('cells')}, {_REQUEST_CTES}\nFROM ({query})"


def build_feed_query(query: str) -> str:
    """Wrap ``query`` with the CTEs for the data logger feed."""
    return f"WITH {_DICTIONARY_CTES}, {_FEED_CTES}\nFROM ({query})"
