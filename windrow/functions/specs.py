"""Parse request strings: tag specs such as ``a->1, b->2`` and dates as ``ddMMyyyyHH:mm``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from windrow.functions.clock import zone
from windrow.functions.tags import empty_tag_map

# Request syntax: the wildcard, the key-value separator and the date format.
WILDCARD = "*"
KEY_VALUE_SEPARATOR = "->"
DATE_FORMAT = "ddMMyyyyHH:mm"

_DATE_PATTERN = r"\A[0-9]{4}(?!0000)[0-9]{6}:[0-9]{2}\z"
_TRAILING_COMMAS_PATTERN = r"(?<!,),++\z"
_TRIM_CHARS = "".join(map(chr, range(0x21)))


def parse_tags(spec: Column) -> Column:
    """Parse a tag spec into a map: empty for ``*``, null if the spec is invalid.

    Keys and values are trimmed, trailing commas are ignored, and a duplicate key keeps its
    last value. Every remaining entry must have the form ``key->value``.
    """
    text = _trim(spec)
    tokens = F.split(F.regexp_replace(text, _TRAILING_COMMAS_PATTERN, ""), ",")
    pairs = F.transform(
        tokens, lambda token: F.transform(F.split(token, KEY_VALUE_SEPARATOR), _trim)
    )
    return F.when(text == WILDCARD, empty_tag_map()).otherwise(
        _evaluate_once(pairs, _to_map)
    )


def parse_date(spec: Column, tz: str = "UTC") -> Column:
    """Parse a date spec into a timestamp; null for ``*`` or an invalid date or time."""
    fields = [
        F.substring(spec, DATE_FORMAT.index(field) + 1, len(field)).try_cast("int")
        for field in ("yyyy", "MM", "dd", "HH", "mm")
    ]
    ts = F.try_make_timestamp_ltz(*fields, F.lit(0), F.lit(zone(tz).key))
    return F.when(spec.rlike(_DATE_PATTERN), ts)


def classify_date_bound(spec: Column, parsed: Column) -> Column:
    """Classify a date bound as ``open``, ``set`` or ``invalid``."""
    return (
        F.when(spec == WILDCARD, "open")
        .when(parsed.isNotNull(), "set")
        .otherwise("invalid")
    )


def _trim(text: Column) -> Column:
    return F.btrim(text, F.lit(_TRIM_CHARS))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _to_map(sides: Column) -> Column:
    is_valid = F.forall(
        sides, lambda pair: (F.size(pair) == 2) & ~F.array_contains(pair, "")
    )
    indexed_pairs = F.transform(
        sides,
        lambda pair, index: F.struct(
            F.get(pair, 0).alias("key"),
            index.alias("place"),
            F.get(pair, 1).alias("value"),
        ),
    )
    return F.when(is_valid, _evaluate_once(F.sort_array(indexed_pairs), _last_per_key))


def _last_per_key(ordered: Column) -> Column:
    def is_last_for_key(pair: Column, index: Column) -> Column:
        return ~pair["key"].eqNullSafe(F.get(ordered, index + 1)["key"])

    deduplicated = F.filter(ordered, is_last_for_key)
    return F.map_from_entries(
        F.transform(deduplicated, lambda pair: pair.dropFields("place"))
    )
