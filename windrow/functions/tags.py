"""Expressions on tag maps. A null map has no tags, and a tag with a null value is absent."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from windrow.errors import check_choice

_SPECIAL_CHARS = ("\\", ",", "=")


def tag(key: str) -> Column:
    """Look up ``key`` in the ``tags`` column; null if absent."""
    return F.col("tags")[key]


def empty_tag_map() -> Column:
    """Return an empty tag map."""
    return F.create_map().cast("map<string,string>")


def drop_absent_tags(tags: Column) -> Column:
    """Drop tags with null values; a null map becomes an empty map."""
    return F.map_filter(
        F.coalesce(tags, empty_tag_map()), lambda _, value: value.isNotNull()
    )


def format_tag_pair(key: Column, value: Column) -> Column:
    """Format a tag as ``key=value``, escaping separators in both parts; null for an absent tag."""
    return F.concat(_escape(key), F.lit("="), _escape(value))


def series_key(tags: Column) -> Column:
    """Build a canonical series key: comma-separated ``key=value`` pairs, sorted by key."""
    entries = F.sort_array(F.map_entries(tags))
    unescaped = F.transform(
        entries, lambda entry: F.concat(entry["key"], F.lit("="), entry["value"])
    )
    escaped = F.transform(
        entries, lambda entry: format_tag_pair(entry["key"], entry["value"])
    )
    # Escape only when necessary: it dominates the cost, and few tag sets need it.
    text = F.concat_ws("", F.map_keys(tags), F.map_values(tags))
    needs_escapes = reduce(
        operator.or_, (text.contains(char) for char in _SPECIAL_CHARS)
    )
    return F.concat_ws(",", F.when(needs_escapes, escaped).otherwise(unescaped))


def combine_predicates(predicates: Iterable[Column], match: str) -> Column:
    """Combine tag predicates with AND (``"all"``) or OR (``"any"``); true if there are none."""
    check_choice("match", match, "all", "any")
    return reduce(
        operator.and_ if match == "all" else operator.or_,
        list(predicates) or [F.lit(True)],
    )


def _escape(text: Column) -> Column:
    for char in _SPECIAL_CHARS:
        text = F.replace(text, F.lit(char), F.lit("\\" + char))
    return text
