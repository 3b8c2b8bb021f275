"""Allow or block URLs by host and path rules, using Bloom filter cascades instead of a join.

Each URL has a few *lookup keys*: a host suffix followed by a path prefix, one for each rule shape
(host label count and path length). The cascades are exact over the universe of all URL keys. URLs
are therefore never shuffled, regardless of host skew.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.errors import check_choice
from windrow.llm.bloom import BloomCascade, estimate_cascade_bytes
from windrow.llm.tables import ascii_lower, sanitize_text
from windrow.sources.scratch import checkpoint, checkpoint_to_parquet

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_cascade_bytes: int = 8 << 20,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule`` and ``verdict`` based on each row's ``url``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#`` and is ASCII-lowercased. The
    path runs from there to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's; a null path is treated as empty. The longest
    match wins, with ties broken by host length, and a rule with conflicting verdicts blocks. Rules
    with no host, a non-empty path without a leading ``/`` or an unknown verdict are ignored. If no
    rule matches, ``rule`` is null and the verdict is ``default``. Rows are classified
    independently, including duplicates.

    If the cascade would exceed ``max_cascade_bytes``, rules are applied in several passes with the
    same result. The cascades are exact only for ``pages``, which must not change between reads.
    """
    check_choice("default", default, ALLOW, BLOCK)
    rule_keys = checkpoint(_rule_keys(rules))
    # Safe to collect: the shape count is bounded by host label count times rule path length.
    keys = _url_keys(
        sorted(rule_keys.select("labels", "path_length").distinct().collect())
    )
    url = sanitize_text("url")
    best_rule = F.col("rule")
    result = pages.withColumns(
        {
            "host": ascii_lower(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)),
            "path": F.regexp_extract(url, _HOST_PATH_PATTERN, 2),
            "rule": F.lit(None),
        }
    )
    universe = result.select(F.explode(keys).alias("key"))
    n_universe = universe.agg(F.approx_count_distinct("key")).first()[0]

    n_passes = math.ceil(
        estimate_cascade_bytes(rule_keys.count(), n_universe) / max_cascade_bytes
    )
    for i in range(n_passes):
        rule_bucket = rule_keys.where(F.pmod(F.hash("key"), F.lit(n_passes)) == i)
        match = _best_matching_rule(keys, rule_bucket, universe, n_universe)
        result = (checkpoint_to_parquet(result) if i else result).withColumn(
            "rule", F.greatest(best_rule, match)
        )
    verdict = (
        F.when(best_rule.isNull(), default)
        .when(best_rule["blocks"], BLOCK)
        .otherwise(ALLOW)
    )
    return result.withColumns({"rule": best_rule["key"], "verdict": verdict})


def _rule_keys(rules: DataFrame) -> DataFrame:
    host = ascii_lower(sanitize_text("host"))
    path = sanitize_text("path")
    well_formed = host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
    return (
        rules.where(well_formed & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            F.concat(host, path).alias("key"),
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
        )
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
    )


def _url_keys(shapes: list[tuple[int, int]]) -> Column:
    """Build a row's lookup keys. Oversized shapes use the full host or path, still a valid key."""
    shape_array = F.array(
        *(F.array(F.lit(labels), F.lit(length)) for labels, length in shapes)
    )

    def build_key(shape: Column) -> Column:
        suffix = F.call_function("substring_index", "host", F.lit("."), -shape[0])
        return F.concat(suffix, F.left("path", shape[1]))

    return F.array_distinct(
        F.transform(shape_array.cast("array<array<int>>"), build_key)
    )


def _best_matching_rule(
    keys: Column, rule_keys: DataFrame, universe: DataFrame, n_universe: int
) -> Column:
    """Return the best rule matching a row's keys, as a struct that sorts by precedence."""
    rule_filter = BloomCascade.build(rule_keys, universe, n_universe)
    block_filter = BloomCascade.build(
        rule_keys.where("blocks"), rule_keys, rule_keys.count()
    )

    def to_precedence_struct(key: Column) -> Column:
        return F.struct(
            F.length(key).alias("length"),
            F.length(F.substring_index(key, "/", 1)).alias("host_length"),
            key.alias("key"),
            block_filter.contains(key).alias("blocks"),
        )

    return F.array_max(
        F.transform(F.filter(keys, rule_filter.contains), to_precedence_struct)
    )
