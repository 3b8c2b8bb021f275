"""Parse a table of saved requests and resolve their metric and tag names to UIDs."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.specs import classify_date_bound, parse_date, parse_tags
from windrow.operators.dictionary import METRICS, TAG_KEYS, TAG_VALUES, Dictionary
from windrow.operators.skew import lookup_join
from windrow.sources.schemas import REQUESTS
from windrow.sources.scratch import checkpoint

# Runnable requests that match on these columns select the same cells.
CANONICAL_COLUMNS = ("metric_uid", "pairs", "start_s", "end_s")


def parse_requests(requests: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``wanted`` (the tag map, null if invalid) and each bound's state and epoch seconds."""
    parsed = REQUESTS.check(requests).withColumn(
        "wanted", parse_tags(F.col("tag_spec"))
    )
    for bound in ("start", "end"):
        spec = F.col(f"{bound}_spec")
        parsed = parsed.withColumn(f"{bound}_s", F.unix_seconds(parse_date(spec, tz)))
        parsed = parsed.withColumn(
            f"{bound}_state", classify_date_bound(spec, F.col(f"{bound}_s"))
        )
    return parsed


class RequestTable:
    """Saved requests resolved against a dictionary. An invalid request never affects the others."""

    def __init__(self, requests: DataFrame, dictionary: Dictionary, tz: str = "UTC"):
        self._columns = requests.columns
        self._parsed = parse_requests(requests, tz)
        self.dictionary = dictionary

    @cached_property
    def metrics(self) -> DataFrame:
        """The parsed requests with ``metric_uid``, which is null for unknown metrics."""
        return self.dictionary.with_uid(self._parsed, METRICS, "metric", "metric_uid")

    @property
    def pairs(self) -> DataFrame:
        """One row per request and tag, with key and value UIDs. ``kept`` is true if both exist."""
        return self._tag_rows.where(F.isnotnull("tag_key")).drop("valid")

    @cached_property
    def _tag_rows(self) -> DataFrame:
        """Like ``pairs``, plus a row with null tag columns for each request that has no tags."""
        pairs = self._parsed.select(
            "request_id",
            F.isnotnull("wanted").alias("valid"),
            F.explode_outer("wanted").alias("tag_key", "tag_value"),
        )
        pairs = self.dictionary.with_uid(pairs, TAG_KEYS, "tag_key", "tagk")
        pairs = self.dictionary.with_uid(pairs, TAG_VALUES, "tag_value", "tagv")
        return pairs.withColumn("kept", F.isnotnull("tagk") & F.isnotnull("tagv"))

    @cached_property
    def resolved(self) -> DataFrame:
        """All requests with their ``status``, canonical columns and ``dropped`` tag pairs."""
        reason = F.when(F.isnull("tagk"), "unknown_tagk").otherwise("unknown_tagv")
        pair = F.struct("tag_key", "tag_value", reason.alias("reason"))
        unknown_pair = F.when(F.isnotnull("tag_key") & ~F.col("kept"), pair)
        request_tags = self._tag_rows.groupBy("request_id").agg(
            F.bool_and("valid").alias("valid"),
            F.sort_array(F.collect_set(F.concat("tagk", "tagv"))).alias("pairs"),
            F.collect_list(unknown_pair).alias("dropped"),
        )
        status = (
            F.when(~F.col("valid"), "bad_tags")
            .when(F.isnull("metric_uid"), "unknown_metric")
            .when(
                F.lit("invalid").isin(F.col("start_state"), F.col("end_state")),
                "bad_time",
            )
            .otherwise("ok")
        )
        resolved = self.metrics.join(request_tags, "request_id").withColumn(
            "status", status
        )
        return checkpoint(
            resolved.select(*self._columns, "status", *CANONICAL_COLUMNS, "dropped")
        )

    @property
    def runnable(self) -> DataFrame:
        """The resolved requests with a known metric and valid tag, start and end specs."""
        return self.resolved.where(F.col("status") == "ok")

    @cached_property
    def distinct(self) -> DataFrame:
        """Runnable requests deduplicated by canonical form, with lowest ID and ``copies`` count."""
        grouped = self.runnable.groupBy(*CANONICAL_COLUMNS)
        min_request_id = F.min("request_id").alias("request_id")
        return checkpoint(grouped.agg(min_request_id, F.count("*").alias("copies")))

    def with_same_as(self) -> DataFrame:
        """Return the runnable requests with ``same_as``, the lowest ID of an equivalent request."""
        # Wrap the join key in a struct so that open (null) bounds compare as equal.
        join_key = F.struct(*CANONICAL_COLUMNS).alias("form")
        id_lookup = self.distinct.select(join_key, F.col("request_id").alias("same_as"))
        return lookup_join(
            self.runnable.select("*", join_key), id_lookup, ["form"]
        ).drop("form")

    def refused(self) -> DataFrame:
        """Return the rejected requests, each with a ``reason``."""
        rejected = self.resolved.where(F.col("status") != "ok")
        return rejected.select(*self._columns, F.col("status").alias("reason"))

    def dropped_pairs(self) -> DataFrame:
        """Return requested tags missing from the dictionary. Dropping them broadens the request."""
        return self.resolved.select("request_id", F.inline("dropped"))
