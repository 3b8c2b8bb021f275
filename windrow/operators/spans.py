"""Share work between requests for the same series, even when their time ranges differ.

The number of fleet-wide requests grows with the fleet, so joining each to every series is
quadratic. Requests with the same metric and tag pairs and overlapping ranges are merged into a
*span*, and only spans are joined to series. A series read by a span is read by every request in
that span, except those that fall entirely within one of the series' gaps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.operators.selection import SLICE_KEYS
from windrow.operators.skew import lookup_join
from windrow.sources.scratch import checkpoint

# Sentinel for an open bound, in epoch seconds beyond any date that a request or cell can hold.
_UNBOUNDED_S = 1 << 39

_SPAN_KEYS = ("metric_uid", "pairs", "apart", "span_start")
_GAP_COLUMNS = ("span", "shortest_s", "after_s", "until_s")

# Ratio between the upper bounds of consecutive length buckets.
_LENGTH_BUCKET_RATIO = 16.0


class RequestSpans:
    """Distinct requests merged into spans, each identified by its smallest ``request_id``."""

    def __init__(self, requests: DataFrame):
        start, end = F.col("start_s"), F.col("end_s")
        ranges = requests.fillna(
            {"start_s": -_UNBOUNDED_S, "end_s": _UNBOUNDED_S}
        ).where(start < end)
        # A duplicate ID cannot identify a span, so requests that share an ID are never merged.
        has_duplicate_id = F.count("*").over(Window.partitionBy("request_id")) > 1
        by_start = Window.partitionBy("metric_uid", "pairs", "apart").orderBy(
            start, end
        )
        previous_max_end = F.max(end).over(
            by_start.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_span_start = F.when(F.isnull("reach") | (start > F.col("reach")), start)
        self._ranges = checkpoint(
            ranges.withColumn(
                "apart", F.when(has_duplicate_id, F.struct("request_id", start, end))
            )
            .withColumn("reach", previous_max_end)
            .withColumn("span_start", F.max(new_span_start).over(by_start))
            .withColumn(
                "span", F.min("request_id").over(Window.partitionBy(*_SPAN_KEYS))
            )
        )

    def merged(self) -> DataFrame:
        """Return one merged request per ``span``, with ``copies`` summed over its requests.

        ``shortest_s`` is the length of its shortest request, or null if it has only one.
        """
        length = F.col("end_s") - F.col("start_s")
        spans = self._ranges.groupBy("span", *_SPAN_KEYS).agg(
            F.min("start_s").alias("start_s"),
            F.max("end_s").alias("end_s"),
            F.sum("copies").alias("copies"),
            F.when(F.count("*") > 1, F.min(length)).alias("shortest_s"),
        )
        return spans.drop("apart", "span_start")

    def missed(self, runs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Count the requests that overlap none of the ``runs``, as ``n_missed`` by key and span.

        Gaps are minute-aligned and so repeat across series; each distinct gap is evaluated once.
        """
        gaps = checkpoint(_find_run_gaps(runs.where(F.isnotnull("shortest_s")), keys))
        gap_start, gap_end, start, end = map(
            F.col, ("after_s", "until_s", "start_s", "end_s")
        )
        # Bucket by length so that a gap is not compared with much longer requests.
        buckets = F.sequence(
            _length_bucket(F.col("shortest_s")), _length_bucket(gap_end - gap_start)
        )
        bucketed_gaps = (
            gaps.select(*_GAP_COLUMNS)
            .distinct()
            .withColumn("class", F.explode(buckets))
        )
        bucketed_requests = self._ranges.select(
            "span", _length_bucket(end - start).alias("class"), start, end, "copies"
        )
        candidates = lookup_join(bucketed_gaps, bucketed_requests, ["span", "class"])
        contained = candidates.where((gap_start < start) & (end <= gap_end))
        counts = checkpoint(
            contained.groupBy(*_GAP_COLUMNS).agg(F.sum("copies").alias("n_missed"))
        )
        return lookup_join(gaps, counts, _GAP_COLUMNS).select(*keys, "span", "n_missed")


def merge_minutes_into_runs(minutes: DataFrame) -> DataFrame:
    """Merge the minutes each span reads into runs from ``first_s`` to ``last_s`` per ``series_id``.

    A run is shorter than any request in its span, so no request fits between its minutes. To avoid
    double counting, a minute's ``n`` points add to ``n_points_read`` in only one of its runs.
    """
    is_duplicate = (
        F.lag("ts")
        .over(Window.partitionBy(*SLICE_KEYS).orderBy("ts"))
        .eqNullSafe(F.col("ts"))
    )
    epoch_s = F.unix_seconds("ts")
    bucket = (epoch_s - F.pmod(epoch_s, "shortest_s")).alias("slot")
    return (
        minutes.withColumn("n", F.when(~is_duplicate, F.col("n")))
        .groupBy("series_id", "span", "copies", "shortest_s", bucket)
        .agg(
            F.min(epoch_s).alias("first_s"),
            F.max(epoch_s).alias("last_s"),
            F.sum("n").alias("n_points_read"),
        )
        .drop("slot")
    )


def _find_run_gaps(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the gaps before, between and after a key's runs that are long enough for a request."""
    group_keys = [*keys, "span", "shortest_s"]
    by_start = Window.partitionBy(*group_keys).orderBy("first_s")
    previous_max_end = F.max("last_s").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_start = F.coalesce(previous_max_end, F.lit(-_UNBOUNDED_S - 1)).alias("after_s")
    leading_gaps = runs.select(
        *group_keys, gap_start, F.col("first_s").alias("until_s")
    )
    trailing_gaps = runs.groupBy(*group_keys).agg(F.max("last_s").alias("after_s"))
    gaps = leading_gaps.unionByName(
        trailing_gaps.withColumn("until_s", F.lit(_UNBOUNDED_S))
    )
    return gaps.where(F.col("until_s") - F.col("after_s") > F.col("shortest_s"))


def _length_bucket(seconds: Column) -> Column:
    return F.floor(F.log(_LENGTH_BUCKET_RATIO, seconds))
