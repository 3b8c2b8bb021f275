"""Model and parse a single request: a metric, tag filters and a time range."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from windrow.errors import InvalidRequestError
from windrow.functions.clock import MICROS_PER_SECOND, epoch_micros, timestamp_literal
from windrow.functions.specs import WILDCARD, DATE_FORMAT, parse_date, parse_tags

Tags = str | Mapping[str, str]
Bound = str | datetime | None


@dataclass(frozen=True)
class TimeRange:
    """The half-open range ``start <= ts < end`` in epoch microseconds; None means unbounded."""

    start_us: int | None = None
    end_us: int | None = None

    @property
    def seconds(self) -> tuple[int | None, int | None]:
        """The bounds in epoch seconds, with the start rounded down and the end rounded up."""
        return (
            None if self.start_us is None else self.start_us // MICROS_PER_SECOND,
            None if self.end_us is None else -(-self.end_us // MICROS_PER_SECOND),
        )

    def holds(self, ts: Column) -> Column:
        """Return a predicate that is true when ``ts`` is within the range."""
        start_filter = (
            F.lit(True)
            if self.start_us is None
            else ts >= timestamp_literal(self.start_us)
        )
        return (
            start_filter
            if self.end_us is None
            else start_filter & (ts < timestamp_literal(self.end_us))
        )


@dataclass(frozen=True)
class Request:
    """A query for one metric, filtered by tags and time range.

    ``tags`` is a mapping or a spec such as ``"geo.zone->coast, unit.model->k2"``. ``match`` sets
    whether a series must have ``"all"`` or ``"any"`` of them; extra tags are allowed. ``start``
    (inclusive) and ``end`` (exclusive) are datetimes or ``ddMMyyyyHH:mm`` strings, interpreted in
    ``tz``. Pass ``"*"`` for ``tags``, ``start`` or ``end`` to disable that filter.
    """

    metric: str
    tags: Tags = WILDCARD
    start: Bound = WILDCARD
    end: Bound = WILDCARD
    match: str = "all"
    tz: str = "UTC"

    @classmethod
    def parse(cls, line: str) -> "Request":
        """Parse ``metric;tags;start;end``. Only the tags field may contain semicolons."""
        fields = line.split(";")
        if len(fields) < 4:
            raise InvalidRequestError(
                f"a request must be 'metric;tags;start;end'; got {line!r}"
            )
        metric, *tags, start, end = fields
        return cls(metric, ";".join(tags), start, end)

    def time_range(self, spark: SparkSession) -> TimeRange:
        """Parse the time bounds, raising ``InvalidRequestError`` for an invalid date."""
        return TimeRange(
            *(
                parse_time_bound(spark, bound, self.tz)
                for bound in (self.start, self.end)
            )
        )


def parse_tag_spec(spark: SparkSession, tags: Tags) -> dict[str, str]:
    """Parse tag filters into a dict, raising ``InvalidRequestError`` for a malformed spec."""
    if isinstance(tags, Mapping):
        return dict(tags)
    parsed_tags = _evaluate_spec(spark, tags, _tags_expr())
    if parsed_tags is None:
        raise InvalidRequestError(
            f"tags must be {WILDCARD} or 'key->value, ...'; got {tags!r}"
        )
    return parsed_tags


def parse_time_bound(spark: SparkSession, bound: Bound, tz: str = "UTC") -> int | None:
    """Convert a time bound to epoch microseconds, or None if unbounded."""
    if bound is None or bound == WILDCARD:
        return None
    if isinstance(bound, datetime):
        return epoch_micros(bound, tz)
    epoch_us = _evaluate_spec(spark, bound, _epoch_micros_expr(tz))
    if epoch_us is None:
        raise InvalidRequestError(
            f"a date must be {WILDCARD} or {DATE_FORMAT} in {tz}; got {bound!r}"
        )
    return epoch_us


def _evaluate_spec(
    spark: SparkSession, spec: str | None, parse_expr: Column
) -> dict | int | None:
    """Parse one spec with the expression used for request tables, without running a Spark job."""
    spec_df = spark.sql(
        "VALUES (CAST(:spec AS STRING)) AS request(spec)", {"spec": spec}
    )
    return spec_df.select(parse_expr).first()[0]


@cache
def _tags_expr() -> Column:
    return parse_tags(F.col("spec"))


@cache
def _epoch_micros_expr(tz: str) -> Column:
    return F.unix_micros(parse_date(F.col("spec"), tz))
