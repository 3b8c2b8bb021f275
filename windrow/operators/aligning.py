"""Align multiple metrics by timestamp using inner, as-of or outer joins."""

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.clock import duration_micros, micros_between
from windrow.functions.numbers import sum_columns, is_finite
from windrow.operators.skew import lookup_join
from windrow.operators.timeline import Timeline
from windrow.sources.scratch import checkpoint
from windrow.sources.sizes import fits_broadcast


def align(results: Mapping[str, DataFrame], on: Sequence[str] = ("ts",)) -> DataFrame:
    """Inner-join any number of results, renaming each ``value`` column to its key in ``results``.

    Duplicate join keys fan out: 2, 3 and 1 matching rows produce 6. Pass the largest result
    first, as the others are joined to it as lookup tables.
    """
    dfs = [df.withColumnRenamed("value", name) for name, df in results.items()]
    if not dfs:
        raise ValueError("align needs at least one result")
    column_counts = Counter(name for df in dfs for name in df.columns if name not in on)
    duplicate_columns = sorted(
        name for name, count in column_counts.items() if count > 1
    )
    if duplicate_columns:
        raise ValueError(
            f"join on, rename or drop the shared columns {duplicate_columns}"
        )
    aligned, *lookup_dfs = dfs
    if not lookup_dfs:
        return aligned
    # Union the lookup tables so they are computed in parallel and need only one size check.
    packed = (
        df.select(F.struct("*").alias(f"side_{i}")) for i, df in enumerate(lookup_dfs)
    )
    unioned = checkpoint(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), packed)
    )
    can_broadcast = fits_broadcast(unioned)
    for struct_column in unioned.columns:
        lookup_df = unioned.where(F.isnotnull(struct_column)).select(
            f"{struct_column}.*"
        )
        aligned = lookup_join(aligned, lookup_df, on, fits=can_broadcast)
    return aligned


def pack_values_struct(aligned: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Pack ``value_columns`` into a single ``values`` struct with one field per column."""
    fields = (F.col("`" + name.replace("`", "``") + "`") for name in value_columns)
    keys = (name for name in aligned.columns if name not in value_columns)
    return aligned.select(*keys, F.struct(*fields).alias("values"))


def align_series(
    points: DataFrame,
    metrics: Mapping[str, str],
    keys: Sequence[str] = ("series_key",),
    version_column: str | None = None,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Pivot to one row per tag set and timestamp where every non-``optional`` metric is finite.

    ``metrics`` maps column names to metric names. Points are deduplicated by the highest
    ``version_column``, if given, and then the highest value. Rows therefore never fan out, and
    any number of metrics takes one scan and one shuffle.
    """
    pivoted = _pivot_metrics(points, list(metrics.values()), keys, version_column)
    value_columns = dict(zip(metrics, pivoted.columns[len(keys) + 1 :]))
    required = [
        column for name, column in value_columns.items() if name not in optional
    ]
    return pivoted.dropna(subset=required).toDF(*keys, "ts", *metrics)


def align_outer(
    points: DataFrame, metrics: Mapping[str, str], max_age: timedelta
) -> DataFrame:
    """Pivot to one row per tag set and timestamp where any metric has a finite value.

    Each metric is forward-filled for at most ``max_age``. ``n_present`` counts the metrics that
    have a reading at exactly that timestamp.
    """
    pivoted = _pivot_metrics(points, list(metrics.values()), ["series_key"])
    value_columns = pivoted.columns[2:]
    fill_exprs = {
        f"last_{name}": F.when(
            F.isnotnull(name), F.struct("ts", F.col(name).alias("value"))
        )
        for name in value_columns
    }
    with_latest = Timeline.of(pivoted, ["series_key"]).earlier(**fill_exprs).rows
    n_present = sum_columns(F.isnotnull(name).cast("int") for name in value_columns)
    values = (
        F.coalesce(name, _null_if_stale(f"last_{name}", max_age)["value"])
        for name in value_columns
    )
    filled = with_latest.select("series_key", "ts", n_present, *values)
    return filled.toDF("series_key", "ts", "n_present", *metrics)


def align_asof(
    left: DataFrame, right: DataFrame, by: str, max_age: timedelta
) -> DataFrame:
    """As-of join each left row to the latest right reading for its ``by`` key, within ``max_age``.

    Adds ``match_ts`` and ``match_value``, which are null for unmatched rows. Timestamp ties resolve
    to the highest value. Both sides are unioned and ordered by time, which avoids join fan-out.
    """
    join_key = F.col(by).alias("key")
    deduped_right = (
        right.where(F.isnotnull(by))
        .groupBy(join_key, "ts")
        .agg(F.max("value").alias("value"))
    )
    unioned = (
        left.select(join_key, "ts", F.struct("*").alias("row"))
        .unionByName(deduped_right, allowMissingColumns=True)
        .withColumn("is_left", F.isnotnull("row"))
    )
    right_reading = F.when(~F.col("is_left"), F.struct("ts", "value"))
    with_latest = (
        Timeline.of(unioned, ["key"], ties=["is_left"])
        .earlier(latest=right_reading)
        .rows
    )
    match = _null_if_stale("latest", max_age)
    return with_latest.where("is_left").select(
        "row.*", match["ts"].alias("match_ts"), match["value"].alias("match_value")
    )


def _pivot_metrics(
    points: DataFrame,
    metrics: Sequence[str],
    keys: Sequence[str],
    version_column: str | None = None,
) -> DataFrame:
    """Pivot to one column per metric, named by position because metric names contain dots."""

    def aggregate_metric(metric: str) -> Column:
        if version_column:
            return F.max(
                F.when(F.col("metric") == metric, F.struct(version_column, "value"))
            )["value"]
        return F.max(F.when(F.col("metric") == metric, F.col("value")))

    aggs = (
        aggregate_metric(metric).alias(f"value_{i}") for i, metric in enumerate(metrics)
    )
    valid_points = points.where(F.col("metric").isin(*metrics) & is_finite("value"))
    return valid_points.groupBy(*keys, "ts").agg(*aggs)


def _null_if_stale(column: str, max_age: timedelta) -> Column:
    return F.when(
        micros_between(f"{column}.ts", "ts") <= duration_micros(max_age), F.col(column)
    )
