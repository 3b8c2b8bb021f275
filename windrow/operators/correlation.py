"""Correlate the hourly means of series, pairwise within a site or against a lagged signal.

To avoid a self-join, a site's series are hashed into buckets (bands), and each pair of bands forms
a tile of the correlation matrix. A task streams a tile one time period at a time, computes each
period's moments with a few matrix products, and merges them. Neither a large site nor a long
history is ever fully held in memory, and no row is materialized per pair and hour.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.clock import MICROS_PER_HOUR, slot
from windrow.functions.numbers import pearson
from windrow.operators.components import connected_components
from windrow.operators.moments import PairMoments
from windrow.operators.points import hourly_arrays, hourly_means
from windrow.operators.skew import lookup_join
from windrow.settings import SHUFFLE_PARTITIONS
from windrow.sources.scratch import checkpoint

BAND_SERIES = 128
PERIOD_HOURS = 1024


def correlate_sites(
    readings: DataFrame, min_hours: int, band: int = BAND_SERIES
) -> DataFrame:
    """Compute Pearson's ``r`` for series pairs of one metric and ``site`` sharing ``min_hours``."""
    return _apply_per_tile(
        _group_by_period(readings),
        band,
        lambda site, tile_rows: _correlate_tile(tile_rows, min_hours).assign(site=site),
        "series_a string, series_b string, site string, n_hours long, r double",
    )


def group_correlated(
    readings: DataFrame, min_hours: int, min_r: float, band: int = BAND_SERIES
) -> DataFrame:
    """Group a site's series into connected components, with an edge wherever ``r >= min_r``.

    Each tile emits only a spanning forest, so it outputs fewer edges than it has series.
    """

    def find_spanning_edges(_: str, tile_rows: Iterable[tuple]) -> pd.DataFrame:
        pairs = _correlate_tile(tile_rows, min_hours)
        return _spanning_forest(pairs[pairs["r"] >= min_r])

    periods = _group_by_period(readings)
    edges = _apply_per_tile(
        periods, band, find_spanning_edges, "node string, root string"
    )
    components = connected_components(edges, "node", "root").withColumnRenamed(
        "node", "series_key"
    )
    members = (
        periods.select("series_key").distinct().join(components, "series_key", "left")
    )
    members = members.select(
        "series_key", F.coalesce("root", "series_key").alias("group_key")
    )
    non_root_counts = components.groupBy(F.col("root").alias("group_key")).agg(
        F.count("*").alias("others")
    )
    return lookup_join(members, non_root_counts, ["group_key"], "left").select(
        "series_key",
        "group_key",
        (F.coalesce("others", F.lit(0)) + 1).alias("group_size"),
    )


def correlate_lagged(
    readings: DataFrame, signal: DataFrame, max_lag_hours: int, min_hours: int
) -> DataFrame:
    """Correlate each series with its site's mean ``signal`` from ``lag_hours`` earlier.

    All lags of the signal are collected into one row per site and hour, so each hour of a
    series is joined only once.
    """
    lags = F.explode(F.sequence(F.lit(-max_lag_hours), F.lit(max_lag_hours)))
    lagged_signal = (
        hourly_means(signal.dropna(subset="site"), ["site"])
        .select("site", "hour", F.col("value").alias("signal"), lags.alias("lag_hours"))
        .groupBy("site", (F.col("hour") + F.col("lag_hours")).alias("hour"))
        .agg(F.collect_list(F.struct("lag_hours", "signal")).alias("lagged"))
    )
    hourly_readings = hourly_means(
        readings.dropna(subset="site"), ["series_key", "site"]
    )
    return (
        lookup_join(hourly_readings, checkpoint(lagged_signal), ["site", "hour"])
        .select("series_key", "value", F.inline("lagged"))
        .groupBy("series_key", "lag_hours")
        .agg(F.count("*").alias("n_hours"), pearson("value", "signal").alias("r"))
        .where(F.col("n_hours") >= min_hours)
    )


def _group_by_period(readings: DataFrame) -> DataFrame:
    """Return one row per series and ``period``, with arrays of ``hours`` and ``means``."""
    with_period = readings.dropna(subset="site").withColumn(
        "period", slot("ts", PERIOD_HOURS * MICROS_PER_HOUR)
    )
    return checkpoint(hourly_arrays(with_period, ["site", "series_key", "period"]))


def _apply_per_tile(
    periods: DataFrame,
    band: int,
    func: Callable[[str, Iterable[tuple]], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per tile, passing its site and its rows sorted by period."""

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for (site, _), tile_rows in groupby(rows, attrgetter("site", "tile")):
            yield func(site, tile_rows)

    series_counts = periods.groupBy("site").agg(
        F.count_distinct("series_key").alias("n")
    )
    band_counts = series_counts.where(F.col("n") > 1).select(
        "site", F.ceil(F.col("n") / band).alias("bands")
    )
    tile_id = F.least("band", "partner") * F.col("bands") + F.greatest(
        "band", "partner"
    )
    return (
        lookup_join(periods, checkpoint(band_counts), ["site"])
        .withColumn("band", F.pmod(F.xxhash64("series_key"), "bands"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("bands") - 1)))
        .withColumn("tile", tile_id)
        # Tiles are compute-heavy for their size, so Spark must not coalesce these partitions.
        .repartition(SHUFFLE_PARTITIONS.of(periods), "site", "tile")
        .sortWithinPartitions("site", "tile", "period")
        .mapInPandas(process_partition, schema)
    )


def _correlate_tile(tile_rows: Iterable[tuple], min_hours: int) -> pd.DataFrame:
    """Correlate the series pairs across a tile's two bands, or within its only band."""
    get_key = attrgetter("series_key", "band", "partner")
    index_by_key = {}
    moments = PairMoments.of(np.empty((0, 0)))
    for _, period_rows in groupby(tile_rows, attrgetter("period")):
        rows = {
            index_by_key.setdefault(get_key(row), len(index_by_key)): row
            for row in period_rows
        }
        hours = np.unique(np.concatenate([row.hours for row in rows.values()]))
        means = np.full((len(index_by_key), len(hours)), np.nan)
        for index, row in rows.items():
            means[index, hours.searchsorted(row.hours)] = row.means
        moments = moments.then(PairMoments.of(means))

    keys, bands, partner_bands = np.array(list(index_by_key), object).T
    rank = keys.argsort().argsort()
    pair_mask = (partner_bands[:, None] == bands) & (rank[:, None] < rank)
    a, b = np.nonzero(pair_mask & (moments.n >= min_hours))
    return pd.DataFrame(
        {
            "series_a": keys[a],
            "series_b": keys[b],
            "n_hours": moments.n[a, b].astype("int64"),
            "r": moments.correlations()[a, b],
        }
    )


def _spanning_forest(edges: pd.DataFrame) -> pd.DataFrame:
    """Link each series directly to the smallest key in its connected component within the tile."""
    endpoints, keys = pd.factorize(
        pd.concat([edges["series_a"], edges["series_b"]]), sort=True
    )
    neighbors = np.roll(endpoints, len(edges))
    roots = np.arange(len(keys))
    while (roots[endpoints] != roots[neighbors]).any():
        np.minimum.at(roots, endpoints, roots[neighbors])
        roots = roots[roots]
    forest = pd.DataFrame({"node": keys, "root": keys[roots]})
    return forest[forest["node"] != forest["root"]]
