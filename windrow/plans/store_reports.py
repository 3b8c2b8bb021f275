"""Jobs that report on the contents of the store and the feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.hextext import binary_columns_to_hex
from windrow.functions.tags import format_tag_pair, tag
from windrow.operators import inventory, sketches
from windrow.operators.points import SERIES_KEYS
from windrow.plans import fleet
from windrow.sources.outputs import publish
from windrow.sources.schemas import CELLS
from windrow.sources.scratch import resolve_output_folder
from windrow.sources.tasks import sized_by
from windrow.store import Store


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored series with its canonical name and UID keys, point count and time range."""
    store = Store.open(spark, data_dir)
    return inventory.catalog_series(store.cells, store.dictionary)


def tag_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values and series for each tag key of every stored metric."""
    store = Store.open(spark, data_dir)
    return inventory.count_tag_values(store.cells, store.dictionary)


def points_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the timestamps at which a stored series has conflicting values."""
    return inventory.find_conflicts(
        Store.open(spark, data_dir).decode().points(*SERIES_KEYS)
    )


def dictionary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the dictionary against the data for unnamed, shared and unused UIDs."""
    store = Store.open(spark, data_dir)
    return binary_columns_to_hex(
        inventory.audit_dictionary(store.cells, store.dictionary)
    )


def store_usage(
    spark: SparkSession, data_dir: str, *, late_after_s: int = 3600
) -> DataFrame:
    """Report volume, row width, malformed cells and late writes per metric and write date."""
    store = Store.open(spark, data_dir)
    usage = inventory.measure_usage(
        store.cells, store.dictionary, timedelta(seconds=late_after_s)
    )
    return _with_metric_hex(usage)


def approx_active_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each metric's daily and total series cardinality. Writes the daily ``sketches``."""
    daily_sketches = sketches.sketch_series(fleet.load_cells(spark, data_dir))
    saved_sketches = publish(
        daily_sketches, f"{resolve_output_folder(spark, out_dir)}/sketches"
    )
    return _with_metric_hex(sketches.estimate_series_counts(saved_sketches))


@sized_by(CELLS, finish=True)
def approx_percentiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each metric's percentiles over the whole store, per zone."""
    zone_key = F.coalesce(
        format_tag_pair(F.lit(fleet.ZONE), tag(fleet.ZONE)), F.lit("")
    )
    points = Store.open(spark, data_dir).finite_points(
        "metric", zone_key.alias("zone_key")
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.estimate_percentiles(
        points, ["metric", "zone_key"], quantiles, rank_error
    )


def approx_heavy_tags(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find the heavy-hitter tag pairs that occur in at least ``min_share`` of feed points."""
    return sketches.find_frequent_tags(fleet.load_points(spark, data_dir), min_share)


def _with_metric_hex(df: DataFrame) -> DataFrame:
    return binary_columns_to_hex(df).withColumnRenamed("metric_uid_hex", "metric_hex")
