"""Inventory reports for a store: series, tags, conflicts, data volume and dictionary health."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions import layout
from windrow.functions.clock import duration_micros, micros_between, utc_day
from windrow.functions.numbers import finite_or_null
from windrow.operators.cells import cell_time, filter_data_cells, has_valid_widths
from windrow.operators.decode import decode_raw_points, filter_well_formed_series
from windrow.operators.dictionary import METRICS, Dictionary, uid_kind
from windrow.operators.points import SERIES_KEYS
from windrow.sources.schemas import TIMED_CELLS
from windrow.sources.scratch import checkpoint


def catalog_series(cells: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return one row per series with its names, tag UIDs, point count and time range."""
    series_stats = (
        decode_raw_points(cells)
        .groupBy("series_id")
        .agg(
            F.count("*").alias("n"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    tag_pairs = layout.split_tag_pairs(layout.series_tag_bytes(F.col("series_id")))
    return (
        dictionary.name_series(series_stats)
        .where(F.isnull("fault"))
        .groupBy(
            *SERIES_KEYS,
            layout.tag_pairs_to_hex(tag_pairs).alias("tags_hex"),
            F.size("tags").alias("n_tags")
        )
        .agg(
            F.sum("n").alias("n_points"),
            F.min("first").alias("first_ts"),
            F.max("last").alias("last_ts"),
        )
    )


def count_tag_values(cells: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Report series coverage, cardinality and the most frequent value per metric and tag key."""
    series_ids = decode_raw_points(cells).select("series_id").distinct()
    named_series = dictionary.name_series(series_ids).where(F.isnull("fault"))
    sorted_tags = F.sort_array(F.map_entries("tags")).alias("tags")
    series = checkpoint(named_series.select("metric", sorted_tags).distinct())
    series_counts = series.groupBy("metric").agg(F.count("*").alias("n_all"))
    top_value = F.min(F.struct(-F.col("n"), "value"))["value"]
    return (
        series.select("metric", F.inline("tags"))
        .groupBy("metric", F.col("key").alias("tag_key"), "value")
        .agg(F.count("*").alias("n"))
        .groupBy("metric", "tag_key")
        .agg(
            F.sum("n").alias("n_series"),
            F.count("*").alias("n_values"),
            top_value.alias("top_value"),
            F.max("n").alias("top_series"),
        )
        .join(series_counts, "metric")
        .withColumn("n_without", F.col("n_all") - F.col("n_series"))
        .select(
            "metric",
            "tag_key",
            "n_series",
            "n_without",
            "n_values",
            "top_value",
            "top_series",
        )
    )


def find_conflicts(points: DataFrame) -> DataFrame:
    """Find each series' timestamps with conflicting values. NaN equals NaN, and -0.0 equals 0.0."""
    return (
        points.groupBy(*SERIES_KEYS, "ts", "value")
        .agg(F.count("*").alias("n"), F.max("written_at").alias("written_at"))
        .groupBy(*SERIES_KEYS, "ts")
        .agg(
            F.sum("n").alias("n_points"),
            F.count("*").alias("n_values"),
            F.min(finite_or_null("value")).alias("min_value"),
            F.max(finite_or_null("value")).alias("max_value"),
            F.max("written_at").alias("last_written"),
        )
        .where(F.col("n_values") > 1)
    )


def audit_dictionary(cells: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Find UIDs that are ``unnamed``, ``shared`` by several names, or ``unused`` by any cell."""
    series_id = F.col("series_id")
    cell_counts = (
        decode_raw_points(cells).groupBy("series_id").agg(F.count("*").alias("n_cells"))
    )
    typed_uids = F.transform(
        layout.split_bytes(series_id, layout.UID_BYTES),
        lambda uid, position: F.struct(
            uid_kind(position).alias("kind"), uid.alias("uid")
        ),
    )
    problem = (
        F.when(F.col("n_names") == 0, "unnamed")
        .when(F.col("n_names") > 1, "shared")
        .when(F.col("n_cells") == 0, "unused")
    )
    return (
        filter_well_formed_series(cell_counts)
        .select(F.inline(F.array_distinct(typed_uids)), "n_cells")
        .unionByName(dictionary.entries, allowMissingColumns=True)
        .groupBy("kind", "uid")
        .agg(
            F.min("name").alias("name"),
            F.count("name").alias("n_names"),
            F.coalesce(F.sum("n_cells"), F.lit(0)).alias("n_cells"),
        )
        .select("kind", "uid", problem.alias("problem"), "name", "n_names", "n_cells")
        .where(F.col("problem").isNotNull())
    )


def measure_usage(
    cells: DataFrame, dictionary: Dictionary, late_after: timedelta
) -> DataFrame:
    """Report volume, row width, malformed cells and late writes per metric and write date.

    Duplicate rows are counted once.
    """
    row_key = F.col("row_key")
    write_delay = micros_between(cell_time(), "written_at")
    n_bytes = (
        F.length(row_key)
        + F.length("qualifier")
        + F.coalesce(F.length("value"), F.lit(0))
    )
    distinct_cells = (
        filter_data_cells(TIMED_CELLS.check(cells))
        .where(F.length(row_key) >= layout.UID_BYTES)
        .select(
            "row_key",
            "qualifier",
            utc_day("written_at").alias("write_day"),
            n_bytes.alias("size"),
            has_valid_widths().alias("readable"),
            (write_delay > duration_micros(late_after)).alias("late"),
        )
        .distinct()
    )
    is_valid_key = layout.has_distinct_keys(layout.row_key_tag_bytes(row_key)).cast(
        "long"
    )
    key_stats = distinct_cells.groupBy("row_key", "write_day").agg(
        F.count("*").alias("n"),
        F.sum("size").alias("size"),
        F.count_if("readable").alias("n_readable"),
        F.count_if(F.col("readable") & F.col("late")).alias("n_late"),
    )
    usage = (
        key_stats.withColumn("sound", is_valid_key)
        .groupBy(layout.metric_uid(row_key).alias("metric_uid"), "write_day")
        .agg(
            F.sum("n").alias("n_cells"),
            F.count("*").alias("n_keys"),
            F.max("n").alias("widest_key"),
            F.sum("size").alias("n_bytes"),
            F.sum(F.col("n") - F.col("sound") * F.col("n_readable")).alias(
                "n_malformed"
            ),
            F.sum(F.col("sound") * F.col("n_late")).alias("n_late"),
        )
    )
    named_usage = dictionary.with_name(usage, METRICS, "metric_uid", "metric")
    return named_usage.select(*usage.columns[:2], "metric", *usage.columns[2:])
