"""File import and export jobs for points and cells."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.hextext import binary_columns_to_hex
from windrow.functions.numbers import finite_or_null
from windrow.functions.tags import series_key
from windrow.operators.cells import CELL_KEY_COLUMNS
from windrow.operators.points import SERIES_KEYS
from windrow.plans import fleet
from windrow.sources.exports import FORMAT_OPTIONS, write_points
from windrow.sources.hexdump import (
    select_rejected_lines,
    select_valid_cells,
    parse_dump,
    write_dump,
)
from windrow.sources.inputs import read_table, spread
from windrow.sources.outputs import range_partition_and_sort, publish
from windrow.sources.schemas import CELLS, HEX_LINES, POINTS
from windrow.sources.scratch import checkpoint, resolve_output_folder
from windrow.sources.tasks import sized_by


@sized_by(POINTS, finish=True)
def result_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the feed's points as Parquet, JSON and CSV, and return control totals per series.

    Writes one directory per format. The totals are computed by reading the files back, so
    consumers can verify that no data was lost or altered.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    points = fleet.load_points(spark, data_dir)
    totals = (
        _control_totals(
            write_points(points, f"{out_dir}/{file_format}", file_format), file_format
        )
        for file_format in FORMAT_OPTIONS
    )
    return reduce(DataFrame.unionByName, totals)


@sized_by(CELLS)
def cells_hex_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the cell table as JSON Lines with hex-escaped binary fields. Writes ``dump``."""
    cells = spread(fleet.load_cells(spark, data_dir))
    dump = write_dump(cells, f"{resolve_output_folder(spark, out_dir)}/dump")
    return dump.toDF("row_key_text", "family", "qualifier_text", "value_text")


def cells_hex_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import a hex dump and return each line's status. Writes ``cells`` and ``quarantine``."""
    out_dir = resolve_output_folder(spark, out_dir)
    lines = read_table(spark, data_dir, HEX_LINES.plus(line_id="bigint"))
    parsed = checkpoint(parse_dump(spread(lines)))
    publish(
        range_partition_and_sort(
            select_valid_cells(parsed), [*CELL_KEY_COLUMNS, "line_id"]
        ),
        f"{out_dir}/cells",
    )
    publish(select_rejected_lines(parsed), f"{out_dir}/quarantine")
    return binary_columns_to_hex(parsed.select("line_id", "status", *CELLS.columns))


def _control_totals(points: DataFrame, file_format: str) -> DataFrame:
    """Compute control totals per series, pre-aggregating by raw tags to build fewer series keys."""
    tag_columns = F.map_keys("tags").alias("keys"), F.map_values("tags").alias("values")
    subtotals = points.groupBy("metric", *tag_columns).agg(
        F.count("*").alias("n_points"),
        F.count_if(F.isnull("value")).alias("n_null"),
        F.count(finite_or_null("value")).alias("n_finite"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum(F.abs(finite_or_null("value"))).alias("abs_sum"),
    )
    keyed = subtotals.withColumn(
        "series_key", series_key(F.map_from_arrays("keys", "values"))
    )
    return keyed.groupBy(F.lit(file_format).alias("file_format"), *SERIES_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("n_points", "n_null", "n_finite")),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.coalesce(F.sum("abs_sum"), F.lit(0.0)).alias("abs_sum"),
    )
