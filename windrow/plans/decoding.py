"""Jobs that decode entire cell tables into points, resolving UIDs to names."""

from pyspark.sql import DataFrame, SparkSession

from windrow.errors import check_choice
from windrow.functions.hextext import binary_columns_to_hex
from windrow.operators.cells import explode_wide_rows
from windrow.operators.decode import DecodedCells
from windrow.operators.points import SERIES_KEYS
from windrow.plans import fleet
from windrow.sources.exports import POINT_PARTITION_COLUMNS
from windrow.sources.inputs import read_table
from windrow.sources.outputs import publish
from windrow.sources.schemas import WIDE_ROWS
from windrow.sources.scratch import resolve_output_folder
from windrow.store import Store


def decode_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    on_error: str = "quarantine",
) -> DataFrame:
    """Decode the entire store into a points table partitioned by metric and day.

    Writes ``points`` and ``quarantine``. With ``on_error="fail"``, a cell that cannot be decoded
    fails the job before any output is written.
    """
    check_choice("on_error", on_error, "quarantine", "fail")
    out_dir = resolve_output_folder(spark, out_dir)
    decoded = Store.open(spark, data_dir).decode()
    if on_error == "fail":
        decoded.require_clean()
    publish(decoded.rejects(), f"{out_dir}/quarantine")
    points = decoded.partitioned_points()
    published = publish(
        points, f"{out_dir}/points", POINT_PARTITION_COLUMNS, keep_order=True
    )
    return published.select(*SERIES_KEYS, "ts", "value")


def decode_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each undecodable data cell with its rejection reason. Writes ``quarantine``."""
    rejects = Store.open(spark, data_dir).decode().rejects()
    published = publish(rejects, f"{resolve_output_folder(spark, out_dir)}/quarantine")
    return binary_columns_to_hex(
        published.select("row_key", "qualifier", "value", "reason")
    )


def wide_rows_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the wide-row archive into points with resolved names. Writes ``quarantine``."""
    cells = explode_wide_rows(read_table(spark, data_dir, WIDE_ROWS))
    decoded = DecodedCells(cells, fleet.load_dictionary(spark, data_dir))
    publish(decoded.rejects(), f"{resolve_output_folder(spark, out_dir)}/quarantine")
    return decoded.points(*SERIES_KEYS)
