"""Jobs that validate, resolve, execute and report on saved requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.hextext import binary_columns_to_hex
from windrow.functions.layout import tag_pairs_to_hex
from windrow.functions.tags import series_key
from windrow.operators import answers
from windrow.operators.requests import RequestTable, parse_requests
from windrow.plans import fleet
from windrow.sources.inputs import read_table
from windrow.sources.outputs import publish
from windrow.sources.schemas import CELLS, PANEL_REQUESTS, REQUESTS, TableSchema
from windrow.sources.scratch import resolve_output_folder
from windrow.sources.tasks import sized_by


def requests_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the tag spec of every request."""
    requested_tags = F.col("wanted")
    return parse_requests(read_table(spark, data_dir, REQUESTS)).select(
        "request_id",
        requested_tags.isNotNull().alias("valid"),
        F.array_size(F.map_keys(requested_tags)).alias("n_pairs"),
        F.when(requested_tags.isNotNull(), series_key(requested_tags)).alias(
            "tags_key"
        ),
    )


def requests_bounds(
    spark: SparkSession, data_dir: str, *, tz: str = "UTC"
) -> DataFrame:
    """Parse and validate the start and end of every request."""
    is_empty = (F.col("start_s") >= F.col("end_s")).eqNullSafe(True)
    return parse_requests(read_table(spark, data_dir, REQUESTS), tz).select(
        "request_id",
        "start_state",
        "start_s",
        "end_state",
        "end_s",
        is_empty.alias("is_empty"),
    )


def tags_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every requested tag pair to UIDs, and flag the pairs dropped as unknown."""
    tag_pairs = _load_requests(spark, data_dir).pairs
    return binary_columns_to_hex(
        tag_pairs.select("request_id", "tag_key", "tag_value", "tagk", "tagv", "kept")
    )


def metrics_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the requests whose metric does not exist in the dictionary."""
    missing = _load_requests(spark, data_dir).metrics.where(F.isnull("metric_uid"))
    return missing.select("request_id", "metric")


def requests_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each runnable request to UIDs, and identify duplicate requests."""
    runnable = _load_requests(spark, data_dir).with_same_as()
    uid_columns = F.hex("metric_uid").alias("metric_hex"), tag_pairs_to_hex(
        F.col("pairs")
    ).alias("tags_hex")
    return runnable.select("request_id", *uid_columns, "start_s", "end_s", "same_as")


def requests_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, tz: str = "UTC"
) -> DataFrame:
    """Run all saved requests in one job. Writes ``answers``, ``refused``, ``dropped_pairs``."""
    out_dir = resolve_output_folder(spark, out_dir)
    requests = _load_requests(spark, data_dir, tz=tz)
    cells = fleet.load_cells(spark, data_dir)
    publish(requests.refused(), f"{out_dir}/refused")
    publish(requests.dropped_pairs(), f"{out_dir}/dropped_pairs")
    return publish(answers.execute_requests(requests, cells), f"{out_dir}/answers")


@sized_by(CELLS, REQUESTS)
def requests_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status and result summary of every saved request."""
    return answers.summarise_requests(
        _load_requests(spark, data_dir), fleet.load_cells(spark, data_dir)
    )


def panels_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the results of each panel's requests on the timestamps common to all of them."""
    requests = _load_requests(spark, data_dir, PANEL_REQUESTS)
    return answers.align_panels(requests, fleet.load_cells(spark, data_dir))


def series_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each stored series the requests read, to identify unused data."""
    return answers.measure_demand(
        _load_requests(spark, data_dir), fleet.load_cells(spark, data_dir)
    )


def _load_requests(
    spark: SparkSession, data_dir: str, schema: TableSchema = REQUESTS, tz: str = "UTC"
) -> RequestTable:
    dictionary = fleet.load_dictionary(spark, data_dir)
    return RequestTable(read_table(spark, data_dir, schema), dictionary, tz)
