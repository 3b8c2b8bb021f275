"""Jobs that read the dictionary and resolve names to UIDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.hextext import binary_columns_to_hex
from windrow.operators.dictionary import METRICS, TAG_KEYS, TAG_VALUES
from windrow.plans import fleet


def uid_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw dictionary cells into a table of kinds, names and UIDs."""
    return binary_columns_to_hex(fleet.load_dictionary(spark, data_dir).entries)


def uid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = (
        "status",
        fleet.POWER,
        "coast",
        fleet.AIR_TEMP,
        "turbine.yaw",
    ),
    patterns: Sequence[str] = (
        r"wx\.[a-z]+\.air_[a-z]+",
        "wt-[0-9]*[02468]",
        "job-[0-7][0-9a-f]+",
    ),
) -> DataFrame:
    """Find dictionary entries whose name is in ``names`` or fully matches any regex pattern."""
    return binary_columns_to_hex(
        fleet.load_dictionary(spark, data_dir).search(names, patterns)
    )


def uid_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the feed's metric names to UIDs; unknown names get a null UID."""
    names = fleet.load_points(spark, data_dir).select("metric")
    return _resolve_uids(spark, data_dir, names, METRICS)


def uid_tagk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the feed's tag keys to UIDs; unknown keys get a null UID."""
    return _resolve_uids(
        spark, data_dir, _load_feed_tags(spark, data_dir).select("key"), TAG_KEYS
    )


def uid_tagv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the feed's tag values to UIDs; unknown values get a null UID."""
    return _resolve_uids(
        spark, data_dir, _load_feed_tags(spark, data_dir).select("value"), TAG_VALUES
    )


def _load_feed_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.load_points(spark, data_dir).select(F.explode("tags")).dropna()


def _resolve_uids(
    spark: SparkSession, data_dir: str, names: DataFrame, kind: str
) -> DataFrame:
    name_counts = names.toDF("name").groupBy("name").agg(F.count("*").alias("n_uses"))
    return binary_columns_to_hex(
        fleet.load_dictionary(spark, data_dir).with_uid(
            name_counts, kind, "name", "uid"
        )
    )
