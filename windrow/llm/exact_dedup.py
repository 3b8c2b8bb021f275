"""Exact text deduplication using Structured Streaming with non-expiring RocksDB state.

For each digest, the state stores the retained row's id, its file location and the row count.
Text is never stored in state. To guard against hash collisions, each row with a matching digest
is compared byte for byte with the retained row, and mismatches are regrouped by content.
"""

import re
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.tables import DOCUMENTS, ascii_lower, sanitize_text
from windrow.operators.skew import lookup_join
from windrow.settings import session_settings
from windrow.sources.scratch import (
    checkpoint_to_parquet,
    write_parquet_checkpoint,
    create_temp_folder,
)

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A run has only a few large micro-batches, so stores need not stay loaded between them.
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
    # Share one memory limit across an executor's stores, and disable disk preallocation.
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "128",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class ExactDedup:
    """Incrementally deduplicate a Parquet file or append-only folder of ``doc_id, text`` rows.

    Texts are duplicates if they match after lowercasing A-Z; null text is treated as empty. Exactly
    one row per group is kept: the one with the largest ``doc_id``. Null ids sort first, and ties
    go to the last row in storage order.

    ``state_dir`` holds the state and streaming checkpoint, from which later runs and retries
    resume. The state key is the first ``digest_bytes`` bytes of the SHA-256 hash. This length does
    not affect results, but must not change for a given ``state_dir``.
    """

    spark: SparkSession
    source: str
    state_dir: str
    digest_bytes: int = 12
    files_per_batch: int = 10_000

    def absorb(self) -> None:
        """Ingest unprocessed source files into the state store."""
        stream_df = (
            self.spark.readStream.schema(DOCUMENTS.ddl)
            .options(maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d")
            .parquet(_as_glob(self.source))
        )
        # Partial aggregation keeps a large duplicate group from becoming a hot key.
        groups_df = (
            self._located(stream_df)
            .groupBy("digest")
            .agg(*_duplicate_group_aggregates())
        )
        writer = (
            groups_df.writeStream.format("noop")
            .outputMode("update")
            .trigger(availableNow=True)
        )
        with session_settings(self.spark, self._settings()):
            query = writer.start(checkpointLocation=self.state_dir)
        query.awaitTermination()

    def state(self) -> DataFrame:
        """Read the state as ``digest``, ``keeper`` (``doc_id``, ``locator``) and ``group_size``."""
        with session_settings(self.spark, self._settings()):
            state_df = self.spark.read.format("statestore").load(self.state_dir)
        return state_df.select("key.*", "value.*").toDF(
            "digest", "keeper", "group_size"
        )

    def verdicts(self) -> DataFrame:
        """Ingest new files and return the deduplication result for every row so far.

        A new row may replace a previously retained one.

        Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the
        lowercased text) and ``locator`` (the row's file and position).
        """
        # List the files before running the stream, so the state covers all of them.
        rows_df = self._located(
            self.spark.read.schema(DOCUMENTS.ddl).parquet(self.source)
        )
        self.absorb()
        # An empty stream may leave no state to read.
        groups_df = (
            rows_df.groupBy("digest").agg(*_duplicate_group_aggregates())
            if rows_df.isEmpty()
            else self.state()
        )
        joined_df = lookup_join(
            rows_df,
            checkpoint_to_parquet(groups_df.where("group_size > 1")),
            ["digest"],
            "left",
        )
        content = F.when(F.col("keeper").isNotNull(), F.col("content"))
        checkpointed_df = checkpoint_to_parquet(
            joined_df.withColumn("content", content)
        )

        unique_df = checkpointed_df.where(F.col("group_size").isNull()).drop("content")
        unique_df = unique_df.withColumns(
            {"keeper": _row_identity(), "group_size": F.lit(1).cast("long")}
        )
        verified_df = _resolve_hash_collisions(
            checkpointed_df.where(F.col("group_size").isNotNull())
        )
        return unique_df.unionByName(verified_df).select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("locator") == F.col("keeper.locator")).alias("kept"),
            "text_sha256",
            "locator",
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated rows with all source columns."""
        source_df = self.spark.read.parquet(self.source)
        rows_df = source_df.select(F.struct("*").alias("row"), _row_locator(source_df))
        duplicates_df = checkpoint_to_parquet(
            self.verdicts().where(~F.col("kept")).select("locator")
        )
        return lookup_join(rows_df, duplicates_df, ["locator"], "left_anti").select(
            "row.*"
        )

    def _located(self, source_df: DataFrame) -> DataFrame:
        return (
            source_df.select(
                "doc_id", _row_locator(source_df), sanitize_text().alias("content")
            )
            .withColumn("content", ascii_lower(F.col("content")))
            .withColumn("text_sha256", F.sha2("content", 256))
            .withColumn(
                "digest", F.unhex(F.substring("text_sha256", 1, 2 * self.digest_bytes))
            )
        )

    def _settings(self) -> dict[str, str]:
        """Return the RocksDB state store config with any session tuning overrides applied."""
        overrides = {
            key: self.spark.conf.get(key, None)
            for key in _ROCKSDB_STATE_CONF
            if "Class" not in key
        }
        return _ROCKSDB_STATE_CONF | {
            key: value for key, value in overrides.items() if value
        }


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame with ``ExactDedup``, preserving all columns.

    Row locators refer to files, so the input is first written to scratch space unless it is a
    direct read of a Parquet folder.
    """
    spark = docs_df.sparkSession
    casts = {name: F.col(name).cast(dtype) for name, dtype in DOCUMENTS.columns.items()}
    names = [
        name if name in casts else f"extra_{i}"
        for i, name in enumerate(docs_df.columns)
    ]
    source = _get_source_folder(docs_df) or write_parquet_checkpoint(
        docs_df.toDF(*names).withColumns(casts)
    )
    return (
        ExactDedup(spark, source, create_temp_folder(spark))
        .survivors()
        .toDF(*docs_df.columns)
    )


def _get_source_folder(docs_df: DataFrame) -> str | None:
    """Return the source folder if ``docs_df`` is a full, unmodified read of it, else ``None``."""
    files = docs_df.inputFiles()
    if not files or not DOCUMENTS.columns.items() <= dict(docs_df.dtypes).items():
        return None
    folder = files[0].rpartition("/")[0]
    reader = docs_df.sparkSession.read.schema(docs_df.schema)
    if not re.fullmatch(r"[\w:/@.=-]+", folder):
        return None
    candidate_paths = (
        (folder, urlparse(folder).path) if folder.startswith("file:") else (folder,)
    )
    return next(
        (
            path
            for path in candidate_paths
            if docs_df.sameSemantics(reader.parquet(path))
        ),
        None,
    )


def _resolve_hash_collisions(candidates_df: DataFrame) -> DataFrame:
    """Compare rows that share a digest, and correct ``keeper`` and ``group_size`` on collision."""
    originals_df = candidates_df.where(F.col("locator") == F.col("keeper.locator"))
    originals_df = originals_df.select("digest", F.col("content").alias("original"))
    is_collision = ~F.col("content").eqNullSafe(F.col("original"))
    checked_df = lookup_join(candidates_df, originals_df, ["digest"], "left")
    checked_df = checked_df.withColumn(
        "content", F.when(is_collision, F.col("content"))
    ).drop("original")
    checked_df = checkpoint_to_parquet(checked_df)
    if checked_df.where(F.col("content").isNotNull()).isEmpty():
        return checked_df.drop("content")

    # Rows that match their original now have null content, so they still share one variant key.
    variants_df = checked_df.withColumn("variant", F.struct("digest", "content"))
    variants_df = variants_df.drop("content", "keeper", "group_size")
    groups_df = checkpoint_to_parquet(
        variants_df.groupBy("variant").agg(*_duplicate_group_aggregates())
    )
    return lookup_join(variants_df, groups_df, ["variant"]).drop("variant")


def _row_identity() -> Column:
    return F.struct("doc_id", "locator")


def _duplicate_group_aggregates() -> list[Column]:
    return [F.max(_row_identity()).alias("keeper"), F.count("*").alias("group_size")]


def _row_locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    # Normalize URIs with no authority: streaming reads use ``scheme:///``, batch ``scheme:/``.
    file = F.regexp_replace(metadata["file_path"], "^([^/]+:)///", "$1/")
    return F.struct(file.alias("file"), metadata["row_index"].alias("position")).alias(
        "locator"
    )


def _as_glob(path: str) -> str:
    """Convert a path to a glob, since streaming sources reject a plain path to a single file."""
    return re.sub(r"([^/]+)/*$", r"{\1}", path)
