"""Write modes for job output tables: overwrite, append and upsert."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windrow.errors import SourceError
from windrow.sources.commits import (
    Commit,
    list_active_commits,
    next_batch,
    get_partition_sizes,
    write_pointer,
    get_commit_size,
    write_commit,
)
from windrow.sources.sieve import split_by_bloom_filter
from windrow.sources.sizes import fits_broadcast
from windrow.sources.tasks import repartition_by_row_count

ROWS_PER_FILE = 5_000_000

# A Parquet page is the smallest unit a reader can skip, so tables used for lookups get small pages.
_SORTED_PAGE_ROWS = 2000

_PARQUET_CODEC = "spark.sql.parquet.compression.codec"


def publish(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """Atomically overwrite the table in ``folder`` with ``rows``, then read it back and return it.

    Set ``keep_order`` to preserve the layout of rows already partitioned by ``partition_by``.
    """
    spark = rows.sparkSession
    writer = _build_writer(rows, partition_by, keep_order, file_format=file_format)
    writer = writer.options(**(options or {}))
    write_commit(writer, folder, "version-", 0, next_batch(spark, folder))
    write_pointer(spark, folder, published_path(spark, folder))
    return read_published(spark, folder, rows.schema, file_format, options)


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a committed version of a table."""
    return next_batch(spark, folder) > 0


def published_path(spark: SparkSession, folder: str) -> str:
    """Return the current version's data directory, which external tools can read directly."""
    active_commits = list_active_commits(spark, folder)
    if not active_commits:
        raise SourceError(f"nothing has been published in {folder}")
    if len(active_commits) > 1:
        raise SourceError(
            f"{folder} holds a table of several batches; read or compact it as such"
        )
    return active_commits[0].path


def range_partition_and_sort(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``keys``, so range filters skip most files and row groups."""
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


def read_published(
    spark: SparkSession,
    folder: str,
    schema: StructType | str | None = None,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the current version of a published table."""
    return spark.read.load(
        published_path(spark, folder), file_format, schema, **(options or {})
    )


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with a declared schema that is written in numbered batches."""

    spark: SparkSession
    folder: str
    schema: str

    def next_batch(self) -> int:
        """Return the ID of the first batch not yet committed to the table."""
        return next_batch(self.spark, self.folder)

    def _live(self) -> list[Commit]:
        return list_active_commits(self.spark, self.folder)

    def _due_for_folding(self, max_commits: int) -> list[Commit]:
        """Return the commits to compact once the table has more than ``max_commits``.

        Start at the first commit no larger than all later ones combined, or else take the last two.
        """
        active_commits = self._live()
        if len(active_commits) <= max_commits:
            return []
        sizes = [get_commit_size(self.spark, commit) for commit in active_commits]
        start_indices = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        return active_commits[next(start_indices, len(active_commits) - 2) :]

    def _conform(self, rows: DataFrame) -> DataFrame:
        target_schema = StructType.fromDDL(self.schema)
        return rows.select(*target_schema.names).to(target_schema)

    def _scan(self, commits: list[Commit], **options: str) -> DataFrame:
        if not commits:
            return (
                self.spark.range(0)
                .select()
                .limit(0)
                .to(StructType.fromDDL(self.schema))
            )
        paths = [commit.path for commit in commits]
        return self._conform(
            self.spark.read.load(paths, "parquet", self.schema, **options)
        )


@dataclass(frozen=True)
class AppendTable(BatchTable):
    """An append-only table that commits each batch exactly once.

    Small recent commits are compacted into one when there are more than ``max_commits``. Each file
    is sorted by ``sort_by``, so range filters on those columns skip most of its pages.
    """

    partition_by: Sequence[str] = ()
    max_commits: int = 16
    sort_by: Sequence[str] = ()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append ``rows``, unless this batch is already committed."""
        if batch_id >= self.next_batch():
            self._write(rows, batch_id, batch_id)
            if to_compact := self._due_for_folding(self.max_commits):
                self._write(
                    self._scan(to_compact, basePath=self.folder),
                    to_compact[0].first,
                    to_compact[-1].last,
                )

    def read(self) -> DataFrame:
        """Read all rows appended so far. Filters on ``partition_by`` use partition pruning."""
        return self._scan(self._live(), basePath=self.folder)

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        writer = _build_writer(
            self._conform(rows), self.partition_by, sort_by=self.sort_by
        )
        write_commit(writer, self.folder, "batch=", first, last)


@dataclass(frozen=True)
class UpsertTable(BatchTable):
    """A merge-on-read table that commits each batch of upserts exactly once.

    ``merge`` reduces rows that share ``keys`` and must be associative and commutative.
    An upsert writes only its own rows, so its cost scales with the batch size, not the table
    size. Reads merge the batches and shuffle little more than the rows with updated keys.
    Small recent commits are compacted into one when there are more than ``max_commits``.

    ``partition_by`` columns must be derived from the keys. A partition written by only one batch
    is read without merging. In other partitions, the smaller batches are merged into the largest.
    """

    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    max_commits: int = 16
    partition_by: Sequence[str] = ()

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int,
        reduced: bool = False,
        keep_order: bool = False,
    ) -> None:
        """Upsert ``rows``, unless this batch is already committed.

        Set ``reduced`` if ``merge`` would leave the rows unchanged, to avoid a shuffle.
        Set ``keep_order`` if they are already partitioned by ``partition_by``, to avoid another.
        """
        if batch_id < self.next_batch():
            return
        self._write(
            rows if reduced else self.merge(self._conform(rows)),
            batch_id,
            batch_id,
            keep_order,
        )
        if to_compact := self._due_for_folding(self.max_commits):
            self._write(
                self._merged(to_compact), to_compact[0].first, to_compact[-1].last
            )

    def compact(self) -> None:
        """Compact multiple commits into one, sorted by key, that can be read as plain Parquet."""
        active_commits = self._live()
        if len(active_commits) > 1:
            ordered = range_partition_and_sort(
                self._merged(active_commits), [*self.partition_by, *self.keys]
            )
            self._write(
                ordered,
                active_commits[0].first,
                active_commits[-1].last,
                keep_order=True,
            )

    def read(self) -> DataFrame:
        """Read the current state of the table, with all upserts merged."""
        return self._merged(self._live())

    def _merged(self, commits: list[Commit]) -> DataFrame:
        scan = (
            partial(self._scan, basePath=self.folder)
            if self.partition_by
            else self._scan
        )
        if len(commits) <= 1:
            return scan(commits)
        if self.partition_by:
            return self._merged_by_partition(commits)
        return self._with_changes(scan(commits[:1]), scan(commits[1:]))

    def _merged_by_partition(self, commits: list[Commit]) -> DataFrame:
        """Merge each partition, using whichever commit has the most data for it as the base.

        The base is chosen from file sizes, without scanning any rows.
        """
        dirs_by_partition = defaultdict(list)
        for commit in commits:
            for partition, size in get_partition_sizes(
                self.spark, commit, len(self.partition_by)
            ).items():
                dirs_by_partition[partition].append(
                    (size, f"{commit.path}/{partition}")
                )
        single_commit_paths = []
        base_paths = []
        change_paths = []
        for partition_dirs in dirs_by_partition.values():
            *smaller_paths, largest_path = (path for _, path in sorted(partition_dirs))
            (base_paths if smaller_paths else single_commit_paths).append(largest_path)
            change_paths += smaller_paths
        if not change_paths:
            return self._scan(commits, basePath=self.folder)
        merged = self._with_changes(
            self._scan_partitions(base_paths), self._scan_partitions(change_paths)
        )
        return (
            self._scan_partitions(single_commit_paths).unionByName(merged)
            if single_commit_paths
            else merged
        )

    def _scan_partitions(self, paths: list[str]) -> DataFrame:
        rows = self.spark.read.load(paths, "parquet", self.schema, basePath=self.folder)
        return self._conform(rows)

    def _with_changes(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        changed_keys = changes.select(*self.keys)
        candidates, unchanged = (
            _split_by_keys(base, changed_keys)
            if fits_broadcast(changed_keys)
            else split_by_bloom_filter(base, changed_keys)
        )
        to_merge = repartition_by_row_count(
            candidates.unionByName(changes), self.keys, 2 * changes.count()
        )
        return self._conform(unchanged.unionByName(self.merge(to_merge)))

    def _write(
        self, rows: DataFrame, first: int, last: int, keep_order: bool = False
    ) -> None:
        # Partition discovery across commit directories only works if they use key=value names too.
        prefix = "upserts=" if self.partition_by else "upserts-"
        writer = _build_writer(self._conform(rows), self.partition_by, keep_order)
        write_commit(writer, self.folder, prefix, first, last)


def _split_by_keys(rows: DataFrame, keys: DataFrame) -> list[DataFrame]:
    """Split ``rows`` into matched and unmatched rows. ``keys`` must be small enough to broadcast."""
    return [
        rows.join(F.broadcast(keys), keys.columns, how)
        for how in ("left_semi", "left_anti")
    ]


def _build_writer(
    rows: DataFrame,
    partition_by: Sequence[str],
    keep_order: bool = False,
    sort_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrameWriter:
    options = {"maxRecordsPerFile": ROWS_PER_FILE}
    if file_format == "parquet":
        options["compression"] = rows.sparkSession.conf.get(_PARQUET_CODEC, "zstd")
    if partition_by and not keep_order:
        # Rebalancing gives a small partition one file and splits a large one over many tasks.
        rows = rows.hint("rebalance", *partition_by)
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
        options["parquet.page.row.count.limit"] = _SORTED_PAGE_ROWS
    writer = rows.write.format(file_format).options(**options)
    return writer.partitionBy(*partition_by) if partition_by else writer
