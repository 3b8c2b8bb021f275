"""Crash-safe commits: each write goes to a new subfolder and becomes visible once complete.

A subfolder's name encodes its batch range, and Spark's ``_SUCCESS`` file marks it as committed.
A commit supersedes any commit whose range it covers. Data is never overwritten or deleted, so
an interrupted job cannot corrupt existing output and readers never see partial writes.
Each output supports only one writer at a time.
"""

import re
import uuid
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrameWriter, SparkSession

from windrow.sources.filesystem import get_filesystem_and_path

# Text file that names the current subfolder, for readers that do not use this library.
POINTER_FILE = "_CURRENT"

_COMMIT_NAME_PATTERN = re.compile(r"[a-z]+[-=](\d+)-(\d+)-[0-9a-f]{8}")


@dataclass(frozen=True)
class Commit:
    """A committed subfolder covering batches ``first`` through ``last``, inclusive."""

    first: int
    last: int
    path: str


def write_commit(
    writer: DataFrameWriter, folder: str, prefix: str, first_batch: int, last_batch: int
) -> None:
    """Save the output of ``writer`` to a new commit subfolder of ``folder``."""
    path = f"{folder}/{prefix}{first_batch:06d}-{last_batch:06d}-{uuid.uuid4().hex[:8]}"
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(path)


def write_pointer(spark: SparkSession, folder: str, path: str) -> None:
    """Write the name of the subfolder at ``path`` into the folder's pointer file."""
    filesystem, pointer_path = get_filesystem_and_path(
        spark, f"{folder}/{POINTER_FILE}"
    )
    with closing(filesystem.create(pointer_path, True)) as stream:
        stream.write(f"{path.rpartition('/')[2]}\n".encode())


def list_active_commits(spark: SparkSession, folder: str) -> list[Commit]:
    """Return the completed commits that have not been superseded, oldest first."""
    active_commits: list[Commit] = []
    for commit in sorted(
        _list_commit_attempts(spark, folder), key=lambda c: (c.first, -c.last, c.path)
    ):
        if (
            not active_commits or commit.last > active_commits[-1].last
        ) and _is_complete(spark, commit):
            active_commits.append(commit)
    return active_commits


def superseded(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of superseded subfolders so callers can apply a retention policy."""
    next_batch_id = next_batch(spark, folder)
    past_attempts = {
        commit
        for commit in _list_commit_attempts(spark, folder)
        if commit.last < next_batch_id
    }
    return sorted(
        commit.path
        for commit in past_attempts - set(list_active_commits(spark, folder))
    )


def next_batch(spark: SparkSession, folder: str) -> int:
    """Return the batch ID after the last committed batch, or 0 if there are no commits."""
    newest_first = sorted(
        _list_commit_attempts(spark, folder), key=lambda commit: -commit.last
    )
    return next(
        (commit.last + 1 for commit in newest_first if _is_complete(spark, commit)), 0
    )


def get_commit_size(spark: SparkSession, commit: Commit) -> int:
    """Return the total size of a commit's files in bytes."""
    filesystem, path = get_filesystem_and_path(spark, commit.path)
    return filesystem.getContentSummary(path).getLength()


def get_partition_sizes(
    spark: SparkSession, commit: Commit, depth: int
) -> dict[str, int]:
    """Return a commit's partition sizes in bytes, keyed by relative path ``depth`` levels deep."""
    filesystem, pattern = get_filesystem_and_path(spark, commit.path + "/*=*" * depth)
    sizes = {}
    for file_status in filesystem.globStatus(pattern) or []:
        partition = "/".join(file_status.getPath().toString().split("/")[-depth:])
        sizes[partition] = filesystem.getContentSummary(
            file_status.getPath()
        ).getLength()
    return sizes


def _list_commit_attempts(spark: SparkSession, folder: str) -> list[Commit]:
    filesystem, path = get_filesystem_and_path(spark, folder)
    children = filesystem.listStatus(path) if filesystem.exists(path) else []
    matches = (
        _COMMIT_NAME_PATTERN.fullmatch(child.getPath().getName()) for child in children
    )
    return [
        Commit(int(match[1]), int(match[2]), f"{folder}/{match[0]}")
        for match in matches
        if match
    ]


def _is_complete(spark: SparkSession, commit: Commit) -> bool:
    filesystem, path = get_filesystem_and_path(spark, f"{commit.path}/_SUCCESS")
    return filesystem.exists(path)
