"""Test streaming deduplication against a reference window query over the full table."""

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_rows_by,
    make_df,
    read,
    run_sql,
    table,
    write_tables,
)
from windrow.llm import jobs
from windrow.llm.exact_dedup import ExactDedup, drop_exact_duplicates
from windrow.llm.jobs_sql import EXACT_DUPLICATES

DUPLICATE_DOCUMENTS = [
    (doc_id, f"Text {doc_id % 700}" if doc_id % 3 else "hot") for doc_id in range(2000)
]


def assert_dedup_verdicts(dedup: ExactDedup, rows: list[tuple]) -> None:
    expected = run_sql(EXACT_DUPLICATES, documents=table("documents", rows))
    assert_same_rows(dedup.verdicts().drop("locator"), expected)


def test_job_matches_reference_sql(spark, fleet_dir):
    expected = run_sql(EXACT_DUPLICATES, documents=read(fleet_dir, "documents"))
    assert_same_rows(jobs.exact_duplicates(spark, fleet_dir), expected)


@pytest.mark.parametrize("large", [False, True])
def test_resolves_hash_collisions_by_comparing_bytes(
    spark, spark_as_if_large, tmp_path, large
):
    source_path = f"{write_tables(tmp_path, documents=DUPLICATE_DOCUMENTS + EDGE_CASE_DOCUMENTS)}/documents.parquet"
    session = spark_as_if_large if large else spark
    dedup = ExactDedup(session, source_path, str(tmp_path / "state"), digest_bytes=1)
    assert_dedup_verdicts(dedup, DUPLICATE_DOCUMENTS + EDGE_CASE_DOCUMENTS)
    assert dedup.state().count() <= 256


def test_state_persists_on_disk_across_batches_and_runs(spark, tmp_path):
    source_dir = tmp_path / "new documents"
    state_dir = tmp_path / "state"
    source_dir.mkdir()
    batches = [
        DUPLICATE_DOCUMENTS[500:1000],
        DUPLICATE_DOCUMENTS[:500],
        DUPLICATE_DOCUMENTS[1000:] + EDGE_CASE_DOCUMENTS,
    ]
    for batch_id, rows in enumerate(batches):
        pq.write_table(table("documents", rows), source_dir / f"{batch_id}.parquet")
        if batch_id:
            dedup = ExactDedup(
                spark, str(source_dir), str(state_dir), files_per_batch=1
            )
            assert_dedup_verdicts(dedup, sum(batches[: batch_id + 1], []))
    assert sorted(path.name for path in state_dir.glob("commits/[0-9]")) == [
        "0",
        "1",
        "2",
    ]
    assert list(state_dir.glob("state/**/*.sst"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_df(spark, EDGE_CASE_DOCUMENTS)
    expected_rows = [
        row for row in EDGE_CASE_DOCUMENTS if row[1] is not None and row[0] != 9004
    ]
    deduped_df = drop_exact_duplicates(docs)
    assert count_rows_by(deduped_df, *docs.columns) == count_rows_by(
        make_df(spark, expected_rows), *deduped_df.columns
    )


def test_copies_parquet_source_only_when_filtered(spark, tmp_path):
    docs = spark.read.parquet(
        write_tables(tmp_path, documents=[(1, "a"), (2, "A"), (3, "a")])
    )
    deduped_df = drop_exact_duplicates(docs)
    assert (
        count_rows_by(deduped_df, "doc_id") == {(3,): 1}
        and docs.inputFiles()[0] in deduped_df.inputFiles()
    )
    assert count_rows_by(drop_exact_duplicates(docs.where("doc_id < 3")), "doc_id") == {
        (2,): 1
    }


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(make_df(spark, [])).count() == 0
