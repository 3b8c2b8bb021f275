"""Tests for the corpus pipeline stages, run in sequence on synthetic documents."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_rows_by,
    make_df,
    generate_random_words,
    write_tables,
)
from windrow.llm import bpe
from windrow.llm.vocabulary import read_ranks
from windrow.sources.scratch import checkpoint_to_parquet


def text(seed: int, n_words: int = 120) -> str:
    return " ".join(generate_random_words(n_words, seed))


DOCUMENTS = [
    (1, text(1)),
    (2, f"{text(2)} you stupid 1d10t and m0r0n"),
    (3, text(3)),
    (4, text(3).upper()),
    (5, text(5)),
    (6, text(5, 115)),
    (7, f"{text(7)} {text(99, 20)}"),
    *EDGE_CASE_DOCUMENTS,
]

# Document IDs that each filtering stage is expected to remove.
REMOVED_IDS_BY_STAGE = [[2], [3, 9001, None, 9004, 9004], [6], [7]]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=DOCUMENTS,
        labels=[(1, 0), (2, 1), (3, 0), (3, 0), (5, None), (None, 1)],
        benchmark=[(1, text(99, 20)), (None, None)],
    )


def test_each_stage_removes_expected_rows_and_preserves_schema(spark, folder):
    docs_df = make_df(spark, DOCUMENTS)
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, REMOVED_IDS_BY_STAGE):
        filtered_df = checkpoint_to_parquet(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes and count_rows_by(
            filtered_df, "*"
        ) <= count_rows_by(docs_df, "*"), name
        assert count_rows_by(docs_df, "doc_id") - count_rows_by(
            filtered_df, "doc_id"
        ) == Counter(zip(removed_ids)), name
        docs_df = filtered_df


def test_output_tokens_decode_to_retained_documents(spark, folder):
    tokens_df = corpus_pipeline.run(spark, folder)
    decoded_df = tokens_df.select(
        "doc_id", bpe.decode("ids", read_ranks()).cast("string")
    )
    removed_ids = {2, 3, 6, 7, 9004}
    expected = [
        row for row in DOCUMENTS if row[0] not in removed_ids and row[1] is not None
    ]
    assert count_rows_by(decoded_df, "*") == Counter(expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert checkpoint_to_parquet(stage(spark, make_df(spark, []), folder)).count() == 0
