"""Test detection of benchmark contamination in documents. All questions are synthetic."""

import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_rows_by,
    make_df,
    generate_random_words,
    read,
)
from windrow.llm import jobs
from windrow.llm.decontamination import drop_contaminated, find_contamination

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and {1} walks {3} {4} to the same market. On the way home "
    "{5} stops after {7} {4} and waits there until {6} has covered all {8} {4} of the road. How "
    "much further than {9} does {10} walk?"
)


def make_question(
    name_a="Alice", name_b="Bob", dist_a="3", dist_b="12", unit="km"
) -> str:
    return QUESTION_TEMPLATE.format(
        name_a,
        name_b,
        dist_a,
        dist_b,
        unit,
        name_a,
        name_b,
        dist_a,
        dist_b,
        name_a,
        name_b,
    )


FILLER = " ".join(generate_random_words(5_000, seed=1))
BENCHMARK = [
    (7, make_question()),
    (8, make_question()),
    (9, "Name the largest moon of Neptune"),
    (10, "Sort 4 8 15 16 23 42 7 19 3 88 61 54 30 27 in place"),
    (11, "the same"),
    (12, None),
    (13, ""),
    (None, "an item without an id that is long enough to be looked for in texts"),
]
CASES = [
    (f"{FILLER} {make_question()}", 7, False),
    (make_question().upper().replace(" ", " \n ").replace(".", "!!"), 7, False),
    (make_question().lower(), 7, False),
    (" ".join(make_question().split()[4:24]), 7, False),
    (
        f"Exercise 4: {make_question('Priya', 'Omar', '2.5', 'forty', 'miles')} {FILLER}",
        7,
        True,
    ),
    (
        QUESTION_TEMPLATE.format("Al", "Bo", 1, 2, "km", "Cy", "Di", 3, 4, "Ed", "Flo"),
        None,
        False,
    ),
    ("Please name the largest moon of Saturn.", 9, True),
    ("Name the largest moon", None, False),
    ("Sort 4 8 15 16 23 42 7 19 3 88 61 54 30 27 in place", 10, False),
    ("Rainfall " + " ".join(map(str, range(100))), None, False),
    (" ".join(make_question().split()[:10]), None, False),
    (FILLER, None, False),
]


@pytest.mark.parametrize("large", [False, True])
def test_detects_contamination_in_hand_labelled_cases(spark, spark_as_if_large, large):
    session = spark_as_if_large if large else spark
    docs = make_df(
        session, [(doc_id, text) for doc_id, (text, *_) in enumerate(CASES)] * 2
    )
    result_df = find_contamination(docs, make_df(session, BENCHMARK, "benchmark"))
    assert count_rows_by(
        result_df, "doc_id", "contaminated", "n_items", "item_id", "reparameterised"
    ) == {
        (
            doc_id,
            item_id is not None,
            int(item_id is not None),
            item_id,
            reparameterised,
        ): 2
        for doc_id, (_, item_id, reparameterised) in enumerate(CASES)
    }
    coverage = dict(count_rows_by(result_df, "doc_id", "coverage").keys())
    assert coverage[0] == coverage[4] == 1 and coverage[11] == 0
    assert coverage[3] == pytest.approx(20 / len(make_question().split()))


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs = make_df(spark, [(1, "Name the largest"), (2, "moon of Neptune")]).coalesce(1)
    assert drop_contaminated(docs, make_df(spark, BENCHMARK, "benchmark")).count() == 2


def test_preserves_uncontaminated_edge_case_rows_and_columns(spark):
    docs = make_df(
        spark, [*EDGE_CASE_DOCUMENTS, (None, make_question()), (9005, BENCHMARK[-1][1])]
    )
    clean_df = drop_contaminated(docs, make_df(spark, BENCHMARK, "benchmark"))
    assert count_rows_by(clean_df, *docs.columns) == count_rows_by(
        make_df(spark, EDGE_CASE_DOCUMENTS), *clean_df.columns
    )


def test_handles_empty_input(spark):
    assert (
        find_contamination(
            make_df(spark, []), make_df(spark, BENCHMARK, "benchmark")
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_df(spark, [(1, None)]), make_df(spark, [], "benchmark")
        ).count()
        == 1
    )


def test_job_matches_brute_force_13gram_search(spark, fleet_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.casefold())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *map(extract_ngrams, read(fleet_dir, "benchmark")["text"].to_pylist())
    )
    documents = read(fleet_dir, "documents").to_pylist()
    expected = Counter(
        (doc["doc_id"], bool(extract_ngrams(doc["text"]) & benchmark_ngrams))
        for doc in documents
    )
    assert any(contaminated for _, contaminated in expected)
    assert (
        count_rows_by(
            jobs.benchmark_contamination(spark, fleet_dir), "doc_id", "contaminated"
        )
        == expected
    )
