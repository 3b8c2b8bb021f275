"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_rows_by,
    make_df,
    generate_random_words,
    read,
    run_sql,
)
from windrow.llm import jobs
from windrow.llm.jaccard import drop_near_duplicates, jaccard_join
from windrow.llm.jobs_sql import NEAR_DUPLICATES
from windrow.llm.segments import Similarity
from windrow.llm.shingles import hash_shingles


def brute_force_jaccard_join(
    rows: list[tuple], width: int, threshold: float
) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for (left_idx, left), (right_idx, right) in combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left & right)
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(left) + len(right) - overlap
        ):
            degrees.update([left_idx, right_idx])
            merged = components[left_idx] | components[right_idx]
            for member in merged:
                components[member] = merged
    ids = [doc_id for doc_id, _ in rows]
    component_ids = [
        min({ids[i] for i in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (ids[i], len(shingle_sets[i]), component_ids[i], degrees[i])
        for i in range(len(rows))
    )


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate chains of edited texts of varied length, texts sharing a passage, and one large cluster."""
    rng = random.Random(seed)
    vocabulary = generate_random_words(3000, seed)

    def apply_random_edit(words: list[str]) -> list[str]:
        start = rng.choice([0, len(words), rng.randint(0, len(words))])
        span = rng.randint(0, 1 + len(words) // 12)
        return (
            words[:start]
            + rng.choices(vocabulary, k=rng.randint(0, 1 + span))
            + words[start + span :]
        )

    texts = []
    for size in [*range(1, 30), *range(30, 400, 17)]:
        texts.append(rng.choices(vocabulary, k=size))
        for _ in range(5):
            texts.append(apply_random_edit(texts[-1]))
    passage = rng.choices(vocabulary, k=60)
    texts += [
        passage + rng.choices(vocabulary, k=rng.randint(0, 25)) for _ in range(80)
    ]
    texts += [apply_random_edit(passage[::-1]) for _ in range(150)]
    texts += [rng.choices(vocabulary, k=rng.randint(1, 300)) for _ in range(60)]
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5), (2, 1.0)]
)
def test_components_and_edge_counts_match_brute_force(spark, width, threshold):
    rows = generate_near_duplicates(seed=width) + EDGE_CASE_DOCUMENTS
    joined_df = jaccard_join(make_df(spark, rows), Similarity(width, threshold))
    assert count_rows_by(joined_df, "*") == brute_force_jaccard_join(
        rows, width, threshold
    )


def test_small_tiles_and_salted_joins_do_not_drop_or_duplicate_edges(spark_as_if_large):
    rows = generate_near_duplicates(seed=0) + [(None, "one row many times over")] * 200
    joined_df = jaccard_join(make_df(spark_as_if_large, rows), tile_places=7)
    assert count_rows_by(joined_df, "*") == brute_force_jaccard_join(rows, 5, 0.8)


def test_threshold_is_inclusive_in_every_band(spark):
    rows = []
    for scale in range(1, 60):
        words = generate_random_words(10 * scale, seed=scale)
        rows += [
            (3 * scale + i, " ".join(variant))
            for i, variant in enumerate([words, words[scale:]])
        ]
        rows.append((3 * scale + 2, " ".join(words[: -scale - 1])))
    joined_df = jaccard_join(make_df(spark, rows), Similarity(1, 0.9))
    assert count_rows_by(joined_df, "doc_id", "component_id") == {
        (i, i - (i % 3 == 1)): 1 for i, _ in rows
    }


def test_deletion_signature_matches_segment_without_shingle():
    words = generate_random_words(50, seed=0)
    shingle_sets = hash_shingles(pa.array([" ".join(words), " ".join(words[1:])]), 1)
    signatures = next(Similarity(1, 0.8).sign(shingle_sets))
    larger, smaller = np.split(signatures.wholes.values, 2)
    assert (larger != smaller).sum() == 1 and smaller[
        larger != smaller
    ] in signatures.deletions[:50]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    words = generate_random_words(100, seed=0)
    near_duplicates = [
        (doc_id, " ".join(words[i:])) for i, doc_id in enumerate([7, 3, None, 3, 5])
    ]
    docs_df = make_df(spark, near_duplicates + EDGE_CASE_DOCUMENTS)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and count_rows_by(
        deduped_df, "*"
    ) <= count_rows_by(docs_df, "*")
    edge_case_ids = Counter(
        (doc_id,) for doc_id, _ in set(EDGE_CASE_DOCUMENTS) if doc_id != 9006
    )
    assert count_rows_by(deduped_df, "doc_id") == edge_case_ids + Counter([(3,)])


def test_handles_empty_input(spark):
    assert jaccard_join(make_df(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, fleet_dir):
    expected = run_sql(NEAR_DUPLICATES, documents=read(fleet_dir, "documents"))
    assert_same_rows(jobs.near_duplicates(spark, fleet_dir), expected)
