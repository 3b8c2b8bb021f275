"""Tests for the attention network against naive loops and finite differences, and scores against SQL."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    is_held_out,
    read,
    run_sql,
    table,
)
from windrow.llm import jobs, tables
from windrow.llm.attention import Architecture, Network, Windows
from windrow.llm.jobs_sql import WORD_FREQUENCY_SCORES
from windrow.llm.lm_scoring import TrainingPhase, fit_language_model, score_texts
from windrow.llm.ragged import Ragged, split_words
from windrow.llm.subwords import Subwords
from windrow.llm.vocabulary import read_ranks

SMALL_ARCHITECTURE = Architecture(
    context=6, overlap=2, width=4, classes=5, embeddings=9
)
BASELINE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)
NOUN_BY_ADJECTIVE = {"red": "fox", "blue": "sky", "green": "tea", "black": "cat"}


def generate_phrases(rng: random.Random, count: int) -> str:
    """Generate synthetic text where each noun is determined by the word two positions earlier."""
    adjectives = rng.choices(list(NOUN_BY_ADJECTIVE), k=count)
    return " ".join(
        f"{adjective} old {NOUN_BY_ADJECTIVE[adjective]}" for adjective in adjectives
    )


def compute_baseline_scores(documents: pa.Table) -> pa.Table:
    held_out = [is_held_out(doc_id, 7) for doc_id in documents["doc_id"].to_pylist()]
    return run_sql(
        WORD_FREQUENCY_SCORES, documents=documents.append_column("held_out", [held_out])
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs_df = make_df(
        spark, [(doc_id, generate_phrases(rng, 40)) for doc_id in range(1500)]
    )
    phases = [TrainingPhase(1, 8, 0.02), TrainingPhase(1, 16, 0.01)]
    return fit_language_model(docs_df.repartition(2), read_ranks(), phases=phases)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = 5 * SMALL_ARCHITECTURE.initial_weights(0)
    tokens, classes = (
        rng.integers(0, n, (3, 6))
        for n in (SMALL_ARCHITECTURE.embeddings, SMALL_ARCHITECTURE.classes)
    )
    loss_mask = rng.random((3, 6)) < 0.7

    def compute_loss(delta: np.ndarray) -> float:
        log_probs = Network(SMALL_ARCHITECTURE, weights + delta).log10_probabilities(
            tokens, classes
        )
        return -np.log(10) * log_probs[loss_mask].mean(dtype=np.float64)

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 0.02
        for delta in 0.01 * np.eye(len(weights))
    ]
    gradient = Network(SMALL_ARCHITECTURE, weights).gradient(tokens, classes, loss_mask)
    np.testing.assert_allclose(gradient, numerical_gradient, atol=2e-4)


@pytest.mark.parametrize("scale", [1, 50, 1000])
def test_class_probabilities_sum_to_one_at_any_weight_scale(scale):
    network = Network(SMALL_ARCHITECTURE, scale * SMALL_ARCHITECTURE.initial_weights(0))
    tokens = np.random.default_rng(0).integers(
        0, SMALL_ARCHITECTURE.embeddings, (20, 6)
    )
    targets_by_class = [
        np.full(tokens.shape, class_id)
        for class_id in range(SMALL_ARCHITECTURE.classes)
    ]
    total = sum(
        10 ** network.log10_probabilities(tokens, targets)
        for targets in targets_by_class
    )
    np.testing.assert_allclose(total, 1, atol=1e-4)
    assert np.isfinite(network.gradient(tokens, targets_by_class[0], tokens >= 0)).all()


@pytest.mark.parametrize(
    "known", [[], ["unused"], ["日本", "unused", "the"], ["wörds", "the", "日本"]]
)
def test_cached_tokenization_matches_uncached(spark, known):
    tokenizer = Subwords.of(spark, read_ranks())
    cached_tokenizer = tokenizer.knowing(spark, pa.array(known, pa.string()))
    for words in (pa.array(["the", "wörds", "日本", "the"]), pa.array([], pa.string())):
        assert (
            cached_tokenizer.spell(words).to_arrow()
            == tokenizer.spell(words).to_arrow()
        )


@pytest.mark.parametrize("overlap", [0, 2, 5])
def test_windows_count_each_position_once_and_respect_text_boundaries(overlap):
    texts = Ragged.of_sizes(np.arange(210), np.arange(1, 21))
    positions, loss_mask = Windows.over(texts.offsets, 6, overlap).batch(slice(None), 6)
    assert positions[loss_mask].tolist() == list(range(210))
    assert (np.ptp(texts.owners[positions], axis=1) == 0).all()


def test_scores_match_token_by_token_attention(spark, model):
    predictor = model.predictor
    texts = [generate_phrases(random.Random(1), 15), "", "Unseen wörds 日本"]
    architecture = predictor.shape
    classes = predictor.classes
    layers = architecture.layers(predictor.weights.astype(float))

    def compute_score(text: str) -> float:
        token_ids = next(
            predictor.subwords.sequences(*split_words(pa.array([text.lower()])))
        ).values
        input_ids = [predictor.subwords.end, *token_ids]
        total = 0.0
        start = 0
        for i, token in enumerate(token_ids):
            if i - start == architecture.context:
                start = i - architecture.overlap
            embeddings = layers.embedding[
                classes.embedding_of[input_ids[start : i + 1]]
            ]
            bias = layers.position[i - start, : len(embeddings)]
            attention = np.exp(
                np.clip(embeddings @ (embeddings[-1] @ layers.query), -30, 30) + bias
            )
            hidden = np.tanh(
                embeddings[-1] + attention @ embeddings / attention.sum() @ layers.value
            )
            exp_logits = np.exp(layers.output @ hidden + layers.bias[:, 0])
            total += np.log10(exp_logits[classes.class_of[token]] / exp_logits.sum())
            total += classes.log10_share[token]
        return total

    scores_df = score_texts(
        make_df(spark, enumerate(texts)).coalesce(1), model
    ).orderBy("doc_id")
    assert [row.score for row in scores_df.collect()] == pytest.approx(
        list(map(compute_score, texts)), 1e-4
    )


def test_next_token_probabilities_sum_to_one(model):
    eos_id = model.predictor.subwords.end
    token_ids = np.column_stack([np.arange(eos_id + 1), np.full(eos_id + 1, eos_id)])
    log_probs = model.predictor.log10_probabilities(
        Ragged.of_sizes(token_ids.ravel(), np.full(eos_id + 1, 2))
    )
    assert (10 ** log_probs[::2].astype(float)).sum() == pytest.approx(1, abs=1e-3)


def test_attention_learns_dependencies_beyond_unigrams_and_bigrams(spark, model):
    valid_text = generate_phrases(random.Random(2), 50)
    noun_swaps = dict(
        zip(NOUN_BY_ADJECTIVE.values(), reversed(NOUN_BY_ADJECTIVE.values()))
    )
    swapped_text = " ".join(noun_swaps.get(word, word) for word in valid_text.split())
    rows = (
        score_texts(make_df(spark, [(1, valid_text), (2, swapped_text)]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].score > 0.5 * rows[0].base_score
    assert rows[0].score > rows[1].score + 50


@pytest.mark.parametrize("frequent_bytes", [0, 200, 1 << 24])
def test_baseline_matches_sql_on_edge_cases_at_any_broadcast_limit(
    spark, frequent_bytes
):
    rows = EDGE_CASE_DOCUMENTS + [
        (doc_id, f"the same word{doc_id % 30} twice") for doc_id in range(50)
    ]
    docs_df = make_df(spark, rows)
    held_out = tables.in_fold(7, 2)
    fitted_model = fit_language_model(
        docs_df.where(~held_out), read_ranks(), frequent_bytes=frequent_bytes
    )
    scores_df = score_texts(docs_df, fitted_model).withColumn("held_out", held_out)
    assert_same_rows(
        scores_df.select(*BASELINE_COLUMNS),
        compute_baseline_scores(table("documents", rows)),
    )
    assert scores_df.where(F.col("score").between(-1e9, 0)).count() == len(rows)


def test_handles_empty_inputs(spark):
    untrained_model = fit_language_model(make_df(spark, []), read_ranks())
    assert score_texts(make_df(spark, []), untrained_model).count() == 0
    row = score_texts(make_df(spark, [(1, "two words")]), untrained_model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert -np.inf < row.score < 0


def test_job_matches_reference_sql_and_generalizes_to_held_out_texts(spark, fleet_dir):
    scores_df = jobs.language_model_scores(spark, fleet_dir)
    assert_same_rows(
        scores_df.select(*BASELINE_COLUMNS),
        compute_baseline_scores(read(fleet_dir, "documents")),
    )
    medians = dict(scores_df.groupBy("held_out").agg(F.median("perplexity")).collect())
    assert medians[True] < 1.1 * medians[False] < 150
