"""Train a small causal self-attention language model on a corpus, and score texts with it.

Training runs for one epoch. Each task trains a model replica on its own partition, and Spark
averages the replicas' weights after each phase. The baseline is a unigram model with add-one
smoothing, built from exact word counts over all training texts.

Texts are ASCII-lowercased, split into words and terminated with an end-of-sequence (EOS) token.
Null text is treated as empty.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.llm.attention import Architecture, Network, Windows
from windrow.llm.ragged import Ragged, slice_batches, split_words
from windrow.llm.subwords import SubwordClasses, Subwords
from windrow.llm.tables import sanitize_text
from windrow.llm.vocabulary import Ranks
from windrow.llm.word_counts import WordCounts, count_words
from windrow.operators.skew import lookup_join
from windrow.sources.scratch import checkpoint_to_parquet


class TrainingPhase(NamedTuple):
    """Settings for one phase of the epoch: data share, batch size in windows, and learning rate."""

    share: int
    batch_windows: int
    rate: float


# Run short phases first so the replicas share a warm start and their weights average well.
TRAINING_PHASES = (
    TrainingPhase(1, 64, 0.03),
    TrainingPhase(3, 128, 0.02),
    TrainingPhase(12, 192, 0.01),
)

# Each distinct word is subword-encoded once per slice, so large slices amortize that cost.
_SLICE_BYTES = 8 << 20

_SCORING_BATCH_WINDOWS = 128
_WEIGHTS_PER_ROW = 32


@dataclass(frozen=True)
class Predictor:
    """The state a task needs to run the network. Its size does not depend on the corpus."""

    shape: Architecture
    weights: np.ndarray
    subwords: Subwords
    classes: SubwordClasses

    def examples(self, token_ids: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's input (the previous token's embedding index) and target class.

        Every text ends with EOS, so shifting by one also puts EOS before each text's first token.
        """
        inputs = np.roll(self.classes.embedding_of[token_ids.values], 1).astype(np.intp)
        return inputs, self.classes.class_of[token_ids.values]

    def log10_probabilities(self, token_ids: Ragged) -> np.ndarray:
        """Return each token's log10 probability given the earlier tokens in its scoring window."""
        network, (inputs, targets) = Network(self.shape, self.weights), self.examples(
            token_ids
        )
        context = self.shape.context
        overlap = self.shape.overlap
        windows = Windows.over(token_ids.offsets, context, overlap)
        log_probs = self.classes.log10_share[token_ids.values]
        for target_start in {0, overlap}:
            positions, mask = windows.batch(
                windows.first - windows.start == target_start, context
            )
            target_positions = positions[:, target_start:]
            mask = mask[:, target_start:]
            batches = _iter_batches(
                _SCORING_BATCH_WINDOWS, inputs[positions], targets[target_positions]
            )
            if scores := [network.log10_probabilities(*batch) for batch in batches]:
                log_probs[target_positions[mask]] += np.concatenate(scores)[mask]
        return log_probs


@dataclass(frozen=True)
class LanguageModel:
    """The trained network and the word counts of its training corpus."""

    predictor: Predictor
    words: WordCounts


def fit_language_model(
    docs: DataFrame,
    ranks: Ranks,
    architecture: Architecture = Architecture(),
    phases: Sequence[TrainingPhase] = TRAINING_PHASES,
    frequent_bytes: int = 8 << 20,
    seed: int = 0,
) -> LanguageModel:
    """Train a language model on the ``text`` column of ``docs``, without deduplicating rows.

    ``frequent_bytes`` caps the size of the broadcast word counts and does not affect results.
    If ``docs`` is empty, the network keeps its initial weights.
    """
    texts = docs.select(sanitize_text().alias("text"))
    word_counts = count_words(texts, frequent_bytes)
    subwords = Subwords.of(docs.sparkSession, ranks)
    classes = SubwordClasses.of(
        subwords.count(word_counts.table, word_counts.n_texts), subwords, architecture
    )
    subwords = subwords.knowing(
        docs.sparkSession, word_counts.frequent["word"].combine_chunks()
    )
    predictor = Predictor(
        architecture, architecture.initial_weights(seed), subwords, classes
    )

    bucket = F.pmod(F.xxhash64("text"), F.lit(sum(phase.share for phase in phases)))
    for phase in phases:
        predictor = _train_phase(
            predictor, texts.where(bucket.between(0, phase.share - 1)), phase, seed
        )
        bucket -= phase.share
    return LanguageModel(predictor, word_counts)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row of ``docs``, including duplicates.

    Output columns: ``doc_id``, ``n_tokens`` (words plus EOS), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score`` (log10 probability under the baseline
    and the network), ``n_subwords`` and ``perplexity`` (per subword, under the network).
    """
    word_counts = model.words
    scored = _score_partitions(
        docs.select("doc_id", sanitize_text().alias("text")), model
    )
    scored = checkpoint_to_parquet(
        scored.withColumn("row", F.monotonically_increasing_id())
    )
    rare_occurrences = scored.select("row", F.explode("other_words").alias("word"))
    rare_stats = (
        lookup_join(rare_occurrences, word_counts.rare(), ["word"], fits=False)
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("n") + 1)).alias("log_rare"),
        )
    )

    has_eos = int(word_counts.n_texts > 0)
    train_tokens = word_counts.n_words + word_counts.n_texts
    n_tokens = F.col("n_words") + 1
    log_counts = (
        F.col("log_frequent")
        + F.zeroifnull("log_rare")
        + math.log10(word_counts.n_texts + 1)
    )
    log_total = math.log10(train_tokens + word_counts.n_distinct + has_eos + 1)
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("n_frequent") + F.zeroifnull("n_rare") + has_eos).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * log_total).alias("base_score"),
        "score",
        "n_subwords",
        F.pow(10.0, -F.col("score") / F.col("n_subwords")).alias("perplexity"),
    )


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[pa.Array, Ragged]:
    return split_words(pc.ascii_lower(batch["text"]))


def _iter_batches(
    batch_size: int, *arrays: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Split equal-length arrays evenly into the fewest batches of at most ``batch_size`` rows."""
    if n_batches := math.ceil(len(arrays[0]) / batch_size):
        yield from zip(*(np.array_split(array, n_batches) for array in arrays))


def _train_phase(
    predictor: Predictor, texts: DataFrame, phase: TrainingPhase, seed: int
) -> Predictor:
    """Train for one pass over ``texts``, then average the replicas weighted by token count."""
    context = predictor.shape.context

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(predictor.shape, predictor.weights)
        n_tokens = 0
        rng = np.random.default_rng(seed)
        tokenized = (
            _tokenize_batch(batch)
            for batch in slice_batches(batches, limit=_SLICE_BYTES)
        )
        for token_ids in (
            chunk
            for words in tokenized
            for chunk in predictor.subwords.sequences(*words)
        ):
            inputs, targets = predictor.examples(token_ids)
            windows = Windows.over(token_ids.offsets, context, overlap=0)
            positions, mask = windows.batch(
                rng.permutation(len(windows.start)), context
            )
            for batch in _iter_batches(
                phase.batch_windows, inputs[positions], targets[positions], mask
            ):
                network.learn(*batch, phase.rate)
            n_tokens += len(targets)
        if n_tokens:
            yield _weights_to_record_batch(network.weights, n_tokens)

    replicas = texts.mapInArrow(
        train_partition, "part long, n long, weights array<float>"
    )
    weights = F.col("weights")
    weighted_means = (
        F.sum(weights[i] * F.col("n")) / F.sum("n") for i in range(_WEIGHTS_PER_ROW)
    )
    weight_rows = sorted(
        replicas.groupBy("part").agg(F.array(*weighted_means)).collect()
    )
    if not weight_rows:
        return predictor
    avg_weights = np.array([mean for _, mean in weight_rows], np.float32).ravel()
    return replace(predictor, weights=avg_weights[: len(predictor.weights)])


def _weights_to_record_batch(weights: np.ndarray, n_tokens: int) -> pa.RecordBatch:
    padded = np.pad(weights, (0, -len(weights) % _WEIGHTS_PER_ROW))
    rows = Ragged(padded, np.arange(0, len(padded) + 1, _WEIGHTS_PER_ROW))
    part_ids = np.arange(len(rows))
    return pa.record_batch(
        {
            "part": part_ids,
            "n": np.full_like(part_ids, n_tokens),
            "weights": rows.to_arrow(),
        }
    )


def _score_partitions(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each text's network score, baseline sum over frequent words, and remaining words."""
    predictor = model.predictor
    frequent_bc = texts.sparkSession.sparkContext.broadcast(model.words.frequent)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=_SLICE_BYTES):
            vocabulary, words = _tokenize_batch(batch)
            scores, sizes = zip(
                *(
                    (
                        token_ids.sums(predictor.log10_probabilities(token_ids)),
                        token_ids.sizes,
                    )
                    for token_ids in predictor.subwords.sequences(vocabulary, words)
                )
            )
            indices = pc.index_in(vocabulary, frequent_bc.value["word"])
            counts = frequent_bc.value["n"].take(indices).fill_null(0).to_numpy()
            other_words = words.where(counts[words.values] == 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "score": np.concatenate(scores),
                    "n_subwords": np.concatenate(sizes),
                    "n_words": words.sizes,
                    "n_frequent": words.sizes - other_words.sizes,
                    "log_frequent": words.sums(np.log10(counts + 1)[words.values]),
                    "other_words": other_words.to_arrow(
                        vocabulary.take(other_words.values)
                    ),
                }
            )

    return texts.mapInArrow(
        score_batches,
        "doc_id long, score double, n_subwords long, n_words long, n_frequent long, "
        "log_frequent double, other_words array<string>",
    )
