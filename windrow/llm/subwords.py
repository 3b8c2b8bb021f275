"""Subword tokenisation and the subword classes that the language model predicts."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.attention import Architecture
from windrow.llm.ragged import Ragged, runs
from windrow.llm.vocabulary import Ranks, build_bpe_encoder, build_token_table

# Additive smoothing for subword counts, so that no text has zero probability.
_PSEUDO_COUNT = 0.1

_WORD_BATCH_SIZE = 200_000


@dataclass(frozen=True)
class Subwords:
    """A BPE tokeniser that encodes each word with a leading space."""

    merges: Broadcast
    opens_word: np.ndarray
    known: Broadcast | None = None

    @classmethod
    def of(cls, spark: SparkSession, ranks: Ranks) -> "Subwords":
        """Build a tokeniser from BPE merge ranks."""
        is_word_start = pc.starts_with(build_token_table(ranks), " ").fill_null(False)
        encoder = spark.sparkContext.broadcast(build_bpe_encoder(ranks, " [^ ]*"))
        return cls(encoder, is_word_start.to_numpy(zero_copy_only=False))

    @property
    def end(self) -> int:
        """The end-of-text token id, one past the last vocabulary id."""
        return len(self.opens_word)

    def knowing(self, spark: SparkSession, words: pa.Array) -> "Subwords":
        """Return a copy with ``words`` pre-encoded for all tasks. They must fit in a broadcast."""
        cache = words, self._merge(words).to_arrow()
        return replace(self, known=spark.sparkContext.broadcast(cache))

    def spell(self, words: pa.Array) -> Ragged:
        """Encode each word as token ids, using cached encodings where available."""
        if self.known is None:
            return self._merge(words)
        cached_words, cached_ids = self.known.value
        positions = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        indices = np.full(len(words), -1)
        indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(cached_ids) + np.arange(len(misses))
        encodings = pa.concat_arrays(
            [cached_ids, self._merge(words.take(misses)).to_arrow()]
        )
        return Ragged.of_arrow(encodings.take(indices))

    def _merge(self, words: pa.Array) -> Ragged:
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[
            0
        ].as_py()
        ids = self.merges.value.encode_to_numpy(f" {joined}", disallowed_special=())
        starts = np.flatnonzero(self.opens_word[ids])
        return Ragged(
            ids.astype(np.int32), np.append(starts, len(ids))[: len(words) + 1]
        )

    def sequences(self, vocabulary: pa.Array, words: Ragged) -> Iterator[Ragged]:
        """Encode ``split_words`` output in batches, appending the end-of-text id to each text."""
        encodings = self.spell(vocabulary)
        for batch_slice in runs(words.sizes, _WORD_BATCH_SIZE):
            ids = words[batch_slice].expand(encodings)
            yield Ragged.of_sizes(
                np.insert(ids.values, ids.offsets[1:], self.end), ids.sizes + 1
            )

    def count(self, word_counts: DataFrame, n_texts: int) -> np.ndarray:
        """Count each token id in a corpus, given its word counts as columns ``word`` and ``n``."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.end, np.int64)
            for batch in batches:
                ids = self.spell(batch["word"])
                np.add.at(counts, ids.values, batch["n"].to_numpy()[ids.owners])
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        partial_df = word_counts.select("word", "n").mapInArrow(
            count_partition, "id long, n long"
        )
        totals = dict(partial_df.groupBy("id").agg(F.sum("n")).collect()) | {
            self.end: n_texts
        }
        return np.array([totals.get(token_id, 0) for token_id in range(self.end + 1)])


@dataclass(frozen=True)
class SubwordClasses:
    """Maps each token id to its class, log10 probability within that class and embedding index.

    Predicting a class and then a token within it is far cheaper than a full softmax; see
    Goodman, "Classes for Fast Maximum Entropy Training" (2001).
    """

    class_of: np.ndarray
    log10_share: np.ndarray
    embedding_of: np.ndarray

    @classmethod
    def of(
        cls, counts: np.ndarray, subwords: Subwords, config: Architecture
    ) -> "SubwordClasses":
        """Bin word-initial and continuation tokens separately into equal-mass frequency classes.
        Class 0 is reserved for end-of-text. Rare tokens share their class's embedding.
        """
        mass = counts + _PSEUDO_COUNT
        by_frequency = np.argsort(-mass[:-1], kind="stable")
        is_word_start = subwords.opens_word[by_frequency]
        class_ids = np.zeros(len(mass), np.int16)
        for ids, classes in zip(
            (by_frequency[is_word_start], by_frequency[~is_word_start]),
            np.array_split(np.arange(1, config.classes), 2),
        ):
            class_ids[ids] = classes[_equal_mass_bins(mass[ids], len(classes))]
        prob_in_class = mass / np.bincount(class_ids, mass)[class_ids]

        embedding_ids = class_ids.astype(np.int32)
        frequent_ids = by_frequency[: config.embeddings - config.classes]
        embedding_ids[frequent_ids] = config.classes + np.arange(len(frequent_ids))
        return cls(class_ids, np.log10(prob_in_class).astype(np.float32), embedding_ids)


def _equal_mass_bins(sorted_masses: np.ndarray, n_bins: int) -> np.ndarray:
    """Bin masses given in descending order. Each bin targets an equal share of the remainder."""
    bins = np.zeros(len(sorted_masses), np.int64)
    start = 0
    for bin_id in range(n_bins):
        bins[start:] = bin_id
        remaining = sorted_masses[start:]
        start += 1 + np.searchsorted(
            np.cumsum(remaining), remaining.sum() / (n_bins - bin_id)
        )
    return bins
