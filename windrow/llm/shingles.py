"""Build word shingle sets for a batch of texts.

ASCII letters are lowercased. A text shorter than the shingle width produces a single shingle
containing all its words, and a text with no words produces none.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from windrow.llm.ragged import (
    Ragged,
    hash_strings,
    concat_ranges,
    split_words,
    window_hashes,
)


def hash_shingles(texts: pa.Array, width: int) -> Ragged:
    """Return each text's shingle set as sorted 64-bit hashes that are stable across batches."""
    vocabulary, word_ids, starts = _shingle_offsets(texts, width)
    hashes = np.append(hash_strings(vocabulary), np.uint64(0))[word_ids]
    return Ragged(
        window_hashes(hashes, width)[starts.values], starts.offsets
    ).distinct()


def factorize_shingles(texts: pa.Array, width: int) -> Ragged:
    """Return each text's shingle set as sorted integer codes, collision-free within the batch."""
    vocabulary, word_ids, starts = _shingle_offsets(texts, width)
    codes = np.zeros(len(starts.values), np.int64)
    for offset in range(width):
        codes, _ = pd.factorize(
            codes * (len(vocabulary) + 1) + word_ids[starts.values + offset]
        )
    return Ragged(codes, starts.offsets).distinct()


def _shingle_offsets(
    texts: pa.Array, width: int
) -> tuple[pa.Array, np.ndarray, Ragged]:
    """Return the vocabulary, the flattened word ids and each text's shingle start offsets.

    Short texts are padded with the id ``len(vocabulary)``.
    """
    vocabulary, words = split_words(pc.ascii_lower(texts))
    pad_sizes = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    word_ids = np.insert(
        words.values, np.repeat(words.offsets[1:], pad_sizes), len(vocabulary)
    )
    padded = Ragged.of_sizes(word_ids, words.sizes + pad_sizes)
    counts = np.maximum(padded.sizes - width + 1, 0)
    return (
        vocabulary,
        word_ids,
        Ragged.of_sizes(concat_ranges(padded.offsets[:-1], counts), counts),
    )
