"""NumPy and Arrow helpers for tasks, which hold many short lists end to end in one array."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The text that a task works on at once. Working arrays take some twenty times as much.
SLICE_BYTES = 4 << 20

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Ragged:
    """Lists of numbers; list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Cut ``values`` into consecutive lists of those sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_arrow(cls, lists: pa.Array) -> "Ragged":
        """An Arrow array of lists; a null list is empty."""
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_sizes(lists.flatten().to_numpy(zero_copy_only=False), sizes)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, run: slice) -> "Ragged":
        offsets = self.offsets[run.start : run.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each value, the number of its list."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def where(self, keep: np.ndarray) -> "Ragged":
        """The same lists with only the values that ``keep`` marks."""
        kept = np.flatnonzero(keep)
        return Ragged(self.values[kept], np.searchsorted(kept, self.offsets))

    def distinct(self) -> "Ragged":
        """Each list in ascending order and without repeats."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_new = np.ones(len(values), bool)
        is_new[1:] = values[1:] != values[:-1]
        is_new[self.offsets[:-1][self.sizes > 0]] = True
        return Ragged(values, self.offsets).where(is_new)

    def expand(self, table: "Ragged") -> "Ragged":
        """Replace each value ``v`` by all the values of list ``v`` of ``table``."""
        sizes = table.sizes[self.values]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return Ragged(
            table.values[concat_ranges(table.offsets[self.values], sizes)],
            ends[self.offsets],
        )

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """The sum over each list of ``amounts``, which has one entry per value."""
        return np.bincount(self.owners, amounts, len(self)).astype(np.float64)

    def to_arrow(self, values: pa.Array | None = None) -> pa.Array:
        """The lists in Arrow, or lists of the same sizes with other ``values``."""
        items = self.values if values is None else values
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), items)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each start and size, end to end."""
    shifts = starts - (np.cumsum(sizes) - sizes)
    return np.repeat(shifts, sizes) + np.arange(sizes.sum())


def runs(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items whose sizes sum to at most ``limit`` and one more item."""
    _, starts = np.unique(np.cumsum(sizes) // limit, return_index=True)
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of ``column`` and one more row."""
    for batch in batches:
        yield from (
            batch[run]
            for run in runs(pc.binary_length(batch[column]).to_numpy(), limit)
        )
    # Workers outlive their tasks, and both allocators would keep their largest footprint.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """The distinct words of ``texts``, and each text as indices into them.

    A word is a run of anything but ASCII white space. Work that depends only on the word can then
    be done once for each distinct one.
    """
    pieces = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(pieces.flatten())
    words = Ragged.of_sizes(
        encoded.indices.to_numpy(), pc.list_value_length(pieces).to_numpy()
    )
    # White space at either end of a text leaves an empty piece.
    empty = pc.index(encoded.dictionary, "").as_py()
    return encoded.dictionary, (
        words if empty < 0 else words.where(words.values != empty)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all bits, one to one."""
    mixed = numbers.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in ((30, _MIX_MULTIPLIER_1), (27, _MIX_MULTIPLIER_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each position that has ``width`` hashes from there on, one hash of them in order."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for step in range(width):
        combined *= _GOLDEN_GAMMA
        combined += hashes[step : step + count]
    return mix64(combined)
