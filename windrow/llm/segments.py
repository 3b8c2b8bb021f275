"""Partition the shingle hash space into segments and compute per-segment set signatures.

Two sets with Jaccard similarity of at least ``t`` have a Hamming distance of at most
``(1 - t) / (1 + t)`` times their combined size. With more segments than that, the pigeonhole
principle guarantees a matching segment. Both sets must be partitioned the same way, so the segment
count is fixed per *size band*: a pair is matched in the band of its larger set, and each set gets
signatures for every band in which it could be matched.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from windrow.llm.ragged import Ragged, concat_ranges, mix64

# Maximum set size per band. The last bound exceeds the shingle count of any Spark string.
_BAND_UPPER_BOUNDS = np.unique([math.ceil(1.5**power) for power in range(53)])

# Extra segments beyond the pigeonhole minimum let a set skip its high-frequency signatures.
_SPARE_SHARE, _SPARE_SEGMENTS = 0.15, 2


class SegmentSignatures(NamedTuple):
    """Segment signatures for selected sets in a batch, each partitioned for one size band.

    ``wholes`` holds each set's full-segment signatures, and ``filled`` flags the non-empty
    segments. ``deletions`` holds, for each shingle, its segment's signature with that shingle
    removed, and ``deleted_from`` is that segment's index in ``wholes``. ``reach`` is the maximum
    size of a matching set in the band.
    """

    sets: np.ndarray
    reach: np.ndarray
    wholes: Ragged
    filled: np.ndarray
    deletions: np.ndarray
    deleted_from: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity ``threshold`` for texts, compared as sets of ``shingle_words``-grams."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0.01 <= self.threshold <= 1:
            raise ValueError(
                "need at least one word in a shingle and a threshold from 0.01 to 1"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, which avoids rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def is_met(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether the given intersection and union sizes meet the threshold."""
        num, denom = self._ratio
        return denom * intersection >= num * union

    def spare_probes(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many probes a set can skip and still find every smaller matching set.

        Each segment has two probes: one finds exact matches, and the other finds segments that
        differ by one shingle. Each missed probe raises the Hamming distance lower bound by one.
        """
        n_segments = self._segments(np.searchsorted(_BAND_UPPER_BOUNDS, sizes))
        return 2 * n_segments - (self._most_differences(2 * sizes) + 1)

    def rules_out(
        self, distance: Column, size: Column, max_match_size: Column
    ) -> Column:
        """Return whether the Hamming distance excludes all sets up to ``max_match_size``."""
        num, denom = self._ratio
        return distance * (denom + num) > (size + max_match_size) * (denom - num)

    def n_bands(self, size: Column) -> Column:
        """Return the number of bands for which a set of this size gets signatures."""
        num, denom = self._ratio
        bounds = F.lit(_BAND_UPPER_BOUNDS[:-1].tolist()).cast("array<long>")
        crossed = F.filter(
            bounds, lambda x: (x >= size) & ((x + 1) * num <= size * denom)
        )
        return F.size(crossed) + 1

    def sign(self, shingles: Ragged) -> Iterator[SegmentSignatures]:
        """Yield signatures of non-empty sets for their own band, then each eligible higher band."""
        num, denom = self._ratio
        sizes = shingles.sizes
        max_sizes = np.minimum(sizes * denom // num, _BAND_UPPER_BOUNDS[-1])
        bands, last_bands = np.searchsorted(_BAND_UPPER_BOUNDS, [sizes, max_sizes])
        while len(idx := np.flatnonzero((sizes > 0) & (bands <= last_bands))):
            size_limits = np.minimum(max_sizes[idx], _BAND_UPPER_BOUNDS[bands[idx]])
            hashes = shingles.values[concat_ranges(shingles.offsets[idx], sizes[idx])]
            yield SegmentSignatures(
                idx, size_limits, *self._cut(hashes, sizes[idx], bands[idx])
            )
            bands = bands + 1

    def _most_differences(self, combined_sizes: np.ndarray) -> np.ndarray:
        num, denom = self._ratio
        return combined_sizes * (denom - num) // (denom + num)

    def _segments(self, bands: np.ndarray) -> np.ndarray:
        max_distance = self._most_differences(2 * _BAND_UPPER_BOUNDS[bands])
        return (
            np.ceil(max_distance * (1 + _SPARE_SHARE)).astype(np.int64)
            + _SPARE_SEGMENTS
        )

    def _cut(self, hashes: np.ndarray, sizes: np.ndarray, bands: np.ndarray) -> tuple:
        """Compute segment signatures as hash sums, so deleting a shingle is one subtraction."""
        counts = self._segments(bands)
        # Segments are hash ranges, so each segment's hashes are contiguous in a sorted set.
        segment = (
            (hashes >> np.uint64(33)).astype(np.int64) * np.repeat(counts, sizes)
        ) >> 31
        indices = np.repeat(np.cumsum(counts) - counts, sizes) + segment
        lengths = np.bincount(indices, minlength=counts.sum())
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
        segment_sums = np.diff(prefix_sums[np.concatenate([[0], np.cumsum(lengths)])])
        signatures = segment_sums + mix64(concat_ranges(bands << 40, counts))
        deletions = (signatures[indices] - hashes).view(np.int64)
        return (
            Ragged.of_sizes(signatures.view(np.int64), counts),
            lengths > 0,
            deletions,
            indices,
        )
