"""Pairwise moments of the series in a tile, mergeable across time periods.

See Chan, Golub and LeVeque, "Algorithms for Computing the Sample Variance" (1983).
"""

from typing import NamedTuple

import numpy as np

from windrow.functions.numbers import FLATNESS_TOLERANCE

# A variance below this fraction of the mean square is recomputed due to catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6


class PairMoments(NamedTuple):
    """Pairwise moment matrices. Entry ``[a, b]`` covers the timestamps present in both series:
    the count, the mean and sum of squared deviations of ``a``, and the co-moment of the pair.
    """

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "PairMoments":
        """Compute moments from an array of shape (series, time), with NaN for missing values."""
        is_present = ~np.isnan(values)
        mask = is_present.astype(float)
        values = np.where(is_present, values, 0)
        row_means, centred = _centre_rows(values, mask)
        n = mask @ mask.T
        sums = centred @ mask.T
        raw_squares = centred**2 @ mask.T
        offset = sums / np.maximum(n, 1)
        mean = row_means[:, None] + offset
        squares = raw_squares - sums * offset
        products = centred @ centred.T - sums * offset.T

        needs_recompute = squares < _CANCELLATION_TOLERANCE * raw_squares
        for a in np.flatnonzero(needs_recompute.any(axis=1)):
            b = np.flatnonzero(needs_recompute[a])
            pair_mask = mask[a] * mask[b]
            mean[a, b], centred_a = _centre_rows(values[a], pair_mask)
            mean[b, a], centred_b = _centre_rows(values[b], pair_mask)
            squares[a, b], squares[b, a] = (centred_a**2).sum(axis=1), (
                centred_b**2
            ).sum(axis=1)
            products[a, b] = products[b, a] = (centred_a * centred_b).sum(axis=1)
        return cls(n, mean, squares, products)

    def then(self, other: "PairMoments") -> "PairMoments":
        """Merge with a later period. ``other`` must start with the same series and may add more."""
        n, mean, squares, products = (
            np.pad(arr, (0, len(other.n) - len(arr))) for arr in self
        )
        weight = other.n / np.maximum(n + other.n, 1)
        delta = other.mean - mean
        return PairMoments(
            n + other.n,
            mean + weight * delta,
            squares + other.squares + n * weight * delta * delta,
            products + other.products + n * weight * delta * delta.T,
        )

    def correlations(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN where either series is near-constant."""
        n = np.maximum(self.n, 1)
        sd = np.sqrt(self.squares / n)
        sd[sd < FLATNESS_TOLERANCE] = np.nan
        return np.clip(self.products / n / (sd * sd.T), -1, 1)


def _centre_rows(values: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row means and deviations where ``mask`` is set. Deviations are zero elsewhere."""
    mean = (values * mask).sum(axis=1) / np.maximum(mask.sum(axis=1), 1)
    return mean, (values - mean[:, None]) * mask
