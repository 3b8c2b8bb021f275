"""Piecewise linear approximation with the fewest segments, vectorised across runs in NumPy.

An *error bound* is the ``low`` to ``high`` interval a segment must pass through at a given time. A
bound flagged as ``corner`` is also a vertex: a reading on whose ``value`` a segment may start or end.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_MAX_CELLS_PER_BATCH = 1 << 20

# The bounds along one line segment are compressed into this many chunks of two bounds each.
_SEGMENTS_PER_LINE = 8


class ErrorBounds(NamedTuple):
    """Concatenated runs of time-ordered error bounds. Each run starts with a vertex."""

    time: np.ndarray
    value: np.ndarray
    low: np.ndarray
    high: np.ndarray
    corner: np.ndarray


def find_shortest_paths(bounds: ErrorBounds, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of a shortest path from each run's first vertex to its last, found by BFS."""
    vertices = np.flatnonzero(bounds.corner)
    targets = vertices[np.searchsorted(vertices, offsets[1:]) - 1]
    target_of = np.repeat(targets, np.diff(offsets))
    predecessors = np.full(len(target_of), -1)
    visited = np.zeros(len(target_of), bool)
    frontier = offsets[:-1]
    visited[frontier] = True
    while len(frontier := frontier[~visited[target_of[frontier]]]):
        # The segment to the next vertex is known to be feasible, regardless of the bounds between.
        neighbours = vertices[np.searchsorted(vertices, frontier, "right")]
        discovered = [_visit_nodes(frontier, neighbours, visited, predecessors)]
        discovered += [
            _visit_nodes(*segments, visited, predecessors)
            for segments in _feasible_segments(bounds, frontier, target_of)
        ]
        frontier = np.unique(np.concatenate(discovered))
        visited[frontier] = True

    on_path, nodes = np.zeros_like(visited), targets
    while len(nodes := nodes[nodes >= 0]):
        on_path[nodes] = True
        nodes = predecessors[nodes]
    return on_path


def merge_bounds(
    bounds: ErrorBounds, on_path: np.ndarray
) -> tuple[ErrorBounds, np.ndarray]:
    """Compress the bounds between consecutive path vertices into a few tighter bounds.

    Any segment that satisfies the tightened bounds also satisfies the originals. Returns the
    bounds, with ``corner`` set only for path vertices, and a mask of the bounds to keep.
    """
    low = bounds.low.copy()
    high = bounds.high.copy()
    keep_mask = np.ones_like(on_path)
    offsets = np.append(np.flatnonzero(on_path), len(on_path))
    for i in np.flatnonzero(np.diff(offsets) > 2 * _SEGMENTS_PER_LINE + 1):
        splits = np.linspace(
            offsets[i] + 1, offsets[i + 1], _SEGMENTS_PER_LINE + 1
        ).astype(int)
        for start, end in pairwise(splits):
            chunk = slice(start, end)
            times = bounds.time[chunk] - bounds.time[start]
            midpoints = (low[chunk] + high[chunk]) / 2
            times = times - times.mean()
            trend = times * (times @ midpoints) / (times @ times)
            low[chunk] = trend + (low[chunk] - trend).max()
            high[chunk] = trend + (high[chunk] - trend).min()
            keep_mask[start + 1 : end - 1] = False
    return ErrorBounds(bounds.time, bounds.value, low, high, on_path), keep_mask


def _visit_nodes(
    starts: np.ndarray, ends: np.ndarray, visited: np.ndarray, predecessors: np.ndarray
) -> np.ndarray:
    """Record the latest start as the predecessor of each unvisited end, and return those ends."""
    unvisited = ~visited[ends]
    np.maximum.at(predecessors, ends[unvisited], starts[unvisited])
    return np.unique(ends[unvisited])


def _feasible_segments(
    bounds: ErrorBounds, starts: np.ndarray, target_of: np.ndarray
) -> Iterator[tuple]:
    """Yield the starts and ends of all feasible segments, until each start's slope range is empty."""
    min_slope = np.full((len(starts), 1), -np.inf)
    max_slope = np.full((len(starts), 1), np.inf)
    n_scanned = 0
    while len(starts):
        batch_width = max(1, min(n_scanned + 8, _MAX_CELLS_PER_BATCH // len(starts)))
        origin = starts[:, None]
        ends = np.minimum(
            origin + n_scanned + 1 + np.arange(batch_width), target_of[origin]
        )
        dt = bounds.time[ends] - bounds.time[origin]
        origin_value = bounds.value[origin]
        lower = np.maximum(
            min_slope, np.maximum.accumulate((bounds.low[ends] - origin_value) / dt, 1)
        )
        upper = np.minimum(
            max_slope, np.minimum.accumulate((bounds.high[ends] - origin_value) / dt, 1)
        )
        slope = (bounds.value[ends] - origin_value) / dt
        rows, columns = np.nonzero(
            bounds.corner[ends] & (lower <= slope) & (slope <= upper)
        )
        yield starts[rows], ends[rows, columns]
        active = (lower[:, -1] <= upper[:, -1]) & (ends[:, -1] < target_of[starts])
        starts = starts[active]
        min_slope = lower[active, -1:]
        max_slope = upper[active, -1:]
        n_scanned += batch_width
