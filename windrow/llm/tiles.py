"""Verify a bounded tile of candidate sets exactly, returning aggregates instead of pairs."""

import numpy as np
import pyarrow as pa

from windrow.llm.ragged import Ragged
from windrow.llm.segments import Similarity
from windrow.llm.shingles import factorize_shingles

VERIFIED_SCHEMA = "set_id long, root long, links long"

_COLUMN_BATCH_SIZE = 4096


def verify_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Compare each ``probing`` set with each smaller ``listed`` set by exact Jaccard similarity.

    Return each matched ``set_id`` with the minimum id of its connected component in the tile and
    the total ``copies`` of its direct matches. Ties in set size are broken by id.
    """
    tile = tile.sort_by("set_id")
    ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    probes, indexed = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("probing", "listed")
    )
    sets = factorize_shingles(tile["text"].combine_chunks(), similarity.shingle_words)

    intersection = _intersection_sizes(sets, probes, indexed)
    union = sets.sizes[probes, None] + sets.sizes[indexed] - intersection
    rank = sets.sizes * len(ids) + np.arange(len(ids))
    is_larger = rank[probes, None] > rank[indexed]
    rows, columns = np.nonzero(is_larger & similarity.is_met(intersection, union))
    src = np.concatenate([probes[rows], indexed[columns]])
    dst = np.concatenate([indexed[columns], probes[rows]])

    links = np.zeros(len(ids), np.int64)
    np.add.at(links, src, copies[dst])
    matched = np.flatnonzero(links)
    roots = _find_component_roots(len(ids), src, dst)
    return pa.table(
        {"set_id": ids[matched], "root": ids[roots[matched]], "links": links[matched]}
    )


def _intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of shared shingles."""
    is_shared = np.bincount(sets.values) > 1
    shared = sets.where(is_shared[sets.values])
    rows = shared.owners
    columns = (np.cumsum(is_shared) - 1)[shared.values]
    n_columns = np.count_nonzero(is_shared)
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with its component's minimum id. Edges must be given in both directions."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
