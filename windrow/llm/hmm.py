"""Batched Viterbi decoding for hidden Markov models."""

import numpy as np


def viterbi(
    start: np.ndarray, transition: np.ndarray, emission: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each step's state on the most likely path. Ties go to the lower state index.

    Inputs are log probabilities: ``start[state]``, ``transition[state, next_state]`` and
    ``emission[step, state]``. Sequence ``i`` spans steps ``offsets[i]:offsets[i + 1]``. Decoding is
    vectorized across sequences, so the longest sequence determines the number of iterations.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    start_offsets = offsets[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )

    scores = emission.copy()
    backpointers = np.zeros(emission.shape, np.int16)
    scores[offsets[:-1][lengths > 0]] += start
    for step in range(1, len(active_counts)):
        indices = start_offsets[: active_counts[step]] + step
        path_scores = scores[indices - 1, :, None] + transition
        backpointers[indices] = path_scores.argmax(axis=1)
        scores[indices] += path_scores.max(axis=1)

    states = scores.argmax(axis=1)
    for step in reversed(range(1, len(active_counts))):
        indices = start_offsets[: active_counts[step]] + step
        states[indices - 1] = backpointers[indices, states[indices]]
    return states
