"""A one-layer causal self-attention network in NumPy: forward pass, gradients and Adam.

It reads windows of token embeddings and predicts, at each position, the class of the next token.
With one head the key projection folds into the query projection, so the inputs are the keys.
Token order is encoded as a learned attention bias for each pair of positions.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from windrow.llm.ragged import concat_ranges

# Attention scores are clipped to this magnitude so that exp() stays within the float32 range.
_MAX_SCORE = 30.0

# Up to this magnitude, exp(logit) * exp(bias) fits in float32 without subtracting the max logit.
_SAFE_LOGIT = 50.0


class LayerViews(NamedTuple):
    """Per-layer views into a flat weight or gradient vector."""

    embedding: np.ndarray
    position: np.ndarray
    query: np.ndarray
    value: np.ndarray
    output: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True)
class Architecture:
    """The network's dimensions. The defaults are small enough to train on every token on CPUs."""

    context: int = 16
    overlap: int = 4
    width: int = 16
    classes: int = 32
    embeddings: int = 2048

    def __post_init__(self):
        if not (
            0 <= self.overlap < self.context and 3 <= self.classes < self.embeddings
        ):
            raise ValueError("need overlap < context and 3 <= classes < embeddings")
        if self.width % 2:
            raise ValueError("width must be even")

    @property
    def shapes(self) -> list[tuple[int, int]]:
        """The shape of each layer, in ``LayerViews`` field order."""
        return [
            (self.embeddings, self.width),
            (self.context, self.context),
            (self.width, self.width),
            (self.width, self.width),
            (self.classes, self.width),
            (self.classes, 1),
        ]

    def layers(self, flat_vector: np.ndarray) -> LayerViews:
        """Split a flat vector into per-layer views without copying."""
        parts = np.split(
            flat_vector, np.cumsum([math.prod(shape) for shape in self.shapes[:-1]])
        )
        return LayerViews(
            *(part.reshape(shape) for part, shape in zip(parts, self.shapes))
        )

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return small random weights, with attention biased towards the nearest earlier tokens."""
        size = sum(map(math.prod, self.shapes))
        weights = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        positions = np.arange(self.context)
        self.layers(weights).position[:] = -0.5 * np.abs(
            positions[:, None] - positions - 1
        )
        return weights


class Windows(NamedTuple):
    """Sliding windows over concatenated sequences. Window ``i`` begins at ``start[i]`` and scores
    its positions from ``first[i]`` up to the sequence end ``end[i]``; earlier ones are context.
    """

    start: np.ndarray
    first: np.ndarray
    end: np.ndarray

    @classmethod
    def over(cls, offsets: np.ndarray, context: int, overlap: int) -> "Windows":
        """Build windows that score each position exactly once."""
        stride = context - overlap
        counts = np.maximum(1, -((overlap - np.diff(offsets)) // stride))
        window_index = concat_ranges(np.zeros_like(counts), counts)
        start = np.repeat(offsets[:-1], counts) + stride * window_index
        return cls(
            start, start + overlap * (window_index > 0), np.repeat(offsets[1:], counts)
        )

    def batch(
        self, indices: np.ndarray | slice, context: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in the selected windows and a mask of those to score."""
        start, first, end = (bound[indices, None] for bound in self)
        positions = start + np.arange(context)
        return np.minimum(positions, end - 1), (positions >= first) & (positions < end)


class _ForwardPass(NamedTuple):
    inputs: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray


class _Softmax(NamedTuple):
    """Class ``c`` has the probability ``prior[c] * odds[c, i] / totals[i]`` at position ``i``.

    Storing the three factors separately avoids most passes over a batch's largest array.
    """

    prior: np.ndarray
    odds: np.ndarray
    totals: np.ndarray


class Network:
    """Scores and trains on its own copy of the weights. Batches have shape (windows, positions)."""

    def __init__(self, architecture: Architecture, weights: np.ndarray):
        self.weights = weights.astype(np.float32)
        self._gradient, self._sum, self._squares = (
            np.zeros_like(self.weights) for _ in range(3)
        )
        self._layers = architecture.layers(self.weights)
        self._gradients = architecture.layers(self._gradient)
        # Multiplying by ones gives each entry its row's sum, far faster than summing short rows.
        self._ones = np.ones((architecture.context,) * 2, np.float32)
        self._causal = np.tril(self._ones)
        self._steps = 0

    def log10_probabilities(
        self, tokens: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each target class, given ``tokens`` up to its position.

        ``targets`` may cover only the last positions of the windows; the others are then context.
        """
        hidden = self._forward(tokens, tokens.shape[1] - targets.shape[1]).hidden
        prior, odds, totals = self._softmax(hidden)
        probs = (
            prior.take(targets.ravel())
            * odds.take(_flat_class_indices(targets))
            / totals
        )
        return np.log10(np.maximum(probs, 1e-30)).reshape(targets.shape)

    def gradient(
        self, tokens: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy over positions where ``mask`` is true."""
        layers, grads = self._layers, self._gradients
        inputs, keys, queries, attention, mixed, hidden = self._forward(tokens)
        prior, d_logits, totals = self._softmax(hidden)
        loss_weights = mask.ravel() / np.float32(np.count_nonzero(mask))
        # These are the gradients of the logits, each divided by its class's prior.
        d_logits *= loss_weights / totals
        d_logits.ravel()[_flat_class_indices(targets)] -= loss_weights / prior.take(
            targets.ravel()
        )
        grads.output[:] = prior[:, None] * (d_logits @ _rows(hidden))
        grads.bias[:, 0] = prior * (d_logits @ np.ones_like(totals))

        d_inputs = (d_logits.T @ (prior[:, None] * layers.output)).reshape(inputs.shape)
        d_inputs *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        grads.value[:] = _rows(mixed).T @ _rows(d_inputs)
        # From here on, reuse arrays that are no longer needed as output buffers for cache locality.
        d_mixed = _project(d_inputs, layers.value.T.copy(), out=mixed)
        d_inputs += np.matmul(attention.mT, d_mixed, out=hidden)
        d_scores = d_mixed @ keys
        d_scores *= attention
        attention *= _project(d_scores, self._ones)
        d_scores -= attention
        grads.position[:] = d_scores.sum(axis=0)
        d_inputs += np.matmul(d_scores.mT, queries, out=hidden)
        d_queries = np.matmul(d_scores, inputs, out=queries)
        grads.query[:] = _rows(inputs).T @ _rows(d_queries)
        d_inputs += _project(d_queries, layers.query.T.copy(), out=hidden)
        _scatter_add_rows(grads.embedding, tokens.ravel(), _rows(d_inputs))
        return self._gradient

    def learn(
        self, tokens: np.ndarray, targets: np.ndarray, mask: np.ndarray, lr: float
    ):
        """Run one Adam step. Both moments are stored as exponentially decayed sums."""
        update = self.gradient(tokens, targets, mask)
        self._steps += 1
        # A small epsilon keeps the moments of unused embeddings out of the slow subnormal range.
        update += 1e-15
        self._sum *= 0.9
        self._sum += update
        self._squares *= 0.99
        self._squares += np.square(update, out=update)
        np.sqrt(self._squares, out=update)
        update += 1e-7
        np.divide(self._sum, update, out=update)
        update *= lr * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        self.weights -= update

    def _forward(self, tokens: np.ndarray, first: int = 0) -> _ForwardPass:
        """Run the forward pass for the positions from ``first`` onwards."""
        layers = self._layers
        inputs = layers.embedding.take(tokens, axis=0)
        query_inputs = np.ascontiguousarray(inputs[:, first:])
        # Small matmuls are much slower when the right operand is a transposed view, so copy it.
        keys = inputs.mT.copy()
        queries = _project(query_inputs, layers.query)
        attention = queries @ keys
        np.exp(attention.clip(-_MAX_SCORE, _MAX_SCORE, out=attention), out=attention)
        attention *= (
            self._causal * np.exp(layers.position.clip(-_MAX_SCORE, _MAX_SCORE))
        )[first:]
        attention /= _project(attention, self._ones)
        mixed = attention @ inputs
        hidden = _project(mixed, layers.value)
        hidden += query_inputs
        return _ForwardPass(
            inputs, keys, queries, attention, mixed, np.tanh(hidden, out=hidden)
        )

    def _softmax(self, hidden: np.ndarray) -> _Softmax:
        layers = self._layers
        logits = layers.output @ _rows(hidden).T
        # Hidden states lie between -1 and 1, so the weights alone bound the logits.
        if np.abs(layers.output).sum(axis=1).max() > _SAFE_LOGIT:
            logits -= logits.max(axis=0)
        prior = np.exp(layers.bias[:, 0].clip(-_MAX_SCORE, _MAX_SCORE))
        odds = np.exp(logits, out=logits)
        return _Softmax(prior, odds, prior @ odds)


def _flat_class_indices(targets: np.ndarray) -> np.ndarray:
    """Return the index of each target class in a flattened (classes, positions) array."""
    return targets.ravel().astype(np.intp) * targets.size + np.arange(targets.size)


def _rows(batch: np.ndarray) -> np.ndarray:
    return batch.reshape(-1, batch.shape[-1])


def _scatter_add_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Zero ``table``, then scatter-add ``rows`` into it at ``indices``.

    ``np.add.at`` is only fast in one dimension; a complex view handles two columns per call.
    """
    table[:] = 0
    for sums, updates in zip(table.view(np.complex64).T, rows.view(np.complex64).T):
        np.add.at(sums, indices, updates)


def _project(
    batch: np.ndarray, matrix: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Multiply ``batch`` by a square ``matrix`` in a single matmul instead of one per window."""
    out = np.empty_like(batch) if out is None else out
    np.matmul(_rows(batch), matrix, out=_rows(out))
    return out
