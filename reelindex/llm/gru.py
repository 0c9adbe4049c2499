"""A GRU language model in NumPy (Cho et al. 2014) with a class-factored softmax (Goodman 2001).

A symbol's probability is P(class) * P(symbol | class). Symbol ids are assigned by descending frequency
and classes are contiguous id ranges, so frequent symbols fall into small classes. ``END`` terminates
every document and, as an input, resets the hidden state for the next one.

Arrays store tokens along the last axis, where NumPy is fastest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from reelindex.llm.adam import Adam

END = 0

_TOKENS_PER_WINDOW = 4096
_MAX_GRADIENT_NORM = 1.0


class LayerViews(NamedTuple):
    """Per-layer views into a flat weight or gradient vector. Gate rows are ordered update, reset, candidate."""

    embeddings: np.ndarray
    input_gates: np.ndarray
    state_gates: np.ndarray
    gate_biases: np.ndarray
    classes: np.ndarray
    class_biases: np.ndarray
    symbols: np.ndarray
    symbol_biases: np.ndarray


class _ForwardCache(NamedTuple):
    """Forward-pass activations of one window, saved for the backward pass. Each has shape (steps, features, batch)."""

    embedded: np.ndarray
    previous: np.ndarray
    from_state: np.ndarray
    gates: np.ndarray
    states: np.ndarray


class Gru:
    """A GRU network, defined by its dimensions and a flat weight vector."""

    def __init__(
        self, class_bounds: np.ndarray, hidden: int, weights: np.ndarray | None = None
    ) -> None:
        self.class_bounds = class_bounds
        self.hidden = hidden
        self.class_of = np.repeat(
            np.arange(len(class_bounds) - 1, dtype=np.uint16), np.diff(class_bounds)
        )
        self.weights = (
            np.zeros(sum(map(math.prod, self._shapes())), np.float32)
            if weights is None
            else weights
        )

    @classmethod
    def untrained(cls, frequencies: np.ndarray, hidden: int, classes: int) -> Gru:
        """Initialize a network that approximates the unigram distribution of the given positive frequencies."""
        cumulative_mass = np.cumsum(np.sqrt(frequencies))
        split_points = (
            np.searchsorted(
                cumulative_mass, np.linspace(0, cumulative_mass[-1], classes + 1)[1:-1]
            )
            + 1
        )
        network = cls(np.unique([0, *split_points, len(frequencies)]), hidden)
        layers = network.layers_of(network.weights)
        rng = np.random.default_rng(0)
        for matrix in (layers.embeddings, layers.input_gates, layers.state_gates):
            matrix[:] = rng.normal(0, 0.5 / math.sqrt(hidden), matrix.shape)
        # Initialize the update gate biases for memory timescales from a few tokens to about a hundred.
        layers.gate_biases[:hidden, 0] = np.linspace(0, 4.5, hidden)
        layers.class_biases[:, 0] = np.log(
            np.bincount(network.class_of, frequencies) / frequencies.sum()
        )
        layers.symbol_biases[:, 0] = np.log(frequencies / frequencies.sum())
        return network

    def with_weights(self, weights: np.ndarray) -> Gru:
        """Return a network with the same architecture and the given weights."""
        return Gru(self.class_bounds, self.hidden, weights)

    def layers_of(self, vector: np.ndarray) -> LayerViews:
        """Split a vector with the same layout as the weights into per-layer views."""
        shapes = self._shapes()
        parts = np.split(vector, np.cumsum([math.prod(shape) for shape in shapes])[:-1])
        return LayerViews(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each concatenated, ``END``-terminated document in ``symbols``.

        Documents are processed as one batch, a window at a time. Each keeps its hidden state until it ends.
        """
        layers = self.layers_of(self.weights)
        inputs = np.append(END, symbols[:-1]).astype(symbols.dtype)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths, totals = (
            (np.cumsum(lengths) - lengths)[order],
            lengths[order],
            np.zeros(len(lengths)),
        )
        state = np.zeros((self.hidden, len(lengths)), self.weights.dtype)
        offset = 0
        while num_active := np.count_nonzero(lengths > offset):
            steps = np.arange(
                offset,
                min(offset + max(1, _TOKENS_PER_WINDOW // num_active), lengths[0]),
            )[:, None]
            positions = np.minimum(starts[:num_active] + steps, len(symbols) - 1)
            states = self._unroll(
                layers, inputs[positions], state[:, :num_active]
            ).states
            log_probs = self._predict(layers, states, symbols[positions])
            totals[order[:num_active]] += (
                log_probs * (steps < lengths[:num_active])
            ).sum(axis=0, dtype=np.float64)
            state, offset = states[-1], offset + len(steps)
        return totals

    def trained(
        self,
        symbols: np.ndarray,
        batch_size: int,
        window: int,
        learning_rate: float,
        epochs: int = 1,
    ) -> Gru:
        """Return a copy trained on concatenated documents with truncated backpropagation through time and Adam.

        The symbols are split into ``batch_size`` contiguous sequences that are processed in parallel. The hidden
        state carries over between windows, but gradients don't. The learning rate decays linearly to zero.
        """
        network = self.with_weights(self.weights.copy())
        steps = math.ceil(len(symbols) / batch_size)
        # Pad the last sequence by wrapping around to the start.
        inputs, targets = (
            np.resize(stream, (batch_size, steps)).T.copy()
            for stream in (np.roll(symbols, 1), symbols)
        )
        optimizer = Adam(
            network.weights, learning_rate, epochs * math.ceil(steps / window)
        )
        for _ in range(epochs):
            state = np.zeros((self.hidden, batch_size), self.weights.dtype)
            for start in range(0, steps, window):
                window_slice = slice(start, start + window)
                _, grad, state = network.backpropagate(
                    inputs[window_slice], targets[window_slice], state
                )
                optimizer.step(
                    grad
                    / max(
                        batch_size * window,
                        float(np.linalg.norm(grad)) / _MAX_GRADIENT_NORM,
                    )
                )
        return network

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood, its gradient and the final hidden state for a (steps, batch) window."""
        grad = np.zeros_like(self.weights)
        size = self.hidden
        layers = self.layers_of(self.weights)
        layer_grads = self.layers_of(grad)
        cache = self._unroll(layers, inputs, state)
        loss, d_states = self._learn_outputs(layers, layer_grads, cache.states, targets)

        carry_mask = (inputs != END).astype(grad.dtype)
        d_gates = np.empty_like(cache.gates)
        d_state_proj = np.empty_like(cache.gates)
        d_next = 0
        for step in reversed(range(len(inputs))):
            update, reset, candidate = cache.gates[step].reshape(3, size, -1)
            d_update, d_reset, d_candidate = d_gates[step].reshape(3, size, -1)
            d_state = d_states[step] + d_next
            d_candidate_out = d_state * (1 - update)
            np.multiply(d_candidate_out, 1 - candidate * candidate, out=d_candidate)
            np.multiply(
                d_candidate_out * update, cache.previous[step] - candidate, out=d_update
            )
            d_candidate_proj = np.multiply(
                d_candidate, reset, out=d_state_proj[step, 2 * size :]
            )
            np.multiply(
                d_candidate_proj * (1 - reset),
                cache.from_state[step, 2 * size :],
                out=d_reset,
            )
            d_state_proj[step, : 2 * size] = d_gates[step, : 2 * size]
            d_next = (
                d_state * update + layers.state_gates.T @ d_state_proj[step]
            ) * carry_mask[step]

        layer_grads.state_gates[:] = (d_state_proj @ cache.previous.mT).sum(axis=0)
        layer_grads.input_gates[:] = (d_gates @ cache.embedded.mT).sum(axis=0)
        layer_grads.gate_biases[:, 0] = d_gates.sum(axis=0).sum(axis=1)
        flat_indices = inputs[..., None].astype(np.intp) * size + np.arange(size)
        np.add.at(
            layer_grads.embeddings.reshape(-1),
            flat_indices.ravel(),
            (d_gates.mT @ layers.input_gates).ravel(),
        )
        return loss, grad, cache.states[-1]

    def _shapes(self) -> list[tuple[int, int]]:
        size = self.hidden
        num_symbols = len(self.class_of)
        num_classes = len(self.class_bounds) - 1
        recurrent_shapes = [
            (num_symbols, size),
            (3 * size, size),
            (3 * size, size),
            (3 * size, 1),
        ]
        return [
            *recurrent_shapes,
            (num_classes, size),
            (num_classes, 1),
            (num_symbols, size),
            (num_symbols, 1),
        ]

    def _unroll(
        self, layers: LayerViews, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        size = self.hidden
        carry_mask = (inputs != END).astype(state.dtype)
        embedded = layers.embeddings.take(inputs, axis=0).mT
        gates = layers.input_gates @ embedded
        gates += layers.gate_biases
        state_projs, (prev_states, states) = np.empty_like(gates), np.empty(
            (2, *embedded.shape), gates.dtype
        )
        for step, (step_gates, state_proj) in enumerate(zip(gates, state_projs)):
            prev_state = np.multiply(state, carry_mask[step], out=prev_states[step])
            np.matmul(layers.state_gates, prev_state, out=state_proj)
            sigmoid_gates = step_gates[: 2 * size]
            candidate = step_gates[2 * size :]
            sigmoid_gates += state_proj[: 2 * size]
            _scaled_sigmoid_inplace(sigmoid_gates, slope=1, height=1)
            candidate += sigmoid_gates[size:] * state_proj[2 * size :]
            _scaled_sigmoid_inplace(candidate, slope=2, height=2)
            candidate -= 1
            state = np.add(
                candidate,
                sigmoid_gates[:size] * (prev_state - candidate),
                out=states[step],
            )
        return _ForwardCache(embedded, prev_states, state_projs, gates, states)

    def _predict(
        self, layers: LayerViews, states: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target."""
        order, features = self._by_class(states, targets)
        sorted_log_probs, log_probs = np.zeros((2, len(order)), states.dtype)
        for group in self._choices(targets.ravel()[order]):
            weights, biases = group.part_of(layers)
            sorted_log_probs[group.tokens] += _softmax(
                weights @ features[group.tokens].T, biases, group.answers
            )[0]
        log_probs[order] = sorted_log_probs
        return log_probs.reshape(targets.shape)

    def _learn_outputs(
        self,
        layers: LayerViews,
        layer_grads: LayerViews,
        states: np.ndarray,
        targets: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        """Write the output layer gradients to ``layer_grads``. Return the loss and its gradient w.r.t. ``states``."""
        order, features = self._by_class(states, targets)
        loss, d_features = 0.0, np.zeros_like(features)
        for group in self._choices(targets.ravel()[order]):
            (weights, biases), (d_weights, d_biases) = group.part_of(
                layers
            ), group.part_of(layer_grads)
            log_probs, d_logits = _softmax(
                weights @ features[group.tokens].T, biases, group.answers
            )
            d_logits[group.answers, np.arange(len(log_probs))] -= 1
            d_weights[:], d_biases[:, 0] = d_logits @ features[
                group.tokens
            ], d_logits.sum(axis=1)
            d_features[group.tokens] += d_logits.T @ weights
            loss -= log_probs.sum()
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return (
            loss,
            d_features.take(inverse_order, axis=0).reshape(*targets.shape, -1).mT,
        )

    def _by_class(
        self, states: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort tokens by target class, and the hidden states as rows in that order."""
        order = np.argsort(self.class_of[targets.ravel()], kind="stable")
        return order, states.mT.reshape(-1, self.hidden).take(order, axis=0)

    def _choices(self, targets: np.ndarray) -> Iterator[_SoftmaxGroup]:
        """Yield the class-level softmax group, then the within-class groups. Targets must be sorted by class."""
        classes = self.class_of[targets]
        yield _SoftmaxGroup(slice(None), None, classes)
        offsets = np.searchsorted(classes, np.arange(len(self.class_bounds))).tolist()
        for (start, end), (low, high) in zip(
            pairwise(offsets), pairwise(self.class_bounds.tolist())
        ):
            if end > start and high - low > 1:
                yield _SoftmaxGroup(
                    slice(start, end), slice(low, high), targets[start:end] - low
                )


class _SoftmaxGroup(NamedTuple):
    """A softmax for a slice of ``tokens``, over the symbol range ``among``, or over the classes if that is None."""

    tokens: slice
    among: slice | None
    answers: np.ndarray

    def part_of(self, layers: LayerViews) -> tuple[np.ndarray, np.ndarray]:
        if self.among is None:
            return layers.classes, layers.class_biases
        return layers.symbols[self.among], layers.symbol_biases[self.among]


def _scaled_sigmoid_inplace(values: np.ndarray, slope: int, height: int) -> None:
    """Compute ``height / (1 + exp(-slope * x))`` in place. With both set to 2, this is a faster tanh(x) + 1."""
    values *= -slope
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    np.divide(height, values, out=values)


def _softmax(
    logits: np.ndarray, biases: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-probability of each column's target, and all probabilities, which overwrite ``logits``."""
    logits += biases
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    logits /= exp_sums
    return target_logits - np.log(exp_sums), logits
