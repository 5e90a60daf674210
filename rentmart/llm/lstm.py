"""A bidirectional LSTM for binary sequence labelling, implemented in NumPy.

Sequences are concatenated in one matrix. Timestep t processes item t of every sequence that is long
enough, in both directions at once, so no padding or truncation is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from rentmart.llm.batches import sizes_to_offsets

_DIRECTIONS = np.array([[0], [1]])


@dataclass
class SequenceLabeller:
    """A dense layer feeding forward and backward LSTMs, with a linear output over all three."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, input_size: int, width: int, rng: np.random.Generator
    ) -> SequenceLabeller:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape)

        # Gate order: input, forget, output, candidate. A forget bias of 1 favours retaining state.
        weights = {
            "dense": init_weights(input_size, width),
            "dense_bias": np.zeros(width),
            "input": init_weights(2, width, 4 * width),
            "recurrent": init_weights(2, width, 4 * width) / 2,
            "gate_bias": np.tile(np.repeat([0, 1, 0, 0], width), (2, 1, 1)),
            "verdict": init_weights(3, width, 1),
            "verdict_bias": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def log_odds(self, features: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
        """Return the positive-class log-odds for each row of ``features``."""
        return self._forward(features, lengths)[0]

    def gradients(
        self, features: np.ndarray, lengths: Sequence[int], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
        w, cache = self.weights, []
        log_odds, activations = self._forward(features, lengths, cache)
        d_log_odds = ((_sigmoid(log_odds) - labels) / len(labels)).astype(
            activations.dtype
        )[:, None]
        d_activations = d_log_odds * w["verdict"].mT
        grads = {name: np.zeros_like(values) for name, values in w.items()}
        d_hidden, d_cell = np.zeros(
            (2, 2, len(lengths), activations.shape[2]), activations.dtype
        )
        d_dense = np.zeros_like(activations[:2])
        for rows, hidden, cell, gates, candidate, cell_tanh in reversed(cache):
            n_active = rows.shape[1]
            input_gate, forget_gate, output_gate = _split_gates(gates)
            d_out = d_hidden[:, :n_active] + d_activations[_DIRECTIONS, rows]
            d_new_cell = d_cell[:, :n_active] + d_out * output_gate * (1 - cell_tanh**2)
            d_gates = np.concatenate(
                [d_new_cell * candidate, d_new_cell * cell, d_out * cell_tanh], axis=2
            )
            d_candidate = d_new_cell * input_gate * (1 - candidate**2)
            d_preact = np.concatenate(
                [d_gates * gates * (1 - gates), d_candidate], axis=2
            )
            grads["input"] += activations[2, rows].mT @ d_preact
            grads["recurrent"] += hidden.mT @ d_preact
            grads["gate_bias"] += d_preact.sum(axis=1, keepdims=True)
            d_dense[_DIRECTIONS, rows] = d_preact @ w["input"].mT
            d_hidden[:, :n_active], d_cell[:, :n_active] = (
                d_preact @ w["recurrent"].mT,
                d_new_cell * forget_gate,
            )
        d_preact = (d_dense.sum(axis=0) + d_activations[2]) * (1 - activations[2] ** 2)
        grads |= {"dense": features.T @ d_preact, "dense_bias": d_preact.sum(axis=0)}
        return grads | {
            "verdict": activations.mT @ d_log_odds,
            "verdict_bias": d_log_odds.sum(axis=0),
        }

    def _forward(
        self, features: np.ndarray, lengths: Sequence[int], cache: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds and the activations of the forward, backward and dense layers."""
        w = self.weights
        dense = np.tanh(features @ w["dense"] + w["dense_bias"])
        width = dense.shape[1]
        activations = np.stack([dense] * 3)
        hidden, cell = np.zeros((2, 2, len(lengths), width), dense.dtype)
        for rows in _iter_timestep_indices(np.asarray(lengths, np.int64)):
            hidden = hidden[:, : rows.shape[1]]
            cell = cell[:, : rows.shape[1]]
            preact = dense[rows] @ w["input"] + hidden @ w["recurrent"] + w["gate_bias"]
            gates = _sigmoid(preact[..., :-width])
            candidate = np.tanh(preact[..., -width:])
            input_gate, forget_gate, output_gate = _split_gates(gates)
            new_cell = forget_gate * cell + input_gate * candidate
            cell_tanh = np.tanh(new_cell)
            if cache is not None:
                cache.append((rows, hidden, cell, gates, candidate, cell_tanh))
            hidden, cell = output_gate * cell_tanh, new_cell
            activations[_DIRECTIONS, rows] = hidden
        return (activations @ w["verdict"]).sum(axis=0)[:, 0] + w[
            "verdict_bias"
        ], activations


def train_labeller(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    updates: int,
    width: int = 24,
    batch_size: int = 24,
    learning_rate: float = 0.02,
) -> SequenceLabeller:
    """Train on (features, labels) sequences using Adam with linear learning rate decay."""
    rng = np.random.default_rng(0)
    model = SequenceLabeller.untrained(examples[0][0].shape[1], width, rng)
    first_moment, second_moment = (
        {name: 0.0 for name in model.weights} for _ in range(2)
    )
    for step in range(1, updates + 1):
        batch_indices = rng.integers(len(examples), size=batch_size)
        features, labels = zip(*(examples[i] for i in batch_indices))
        grads = model.gradients(
            np.vstack(features), list(map(len, labels)), np.concatenate(labels)
        )
        step_size = (
            learning_rate
            * (1 - step / (updates + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in grads.items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * grad**2
            model.weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return model


def _iter_timestep_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each timestep's forward and backward row indices, longest sequences first."""
    order = np.argsort(-lengths, kind="stable")
    starts = sizes_to_offsets(lengths)[order]
    lengths = lengths[order]
    endpoints = np.stack([starts, starts + lengths - 1])
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    for timestep, n_active in enumerate(active_counts):
        yield endpoints[:, :n_active] + timestep * (1 - 2 * _DIRECTIONS)


def _split_gates(gates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    width = gates.shape[2] // 3
    return gates[..., :width], gates[..., width:-width], gates[..., -width:]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
