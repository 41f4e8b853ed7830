"""A bidirectional LSTM in NumPy that scores every block of a page.

Pages are concatenated as packed sequences, without padding. Each time step processes all active
pages in both directions with a single batched matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_DIRECTIONS = np.arange(2)[:, None]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _iter_time_steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward block indices for each time step.

    Pages are sorted by descending length, so the active pages are always a prefix of the batch.
    """
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[order]
    lengths = lengths[order]
    starts = np.stack([ends - lengths, ends - 1])
    strides = np.array([[1], [-1]])
    for step, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        yield starts[:, :num_active] + step * strides


@dataclass
class BlockLabeller:
    """A dense layer, a bidirectional LSTM and a logistic output over both, with parameters in ``weights``."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, num_features: int, hidden_size: int, rng: np.random.Generator
    ) -> BlockLabeller:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape)

        weights = {
            "dense": init_weights(num_features, hidden_size),
            "dense_bias": np.zeros(hidden_size),
            "gates": init_weights(2, 2 * hidden_size, 4 * hidden_size),
            "gate_bias": np.tile(
                np.repeat([0.0, 1.0, 0.0, 0.0], hidden_size), (2, 1, 1)
            ),
            "output": init_weights(3, hidden_size, 1),
            "output_bias": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def embed(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.weights["dense"] + self.weights["dense_bias"])

    def _states(
        self, embeddings: np.ndarray, lengths: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Stack the forward states, backward states and embeddings. ``tape`` records activations for backprop."""
        hidden_size = embeddings.shape[1]
        states = np.stack([embeddings] * 3)
        hidden = cell = np.zeros((2, len(lengths), hidden_size), embeddings.dtype)
        for block_idx in _iter_time_steps(lengths):
            num_active = block_idx.shape[1]
            combined = np.concatenate(
                [embeddings[block_idx], hidden[:, :num_active]], axis=2
            )
            prev_cell = cell[:, :num_active]
            preact = combined @ self.weights["gates"] + self.weights["gate_bias"]
            gates = _sigmoid(preact[..., : 3 * hidden_size])
            candidate = np.tanh(preact[..., 3 * hidden_size :])
            in_gate = gates[..., :hidden_size]
            forget_gate = gates[..., hidden_size : 2 * hidden_size]
            out_gate = gates[..., 2 * hidden_size :]
            cell = forget_gate * prev_cell + in_gate * candidate
            cell_tanh = np.tanh(cell)
            states[_DIRECTIONS, block_idx] = hidden = out_gate * cell_tanh
            if tape is not None:
                tape.append(
                    (
                        block_idx,
                        combined,
                        prev_cell,
                        in_gate,
                        forget_gate,
                        out_gate,
                        candidate,
                        cell_tanh,
                    )
                )
        return states

    def _logits(self, states: np.ndarray) -> np.ndarray:
        return (states @ self.weights["output"]).sum(axis=(0, 2)) + self.weights[
            "output_bias"
        ]

    def is_content(self, embeddings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Predict a content mask from the block embeddings of concatenated pages with the given ``lengths``."""
        return self._logits(self._states(embeddings, lengths)) > 0

    def loss_and_gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Compute cross-entropy loss, weighting pages equally, and its gradients by backpropagation through time."""
        tape: list[tuple] = []
        embeddings = self.embed(features)
        states = self._states(embeddings, lengths, tape)
        logits = self._logits(states)
        hidden_size = embeddings.shape[1]
        sample_weights = (1 / len(lengths) / np.repeat(lengths, lengths)).astype(
            logits.dtype
        )
        d_logits = (sample_weights * (_sigmoid(logits) - labels))[:, None]

        gradients = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        d_states = d_logits * self.weights["output"].swapaxes(1, 2)
        d_inputs = np.zeros_like(states[:2])
        d_hidden_next, d_cell_next = np.zeros(
            (2, 2, len(lengths), hidden_size), embeddings.dtype
        )
        for (
            block_idx,
            combined,
            prev_cell,
            in_gate,
            forget_gate,
            out_gate,
            candidate,
            cell_tanh,
        ) in reversed(tape):
            num_active = block_idx.shape[1]
            d_hidden = d_hidden_next[:, :num_active] + d_states[_DIRECTIONS, block_idx]
            d_cell = d_cell_next[:, :num_active] + d_hidden * out_gate * (
                1 - cell_tanh**2
            )
            d_gates = [
                d_cell * candidate * in_gate * (1 - in_gate),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_hidden * cell_tanh * out_gate * (1 - out_gate),
                d_cell * in_gate * (1 - candidate**2),
            ]
            d_preact = np.concatenate(d_gates, axis=2)
            gradients["gates"] += combined.swapaxes(1, 2) @ d_preact
            gradients["gate_bias"] += d_preact.sum(axis=1, keepdims=True)
            d_combined = d_preact @ self.weights["gates"].swapaxes(1, 2)
            d_inputs[_DIRECTIONS, block_idx] = d_combined[..., :hidden_size]
            d_hidden_next[:, :num_active], d_cell_next[:, :num_active] = (
                d_combined[..., hidden_size:],
                d_cell * forget_gate,
            )

        d_dense = (d_inputs.sum(axis=0) + d_states[2]) * (1 - embeddings**2)
        gradients["dense"], gradients["dense_bias"] = features.T @ d_dense, d_dense.sum(
            axis=0
        )
        gradients["output"], gradients["output_bias"] = states.swapaxes(
            1, 2
        ) @ d_logits, d_logits.sum(axis=0)
        return (
            float(sample_weights @ (np.logaddexp(0, logits) - labels * logits)),
            gradients,
        )

    def fit(
        self,
        pages: Sequence[tuple[np.ndarray, np.ndarray]],
        rng: np.random.Generator,
        num_steps: int = 600,
        batch_size: int = 32,
        lr: float = 0.01,
        weight_decay: float = 0.1,
    ) -> None:
        """Train on per-page (features, labels) pairs using AdamW, decaying the learning rate linearly to zero."""
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step in range(1, num_steps + 1):
            features, labels = zip(
                *[
                    pages[page_idx]
                    for page_idx in rng.integers(len(pages), size=batch_size)
                ]
            )
            lengths = np.array([len(page_labels) for page_labels in labels])
            _, gradients = self.loss_and_gradients(
                np.concatenate(features, dtype=np.float32),
                lengths,
                np.concatenate(labels),
            )
            for name, gradient in gradients.items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8)
                )
                self.weights[name] -= (
                    lr
                    * (1 - step / num_steps)
                    * (update + weight_decay * self.weights[name])
                )
