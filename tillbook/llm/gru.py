"""A bidirectional GRU with attention pooling, and its gradients.

The batch of windows is the last array axis, which keeps numpy's inner loops long. The two
directions are stacked on an axis of length two; the second processes each window in reverse.
"""

from typing import NamedTuple, Self

import numpy as np


class Weights(NamedTuple):
    """Model parameters. The first three stack the reset gate, update gate and candidate rows."""

    input: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> Self:
        """Initialise small random weights for the given input and hidden state sizes."""

        def sample_normal(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        return cls(
            sample_normal(2, 3 * hidden_size, input_size),
            sample_normal(2, 3 * hidden_size, hidden_size) / 2,
            np.zeros((2, 3 * hidden_size, 1), np.float32),
            sample_normal(2 * hidden_size),
            sample_normal(2 * hidden_size),
            np.zeros(1, np.float32),
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """A forward pass over `inputs` (step, window, feature). `logits` has one value per window."""

    def __init__(self, weights: Weights, inputs: np.ndarray):
        n_steps, n_windows, _ = inputs.shape
        hidden_size = weights.recurrent.shape[2]
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._states = np.zeros((n_steps + 1, 2, hidden_size, n_windows), inputs.dtype)
        self._gates = []
        for step, step_input in enumerate(self._inputs):
            state = self._states[step]
            input_proj = weights.input @ step_input.mT + weights.gate_bias
            hidden_proj = weights.recurrent @ state
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            candidate_proj = hidden_proj[:, -hidden_size:]
            candidate = np.tanh(input_proj[:, -hidden_size:] + reset * candidate_proj)
            self._states[step + 1] = candidate + update * (state - candidate)
            self._gates.append((reset, update, candidate_proj, candidate))

        self._outputs = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        scores = weights.attention @ self._outputs
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = np.einsum("tw,thw->hw", self._attention, self._outputs)
        self.logits = weights.output @ self._pooled + weights.output_bias

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient `d_logits` and return the weight and input gradients."""
        weights = self._weights
        d_pooled = weights.output[:, None] * d_logits
        d_attention = np.einsum("hw,thw->tw", d_pooled, self._outputs)
        d_scores = self._attention * (
            d_attention - (self._attention * d_attention).sum(axis=0)
        )
        d_outputs = self._attention[:, None] * d_pooled
        d_outputs += d_scores[:, None] * weights.attention[:, None]
        d_forwards, d_backwards = np.split(d_outputs, 2, axis=1)
        d_states = np.stack([d_forwards, d_backwards[::-1]], axis=1)

        d_input_proj, d_hidden_proj, d_state = [], [], 0
        for step in reversed(range(len(self._gates))):
            reset, update, candidate_proj, candidate = self._gates[step]
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = (
                d_state * (self._states[step] - candidate) * update * (1 - update)
            )
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_reset, d_update, d_candidate], axis=1)
            )
            d_hidden_proj.append(
                np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            )
            d_state = d_state * update + weights.recurrent.mT @ d_hidden_proj[-1]
        d_input_proj = np.stack(d_input_proj[::-1])
        d_hidden_proj = np.stack(d_hidden_proj[::-1])

        d_weights = Weights(
            (d_input_proj @ self._inputs).sum(axis=0),
            (d_hidden_proj @ self._states[:-1].mT).sum(axis=0),
            d_input_proj.sum(axis=(0, 3))[:, :, None],
            np.einsum("tw,thw->h", d_scores, self._outputs),
            self._pooled @ d_logits,
            d_logits.sum(keepdims=True),
        )
        d_inputs = d_input_proj.mT @ weights.input
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), with the paper's default decay rates."""

    def __init__(self, weights: Weights, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]

    def step(self, gradients: Weights) -> None:
        """Apply one optimisation step, updating the weights in place."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            self._weights, gradients, self._moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
