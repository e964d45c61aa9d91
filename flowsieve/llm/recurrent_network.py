"""A bidirectional GRU (Cho et al., 2014) with attention pooling that outputs one logit per window.

Arrays have shape (step, feature, window), so every operation is vectorized across windows.
The forward and backward directions are stacked on a separate axis and computed together.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def initial_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights, stacked in the order: reset gate, update gate, candidate state."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * n_hidden, n_inputs),
        "recurrent": sample_normal(2, 3 * n_hidden, n_hidden) / 2,
        "gate_bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention": np.zeros(2 * n_hidden, np.float32),
        "output": sample_normal(2 * n_hidden),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.tanh(values * 0.5) * 0.5 + 0.5


class ForwardPass:
    """Compute `logits` for a batch of windows. `word_mask` (step, window) is False for padding."""

    def __init__(self, weights: Weights, inputs: np.ndarray, word_mask: np.ndarray):
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        n_steps, _, n_windows = inputs.shape
        self._size = weights["recurrent"].shape[-1]
        self._states = np.zeros((n_steps + 1, 2, self._size, n_windows), inputs.dtype)
        for step in range(n_steps):
            _, update, candidate, _ = self._gates(step)
            self._states[step + 1] = candidate + update * (
                self._states[step] - candidate
            )

        self._outputs = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        attn_scores = np.where(word_mask, weights["attention"] @ self._outputs, -np.inf)
        self._attention = np.exp(attn_scores - attn_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._votes = weights["output"] @ self._outputs
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate `d_logits` and return the loss gradients for the weights and inputs."""
        weights = self._weights
        d_step_logits = self._attention * d_logits
        d_attn_scores = d_step_logits * (self._votes - self._pooled)
        d_outputs = weights["output"][:, None] * d_step_logits[:, None]
        d_outputs += weights["attention"][:, None] * d_attn_scores[:, None]
        d_states = np.stack(
            [d_outputs[:, : self._size], d_outputs[::-1, self._size :]], axis=1
        )

        d_x_proj, d_h_proj, d_state = [], [], 0
        for step in reversed(range(len(d_states))):
            reset, update, candidate, h_proj = self._gates(step)
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = (
                d_state * (self._states[step] - candidate) * update * (1 - update)
            )
            d_reset = d_candidate * h_proj * reset * (1 - reset)
            d_x_proj.append(np.concatenate([d_reset, d_update, d_candidate], axis=1))
            d_h_proj.append(
                np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            )
            d_state = d_state * update + weights["recurrent"].mT @ d_h_proj[-1]
        d_x_proj = np.stack(d_x_proj[::-1])
        d_h_proj = np.stack(d_h_proj[::-1])

        d_weights = {
            "input": (d_x_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": (d_h_proj @ self._states[:-1].mT).sum(axis=0),
            "gate_bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tfw,tw->f", self._outputs, d_attn_scores),
            "output": np.einsum("tfw,tw->f", self._outputs, d_step_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = weights["input"].mT @ d_x_proj
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]

    def _gates(self, step: int) -> tuple[np.ndarray, ...]:
        """Return a step's reset gate, update gate, candidate state and its recurrent projection."""
        size, weights = self._size, self._weights
        x_proj = weights["input"] @ self._inputs[step] + weights["gate_bias"]
        h_proj = weights["recurrent"] @ self._states[step]
        gates = sigmoid(x_proj[:, : 2 * size] + h_proj[:, : 2 * size])
        reset = gates[:, :size]
        update = gates[:, size:]
        h_proj = h_proj[:, 2 * size :]
        return reset, update, np.tanh(x_proj[:, 2 * size :] + reset * h_proj), h_proj
