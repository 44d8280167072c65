"""A bidirectional GRU (Cho et al. 2014) with attention pooling (Yang et al. 2016), in NumPy.

Arrays are laid out as (step, direction, feature, sequence), so that one matrix multiplication processes both
directions for a whole batch of sequences.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def init_weights(
    n_inputs: int, n_hidden: int, n_attention: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights. Gate matrix rows are ordered as reset gate, update gate, candidate state."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * n_hidden, n_inputs),
        "state": sample_normal(2, 3 * n_hidden, n_hidden),
        "gate_bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "key": sample_normal(n_attention, 2 * n_hidden),
        "query": sample_normal(n_attention),
        "output": sample_normal(2 * n_hidden),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def run(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, Backward]:
    """Run the forward pass on ``inputs`` of shape (step, feature, sequence).

    Returns one logit per sequence and a backward function. That function takes the gradient of the loss with
    respect to the logits and returns its gradients with respect to the weights and inputs.
    """
    n_steps = len(inputs)
    n_hidden = weights["state"].shape[-1]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((n_steps + 1, 2, n_hidden, inputs.shape[-1]), inputs.dtype)
    gates = []
    for step in range(n_steps):
        x_proj = weights["input"] @ bidir_inputs[step] + weights["gate_bias"]
        h_proj = weights["state"] @ states[step]
        activations = sigmoid(x_proj[:, :-n_hidden] + h_proj[:, :-n_hidden])
        reset, update, recurrent_term = (
            activations[:, :n_hidden],
            activations[:, n_hidden:],
            h_proj[:, -n_hidden:],
        )
        candidate = np.tanh(x_proj[:, -n_hidden:] + reset * recurrent_term)
        np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
        gates.append((reset, update, recurrent_term, candidate))

    bidir_states = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    keys = np.tanh(weights["key"] @ bidir_states)
    scores = weights["query"] @ keys
    step_logits = weights["output"] @ bidir_states
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = (attention * d_logits)[:, None]
        d_scores = d_step_logits * (step_logits - pooled)[:, None]
        d_keys = weights["query"][:, None] * d_scores * (1 - keys**2)
        d_bidir_states = (
            weights["output"][:, None] * d_step_logits + weights["key"].T @ d_keys
        )
        d_states = np.stack(
            [d_bidir_states[:, :n_hidden], d_bidir_states[::-1, n_hidden:]], axis=1
        )

        d_x_proj, d_h_proj = np.empty(
            (2, n_steps, 2, 3 * n_hidden, len(d_logits)), inputs.dtype
        )
        d_state = 0
        for step in reversed(range(n_steps)):
            reset, update, recurrent_term, candidate = gates[step]
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_update = d_state * (states[step] - candidate) * update * (1 - update)
            np.concatenate([d_reset, d_update, d_candidate], axis=1, out=d_x_proj[step])
            np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1, out=d_h_proj[step]
            )
            d_state = d_state * update + weights["state"].mT @ d_h_proj[step]

        d_inputs = weights["input"].mT @ d_x_proj
        gradients = {
            "input": (d_x_proj @ bidir_inputs.mT).sum(axis=0),
            "state": (d_h_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_x_proj.sum(axis=0).sum(axis=-1, keepdims=True),
            "key": (d_keys @ bidir_states.mT).sum(axis=0),
            "query": (keys * d_scores).sum(axis=(0, 2)),
            "output": (bidir_states * d_step_logits).sum(axis=(0, 2)),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    return pooled + weights["output_bias"], backward


class Adam:
    """The Adam optimiser (Kingma and Ba 2015). Updates the weights in place."""

    def __init__(
        self, weights: Weights, betas: tuple[float, float] = (0.9, 0.99)
    ) -> None:
        self._weights = weights
        self._decays = betas
        self._n_steps = 0
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected Adam update."""
        self._n_steps += 1
        m_correction, v_correction = (1 - beta**self._n_steps for beta in self._decays)
        for name, gradient in gradients.items():
            m, v = self._moments[name]
            m += (1 - self._decays[0]) * (gradient - m)
            v += (1 - self._decays[1]) * (gradient**2 - v)
            self._weights[name] -= (
                learning_rate * m / m_correction / (np.sqrt(v / v_correction) + 1e-8)
            )
