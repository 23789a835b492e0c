"""NumPy implementation of a bidirectional GRU with attention pooling, including training.

Arrays are time-major with the batch axis last. Both directions are computed together at each step.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights. Gate rows are update, reset, candidate (``hidden_size`` each)."""

    def sample_weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": sample_weights(2, 3 * hidden_size, input_size),
        "state": sample_weights(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_weights(2 * hidden_size),
        "output": sample_weights(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(weights: Weights, windows: np.ndarray) -> tuple[np.ndarray, Backward]:
    """Compute one logit per window from ``windows`` of shape (time, batch, input).

    Also returns a backward function that maps logit gradients to weight and input gradients.
    """
    seq_len, batch_size, _ = windows.shape
    hidden_size = weights["state"].shape[-1]
    inputs = np.stack([windows, windows[::-1]], axis=1)
    states = np.zeros((seq_len + 1, 2, hidden_size, batch_size), windows.dtype)
    cache = []
    for step in range(seq_len):
        x_proj = weights["input"] @ inputs[step].mT + weights["gate_bias"]
        h_proj = weights["state"] @ states[step]
        gates = sigmoid(x_proj[:, :-hidden_size] + h_proj[:, :-hidden_size])
        update, reset = gates[:, :hidden_size], gates[:, hidden_size:]
        candidate = np.tanh(x_proj[:, -hidden_size:] + reset * h_proj[:, -hidden_size:])
        states[step + 1] = candidate + update * (states[step] - candidate)
        cache.append((update, reset, candidate, h_proj[:, -hidden_size:]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attn_scores = weights["attention"] @ outputs
    step_logits = weights["output"] @ outputs
    attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
    attn_weights /= attn_weights.sum(axis=0)
    # The output layer is linear, so pooling per-step logits equals applying it to pooled states.
    pooled = (attn_weights * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attn_weights * d_logits
        d_attn_scores = d_step_logits * (step_logits - pooled)
        d_outputs = weights["output"][:, None] * d_step_logits[:, None]
        d_outputs += weights["attention"][:, None] * d_attn_scores[:, None]
        d_states = np.stack(
            [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
        )

        d_x_proj, d_h_proj = np.empty(
            (2, seq_len, 2, 3 * hidden_size, batch_size), windows.dtype
        )
        d_recurrent = np.zeros_like(states[0])
        for step in reversed(range(seq_len)):
            update, reset, candidate, h_proj = cache[step]
            d_state = d_states[step] + d_recurrent
            d_update = d_state * (states[step] - candidate) * update * (1 - update)
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * h_proj * reset * (1 - reset)
            d_x_proj[step] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_h_proj[step] = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            d_recurrent = d_state * update + weights["state"].mT @ d_h_proj[step]

        d_inputs = d_x_proj.mT @ weights["input"]
        gradients = {
            "input": (d_x_proj @ inputs).sum(axis=0),
            "state": (d_h_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tb,thb->h", d_attn_scores, outputs),
            "output": np.einsum("tb,thb->h", d_step_logits, outputs),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    return pooled + weights["output_bias"], backward


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected Adam update to the weights."""
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            first_moment = self._means[name] / (1 - 0.9**self._steps)
            second_moment = self._squares[name] / (1 - 0.99**self._steps)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
