"""Forward and backward passes of a bidirectional GRU with attention pooling."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
_DIRECTIONS = (slice(None), slice(None, None, -1))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def softmax(values: np.ndarray) -> np.ndarray:
    """Compute the softmax along the first axis."""
    exp_values = np.exp(values - values.max(axis=0))
    return exp_values / exp_values.sum(axis=0)


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * n_hidden, n_inputs),
        "recurrent": sample_normal(2, 3 * n_hidden, n_hidden) / 2,
        "bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention": sample_normal(2 * n_hidden),
        "output": sample_normal(2 * n_hidden),
        "offset": np.zeros(1, np.float32),
    }


def _forward_direction(
    weights: Weights, direction: int, inputs: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Run one GRU direction and return its hidden states (step, unit, sequence) and backward function."""
    w_input, w_hidden, bias = (
        weights[name][direction] for name in ("input", "recurrent", "bias")
    )
    n_hidden = w_hidden.shape[1]
    states = np.zeros((len(inputs) + 1, n_hidden, inputs.shape[1]), inputs.dtype)
    cache = []
    for step, (step_input, prev_state) in enumerate(zip(inputs, states)):
        input_proj, hidden_proj = w_input @ step_input.T + bias, w_hidden @ prev_state
        gates = sigmoid(input_proj[:-n_hidden] + hidden_proj[:-n_hidden])
        update, reset = gates[:n_hidden], gates[n_hidden:]
        candidate = np.tanh(input_proj[-n_hidden:] + reset * hidden_proj[-n_hidden:])
        states[step + 1] = prev_state + update * (candidate - prev_state)
        cache.append((update, reset, candidate, hidden_proj[-n_hidden:]))

    def backpropagate(d_states: np.ndarray, gradients: Weights) -> np.ndarray:
        d_input_proj = np.empty(
            (len(inputs), 3 * n_hidden, inputs.shape[1]), inputs.dtype
        )
        d_hidden_proj = np.empty_like(d_input_proj)
        d_next = 0
        for step in reversed(range(len(inputs))):
            update, reset, candidate, hidden_proj = cache[step]
            d_state = d_states[step] + d_next
            d_candidate = d_state * update * (1 - candidate**2)
            d_input_proj[step, :n_hidden] = (
                d_state * (candidate - states[step]) * update * (1 - update)
            )
            d_input_proj[step, n_hidden:-n_hidden] = (
                d_candidate * hidden_proj * reset * (1 - reset)
            )
            d_input_proj[step, -n_hidden:] = d_candidate
            d_hidden_proj[step] = d_input_proj[step]
            d_hidden_proj[step, -n_hidden:] *= reset
            d_next = d_state * (1 - update) + w_hidden.T @ d_hidden_proj[step]
        gradients["input"][direction] = (d_input_proj @ inputs).sum(axis=0)
        gradients["recurrent"][direction] = (d_hidden_proj @ states[:-1].mT).sum(axis=0)
        gradients["bias"][direction] = d_input_proj.sum(axis=(0, 2))[:, None]
        return d_input_proj.mT @ w_input

    return states[1:], backpropagate


def compute_logits(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, Callable]:
    """Compute one logit per sequence in ``inputs`` (step, sequence, feature).

    Also returns a backward function that maps logit gradients to weight and input gradients.
    """
    passes = [
        _forward_direction(weights, direction, inputs[order])
        for direction, order in enumerate(_DIRECTIONS)
    ]
    states = np.concatenate(
        [states[order] for (states, _), order in zip(passes, _DIRECTIONS)], axis=1
    )
    attention = softmax(weights["attention"] @ states)
    step_logits = weights["output"] @ states
    pooled = (attention * step_logits).sum(axis=0)

    def backpropagate(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        gradients = {name: np.zeros_like(values) for name, values in weights.items()}
        d_step_logits = attention * d_logits
        d_attention_scores = d_step_logits * (step_logits - pooled)
        gradients["offset"][:] = d_logits.sum()
        gradients["output"][:] = np.einsum("tus,ts->u", states, d_step_logits)
        gradients["attention"][:] = np.einsum("tus,ts->u", states, d_attention_scores)
        d_states = weights["output"][:, None] * d_step_logits[:, None]
        d_states += weights["attention"][:, None] * d_attention_scores[:, None]
        directions = zip(passes, np.split(d_states, 2, axis=1), _DIRECTIONS)
        return gradients, sum(
            backward(grad[order], gradients)[order]
            for (_, backward), grad, order in directions
        )

    return pooled + weights["offset"], backpropagate


class Adam:
    """Adam optimizer with the standard decay rates. Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self.weights = weights
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}
        self.n_steps = 0

    def step(self, gradients: Weights, learning_rates: dict[str, float]) -> None:
        self.n_steps += 1
        bias_correction = (1 - 0.999**self.n_steps) ** 0.5 / (1 - 0.9**self.n_steps)
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.001 * (gradient**2 - self.squares[name])
            self.weights[name] -= (
                learning_rates[name]
                * bias_correction
                * self.means[name]
                / (self.squares[name] ** 0.5 + 1e-8)
            )
