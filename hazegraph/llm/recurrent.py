"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Arrays are laid out as (step, direction, feature, sequence), so each operation is vectorized across
sequences and both directions.
"""

from typing import NamedTuple

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialize random weights, with rows ordered as update gate, reset gate, candidate state."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "offset": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class Pass(NamedTuple):
    """Forward pass output: one logit per sequence and the activations `compute_gradients` needs."""

    logits: np.ndarray
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray


def forward(
    parameters: Parameters, inputs: np.ndarray, mask: np.ndarray, training: bool = False
) -> Pass:
    """Run the forward pass on `inputs` of shape (step, sequence, feature).

    Attention is restricted to the steps where `mask` is true.
    """
    seq_len, batch_size, _ = inputs.shape
    hidden_size = parameters["recurrent"].shape[-1]
    inputs = np.stack((inputs, inputs[::-1]), axis=1).swapaxes(2, 3)
    states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
    state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
    steps = []
    for step in range(seq_len):
        input_proj = parameters["input"] @ inputs[step] + parameters["bias"]
        hidden_proj = parameters["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate_proj = hidden_proj[:, -hidden_size:]
        candidate = np.tanh(input_proj[:, -hidden_size:] + reset * candidate_proj)
        if training:
            steps.append((state, update, reset, candidate_proj, candidate))
        state = state + update * (candidate - state)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state

    scores = np.where(mask, parameters["attention"] @ states, -1e9)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (parameters["output"] @ states)).sum(axis=0) + parameters[
        "offset"
    ]
    return Pass(logits, inputs, steps, states, attention)


def compute_gradients(
    parameters: Parameters, cache: Pass, grad_logits: np.ndarray
) -> tuple[Parameters, np.ndarray]:
    """Backpropagate `grad_logits` and return the loss gradients for the parameters and inputs."""
    values = parameters["output"] @ cache.states
    grad_values = cache.attention * grad_logits
    grad_scores = grad_values * (values - (cache.logits - parameters["offset"]))
    grad_states = (
        parameters["output"][:, None] * grad_values[:, None]
        + parameters["attention"][:, None] * grad_scores[:, None]
    )
    grad_forward, grad_backward = np.split(grad_states, 2, axis=1)
    grad_states = np.stack((grad_forward, grad_backward[::-1]), axis=1)

    grad_state = 0
    input_proj_grads = []
    grad_recurrent = 0
    for step in reversed(range(len(cache.steps))):
        prev_state, update, reset, candidate_proj, candidate = cache.steps[step]
        grad_state = grad_state + grad_states[step]
        grad_candidate = grad_state * update * (1 - candidate**2)
        grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
        grad_reset = grad_candidate * candidate_proj * reset * (1 - reset)
        input_proj_grads.append(
            np.concatenate((grad_update, grad_reset, grad_candidate), axis=1)
        )
        grad_hidden_proj = np.concatenate(
            (grad_update, grad_reset, grad_candidate * reset), axis=1
        )
        grad_recurrent = grad_recurrent + grad_hidden_proj @ prev_state.swapaxes(1, 2)
        grad_state = (
            grad_state * (1 - update)
            + parameters["recurrent"].swapaxes(1, 2) @ grad_hidden_proj
        )

    grad_input_proj = np.stack(input_proj_grads[::-1])
    grad_inputs = grad_input_proj.swapaxes(2, 3) @ parameters["input"]
    grad_parameters = {
        "input": (grad_input_proj @ cache.inputs.swapaxes(2, 3)).sum(axis=0),
        "recurrent": grad_recurrent,
        "bias": grad_input_proj.sum(axis=0).sum(axis=2, keepdims=True),
        "attention": np.einsum("shn,sn->h", cache.states, grad_scores),
        "output": np.einsum("shn,sn->h", cache.states, grad_values),
        "offset": grad_logits.sum(keepdims=True),
    }
    return grad_parameters, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """Adam optimizer: scales updates by running gradient moments (Kingma and Ba, ICLR 2015)."""

    def __init__(self, parameters: Parameters):
        self.parameters, self.steps = parameters, 0
        self.means = dict.fromkeys(parameters, 0.0)
        self.squares = dict.fromkeys(parameters, 0.0)

    def step(self, gradients: Parameters, lr: float) -> None:
        self.steps += 1
        lr *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            self.means[name] = 0.9 * self.means[name] + 0.1 * gradient
            self.squares[name] = 0.99 * self.squares[name] + 0.01 * gradient**2
            self.parameters[name] -= (
                lr * self.means[name] / (self.squares[name] ** 0.5 + 1e-6)
            )
