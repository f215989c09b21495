"""Forward and backward passes of the recurrent network for a single batch.

Each layer returns its output and a backward function. That function maps the output gradient to
the input gradient and records the gradients of the layer's own weights.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
BackwardFn = Callable[[np.ndarray, Weights], np.ndarray]

# Layer name -> (layer type, number of units, dropout rate applied to its output).
LAYERS = {
    "lstm_1": ("lstm", 128, 0.3),
    "lstm_2": ("lstm", 64, 0.3),
    "dense_1": ("relu", 64, 0.3),
    "dense_2": ("relu", 32, 0.15),
    "output": ("linear", 1, 0.0),
}

_NUM_GATES = 3
_NORM_MOMENTUM = 0.9
_NORM_EPSILON = 1e-3


def initialize_weights(fan_in: int, rng: np.random.Generator) -> Weights:
    """Create Glorot-uniform kernels, zero biases and identity batch normalisation parameters."""
    weights = {}
    for name, (layer_type, units, _) in LAYERS.items():
        fan_out = units * _NUM_GATES if layer_type == "lstm" else units
        limit = np.sqrt(6 / (fan_in + fan_out))
        weights[f"{name}.kernel"] = rng.uniform(-limit, limit, (fan_in, fan_out))
        weights[f"{name}.bias"] = np.zeros(fan_out)
        if layer_type == "lstm":
            for param, initial_value in (
                ("gain", 1),
                ("shift", 0),
                ("mean", 0),
                ("variance", 1),
            ):
                weights[f"{name}.{param}"] = np.full(units, float(initial_value))
        fan_in = units
    return weights


def forward(
    weights: Weights, x: np.ndarray, rng: np.random.Generator | None = None
) -> tuple[np.ndarray, list[BackwardFn]]:
    """Return predictions and backward functions. `rng` enables dropout and batch statistics."""
    backward_fns = []

    def apply_layer(layer: Callable, *args) -> np.ndarray:
        output, backward = layer(*args)
        backward_fns.append(backward)
        return output

    for name, (layer_type, _, dropout_rate) in LAYERS.items():
        x = apply_layer(_affine, x, weights, name)
        if layer_type != "linear":
            x = apply_layer(_lstm_cell if layer_type == "lstm" else _relu, x)
        if rng and dropout_rate:
            x = apply_layer(_dropout, x, dropout_rate, rng)
        if layer_type == "lstm":
            x = apply_layer(_batch_norm, x, weights, name, rng is not None)
    return x[:, 0], backward_fns


def compute_loss_and_gradients(
    weights: Weights, x: np.ndarray, target: np.ndarray, rng: np.random.Generator
) -> tuple[float, Weights]:
    """Return a training batch's mean squared error and its gradient for each trainable weight."""
    output, backward_fns = forward(weights, x, rng)
    error = output - target
    grad_output = (2 / len(error)) * error[:, None]
    gradients = {}
    for backward in reversed(backward_fns):
        grad_output = backward(grad_output, gradients)
    return float(np.mean(error**2)), gradients


def _affine(
    x: np.ndarray, weights: Weights, name: str
) -> tuple[np.ndarray, BackwardFn]:
    kernel = weights[f"{name}.kernel"]

    def backward(grad_output: np.ndarray, gradients: Weights) -> np.ndarray:
        gradients[f"{name}.kernel"], gradients[f"{name}.bias"] = (
            x.T @ grad_output,
            grad_output.sum(0),
        )
        return grad_output @ kernel.T

    return x @ kernel + weights[f"{name}.bias"], backward


def _lstm_cell(x: np.ndarray) -> tuple[np.ndarray, BackwardFn]:
    """Run one LSTM step from a zero state, so the forget gate and recurrent kernel have no effect.

    Each example is a sequence of length one, since the features already encode its history.
    """
    z_input, z_candidate, z_output = np.split(x, _NUM_GATES, axis=1)
    input_gate, output_gate = (0.5 + 0.5 * np.tanh(z / 2) for z in (z_input, z_output))
    candidate = np.tanh(z_candidate)
    cell = np.tanh(input_gate * candidate)

    def backward(grad_output: np.ndarray, _: Weights) -> np.ndarray:
        grad_candidate = grad_output * output_gate * (1 - cell**2) * input_gate
        grad_z_input = grad_candidate * candidate * (1 - input_gate)
        grad_z_output = grad_output * cell * output_gate * (1 - output_gate)
        return np.hstack(
            [grad_z_input, grad_candidate * (1 - candidate**2), grad_z_output]
        )

    return output_gate * cell, backward


def _relu(x: np.ndarray) -> tuple[np.ndarray, BackwardFn]:
    return np.maximum(x, 0), lambda grad_output, _: grad_output * (x > 0)


def _dropout(
    x: np.ndarray, rate: float, rng: np.random.Generator
) -> tuple[np.ndarray, BackwardFn]:
    mask = (rng.random(x.shape, np.float32) >= rate).astype(x.dtype) / (1 - rate)
    return x * mask, lambda grad_output, _: grad_output * mask


def _batch_norm(
    x: np.ndarray, weights: Weights, name: str, is_training: bool
) -> tuple[np.ndarray, BackwardFn]:
    running_stats = weights[f"{name}.mean"], weights[f"{name}.variance"]
    mean, variance = (x.mean(0), x.var(0)) if is_training else running_stats
    if is_training:
        for running_stat, batch_stat in zip(
            running_stats, (mean, variance), strict=True
        ):
            running_stat += (1 - _NORM_MOMENTUM) * (batch_stat - running_stat)
    std = np.sqrt(variance + _NORM_EPSILON)
    gain = weights[f"{name}.gain"]
    x_norm = (x - mean) / std

    def backward(grad_output: np.ndarray, gradients: Weights) -> np.ndarray:
        grad_gain = (grad_output * x_norm).sum(0)
        grad_shift = grad_output.sum(0)
        gradients[f"{name}.gain"], gradients[f"{name}.shift"] = grad_gain, grad_shift
        return gain / std * (grad_output - (grad_shift + x_norm * grad_gain) / len(x))

    return gain * x_norm + weights[f"{name}.shift"], backward
