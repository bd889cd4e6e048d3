"""NumPy implementation of the study's multilayer perceptron (MLP), for use inside Spark tasks.

MLlib has no MLP regressor. This network has layers of 16, 8 and 1 units, with ReLU on the first
two. The leading axis of every array indexes networks, so a task can train many of them at once
with batched matrix multiplication:

- weights: (networks, weight count), ordered by layer, unit and input, with the bias first
- inputs: (networks, 1 + features, rows); the first entry is 1, and a padding row is all zeros
- targets: (networks, rows)
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LAYER_UNITS = (16, 8, 1)

# Full-batch Adam (Kingma and Ba, 2015), with weight decay added to the gradient.
STEPS = 500
LEARNING_RATE = 0.001
BETAS = (0.9, 0.999)
EPSILON = 1e-8
WEIGHT_DECAY = 0.0001


def layer_shapes(n_features: int) -> list[tuple[int, int]]:
    """Return each layer's (units, inputs) shape, counting the bias as an input."""
    fan_ins = (n_features, *LAYER_UNITS[:-1])
    return [
        (units, fan_in + 1) for units, fan_in in zip(LAYER_UNITS, fan_ins, strict=True)
    ]


def as_inputs(z: np.ndarray) -> np.ndarray:
    """Convert standardized feature rows to one network's input tensor, prepending the bias."""
    return np.vstack([np.ones(len(z)), z.T])[None]


def forward_pass(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return each network's predictions for its input rows."""
    layers = _unpack_layers(weights, inputs)
    return (layers[-1] @ _activations(layers, inputs)[-1])[:, 0]


def squared_error(
    weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each network's sum of squared errors."""
    return np.square(forward_pass(weights, inputs) - targets).sum(axis=1)


def error_gradient(
    weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute the gradient of `squared_error` by backpropagation.

    The gradient is a sum over rows, so partial gradients can be summed across tasks.
    """
    layers = _unpack_layers(weights, inputs)
    activations = _activations(layers, inputs)
    gradient = np.empty_like(weights)
    delta = 2 * (layers[-1] @ activations[-1] - targets[:, None])
    for layer, layer_grad in zip(
        layers[::-1], _unpack_layers(gradient, inputs)[::-1], strict=True
    ):
        layer_input = activations.pop()
        np.matmul(delta, layer_input.mT, out=layer_grad)
        if activations:
            # For a single-unit layer this is an outer product, for which matmul is slow.
            product = np.multiply if layer.shape[1] == 1 else np.matmul
            delta = product(layer[:, :, 1:].mT, delta)
            delta *= layer_input[:, 1:] > 0
    return gradient


@dataclass
class Adam:
    """Model weights and the Adam optimizer state needed to resume training."""

    weights: np.ndarray
    momentum: np.ndarray
    variance: np.ndarray
    step: int = 0

    @classmethod
    def start(cls, weights: np.ndarray) -> Adam:
        """Create the initial optimizer state from a copy of `weights`."""
        return cls(weights.copy(), np.zeros_like(weights), np.zeros_like(weights))

    def advance(self, loss_gradient: np.ndarray) -> None:
        """Apply one Adam update in place."""
        gradient = loss_gradient + WEIGHT_DECAY * self.weights
        self.step += 1
        self.momentum += (1 - BETAS[0]) * (gradient - self.momentum)
        self.variance += (1 - BETAS[1]) * (gradient * gradient - self.variance)
        step_size = LEARNING_RATE / (1 - BETAS[0] ** self.step)
        denominator = np.sqrt(self.variance / (1 - BETAS[1] ** self.step)) + EPSILON
        self.weights -= step_size * self.momentum / denominator


def _unpack_layers(weights: np.ndarray, inputs: np.ndarray) -> list[np.ndarray]:
    layers, offset = [], 0
    for units, n_inputs in layer_shapes(inputs.shape[1] - 1):
        layers.append(
            weights[:, offset : offset + units * n_inputs].reshape(-1, units, n_inputs)
        )
        offset += units * n_inputs
    return layers


def _activations(layers: list[np.ndarray], inputs: np.ndarray) -> list[np.ndarray]:
    """Return each layer's input. The bias entry is copied forward, so padding rows stay zero."""
    activations = [inputs]
    for layer in layers[:-1]:
        hidden = np.empty((len(inputs), 1 + layer.shape[1], inputs.shape[2]))
        hidden[:, 0] = inputs[:, 0]
        np.matmul(layer, activations[-1], out=hidden[:, 1:])
        activations.append(hidden.clip(0, np.inf, out=hidden))
    return activations
