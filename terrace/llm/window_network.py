"""A small neural network that predicts a masked word's class from its left and right context."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MOMENTUM, SMOOTHING = 0.9, 0.99


@dataclass(frozen=True)
class WindowNetwork:
    """A feed-forward network: embeddings of `reach` words per side, a tanh layer and a softmax.

    Weights are stored as one flat vector to simplify averaging. Activations have one column per
    example, so that reductions over a layer operate on whole rows.
    """

    inputs: int
    classes: int
    reach: int = 2
    embedding: int = 8
    hidden: int = 32

    @property
    def shapes(self) -> list[tuple[int, int]]:
        return [
            (self.inputs, self.embedding),
            (self.hidden, 2 * self.reach * self.embedding),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]

    def initial_weights(self, class_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that predict the class priors regardless of context."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(
            sum(rows * columns for rows, columns in self.shapes), np.float32
        )
        embeddings, hidden_weights, _, _, output_bias = self._layers(weights)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
        )
        output_bias[:, 0] = np.log(class_counts / class_counts.sum())
        return weights

    def log_chances(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        *_, logits = self._forward(weights, contexts)
        return logits[targets, np.arange(len(targets))] - np.log(
            np.exp(logits).sum(axis=0)
        )

    def gradient(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood."""
        _, hidden_weights, _, output_weights, _ = self._layers(weights)
        embedded, hidden, logits = self._forward(weights, contexts)
        grad_logits = np.exp(logits, out=logits)
        grad_logits *= 1 / grad_logits.sum(axis=0)
        grad_logits[targets, np.arange(len(targets))] -= 1
        grad_hidden = output_weights.T @ grad_logits
        grad_hidden *= 1 - hidden * hidden
        grad_inputs = (hidden_weights.T @ grad_hidden).reshape(
            2 * self.reach, self.embedding, -1
        )
        word_ids = contexts.T.ravel()
        grad_embeddings = [
            np.bincount(word_ids, grad.ravel(), self.inputs)
            for grad in grad_inputs.swapaxes(0, 1)
        ]
        grad_layers = (
            grad_hidden @ embedded,
            grad_hidden.sum(axis=1),
            grad_logits @ hidden.T,
            grad_logits.sum(axis=1),
        )
        flat_grads = [
            grad.ravel() for grad in (np.column_stack(grad_embeddings), *grad_layers)
        ]
        return np.concatenate(flat_grads, dtype=weights.dtype) / len(targets)

    def _forward(
        self, weights: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers(weights)
        )
        embedded = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = hidden_weights @ embedded.T
        hidden += hidden_bias
        logits = output_weights @ np.tanh(hidden, out=hidden)
        logits += output_bias
        logits -= logits.max(axis=0)
        return embedded, hidden, logits

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        layers, start = [], 0
        for rows, columns in self.shapes:
            layers.append(
                weights[start : start + rows * columns].reshape(rows, columns)
            )
            start += rows * columns
        return layers


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates its own copy of the weights."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self.weights = weights.copy()
        self.rate = learning_rate
        self.steps = 0
        self.mean, self.square = np.zeros((2, len(weights)), weights.dtype)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        # The epsilon keeps the moments of unused embeddings from decaying into slow denormals.
        gradient = gradient + 1e-12
        self.mean += (1 - MOMENTUM) * (gradient - self.mean)
        self.square += (1 - SMOOTHING) * (gradient * gradient - self.square)
        step_size = (
            self.rate * (1 - SMOOTHING**self.steps) ** 0.5 / (1 - MOMENTUM**self.steps)
        )
        self.weights -= step_size * self.mean / (np.sqrt(self.square) + 1e-6)
