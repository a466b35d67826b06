"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

from kioskflow.llm.core.fitting import optimise_adam, log_sigmoid, sigmoid

STEPS = 1500
BATCH_ROWS = 128
LEARNING_RATE = 0.003
WEIGHT_DECAY = 0.001
TEMPERATURES = np.geomspace(0.25, 16, 61)

# Every nth row is held out of training and used to calibrate the temperature.
CALIBRATION_STEP = 5


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        hidden: int,
        seed: int,
        feature_weights: np.ndarray | float = 1.0,
    ) -> "Network":
        """Fit the network on pre-shuffled rows. With no rows, every probability is 0.5.

        Each feature is scaled to the standard deviation given by `feature_weights`.
        """
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        hidden_weights = rng.normal(
            0, 0.3 / np.sqrt(num_features), (num_features, hidden)
        )
        network = cls(
            np.zeros(num_features),
            np.ones(num_features),
            hidden_weights,
            *np.zeros((2, hidden)),
            np.zeros(1)
        )
        if not len(labels):
            return network
        scale = (features.std(axis=0) + 1e-3) / feature_weights
        network = replace(network, centre=features.mean(axis=0), scale=scale)
        is_held_out = np.arange(1, len(labels) + 1) % CALIBRATION_STEP == 0
        train_indices = np.flatnonzero(~is_held_out)

        def compute_batch_gradients() -> list[np.ndarray]:
            batch = rng.choice(train_indices, BATCH_ROWS)
            return network.gradients(features[batch], labels[batch])

        optimise_adam(network.weights, compute_batch_gradients, STEPS, LEARNING_RATE)
        temperature = fit_temperature(
            network.logits(features[is_held_out]), labels[is_held_out]
        )
        return replace(network, temperature=temperature)

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inner, self.inner_bias, self.outer, self.outer_bias]

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[-1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with weight decay, ordered as in `weights`."""
        inputs, hidden, logits = self._layers(features)
        output_grad = (sigmoid(logits) - labels) / len(labels)
        hidden_grad = np.outer(output_grad, self.outer) * (hidden > 0)
        return [
            inputs.T @ hidden_grad + WEIGHT_DECAY * self.inner,
            hidden_grad.sum(axis=0),
            hidden.T @ output_grad + WEIGHT_DECAY * self.outer,
            output_grad.sum(keepdims=True),
        ]

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.inner + self.inner_bias, 0)
        return inputs, hidden, hidden @ self.outer + self.outer_bias


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss (Guo et al., 2017), or 1 for empty input.

    Labels are smoothed as in Platt (1999), so that a small, perfectly classified sample does not
    produce overconfident probabilities.
    """
    if not len(labels):
        return 1.0
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    scaled_logits = logits / TEMPERATURES[:, None]
    log_likelihoods = log_sigmoid(scaled_logits) @ targets + log_sigmoid(
        -scaled_logits
    ) @ (1 - targets)
    return float(TEMPERATURES[log_likelihoods.argmax()])
