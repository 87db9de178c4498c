"""Gated attention pooling for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A bag is a contiguous range of feature rows. Each row is encoded, gated attention assigns a weight to each
encoding, and the weighted mean is classified. Labels are given per bag, not per row.
"""

from dataclasses import dataclass

import numpy as np

from matinee.kernels import arrays

ENCODING_WIDTH = 32
GATE_WIDTH = 16
BAGS_PER_BATCH = 128
LEARNING_RATE = 0.02
WEIGHT_DECAY = 2e-4


@dataclass(frozen=True)
class GatedAttention:
    """A gated attention model: the feature means used to center inputs, and the learned weights by name."""

    center: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ):
        """Minimize the bag-level cross-entropy with Adam, decaying the learning rate linearly to 0."""
        rng = np.random.default_rng(seed)
        shapes = {
            "encoder": (features.shape[1], ENCODING_WIDTH),
            "content": (ENCODING_WIDTH, GATE_WIDTH),
            "gate": (ENCODING_WIDTH, GATE_WIDTH),
            "attention": (GATE_WIDTH,),
            "output": (ENCODING_WIDTH,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {
            "encoder_bias": np.zeros(ENCODING_WIDTH),
            "output_bias": np.zeros(1),
        }
        model = cls(features.mean(axis=0, dtype=float), weights)
        starts = arrays.start_offsets(sizes)
        moment1 = dict.fromkeys(weights, 0.0)
        moment2 = dict.fromkeys(weights, 0.0)
        for step in range(1, steps + 1):
            bags = rng.choice(
                len(sizes), min(BAGS_PER_BATCH, len(sizes)), replace=False
            )
            grads = model.gradients(
                features[arrays.concat_ranges(starts[bags], sizes[bags])],
                sizes[bags],
                labels[bags],
            )
            step_size = (
                LEARNING_RATE
                * (1 - step / steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, grad in grads.items():
                grad = grad + WEIGHT_DECAY * weights[name] * (name in shapes)
                moment1[name], moment2[name] = (
                    0.9 * moment1[name] + 0.1 * grad,
                    0.999 * moment2[name] + 0.001 * grad**2,
                )
                weights[name] -= (
                    step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
                )
        return model

    def predict(
        self, features: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each row's attention weight within its bag."""
        *_, attention, _, probability = self._forward(features, sizes)
        return probability, attention

    def gradients(
        self, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each weight."""
        weights = self.weights
        inputs, encoded, content, gate, attention, pooled, probability = self._forward(
            features, sizes
        )
        d_logit = (probability - labels) / len(sizes)
        d_pooled = np.outer(d_logit.repeat(sizes), weights["output"])
        d_scores = attention * (
            d_pooled * (encoded - pooled.repeat(sizes, axis=0))
        ).sum(axis=1)
        d_gated = np.outer(d_scores, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_encoded *= 1 - encoded**2
        return {
            "encoder": inputs.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_scores @ (content * gate),
            "output": d_logit @ pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _forward(self, features: np.ndarray, sizes: np.ndarray) -> tuple:
        weights = self.weights
        starts = arrays.start_offsets(sizes)
        inputs = features - self.center
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        scores = content * gate @ weights["attention"]
        attention = np.exp(scores - np.maximum.reduceat(scores, starts).repeat(sizes))
        attention /= np.add.reduceat(attention, starts).repeat(sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        probability = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return inputs, encoded, content, gate, attention, pooled, probability


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
