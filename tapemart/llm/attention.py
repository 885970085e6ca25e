"""A small network with gated attention over bags of instances.

It follows Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). Each
instance is encoded, a gated attention layer weights the instances within a bag, and a logistic
layer scores their weighted mean. Only bags have labels. Bags are ragged arrays and never empty.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tapemart.llm.arrays import counts_to_offsets, counts_to_row_indices, runs


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class Activations(NamedTuple):
    """Forward pass activations. The first four fields are per instance and the last two are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """A gated attention network. Byte-valued inputs are centered on ``mean`` and normalized to roughly unit scale."""

    mean: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def initial(
        cls,
        mean: np.ndarray,
        rng: np.random.Generator,
        hidden: int = 32,
        gates: int = 16,
    ) -> "GatedAttention":
        """Create an untrained network, which has uniform attention and scores every bag 0.5."""
        shapes = {
            "encoder": (len(mean), hidden),
            "content": (hidden, gates),
            "gate": (hidden, gates),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        sizes = {
            "encoder_bias": hidden,
            "attention": gates,
            "output": hidden,
            "output_bias": 1,
        }
        return cls(
            mean, weights | {name: np.zeros(size) for name, size in sizes.items()}
        )

    def _scaled(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / 64

    def forward(self, features: np.ndarray, offsets: np.ndarray) -> Activations:
        """Run a forward pass. Each row of ``features`` is an instance, and ``offsets`` delimits the bags."""
        weights = self.weights
        starts = offsets[:-1]
        bag_ids = counts_to_row_indices(np.diff(offsets))
        encoded = np.tanh(
            self._scaled(features) @ weights["encoder"] + weights["encoder_bias"]
        )
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        attention_logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            attention_logits - np.maximum.reduceat(attention_logits, starts)[bag_ids]
        )
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the bags' mean log loss with respect to each weight."""
        weights = self.weights
        bag_ids = counts_to_row_indices(np.diff(offsets))
        encoded, content, gate, attention, pooled, scores = self.forward(
            features, offsets
        )
        grad_logits = (scores - labels) / len(labels)
        grad_attention_logits = (
            attention
            * grad_logits[bag_ids]
            * ((encoded - pooled[bag_ids]) @ weights["output"])
        )
        grad_gated = np.outer(grad_attention_logits, weights["attention"])
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = np.outer(attention * grad_logits[bag_ids], weights["output"])
        grad_encoded += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoded *= 1 - encoded**2
        return {
            "encoder": self._scaled(features).T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": grad_attention_logits @ (content * gate),
            "output": grad_logits @ pooled,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def fit_attention(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    seed: int = 0,
    steps: int = 600,
    batch_size: int = 48,
    learning_rate: float = 0.01,
    l2_penalty: float = 0.003,
) -> GatedAttention:
    """Minimize L2-regularized log loss using Adam with linear learning rate decay. Skip training if there are no bags."""
    rng = np.random.default_rng(seed)
    model = GatedAttention.initial(features.sum(axis=0) / max(len(features), 1), rng)
    moments = {
        name: np.zeros((2, *values.shape)) for name, values in model.weights.items()
    }
    bag_sizes = np.diff(offsets)
    for step in range(1, steps + 1) if len(labels) else ():
        bag_ids = rng.integers(len(labels), size=batch_size)
        gradients = model.gradients(
            features[runs(offsets[bag_ids], bag_sizes[bag_ids])],
            counts_to_offsets(bag_sizes[bag_ids]),
            labels[bag_ids],
        )
        for name in ("encoder", "output"):
            gradients[name] += l2_penalty * model.weights[name]
        step_size = (
            learning_rate
            * (1 - step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            model.weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
    return model
