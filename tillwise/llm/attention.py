"""Multiple-instance classifier with gated attention pooling (Ilse, Tomczak and Welling, 2018).

Bags are passed as one concatenated instance matrix and an instance count per bag. Bags must be non-empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillwise.llm.arrays import lengths_to_offsets

_HIDDEN, _GATES = 32, 16
_BAGS_PER_STEP = 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-4


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class GatedAttention:
    """Classifier that scores each bag from the attention-weighted sum of its instance embeddings."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, centre: np.ndarray, seed: int = 0) -> GatedAttention:
        """Initialize a model with ``centre`` as the feature mean. Every bag scores 0.5 before training."""
        sample_normal = np.random.default_rng(seed).normal
        weights = {
            "embed": sample_normal(0, 0.2, (len(centre), _HIDDEN)),
            "embed_bias": np.zeros(_HIDDEN),
            "content": sample_normal(0, 0.2, (_HIDDEN, _GATES)),
            "gate": sample_normal(0, 0.2, (_HIDDEN, _GATES)),
            "attend": sample_normal(0, 0.2, _GATES),
            "head": np.zeros(_HIDDEN),
            "head_bias": np.zeros(1),
        }
        return cls(centre, weights)

    @classmethod
    def fit(
        cls, bags: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int = 0
    ) -> GatedAttention:
        """Train with Adam to minimize bag-level log loss. Individual instances are unlabelled."""
        centre = np.mean([bag.mean(axis=0, dtype=np.float64) for bag in bags], axis=0)
        model = cls.untrained(centre, seed)
        rng = np.random.default_rng(seed)
        moment1, moment2 = (
            {name: np.zeros_like(param) for name, param in model.weights.items()}
            for _ in range(2)
        )
        for step in range(1, steps + 1):
            indices = rng.integers(len(bags), size=_BAGS_PER_STEP)
            batch = [bags[index] for index in indices]
            gradients = model.gradients(
                np.concatenate(batch),
                np.array([len(bag) for bag in batch]),
                labels[indices],
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, param in model.weights.items():
                gradient = gradients[name] + _WEIGHT_DECAY * param
                moment1[name] += 0.1 * (gradient - moment1[name])
                moment2[name] += 0.001 * (gradient**2 - moment2[name])
                param -= step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
        return model

    def predict(
        self, instances: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bag scores and per-instance attention weights, which sum to 1 within each bag."""
        *_, attention, _, scores = self._forward(instances - self.centre, bag_sizes)
        return scores, attention

    def _forward(
        self, centred: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        weights = self.weights
        starts = lengths_to_offsets(bag_sizes)[:-1]
        hidden = np.tanh(centred @ weights["embed"] + weights["embed_bias"])
        content = np.tanh(hidden @ weights["content"])
        gate = _sigmoid(hidden @ weights["gate"])
        exp_logits = np.exp((content * gate) @ weights["attend"])
        attention = exp_logits / np.repeat(
            np.add.reduceat(exp_logits, starts), bag_sizes
        )
        pooled = np.add.reduceat(attention[:, None] * hidden, starts)
        return (
            hidden,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ weights["head"] + weights["head_bias"]),
        )

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean log loss with respect to each weight array."""
        weights = self.weights
        centred = instances - self.centre
        hidden, content, gate, attention, pooled, scores = self._forward(
            centred, bag_sizes
        )
        error = (scores - labels) / len(labels)
        weighted_error = np.repeat(error, bag_sizes) * attention
        d_logits = weighted_error * (
            (hidden - np.repeat(pooled, bag_sizes, axis=0)) @ weights["head"]
        )
        d_product = np.outer(d_logits, weights["attend"])
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_hidden = (
            np.outer(weighted_error, weights["head"])
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_embedding = d_hidden * (1 - hidden**2)
        return {
            "embed": centred.T @ d_embedding,
            "embed_bias": d_embedding.sum(axis=0),
            "content": hidden.T @ d_content,
            "gate": hidden.T @ d_gate,
            "attend": (content * gate).T @ d_logits,
            "head": pooled.T @ error,
            "head_bias": error.sum(keepdims=True),
        }
