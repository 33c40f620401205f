"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

A bag has one label and any number of instances. Each instance is embedded, a gated attention layer
weights the instances within each bag, and the weighted mean is classified.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyflow.llm.arrays import RaggedArray

Weights = dict[str, np.ndarray]

_EMBEDDING_SIZE, _ATTENTION_SIZE = 24, 12
_STEPS, _BAGS_PER_STEP = 600, 64
_LEARNING_RATE, _WEIGHT_PENALTY = 0.02, 3e-4
_MOMENTUM_DECAY, _VARIANCE_DECAY = 0.9, 0.999


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class ForwardPass:
    """Activations, attention weights and scores for a batch of bags. Bags must be non-empty."""

    def __init__(self, weights: Weights, bags: RaggedArray):
        self._weights, self._bags = weights, bags
        self._embedded = np.tanh(bags.values @ weights["embed"] + weights["embed_bias"])
        self._content = np.tanh(self._embedded @ weights["content"])
        self._gate = _sigmoid(self._embedded @ weights["gate"])
        logits = (self._content * self._gate) @ weights["attend"]
        exp_logits = np.exp(
            logits - bags.spread(np.maximum.reduceat(logits, bags.starts))
        )
        self.attention = exp_logits / bags.spread(
            np.add.reduceat(exp_logits, bags.starts)
        )
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._embedded, bags.starts
        )
        self.scores = _sigmoid(
            self._pooled @ weights["classify"] + weights["classify_bias"]
        )

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy with respect to each weight."""
        weights = self._weights
        bags = self._bags
        content = self._content
        gate = self._gate
        d_output = (self.scores - labels) / len(labels)
        d_weighted = bags.spread(d_output) * self.attention
        d_logits = d_weighted * (
            (self._embedded - bags.spread(self._pooled)) @ weights["classify"]
        )
        d_gated = np.outer(d_logits, weights["attend"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_embedded = np.outer(d_weighted, weights["classify"])
        d_embedded += d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_preactivation = d_embedded * (1 - self._embedded**2)
        return {
            "embed": bags.values.T @ d_preactivation,
            "embed_bias": d_preactivation.sum(axis=0),
            "content": self._embedded.T @ d_content,
            "gate": self._embedded.T @ d_gate,
            "attend": (content * gate).T @ d_logits,
            "classify": self._pooled.T @ d_output,
            "classify_bias": d_output.sum(keepdims=True),
        }


@dataclass(frozen=True)
class AttentionModel:
    centre: np.ndarray
    weights: Weights

    @classmethod
    def untrained(cls, n_features: int, seed: int = 0) -> AttentionModel:
        """Initialize a model that scores every bag 0.5."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        weights = {
            "embed": init_weights(n_features, _EMBEDDING_SIZE),
            "embed_bias": np.zeros(_EMBEDDING_SIZE),
            "content": init_weights(_EMBEDDING_SIZE, _ATTENTION_SIZE),
            "gate": init_weights(_EMBEDDING_SIZE, _ATTENTION_SIZE),
            "attend": init_weights(_ATTENTION_SIZE),
            "classify": np.zeros(_EMBEDDING_SIZE),
            "classify_bias": np.zeros(1),
        }
        return cls(np.zeros(n_features), weights)

    @classmethod
    def fit(
        cls, bags: RaggedArray, labels: np.ndarray, seed: int = 0
    ) -> AttentionModel:
        """Train all weights with Adam on bag-level labels in the range [0, 1]."""
        rng = np.random.default_rng(seed)
        weights = cls.untrained(bags.values.shape[1], seed).weights
        model = cls(bags.values.mean(axis=0, dtype=np.float64), weights)
        momentum, variance = (dict.fromkeys(weights, 0.0) for _ in range(2))
        for step in range(1, _STEPS + 1):
            indices = rng.integers(len(bags), size=_BAGS_PER_STEP)
            step_size = _LEARNING_RATE * (1 - (step - 1) / _STEPS)
            step_size *= np.sqrt(1 - _VARIANCE_DECAY**step) / (
                1 - _MOMENTUM_DECAY**step
            )
            for name, grad in (
                model.apply(bags.take(indices)).gradients(labels[indices]).items()
            ):
                grad += _WEIGHT_PENALTY * weights[name]
                momentum[name] += (1 - _MOMENTUM_DECAY) * (grad - momentum[name])
                variance[name] += (1 - _VARIANCE_DECAY) * (grad**2 - variance[name])
                weights[name] -= (
                    step_size * momentum[name] / (np.sqrt(variance[name]) + 1e-8)
                )
        return model

    def apply(self, bags: RaggedArray) -> ForwardPass:
        return ForwardPass(
            self.weights, RaggedArray(bags.values - self.centre, bags.bounds)
        )
