"""Estimate the accuracy of weak labellers from their agreement, without ground truth.

Implements the Dawid and Skene (1979) model for binary labellers: each has its own true and false
positive rates and is conditionally independent of the others. Expectation-maximisation only needs
the number of items per vote pattern. Spark aggregates these counts over the full dataset, and k
labellers produce at most 2^k patterns regardless of data size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from roamlens.llm.linear import sigmoid

# The prior's weight is this fraction of the item count plus a fixed pseudo-count. Without a prior,
# a single-class corpus would be split in two along incidental correlations between labellers.
PRIOR_POSITIVE_RATE = 0.05
PRIOR_PSEUDO_COUNT = 20

MAX_ITERATIONS = 200
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior and each labeller's true and false positive rates."""

    share: float
    on_positive: np.ndarray
    on_negative: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """Each labeller's accuracy, treating it as voting for the class it fires on more often."""
        agreement = self.share * self.on_positive + (1 - self.share) * (
            1 - self.on_negative
        )
        return np.where(self.on_positive > self.on_negative, agreement, 1 - agreement)

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the intercept (log-odds when no labeller fires) and each labeller's weight."""
        inactive_log_ratio = np.log1p(-self.on_positive) - np.log1p(-self.on_negative)
        active_log_ratio = np.log(self.on_positive / self.on_negative)
        return (
            float(np.log(self.share / (1 - self.share)) + inactive_log_ratio.sum()),
            active_log_ratio - inactive_log_ratio,
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive class probability for each row of binary labeller votes."""
        intercept, weights = self.log_odds()
        return sigmoid(intercept + votes @ weights)

    def fitted(self, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit a new model to the vote pattern counts with EM, using this model as the prior."""
        prior_weight = PRIOR_POSITIVE_RATE * counts.sum() + PRIOR_PSEUDO_COUNT

        def estimate_rate(successes, total, prior_rate):
            return (successes + prior_weight * prior_rate) / (total + prior_weight)

        model, posterior = self, self.posterior(patterns)
        for _ in range(MAX_ITERATIONS):
            positive_counts = counts * posterior
            negative_counts = counts * (1 - posterior)
            model = LabelModel(
                float(estimate_rate(positive_counts.sum(), counts.sum(), self.share)),
                estimate_rate(
                    positive_counts @ patterns, positive_counts.sum(), self.on_positive
                ),
                estimate_rate(
                    negative_counts @ patterns, negative_counts.sum(), self.on_negative
                ),
            )
            prev_posterior = posterior
            posterior = model.posterior(patterns)
            if np.abs(posterior - prev_posterior).max(initial=0) < TOLERANCE:
                break
        return model
