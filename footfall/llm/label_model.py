"""Label model that aggregates labeler votes, fitted from their agreement alone (Dawid and Skene, 1979).

A candidate is *personal*, a *look-alike* or *unrelated*. Look-alikes, such as tracking numbers that resemble card
numbers, satisfy the surface-level labelers but pass their PII type's validation only by chance. Without a separate
class they would be modelled as PII that the validation wrongly rejects. Expectation-maximisation (EM) learns the class
proportions and each class's vote probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from footfall.llm.labelers import LABELERS, PiiType, by_cue, by_gazetteer

PERSONAL, LOOK_ALIKE, UNRELATED = range(3)
AGAINST, ABSTAINS, IN_FAVOUR = range(3)

# Prior rates of negative and positive votes. Rows are classes; columns are the shape, check, monotony, gazetteer, cue
# and edge labelers. PRIOR_SPANS is the strength of the prior, as a pseudo-count of spans.
_PRIOR_AGAINST = [
    [0.10, 0.05, 0.02, 0.05, 0.02, 0.02],
    [0.10, 0.72, 0.05, 0.10, 0.20, 0.10],
    [0.70, 0.65, 0.20, 0.30, 0.15, 0.40],
]
_PRIOR_IN_FAVOUR = [
    [0.70, 0.75, 0.001, 0.60, 0.400, 0.78],
    [0.70, 0.08, 0.001, 0.50, 0.001, 0.70],
    [0.10, 0.15, 0.001, 0.10, 0.050, 0.40],
]
PRIOR_SPANS = 20
# Maximum error rate for each class and labeler. These bounds prevent label switching between classes.
_MAX_ERROR_RATES = [
    [0.25, 0.25, 0.25, 0.25, 0.250, 0.25],
    [1.00, 0.15, 1.00, 1.00, 0.001, 1.00],
    [0.15, 0.15, 1.00, 0.15, 0.150, 1.00],
]
# For ambiguous PII types a single gazetteer or cue match must suffice, so these labelers need a near-zero error rate.
_TRUSTED_LABELERS = [LABELERS.index(by_gazetteer), LABELERS.index(by_cue)]
_TRUSTED_LABELER_ERROR_RATE = 0.001
_WRONG_VOTE_MASK = np.eye(3, dtype=bool)[[AGAINST, IN_FAVOUR, IN_FAVOUR], None]


@dataclass(frozen=True)
class LabelModel:
    """Class proportions (``shares``) and vote probabilities (``rates``, indexed by class, labeler and vote)."""

    shares: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, pii_type: PiiType
    ) -> LabelModel:
        """Fit the model for one PII type with EM. ``counts`` holds the number of spans with each row of ``votes``."""
        against = np.array(_PRIOR_AGAINST)
        in_favour = np.array(_PRIOR_IN_FAVOUR)
        class_priors = np.array(
            [0.5, 0.25, 0.25] if pii_type.check else [0.5, 0.0, 0.5]
        )
        max_error_rates = np.array(_MAX_ERROR_RATES)
        if pii_type.is_ambiguous:
            max_error_rates[UNRELATED, _TRUSTED_LABELERS] = _TRUSTED_LABELER_ERROR_RATE
        model = prior = cls(
            class_priors,
            np.stack([against, 1 - against - in_favour, in_favour], axis=-1),
        )
        one_hot_votes = np.eye(3)[votes]
        while True:
            expected_counts = counts[:, None] * model.posterior(votes)
            class_counts = expected_counts.sum(axis=0) + PRIOR_SPANS * prior.shares
            vote_counts = (
                np.tensordot(expected_counts.T, one_hot_votes, 1)
                + PRIOR_SPANS * prior.rates
            )
            rates = _clip_error_rates(
                vote_counts / vote_counts.sum(axis=-1, keepdims=True), max_error_rates
            )
            previous = model
            model = cls(class_counts / class_counts.sum(), rates)
            if (
                max(
                    np.abs(model.shares - previous.shares).max(),
                    np.abs(model.rates - previous.rates).max(),
                )
                < 1e-5
            ):
                return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of votes, assuming conditionally independent labelers.

        A span with no positive votes has zero probability of being personal.
        """
        joint = (
            self.shares
            * self.rates[:, np.arange(votes.shape[1]), votes].prod(axis=-1).T
        )
        joint[:, PERSONAL] *= (votes == IN_FAVOUR).any(axis=1)
        return joint / joint.sum(axis=1, keepdims=True)


def _clip_error_rates(rates: np.ndarray, max_error_rates: np.ndarray) -> np.ndarray:
    """Cap each labeler's error rate at its maximum and renormalise the remaining vote rates."""
    error_rates = (rates * _WRONG_VOTE_MASK).sum(axis=-1, keepdims=True)
    clipped = np.minimum(error_rates, max_error_rates[..., None])
    return np.where(
        _WRONG_VOTE_MASK, clipped, rates * (1 - clipped) / (1 - error_rates)
    )
