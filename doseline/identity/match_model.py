"""Fellegi-Sunter model for matching profiles, fitted to agreement pattern counts.

A *pattern* gives the agreement level of two profiles on each attribute: 0 for none, higher for closer agreement. There
are only 72 patterns, so fitting is cheap once Spark has counted the pairs.

Following Winkler (1993), pairs fall into three latent classes: same person, housemates and strangers. Without the
housemate class, the model would learn that a shared surname and address imply a match.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np

# Agreement levels per attribute, from least strict to exact. Agreement at one level implies all lower levels.
LEVELS = {
    "number": ("number",),
    "forename": ("forename_sound", "forename"),
    "surname": ("surname_sound", "surname"),
    "birth_date": ("birth_date",),
    "postcode": ("postcode",),
}
PATTERN_SHAPE = tuple(len(levels) + 1 for levels in LEVELS.values())

Pattern = tuple[int, ...]
PATTERNS: list[Pattern] = list(np.ndindex(PATTERN_SHAPE))

_SAME, _HOUSEMATES, _STRANGERS = range(3)
_HOUSEHOLD_FIELDS = ("surname", "postcode")
_INITIAL_AGREEMENT_PROBABILITY = 0.9
_ITERATIONS = 200


def exact_pattern_counts(cumulative: np.ndarray) -> np.ndarray:
    """Convert cumulative pair counts (agreement at or above each pattern) to exact counts per pattern."""
    return reduce(
        lambda counts, axis: -np.diff(counts, axis=axis, append=0),
        range(cumulative.ndim),
        cumulative,
    )


@dataclass(frozen=True)
class MatchModel:
    """Model parameters: class priors (``shares``) and each attribute's level probabilities by class (``rates``)."""

    shares: np.ndarray
    rates: dict[str, np.ndarray]

    @classmethod
    def fit(cls, counts: np.ndarray, profile_count: int) -> "MatchModel":
        """Fit by expectation maximization. The initial rates act as a pseudocount of one pair to prevent zero rates."""
        initial_rates = {
            name: _initial_level_probabilities(name, _level_counts(counts, axis))
            for axis, name in enumerate(LEVELS)
        }
        related_prior = 0.1 / max(profile_count, 1)
        model = cls(
            np.array([related_prior, related_prior, 1 - 2 * related_prior]),
            initial_rates,
        )
        for _ in range(_ITERATIONS):
            counts_by_class = model._kind_probabilities() * counts
            rates = {}
            for axis, name in enumerate(LEVELS):
                smoothed = (
                    np.stack([_level_counts(pairs, axis) for pairs in counts_by_class])
                    + initial_rates[name]
                )
                rates[name] = smoothed / smoothed.sum(axis=1, keepdims=True)
                if name not in _HOUSEHOLD_FIELDS:
                    rates[name][_HOUSEMATES] = rates[name][_STRANGERS]
            class_sizes = (
                counts_by_class.reshape(len(counts_by_class), -1).sum(axis=1) + 1
            )
            model = cls(class_sizes / class_sizes.sum(), rates)
        return model

    def spare_bits(self, threshold: float) -> np.ndarray:
        """Return each pattern's margin in bits: the evidence that any pair with at least that agreement could lose
        while keeping a match probability of at least ``threshold``."""
        probs = self._kind_probabilities()
        margins = np.log2(
            probs[_SAME]
            / (probs[_HOUSEMATES] + probs[_STRANGERS])
            * (1 - threshold)
            / threshold
        )
        return np.flip(
            reduce(np.minimum.accumulate, range(margins.ndim), np.flip(margins))
        )

    def stranger_rate(self, name: str) -> float:
        """Return the probability that two unrelated people agree exactly on an attribute (the u-probability)."""
        return float(self.rates[name][_STRANGERS, -1])

    def weights(self) -> list[tuple[str, str, float, float, float]]:
        """Return the m-probability, u-probability and match weight in bits for each attribute and agreement level."""
        return [
            (name, level, float(m_prob), float(u_prob), float(np.log2(m_prob / u_prob)))
            for name, levels in LEVELS.items()
            for level, m_prob, u_prob in zip(
                ("none", *levels), *self.rates[name][[_SAME, _STRANGERS]]
            )
        ]

    def _kind_probabilities(self) -> np.ndarray:
        likelihoods = np.stack(
            [
                prior
                * reduce(
                    np.multiply.outer,
                    [rates[class_index] for rates in self.rates.values()],
                )
                for class_index, prior in enumerate(self.shares)
            ]
        )
        return likelihoods / likelihoods.sum(axis=0)


def _level_counts(counts: np.ndarray, axis: int) -> np.ndarray:
    return np.moveaxis(counts, axis, 0).reshape(counts.shape[axis], -1).sum(axis=1)


def _initial_level_probabilities(name: str, level_counts: np.ndarray) -> np.ndarray:
    u_probs = (level_counts + 1) / (level_counts + 1).sum()
    m_probs = np.full(
        len(level_counts),
        (1 - _INITIAL_AGREEMENT_PROBABILITY) / (len(level_counts) - 1),
    )
    m_probs[-1] = _INITIAL_AGREEMENT_PROBABILITY
    return np.stack(
        [m_probs, m_probs if name in _HOUSEHOLD_FIELDS else u_probs, u_probs]
    )
