"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), stored as sorted arrays of n-gram hashes."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from doseline.llm.arrays import find_sorted, hash_rows

# Base probability for unseen characters: uniform over all Unicode code points.
_UNIFORM = 1 / (sys.maxunicode + 1)


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of one order, derived from higher-order or duplicated input n-grams.

    ``keys`` and ``context_keys`` are sorted hashes of the n-grams and their contexts (all but the last character).
    ``context`` maps each n-gram to its index in ``context_keys``, and ``of_longer`` maps each input n-gram to its
    index in ``keys``.
    """

    keys: np.ndarray
    context_keys: np.ndarray
    context: np.ndarray
    of_longer: np.ndarray


def build_suffix_chain(characters: np.ndarray) -> list[NGrams]:
    """Build the suffix ``NGrams`` of every order, highest first, from a matrix with one n-gram per column."""
    chain = []
    while len(characters):
        hashes = hash_rows(characters, characters.shape[1])
        keys, first_idx, inverse_idx = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        context_keys, context_idx = np.unique(
            hash_rows(characters[:-1, first_idx], len(first_idx)), return_inverse=True
        )
        chain.append(NGrams(keys, context_keys, context_idx, inverse_idx))
        characters = characters[1:, first_idx]
    return chain


@dataclass(frozen=True)
class _Level:
    """Discounted n-gram ``probabilities`` and per-context backoff weights (``passed_down``) for one order.

    The last entry of each of these two arrays is the default for unseen keys.
    """

    keys: np.ndarray
    probabilities: np.ndarray
    context_keys: np.ndarray
    passed_down: np.ndarray


@dataclass(frozen=True)
class CharacterModel:
    levels: Sequence[_Level]

    @classmethod
    def from_counts(
        cls, characters: np.ndarray, counts: np.ndarray
    ) -> "CharacterModel":
        """Fit a model from the highest-order n-gram counts. Lower orders use continuation counts."""
        levels = []
        for ngrams in build_suffix_chain(characters):
            counts = np.bincount(ngrams.of_longer, counts)
            num_singletons = np.sum(counts == 1)
            num_doubletons = np.sum(counts == 2)
            discount = (num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2)
            context_totals = np.bincount(ngrams.context, counts)
            probabilities = np.append(
                (counts - discount) / context_totals[ngrams.context], 0
            ).astype(np.float32)
            backoff_weights = np.append(
                discount * np.bincount(ngrams.context) / context_totals, 1
            ).astype(np.float32)
            levels.append(
                _Level(ngrams.keys, probabilities, ngrams.context_keys, backoff_weights)
            )
            counts = np.ones(len(ngrams.keys))
        return cls(levels)

    def bits(self, chain: Sequence[NGrams]) -> np.ndarray:
        """Return the surprisal, in bits, of the last character of each n-gram passed to ``build_suffix_chain``."""
        probability = _UNIFORM
        for level, ngrams in zip(reversed(self.levels), reversed(chain)):
            backoff_weights = level.passed_down[
                find_sorted(level.context_keys, ngrams.context_keys)
            ].astype(np.float64)
            discounted_probability = level.probabilities[
                find_sorted(level.keys, ngrams.keys)
            ]
            probability = (
                discounted_probability + backoff_weights[ngrams.context] * probability
            )[ngrams.of_longer]
        return -np.log2(probability)
