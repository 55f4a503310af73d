"""Word-level Wu-Manber multi-pattern search ("A Fast Algorithm for Multi-Pattern Searching", 1994).

Each symbol is a word. The block of words ending at a cursor is hashed, and the shift table gives how far the cursor
can advance without missing a match. When the shift is zero, the block hash selects a bucket of patterns with that
suffix, the prefix hash filters the candidates, and an exact word comparison verifies each match. The scan is
vectorized over many cursors, each covering its own segment of the text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doseline.llm.arrays import hash_rows, concat_ranges
from doseline.llm.texts import Words

_WORDS_PER_CURSOR = 96
_CELLS_PER_PATTERN = 16


class PatternSet:
    """Distinct patterns of equal word count. ``patterns`` holds indices into ``vocabulary`` and its ``hashes``."""

    def __init__(self, patterns: np.ndarray, vocabulary: pa.Array, hashes: np.ndarray):
        self._patterns = patterns
        self._spellings = vocabulary
        n_patterns, self.length = patterns.shape
        self._block = (self.length + 3) // 4
        self._cell_shift = 64 - max(12, (n_patterns * _CELLS_PER_PATTERN).bit_length())
        word_hashes = hashes[patterns.T]
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            2 ** (64 - self._cell_shift), max_shift, np.min_scalar_type(max_shift)
        )
        for end in range(self._block, self.length + 1):
            block_hashes = hash_rows(word_hashes[end - self._block : end], n_patterns)
            self._shifts[block_hashes >> self._cell_shift] = self.length - end
        keys = _bucket_keys(
            block_hashes, hash_rows(word_hashes[: -self._block], n_patterns)
        )
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def occurrences(
        self, words: Words, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern index of every match. Matches never cross text boundaries."""
        ends = np.concatenate([np.empty(0, np.intp), *self._possible_ends(word_hashes)])
        ends = ends[words.text_of(ends - self.length + 1) == words.text_of(ends)]
        prefix_hashes = self._hash_ending_at(
            word_hashes, ends - self._block, self.length - self._block
        )
        keys = _bucket_keys(
            self._hash_ending_at(word_hashes, ends, self._block), prefix_hashes
        )
        bucket_starts = np.searchsorted(self._keys, keys)
        sizes = np.searchsorted(self._keys, keys, side="right") - bucket_starts
        starts = np.repeat(ends - self.length + 1, sizes)
        pattern_idx = self._by_key[concat_ranges(bucket_starts, sizes)]
        for pos in range(self.length):
            is_match = pc.equal(
                words.spellings(starts + pos),
                self._spellings.take(self._patterns[pattern_idx, pos]),
            )
            is_match = is_match.to_numpy(zero_copy_only=False)
            starts = starts[is_match]
            pattern_idx = pattern_idx[is_match]
        return starts, pattern_idx

    def _possible_ends(self, word_hashes: np.ndarray) -> Iterator[np.ndarray]:
        cursors = np.arange(self.length - 1, len(word_hashes), _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(word_hashes))
        while len(cursors):
            shifts = self._shifts[
                self._hash_ending_at(word_hashes, cursors, self._block)
                >> self._cell_shift
            ]
            yield cursors[shifts == 0]
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]

    @staticmethod
    def _hash_ending_at(
        word_hashes: np.ndarray, ends: np.ndarray, n_words: int
    ) -> np.ndarray:
        return hash_rows(
            [word_hashes[ends - offset] for offset in reversed(range(n_words))],
            len(ends),
        )


def _bucket_keys(suffix_hashes: np.ndarray, prefix_hashes: np.ndarray) -> np.ndarray:
    """Build sort keys that bucket patterns by suffix hash and order each bucket by prefix hash."""
    return suffix_hashes >> 32 << 32 | prefix_hashes >> 32
