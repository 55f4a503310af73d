"""Vectorized word and character tokenization for batches of texts."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from doseline.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    lengths_to_offsets,
    mix64,
    unpack_rows,
)

SPACE = ord(" ")

_LOW_BYTES = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def build_translation_table(separators: bytes, lower_case: bool = True) -> bytes:
    """Build a translation table that maps ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class Words:
    """Tokenized UTF-8 texts, as word spans in one buffer. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes], table: bytes):
        self.original = b"\n".join([b"", *texts, b" " * 8])
        self.buffer = np.frombuffer(self.original.translate(table), np.uint8)
        in_word = self.buffer != SPACE
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_idx, side="right") - 1

    def spellings(self, word_idx: np.ndarray) -> pa.Array:
        words_and_separators = binary_array(
            self.buffer, np.append(self._edges, len(self.buffer))
        )
        return words_and_separators.take(2 * word_idx)

    def heads(
        self, word_idx: np.ndarray | slice = slice(None), offset: int = 0
    ) -> np.ndarray:
        """Read up to eight bytes of each word, starting at ``offset``, as a little-endian integer."""
        u64_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=1)
        starts = self.starts[word_idx] + offset
        return u64_view[starts] & _LOW_BYTES.take(
            self.ends[word_idx] - starts, mode="clip"
        )

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits. Hashing is vectorized over eight-byte chunks, except for very long words."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads() ^ (lengths.astype(np.uint64) * GOLDEN_GAMMA))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[pending] = mix64(hashes[pending] ^ self.heads(pending, offset))
            pending = pending[lengths[pending] > offset + 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh64_intdigest(
                self.buffer[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def character_places(self, offsets: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the buffer to character offsets within the corresponding texts."""
        if not offsets.size:
            return offsets
        continuations = np.flatnonzero(self.buffer >> 6 == 0b10)
        starts = self.text_starts[text_idx]
        return (
            offsets
            - starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, starts)
            )
        )


def code_points(
    texts: Sequence[bytes], before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of UTF-8 texts, each wrapped in ``before`` and ``after``, and per-text offsets."""
    return unpack_rows(
        [
            f"{before}{text.decode(errors='replace')}{after}".encode("utf-32-le")
            for text in texts
        ],
        "<u4",
    )
