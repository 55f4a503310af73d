"""Subword tokenization with a published byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import octet_length

from doseline.llm.arrays import binary_array, list_array, unpack_rows
from doseline.llm.frames import map_texts

VOCABULARY_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# GPT-2 style pre-tokenization pattern, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_WORD_BYTES = 4096

# Each distinct word is encoded once per batch, so larger batches are cheaper.
_BATCH_BYTES = 8 * 2**20

# Cannot occur inside a word, because texts are always split before a space that follows a NUL byte.
_WORD_SEPARATOR = "\0 \0"

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


class Vocabulary:
    """A BPE vocabulary from a rank file of "base64 id" lines, by default the multilingual one in ``$TOKENIZER_DIR``.

    ``end_id``, the id after the last rank, terminates every text and is never produced by text content. Token ids
    match the standard encoder, except that words over ``MAX_WORD_BYTES`` are split first, as BPE merging is quadratic.
    Decoding always restores the original text.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(
            os.environ[VOCABULARY_DIR_ENV_VAR], DEFAULT_VOCABULARY
        )
        with open(path, "rb") as rank_file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, rank_file)
            }
        self.name = os.path.basename(path)
        self.end_id = max(ranks.values()) + 1
        self.size = self.end_id + 1
        self.dtype = "<u2" if self.size <= 2**16 else "<u4"
        self._encoding = tiktoken.Encoding(
            self.name,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_WORD_SEPARATOR: self.end_id},
        )

    def ids(self, text: Column | str) -> Column:
        """Return the token ids followed by ``end_id``, packed as ``dtype`` in a binary value. Null counts as empty."""
        return map_texts(
            text,
            lambda texts: binary_array(*self.encode(texts)),
            "binary",
            _BATCH_BYTES,
        )

    def length(self, ids: Column | str) -> Column:
        """Return the number of tokens in a packed ``ids`` value."""
        return (octet_length(ids) / np.dtype(self.dtype).itemsize).cast("long")

    def count(self, text: Column | str) -> Column:
        """Count the tokens in a text, including ``end_id``."""
        return map_texts(
            text,
            lambda texts: pa.array(np.diff(self.encode(texts)[1])),
            "long",
            _BATCH_BYTES,
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts into a flat array of token ids and per-text offsets."""
        words, word_offsets = _split_words(texts)
        encoded_words = self._spell(words.dictionary)
        terminated_indices = np.insert(
            words.indices.to_numpy(), word_offsets[1:], len(words.dictionary)
        )
        _, byte_offsets, ids = encoded_words.take(terminated_indices).buffers()
        offsets = np.frombuffer(byte_offsets, np.int64)[
            word_offsets + np.arange(len(word_offsets))
        ]
        offsets //= np.dtype(self.dtype).itemsize
        return np.frombuffer(ids, self.dtype, offsets[-1]), offsets

    def _spell(self, words: pa.Array) -> pa.Array:
        """Encode each word as packed token ids, and append an entry containing only ``end_id``."""
        joined = pc.binary_join(
            list_array(words, np.array([0, len(words)])), _WORD_SEPARATOR.encode()
        )[0].as_py()
        delimited_text = joined.decode(errors="replace") + (
            _WORD_SEPARATOR if len(words) else ""
        )
        tokens = self._encoding.encode_to_numpy(delimited_text, allowed_special="all")
        ends = np.flatnonzero(tokens == self.end_id) - np.arange(len(words))
        ids = np.append(tokens[tokens != self.end_id], self.end_id).astype(self.dtype)
        return binary_array(ids, np.concatenate([[0], ends, [len(ids)]])).cast(
            pa.large_binary()
        )

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to text, skipping ``end_id``."""
        return self._encoding.decode(
            [int(token_id) for token_id in ids if token_id != self.end_id]
        )


def _split_words(texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words, including their leading whitespace, and per-text word offsets."""
    data, text_offsets = unpack_rows(texts, "u1")
    boundaries = _find_word_boundaries(data, text_offsets)
    return binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, text_offsets
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find byte offsets that no token spans: text boundaries, and spaces or newlines not preceded by whitespace."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        (data[:-1] > ord(" ")) | (data[:-1] == 0)
    )
    multibyte_ends = np.flatnonzero(is_split[1:] & (data >= 0x80))
    is_split[
        multibyte_ends[np.isin(data[multibyte_ends - 1], _WIDE_SPACE_BYTES)] + 1
    ] = False
    is_split[text_offsets] = True
    splits = np.flatnonzero(is_split)
    too_long = np.flatnonzero(np.diff(splits) > MAX_WORD_BYTES)
    if not len(too_long):
        return splits
    forced_splits = np.concatenate(
        [np.arange(splits[i], splits[i + 1], MAX_WORD_BYTES)[1:] for i in too_long]
    )
    for _ in range(3):
        forced_splits -= data[forced_splits] >> 6 == 0b10
    return np.insert(splits, np.searchsorted(splits, forced_splits), forced_splits)
