"""A small causal self-attention language model over subword ids, with backpropagation.

It has one masked attention head with a learned position bias, a residual connection and a tanh layer. The softmax
is factored by token class (Goodman, "Classes for Fast Maximum Entropy Training", 2001): the network predicts the
class of the next token, and P(token | class) is estimated from corpus counts. Probabilities therefore sum to
one over the whole vocabulary, at a cost that does not depend on its size.
"""

import math
from dataclasses import dataclass

import numpy as np

from doseline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)

_WINDOWS_PER_BATCH = 96
_LOG2_E = math.log2(math.e)

# Exponentials up to this exponent can be summed in float32 without overflow.
_MAX_EXPONENT = 72.0


@dataclass(frozen=True)
class Architecture:
    """Model dimensions.

    A sliding window of ``window`` tokens advances by ``stride`` and predicts ``stride`` tokens; the rest of it is
    context. The ``embedded_tokens`` most frequent tokens have their own embeddings, and all others use their class
    embedding.
    """

    window: int = 32
    stride: int = 24
    width: int = 16
    classes: int = 64
    embedded_tokens: int = 2048

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "The stride must be positive and no longer than the window"
            )

    def shapes(self) -> dict[str, tuple[int, int]]:
        return {
            "embedding": (self.classes + self.embedded_tokens, self.width),
            "query_key": (self.width, self.width),
            "position_bias": (self.stride, self.window),
            "value": (self.width, self.width),
            "output": (self.classes, self.width),
        }

    def largest_weight(self) -> float:
        """Return a bound on weight magnitude that prevents softmax overflow.

        The bound holds because attention scores and logits are sums of weights multiplied by tanh outputs.
        """
        return _MAX_EXPONENT / (self.width + 1)

    def matrices(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Split the flat weight vector into named matrix views."""
        shapes = self.shapes()
        parts = np.split(
            weights, np.cumsum([rows * columns for rows, columns in shapes.values()])
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts)
        }


@dataclass(frozen=True)
class TokenTable:
    """Lookup arrays indexed by token id: embedding row, token class and log P(token | class)."""

    row: np.ndarray
    token_class: np.ndarray
    log_share: np.ndarray


class Windows:
    """Sliding windows over tokenized texts, in which every token is a target exactly once.

    Windows never cross text boundaries. Texts are left-padded with ``end_id``, so it also acts as the BOS token.
    """

    def __init__(
        self, ids: np.ndarray, text_offsets: np.ndarray, end_id: int, arch: Architecture
    ):
        lengths = np.diff(text_offsets)
        window_counts = -(-lengths // arch.stride)
        self.bounds = lengths_to_offsets(window_counts)
        text_idx = offsets_to_row_indices(self.bounds)
        pos = (np.arange(len(text_idx)) - self.bounds[text_idx]) * arch.stride
        left_padding = arch.window - arch.stride + 1
        starts = lengths_to_offsets(left_padding + window_counts * arch.stride)
        padded = np.full(starts[-1], end_id, ids.dtype)
        padded[concat_ranges(starts[:-1] + left_padding, lengths)] = ids
        self._spans = np.lib.stride_tricks.sliding_window_view(padded, arch.window + 1)
        self._starts = starts[text_idx] + pos
        self._tokens_left = lengths[text_idx] - pos
        self._stride = arch.stride

    def __len__(self) -> int:
        return len(self._starts)

    def batch(
        self, indices: slice | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the input ids, next-token targets and non-padding target mask for the selected windows."""
        spans = self._spans[self._starts[indices]].astype(np.intp)
        target_mask = np.arange(self._stride) < self._tokens_left[indices, None]
        return spans[:, :-1], spans[:, -self._stride :].ravel(), target_mask.ravel()


@dataclass(frozen=True)
class AttentionModel:
    sizes: Architecture
    tokens: TokenTable
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, arch: Architecture, tokens: TokenTable, seed: int
    ) -> "AttentionModel":
        """Initialise a model with uniform class probabilities and attention biased towards recent tokens."""
        rng = np.random.default_rng(seed)
        num_weights = sum(rows * columns for rows, columns in arch.shapes().values())
        weights = rng.normal(0, arch.width**-0.5, num_weights).astype(np.float32)
        matrices = arch.matrices(weights)
        matrices["position_bias"][:] = 2 - 1.5 * np.log1p(
            np.abs(_relative_positions(arch) - 1)
        )
        matrices["output"][:] = 0
        return cls(arch, tokens, weights)

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the natural log probability of each text."""
        network, window_sums = Network(self), []
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            inputs, targets, target_mask = windows.batch(
                slice(start, start + _WINDOWS_PER_BATCH)
            )
            exp_logits, exp_sums = network.forward(inputs)
            log_probs = np.log(
                exp_logits.take(network.cells(targets)) / exp_sums
            ) + self.tokens.log_share.take(targets)
            window_sums.append(
                (log_probs * target_mask).reshape(len(inputs), -1).sum(axis=1)
            )
        return row_sums(np.concatenate(window_sums), windows.bounds)


class Network:
    """Forward and backward passes over one batch of windows.

    Arrays keep a batch axis because small matrix multiplications need no repacking. ``exp2`` with inputs scaled by
    log2(e) replaces the slower ``exp``.
    """

    def __init__(self, model: AttentionModel):
        self._sizes = model.sizes
        self._tokens = model.tokens
        self._weights = model.sizes.matrices(model.weights)
        self._causal_mask = (_relative_positions(model.sizes) >= 0).astype(
            model.weights.dtype
        )
        self._embedding_cells = np.arange(self._weights["embedding"].size).reshape(
            -1, model.sizes.width
        )
        self._gradient = np.zeros_like(model.weights)
        self._gradients = model.sizes.matrices(self._gradient)

    def cells(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of each target's class in the flattened logits."""
        num_classes = self._sizes.classes
        return self._tokens.token_class.take(targets) + np.arange(
            0, len(targets) * num_classes, num_classes
        )

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return exponentiated next-token class logits and their sums for each window's last ``stride`` positions."""
        weights, arch = self._weights, self._sizes
        embedding_rows = self._tokens.row.take(inputs)
        context = weights["embedding"].take(embedding_rows, axis=0)
        keys = np.ascontiguousarray(context.mT)
        residual = np.ascontiguousarray(context[:, -arch.stride :])
        queries = residual @ weights["query_key"]
        np.tanh(queries, out=queries)
        attention = (queries * _LOG2_E) @ keys
        np.exp2(attention, out=attention)
        attention *= np.exp(weights["position_bias"]) * self._causal_mask
        attention_sums = _broadcast_row_sums(attention, arch.width)
        attended = attention @ context
        attended /= attention_sums
        hidden = attended @ weights["value"]
        hidden += residual
        np.tanh(hidden, out=hidden)
        self._kept = (
            embedding_rows,
            context,
            keys,
            residual,
            queries,
            attention,
            attention_sums,
            attended,
            hidden,
        )
        exp_logits = hidden @ np.multiply(weights["output"].T, _LOG2_E, order="C")
        np.exp2(exp_logits, out=exp_logits)
        return exp_logits, exp_logits.reshape(-1, arch.classes) @ np.ones(
            arch.classes, exp_logits.dtype
        )

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, target_mask: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood of the targets selected by ``target_mask``.

        The returned buffer is overwritten by the next call.
        """
        weights = self._weights
        gradients = self._gradients
        arch = self._sizes
        d_logits, exp_sums = self.forward(inputs)
        (
            rows,
            context,
            keys,
            residual,
            queries,
            attention,
            attention_sums,
            attended,
            hidden,
        ) = self._kept

        d_logits.ravel()[self.cells(targets)] -= exp_sums
        scale = np.repeat(
            target_mask / (exp_sums * int(target_mask.sum())), arch.width
        ).reshape(hidden.shape)
        scaled_hidden = hidden * scale
        gradients["output"][:] = _sum_outer_products(d_logits, scaled_hidden)
        scaled_hidden *= hidden
        scale -= scaled_hidden
        d_hidden = d_logits @ weights["output"]
        d_hidden *= scale
        gradients["value"][:] = _sum_outer_products(attended, d_hidden)

        d_attended = d_hidden @ weights["value"].T.copy()
        d_attended /= attention_sums
        attended *= d_attended
        d_scores = d_attended @ keys
        d_scores -= _broadcast_row_sums(attended, arch.window)
        d_scores *= attention
        gradients["position_bias"][:] = d_scores.sum(axis=0)
        d_context = attention.mT @ d_attended
        d_context += d_scores.mT @ queries

        d_queries = d_scores @ context
        queries *= queries
        queries *= d_queries
        d_queries -= queries
        gradients["query_key"][:] = _sum_outer_products(residual, d_queries)
        d_hidden += d_queries @ weights["query_key"].T.copy()
        d_context[:, -arch.stride :] += d_hidden
        gradients["embedding"][:] = 0
        np.add.at(
            gradients["embedding"].ravel(),
            self._embedding_cells.take(rows, axis=0).ravel(),
            d_context.ravel(),
        )
        return self._gradient


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the per-token outer products of ``left`` and ``right`` over all tokens."""
    return (left.mT @ right).sum(axis=0)


def _broadcast_row_sums(values: np.ndarray, num_columns: int) -> np.ndarray:
    """Repeat each row's sum across ``num_columns``. On short rows, matmul is much faster than sum and broadcast."""
    return values @ np.ones((values.shape[-1], num_columns), values.dtype)


def _relative_positions(arch: Architecture) -> np.ndarray:
    """Return query position minus key position for each pair in a window; negative for future tokens."""
    return np.arange(arch.window - arch.stride, arch.window)[:, None] - np.arange(
        arch.window
    )
