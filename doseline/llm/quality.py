"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., "Bag of Tricks for Efficient
Text Classification", 2017).

Words, word bigrams and character n-grams are hashed to learned embeddings. A text is represented by its mean embedding
and classified with a softmax. Case and punctuation are preserved because they are key signals of low-quality text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from doseline.llm.arrays import row_sums, chunked_row_sums
from doseline.llm.frames import map_texts
from doseline.llm.sampling import collect_sample, sample_labelled_documents
from doseline.llm.texts import WHITE_SPACE, Words, build_translation_table, code_points

_TRANSLATION_TABLE = build_translation_table(WHITE_SPACE, lower_case=False)
_CHARACTERS_PER_CHUNK = 2**16

# The prime nearest to 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the quality classifier.

    The model has ``2 ** bucket_bits`` embeddings of dimension ``width``, and ``gram_lengths`` sets the character n-gram
    sizes. SGD runs for ``epochs`` epochs over untruncated texts totalling at most ``max_sample_bytes``, with a learning
    rate that decays linearly from ``rate``.
    """

    bucket_bits: int = 18
    width: int = 8
    gram_lengths: tuple[int, ...] = (2, 3, 4)
    epochs: int = 4
    rate: float = 2.0
    max_sample_bytes: int = 8 * 2**20
    seed: int = 0


class _Features:
    """Hashed feature buckets for a batch of texts.

    One n-gram of each length starts at every character, including the padding before each text.
    """

    def __init__(self, texts: Sequence[bytes], config: TrainingConfig):
        self._lengths = config.gram_lengths
        self._bits = config.bucket_bits
        padding = max(self._lengths) - 1
        points, self.character_bounds = code_points(texts, before=" " * padding)
        self._points = np.pad(points, (0, padding), constant_values=ord(" "))
        words = Words(texts, _TRANSLATION_TABLE)
        hashes = words.hashes()
        previous_hashes = np.append(np.uint64(0), hashes)
        previous_hashes[words.bounds] = 2**63
        # Bigrams are unordered (XOR), so all pairs of identical adjacent words hash to the same bucket.
        self.word_buckets = np.stack([hashes, hashes ^ previous_hashes[:-1]]) >> (
            64 - self._bits
        )
        self.word_bounds = words.bounds
        self.counts = (
            np.diff(self.character_bounds) * len(self._lengths)
            + np.diff(words.bounds) * 2
        )

    def character_buckets(self, span: slice) -> np.ndarray:
        hashes = np.ones(span.stop - span.start, np.uint32)
        buckets = []
        for length in range(1, max(self._lengths) + 1):
            hashes = (
                hashes ^ (hashes >> 15) ^ self._points[length - 1 :][span]
            ) * _HASH_MULTIPLIER
            if length in self._lengths:
                buckets.append(hashes >> (32 - self._bits))
        return np.stack(buckets)

    def bag(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's distinct feature buckets and their relative frequencies."""
        char_buckets = self.character_buckets(
            slice(*self.character_bounds[text_idx : text_idx + 2])
        )
        word_buckets = self.word_buckets[
            :, slice(*self.word_bounds[text_idx : text_idx + 2])
        ]
        buckets, counts = np.unique(
            np.append(char_buckets, word_buckets.astype(np.uint32)), return_counts=True
        )
        return buckets, (counts / self.counts[text_idx]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    learning: TrainingConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probability(self, text: Column | str) -> Column:
        """Return the softmax probability of class 1.

        Mean pooling is linear, so tasks only need one log-odds weight per bucket instead of the full embeddings.
        """
        weights = self.embeddings @ (self.output[1] - self.output[0])
        bias = self.bias
        config = self.learning

        def score_batch(texts: list[bytes]) -> pa.Array:
            features = _Features(texts, config)
            word_sums = row_sums(
                weights.take(features.word_buckets.view(np.int64)).sum(axis=0),
                features.word_bounds,
            )
            char_sums = chunked_row_sums(
                lambda span: weights.take(features.character_buckets(span)).sum(axis=0),
                features.character_bounds,
                _CHARACTERS_PER_CHUNK,
            )
            log_odds = (
                (word_sums + char_sums) / np.maximum(features.counts, 1)
                + bias[1]
                - bias[0]
            )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return map_texts(text, score_batch, "double")


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on a size-limited sample of the documents labelled 0 or 1 in ``labels``.

    If there are no such documents, the model scores every text 0.5.
    """
    texts, is_positive = collect_sample(
        sample_labelled_documents(documents, labels, label, config.max_sample_bytes)
    )
    features = _Features(texts, config)
    rng = np.random.default_rng(config.seed)
    bags = [features.bag(text_idx) for text_idx in range(len(texts))]
    embeddings = np.zeros((2**config.bucket_bits, config.width), np.float32)
    output_weights = rng.normal(0, config.width**-0.5, (2, config.width)).astype(
        np.float32
    )
    bias = np.zeros(2)

    training_order = np.concatenate(
        [rng.permutation(len(texts)) for _ in range(config.epochs)]
    )
    for step, text_idx in enumerate(training_order):
        buckets, freqs = bags[text_idx]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = freqs @ vectors
        logits = output_weights @ mean_embedding + bias
        error = np.exp(logits - np.logaddexp(*logits)) - [
            not is_positive[text_idx],
            is_positive[text_idx],
        ]
        error = (error * config.rate * (1 - step / len(training_order))).astype(
            np.float32
        )
        # Normalise the update so that it moves the mean embedding equally far for long and short texts.
        embeddings[buckets] = (
            vectors
            - (freqs / (freqs @ freqs))[:, None] @ (error @ output_weights)[None]
        )
        output_weights -= np.outer(error, mean_embedding) / (
            1 + mean_embedding @ mean_embedding
        )
        bias -= error / config.width
    return QualityModel(config, embeddings, output_weights, bias)


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``score`` for each full ``text``, and ``predicted``: 1 if the score is at least ``threshold``, else 0.

    Existing columns with those names are overwritten. Null text is scored as empty, and duplicate rows are kept.
    """
    scored = documents.withColumn("score", model.probability("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
