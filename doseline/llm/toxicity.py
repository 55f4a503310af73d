"""Toxicity classification by multiple-instance learning: sentence scores are learned from document labels.

A logistic model scores each sentence from its word and word-prefix features (``cues``). A document is clean only if
every sentence is, so the scores are combined by noisy-OR (Viola et al., "Multiple Instance Boosting for Object
Detection", 2005). Training maximises the likelihood of the document labels under that rule. A document-level leak term
absorbs toxic labels that no sentence explains, so they do not inflate the scores of long, clean documents.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, log, when

from doseline.llm.arrays import (
    list_array,
    mix64,
    offsets_to_row_indices,
    row_sums,
    struct_array,
)
from doseline.llm.descent import Adam
from doseline.llm.frames import batch_by_bytes, map_texts, with_fields
from doseline.llm.sampling import collect_sample, sample_labelled_documents
from doseline.llm.texts import NOT_ALPHANUMERIC, Words, build_translation_table
from doseline.scratch import materialize

_TRANSLATION_TABLE = build_translation_table(NOT_ALPHANUMERIC)
_SENTENCE_ENDS = bytes(code in b".!?\n" for code in range(256))
_PREFIX_BYTES = range(3, 9)

# Fixed intercept, in log odds, that a sentence's feature weights must outweigh for it to score as toxic.
_BIAS = -16.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The model is fitted on untruncated texts totalling ``max_sample_bytes``.

    Feature selection keeps the ``max_cues`` features most associated with toxic documents. Their likelihood-ratio
    statistic must reach ``min_evidence`` or, in a tiny sample, a quarter of its maximum possible value. Gradient
    descent runs for ``steps`` iterations, with L2 regularization strength ``shrinkage``.
    """

    max_sample_bytes: int = 32 * 2**20
    max_cues: int = 20_000
    min_evidence: float = 20.0
    steps: int = 300
    rate: float = 0.5
    shrinkage: float = 1e-4


class _Sentences:
    """A batch of texts split into sentences at ``.``, ``!``, ``?`` and newlines. Each has at least one word."""

    def __init__(self, texts: Sequence[bytes]):
        self.words = words = Words(texts, _TRANSLATION_TABLE)
        terminators = np.flatnonzero(
            np.frombuffer(words.original.translate(_SENTENCE_ENDS), bool)
        )
        is_start = np.zeros(len(words) + 1, bool)
        is_start[np.searchsorted(words.starts, terminators)] = is_start[
            words.bounds
        ] = True
        self.word_bounds = np.flatnonzero(is_start)
        self.bounds = np.searchsorted(self.word_bounds, words.bounds)

    def cues(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and sentence index of every word and word-prefix feature."""
        words = self.words
        sentence_idx = offsets_to_row_indices(self.word_bounds)
        hash_chunks = [words.hashes()]
        sentence_chunks = [sentence_idx]
        prefixes = words.heads()
        lengths = words.ends - words.starts
        for size in _PREFIX_BYTES:
            eligible = np.flatnonzero(lengths >= size)
            prefixes = prefixes[eligible]
            lengths = lengths[eligible]
            sentence_idx = sentence_idx[eligible]
            hash_chunks.append(mix64(prefixes & (256**size - 1)))
            sentence_chunks.append(sentence_idx)
        return np.concatenate(hash_chunks).view(np.int64), np.concatenate(
            sentence_chunks
        )

    def known_cues(self, features: pd.Index) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (feature index, sentence index) pairs for occurrences of ``features``."""
        hashes, sentence_idx = self.cues()
        feature_idx = features.get_indexer(hashes)
        return np.divmod(
            pd.unique(
                feature_idx[feature_idx >= 0] << 32 | sentence_idx[feature_idx >= 0]
            ),
            2**32,
        )


@dataclass(frozen=True)
class ToxicityModel:
    cues: pd.Index
    weights: np.ndarray
    leak: float

    def assess(self, text: Column | str, sentence_threshold: float) -> Column:
        def score_batch(texts: list[bytes]) -> pa.Array:
            sentences = _Sentences(texts)
            feature_idx, sentence_idx = sentences.known_cues(self.cues)
            hazards = _compute_hazards(
                self.weights, feature_idx, sentence_idx, sentences.bounds[-1]
            )
            scores = -np.expm1(-hazards)
            words = sentences.words
            toxic_idx = np.flatnonzero(scores >= sentence_threshold)
            first = sentences.word_bounds[toxic_idx]
            last = sentences.word_bounds[toxic_idx + 1] - 1
            start, end = words.character_places(
                np.stack([words.starts[first], words.ends[last]]), words.text_of(first)
            )
            spans = struct_array(start=start, end=end, score=scores[toxic_idx])
            return struct_array(
                score=1
                - (1 - self.leak) * np.exp(-row_sums(hazards, sentences.bounds)),
                offending=list_array(
                    spans, np.searchsorted(toxic_idx, sentences.bounds)
                ),
            )

        schema = "score double, offending array<struct<start: long, end: long, score: double>>"
        return map_texts(text, score_batch, schema)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit on a bounded sample of documents labelled 0 or 1 in ``labels``. Learns no features without both classes."""
    sample = materialize(
        sample_labelled_documents(
            documents, labels, label, config.max_sample_bytes
        ).distinct()
    )
    features = _select_candidate_features(sample, config)
    return _fit_toxicity_model(*collect_sample(sample), features, config)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    sentence_threshold: float = 0.5,
) -> DataFrame:
    """Add the document-level ``score`` of ``text``, ``predicted`` (1 if ``score >= threshold``) and ``offending``.

    ``offending`` lists the sentences scoring at least ``sentence_threshold``, each with a zero-based, half-open
    character span from its first word through its last. Existing columns with these names are overwritten. A null or
    empty text has no sentences, so its score is the leak probability. Duplicate rows are preserved.
    """
    scored = with_fields(documents, model.assess("text", sentence_threshold))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _select_candidate_features(sample: DataFrame, config: TrainingConfig) -> pd.Index:
    """Select features that are overrepresented in toxic documents, using a G-test on their 2x2 contingency tables."""
    class_counts = dict(sample.groupBy("positive").count().collect())
    toxic_total = class_counts.get(True, 0)
    clean_total = class_counts.get(False, 0)
    partial_counts = sample.mapInArrow(
        _count_features, "cue long, toxic long, clean long"
    )
    counts = partial_counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / (toxic + clean))).otherwise(0.0)
            for count in (toxic, clean)
        )

    toxic, clean = col("toxic"), col("clean")
    alt_loglik = log_likelihood(toxic, clean) + log_likelihood(
        toxic_total - toxic, clean_total - clean
    )
    null_loglik = log_likelihood(lit(toxic_total), lit(clean_total))
    g_stat = 2 * (alt_loglik - null_loglik)
    threshold = least(lit(config.min_evidence), -null_loglik / 2)
    candidates = counts.where(
        (toxic * clean_total > clean * toxic_total) & (g_stat >= threshold)
    )
    return pd.Index(
        candidates.orderBy(g_stat.desc(), "cue")
        .limit(config.max_cues)
        .toArrow()["cue"]
        .to_numpy()
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial toxic and clean document frequencies for each feature."""
    for batch in batches:
        for positive in (True, False):
            for texts in batch_by_bytes(
                batch["text"].filter(pc.equal(batch["positive"], positive))
            ):
                sentences = _Sentences(texts)
                hashes, sentence_idx = sentences.cues()
                codes, features = pd.factorize(hashes)
                counts = np.bincount(
                    pd.unique(
                        codes * len(texts)
                        + offsets_to_row_indices(sentences.bounds)[sentence_idx]
                    )
                    // len(texts)
                )
                yield pa.record_batch(
                    {
                        "cue": features,
                        "toxic": counts * positive,
                        "clean": counts * (not positive),
                    }
                )


def _compute_hazards(
    weights: np.ndarray,
    feature_idx: np.ndarray,
    sentence_idx: np.ndarray,
    n_sentences: int,
) -> np.ndarray:
    """Compute -log P(clean) for each sentence, or zero if it has no features. Hazards are additive under noisy-OR."""
    return np.logaddexp(
        0, _BIAS + np.bincount(sentence_idx, weights[feature_idx], n_sentences)
    ) - np.logaddexp(0, _BIAS)


def _fit_toxicity_model(
    texts: Sequence[bytes],
    is_toxic: np.ndarray,
    features: pd.Index,
    config: TrainingConfig,
) -> ToxicityModel:
    """Fit by projected gradient descent. Weights stay non-negative so that benign words cannot offset toxic ones."""
    feature_idx, sentence_idx, doc_idx = _build_instances(texts, features)
    weights = np.full(len(features), -_BIAS / 2)
    leak = 0.1
    optimizer = Adam(weights)
    for step in range(config.steps):
        hazards = _compute_hazards(weights, feature_idx, sentence_idx, len(doc_idx))
        toxic_prob = 1 - (1 - leak) * np.exp(-np.bincount(doc_idx, hazards, len(texts)))
        sentence_grads = (1 - is_toxic / toxic_prob)[doc_idx] * -np.expm1(-hazards)
        gradient = (
            np.bincount(feature_idx, sentence_grads[sentence_idx], len(features))
            + config.shrinkage * weights
        )
        optimizer.step(gradient, config.rate * (1 - step / config.steps))
        weights.clip(0, None, out=weights)
        leak = (np.sum(is_toxic * leak / toxic_prob) + 0.5) / (len(texts) + 5)
    return ToxicityModel(features[weights > 0], weights[weights > 0], leak)


def _build_instances(
    texts: Sequence[bytes], features: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (feature, sentence) index pairs and each sentence's document index. Skips sentences with no features."""
    pairs = [np.empty((2, 0), np.int64)]
    doc_offset = 0
    for batch in batch_by_bytes(pa.array(texts, pa.binary())):
        sentences = _Sentences(batch)
        feature_idx, sentence_idx = sentences.known_cues(features)
        pairs.append(
            [
                feature_idx,
                (offsets_to_row_indices(sentences.bounds)[sentence_idx] + doc_offset)
                << 32
                | sentence_idx,
            ]
        )
        doc_offset += len(batch)
    feature_idx, sentence_keys = np.concatenate(pairs, axis=1)
    unique_keys, sentence_idx = np.unique(sentence_keys, return_inverse=True)
    return feature_idx, sentence_idx, unique_keys >> 32
