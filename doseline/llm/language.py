"""Language identification: predict the language whose character model gives a text the lowest cross-entropy.

Texts are normalized to lowercase letters, with each run of other characters collapsed to one space. A text is rejected
if its cross-entropy under the best model is far above that language's baseline. The margin is calibrated on held-out
labelled texts to approximate a target false rejection rate.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sqrt,
    xxhash64,
)

from doseline.llm.arrays import (
    binary_array,
    hash_rows,
    chunked_row_sums,
    struct_array,
    unpack_rows,
)
from doseline.llm.frames import (
    batch_by_bytes,
    map_texts,
    pack_columns,
    unpack_columns,
    utf8,
    with_fields,
)
from doseline.llm.kneser_ney import CharacterModel, build_suffix_chain
from doseline.llm.sampling import class_names, sample_per_class
from doseline.llm.texts import SPACE, code_points
from doseline.scratch import materialize

UNDETERMINED = "und"

_CALIBRATION_MODULUS = 5
_CHARACTERS_PER_CHUNK = 2**21

# Cross-entropy is noisier for short texts. At this length, sampling noise adds as much variance as content does.
_SHORT_TEXT_LENGTH = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for fitting character n-gram models of the given ``order`` on full texts totalling ``max_sample_bytes``.

    ``false_rejections`` is the target false rejection rate. A text within ``min_margin`` bits per character of its
    language's baseline is never rejected.
    """

    order: int = 4
    max_sample_bytes: int = 16 * 2**20
    false_rejections: float = 0.001
    min_margin: float = 2.0


class _CharacterStream:
    """Normalized texts concatenated into one padded stream. Position ``i`` refers to the n-gram starting at ``i``."""

    def __init__(self, texts: Sequence[bytes], order: int):
        chars, offsets = code_points(texts, after=" ")
        alphabet = np.flatnonzero(np.bincount(chars))
        translation_table = np.full(alphabet[-1] + 1, SPACE, np.uint32)
        for code_point in alphabet.tolist():
            if chr(code_point).isalpha():
                translation_table[code_point] = ord(chr(code_point).lower()[0])
        chars = translation_table.take(chars)
        is_extra_space = (chars == SPACE) & (np.roll(chars, 1) == SPACE)
        offsets -= np.searchsorted(np.flatnonzero(is_extra_space), offsets)
        self.lengths = np.diff(offsets)
        self.bounds = offsets + np.arange(len(offsets)) * (order - 1)
        self._stream = np.insert(
            chars[~is_extra_space], np.repeat(offsets, order - 1), SPACE
        )
        self._order = order

    def distinct_grams(self, chunk: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-grams as columns, each position's n-gram index, and a mask of non-padding n-grams."""
        columns = [
            self._stream[chunk.start + offset : chunk.stop + offset]
            for offset in range(self._order)
        ]
        ngram_idx, keys = pd.factorize(
            hash_rows(columns, chunk.stop - chunk.start), size_hint=2**16
        )
        representative_idx = np.empty(len(keys), np.intp)
        representative_idx[ngram_idx] = np.arange(len(ngram_idx))
        ngrams = np.stack([column[representative_idx] for column in columns])
        return ngrams, ngram_idx, (ngrams[-2:] != SPACE).any(axis=0)


@dataclass(frozen=True)
class LanguageIdentifier:
    order: int
    languages: Sequence[str]
    models: Sequence[CharacterModel]
    usual_entropy: np.ndarray
    margin: float

    def identify(self, text: Column | str) -> Column:
        schema = "lang_pred string, score double, cross_entropy double, n_symbols long, rejected boolean"
        return map_texts(text, self._identify, schema)

    def _identify(self, texts: list[bytes]) -> pa.Array:
        stream = _CharacterStream(texts, self.order)

        def compute_surprisal(chunk: slice) -> np.ndarray:
            ngrams, ngram_idx, non_padding_mask = stream.distinct_grams(chunk)
            chain = build_suffix_chain(ngrams)
            return np.array(
                [model.bits(chain) * non_padding_mask for model in self.models],
                np.float32,
            ).take(ngram_idx, axis=1)

        chunk_size = _CHARACTERS_PER_CHUNK // math.ceil(len(self.models) / 8)
        bits = chunked_row_sums(compute_surprisal, stream.bounds, chunk_size)
        best_idx = bits.argmin(axis=0)
        lengths = np.maximum(stream.lengths, 1)
        has_letters = stream.lengths > 0
        entropy = bits.min(axis=0) / lengths
        excess = (entropy - self.usual_entropy[best_idx]) / np.sqrt(
            1 + _SHORT_TEXT_LENGTH / lengths
        )
        language = np.where(
            has_letters, np.array(self.languages)[best_idx], UNDETERMINED
        )
        return struct_array(
            lang_pred=pa.array(language, pa.string()),
            score=np.where(
                language != UNDETERMINED,
                1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0),
                0,
            ),
            cross_entropy=pa.array(entropy, mask=~has_letters),
            n_symbols=stream.lengths,
            rejected=(language == UNDETERMINED) | (excess > self.margin),
        )


def train_identifier(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train on rows with a non-null ``lang`` and non-empty ``text``. If there are none, every text is undetermined.

    A fifth of the rows are held out by text hash. All of them are used to calibrate the rejection threshold, with
    models fitted without them. The final models are fitted on the full sample.
    """
    if config.order < 2:
        raise ValueError("The n-grams need at least two characters")
    labelled = documents.where(col("lang").isNotNull() & (col("text") != ""))
    examples = labelled.select(
        col("lang").cast("string").alias("label"), utf8("text").alias("text")
    )
    examples = examples.withColumn(
        "aside", pmod(xxhash64("text"), _CALIBRATION_MODULUS) == 0
    )
    languages = class_names(examples) or [UNDETERMINED]
    bytes_per_class = config.max_sample_bytes // len(languages)
    sample = sample_per_class(
        examples, col("text"), octet_length("text"), bytes_per_class
    )
    counts = _count_ngrams(sample, config.order)

    models = _fit_language_models(
        counts.filter(~pc.field("aside")), languages, config.order
    )
    uncalibrated = LanguageIdentifier(
        config.order, languages, models, np.zeros(len(languages)), math.inf
    )
    baseline_entropy, margin = _calibrate(uncalibrated, examples.where("aside"), config)
    return LanguageIdentifier(
        config.order,
        languages,
        _fit_language_models(counts, languages, config.order),
        baseline_entropy,
        margin,
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full ``text``, and a ``rejected`` flag.

    Also adds ``score``, that language's probability among the known languages, and its ``cross_entropy`` in bits per
    symbol over ``n_symbols`` symbols. Existing columns with these names are replaced. A text that is null or has no
    letters is labelled ``und``, scored 0 and rejected. Ties go to the language that sorts first, and duplicate rows
    are preserved.
    """
    return with_fields(documents, identifier.identify("text"))


def drop_rejected(documents: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects and return the rest unchanged."""
    return unpack_columns(
        pack_columns(documents, found=identifier.identify("text")).where(
            ~col("found.rejected")
        )
    )


def _count_ngrams(sample: DataFrame, order: int) -> pa.Table:
    """Return n-gram counts as (``label``, ``aside``, ``gram``, ``count``), at most one row per sample character."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(["label", "aside"], use_threads=False)
                .aggregate([("text", "list")])
            )
            for label, is_holdout, group_texts in zip(
                groups["label"], groups["aside"], groups["text_list"]
            ):
                for texts in batch_by_bytes(group_texts.values):
                    stream = _CharacterStream(texts, order)
                    ngrams, ngram_idx, non_padding_mask = stream.distinct_grams(
                        slice(0, int(stream.bounds[-1]))
                    )
                    packed = binary_array(
                        ngrams.T.flatten(), np.arange(len(non_padding_mask) + 1) * order
                    )
                    group_keys = {
                        "label": pa.repeat(label, len(packed)),
                        "aside": pa.repeat(is_holdout, len(packed)),
                    }
                    yield pa.record_batch(
                        {**group_keys, "gram": packed, "count": np.bincount(ngram_idx)}
                    ).filter(non_padding_mask)

    schema = "label string, aside boolean, gram binary, count long"
    partial_counts = sample.mapInArrow(count_batches, schema)
    return (
        partial_counts.groupBy("label", "aside", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )


def _fit_language_models(
    counts: pa.Table, languages: Sequence[str], order: int
) -> list[CharacterModel]:
    def fit_language(language: str) -> CharacterModel:
        language_counts = counts.filter(pc.field("label") == language)
        characters = (
            unpack_rows(language_counts["gram"].to_numpy(), "<u4")[0]
            .reshape(-1, order)
            .T
        )
        return CharacterModel.from_counts(
            characters, language_counts["count"].to_numpy()
        )

    return [fit_language(language) for language in languages]


def _calibrate(
    identifier: LanguageIdentifier, holdout: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Return each language's baseline (median) cross-entropy and the margin for the target false rejection rate.

    Both are estimated from histograms with 0.01-bit bins. A language with no held-out texts is never rejected.
    """
    predictions = holdout.select(
        "label", identifier.identify("text").alias("found")
    ).select("label", "found.*")
    scored = materialize(predictions.where(col("cross_entropy").isNotNull()))
    entropy_histogram = (
        scored.groupBy("label", ceil(col("cross_entropy") * 100)).count().collect()
    )
    languages = list(identifier.languages)
    baselines = np.array(
        [
            _quantile(
                [row[1:] for row in entropy_histogram if row.label == language], 0.5
            )
            for language in languages
        ]
    )

    baseline_col = map_from_arrays(lit(languages), lit(baselines.tolist()))[
        col("lang_pred")
    ]
    excess = (col("cross_entropy") - baseline_col) / sqrt(
        1 + _SHORT_TEXT_LENGTH / col("n_symbols")
    )
    excess_histogram = (
        scored.groupBy(ceil(greatest(excess, lit(0.0)) * 100)).count().collect()
    )
    return baselines, max(
        config.min_margin, _quantile(excess_histogram, 1 - config.false_rejections)
    )


def _quantile(histogram: Sequence[tuple[int, int]], probability: float) -> float:
    """Compute a quantile from (value in hundredths, count) pairs. Return infinity for an empty histogram."""
    if not histogram:
        return math.inf
    hundredths, counts = np.array(sorted(histogram)).T
    return (
        float(
            np.quantile(hundredths, probability, weights=counts, method="inverted_cdf")
        )
        / 100
    )
