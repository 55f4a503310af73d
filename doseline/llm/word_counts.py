"""A word unigram model with add-one smoothing, used as a baseline for the attention model.

Texts are split on ASCII whitespace with A-Z lowercased, and words are identified by a 64-bit hash. Every text ends
with one end token. The count table can be any size: tasks hold only the most frequent words in memory, which would
otherwise be skewed join keys, and the remaining words are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, log10

from doseline.llm.arrays import list_array, row_sums, struct_array
from doseline.llm.frames import batch_by_bytes, map_texts, utf8
from doseline.llm.texts import WHITE_SPACE, Words, build_translation_table
from doseline.operators.skew import lookup
from doseline.scratch import materialize

MAX_WORDS_IN_TASKS = 2**20

_ALPHABET = build_translation_table(WHITE_SPACE)


@dataclass(frozen=True)
class WordCounts:
    """A (``word``, ``count``) table with corpus totals. The totals count the end token as a word."""

    table: DataFrame
    texts: int
    tokens: int
    distinct: int
    largest_rare_count: int

    def tally(self, text: Column | str) -> Column:
        """Compute ``n_tokens``, plus ``n_known`` and ``log_counts`` for frequent tokens. ``rare`` lists the rest."""
        frequent = self.table.where(col("count") > self.largest_rare_count).toArrow()
        vocabulary = pd.Index(frequent["word"].to_numpy())
        log_counts = np.append(np.log10(frequent["count"].to_numpy() + 1.0), 0)
        end_known = int(self.texts > 0)
        end_log_count = math.log10(self.texts + 1)

        def compute_token_stats(texts: list[bytes]) -> pa.Array:
            words = Words(texts, _ALPHABET)
            hashes = words.hashes().view(np.int64)
            vocab_idx = vocabulary.get_indexer(hashes)
            rare_idx = np.flatnonzero(vocab_idx < 0)
            rare_offsets = np.searchsorted(rare_idx, words.bounds)
            return struct_array(
                n_tokens=np.diff(words.bounds) + 1,
                n_known=np.diff(words.bounds - rare_offsets) + end_known,
                log_counts=row_sums(log_counts[vocab_idx], words.bounds)
                + end_log_count,
                rare=list_array(hashes[rare_idx], rare_offsets),
            )

        return map_texts(
            text,
            compute_token_stats,
            "n_tokens long, n_known long, log_counts double, rare array<long>",
        )

    def rare_totals(self, token_stats: DataFrame, key: str) -> DataFrame:
        """Aggregate ``rare_known`` and ``rare_log_counts`` for each ``key`` with an in-vocabulary ``rare`` word."""
        rare_words = token_stats.select(key, explode("rare").alias("word"))
        matched = lookup(
            rare_words,
            self.table.where(col("count") <= self.largest_rare_count),
            ["word"],
            "inner",
        )
        return matched.groupBy(key).agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        )

    def log10_probability(self, n_tokens: Column, log_counts: Column) -> Column:
        """Return the sum of log10((count + 1) / (tokens + distinct + 1)) over a text's tokens."""
        return log_counts - n_tokens * math.log10(self.tokens + self.distinct + 1)


def count_words(
    documents: DataFrame, max_words_in_tasks: int = MAX_WORDS_IN_TASKS
) -> WordCounts:
    """Count the words in the ``text`` column. Null is treated as empty, and duplicate rows count each time."""
    partial = documents.select(utf8("text").alias("text")).mapInArrow(
        _count_words_in_batches, "word long, count long"
    )
    table = materialize(partial.groupBy("word").agg(F.sum("count").alias("count")))

    # Safe to collect: N tokens produce at most sqrt(2N) distinct counts.
    histogram = sorted(table.groupBy("count").agg(count("*")).collect(), reverse=True)
    counts, n_words = np.array(histogram, np.int64).reshape(-1, 2).T
    max_rare_count = int(counts[np.cumsum(n_words) > max_words_in_tasks].max(initial=0))
    n_docs = documents.count()
    return WordCounts(
        table,
        n_docs,
        int(counts @ n_words) + n_docs,
        int(n_words.sum()) + (n_docs > 0),
        max_rare_count,
    )


def _count_words_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = np.concatenate(
            [
                Words(texts, _ALPHABET).hashes()
                for texts in batch_by_bytes(batch["text"])
            ]
        )
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        yield pa.record_batch({"word": unique_hashes.view(np.int64), "count": counts})
