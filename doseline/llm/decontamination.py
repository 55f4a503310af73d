"""Benchmark decontamination: find corpus passages that overlap a benchmark, to prevent test data leakage.

A word is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased, so matching ignores ASCII case,
punctuation and line breaks. Every sliding window of ``window`` words in a benchmark item is a search pattern. An item
shorter than the window is a single pattern.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)

from doseline.llm.arrays import (
    lengths_to_offsets,
    list_array,
    concat_ranges,
    struct_array,
)
from doseline.llm.frames import map_texts, pack_columns, unpack_columns, utf8
from doseline.llm.texts import NOT_ALPHANUMERIC, Words, build_translation_table
from doseline.llm.wu_manber import PatternSet
from doseline.scratch import materialize

WINDOW = 10
MAX_BENCHMARK_BYTES = 8 * 2**20

_TRANSLATION_TABLE = build_translation_table(NOT_ALPHANUMERIC)
_SPANS = "array<struct<first_word: long, end_word: long, start: long, end: long>>"


class _BenchmarkIndex:
    """Index of benchmark word windows: one pattern set per length, with each pattern mapped to its source items."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window: int
    ):
        self._item_ids = pa.array(item_ids, pa.string())
        words = Words(texts, _TRANSLATION_TABLE)
        encoded = words.spellings(np.arange(len(words))).dictionary_encode()
        codes = encoded.indices.to_numpy()
        hashes = np.zeros(len(encoded.dictionary), np.uint64)
        hashes[codes] = words.hashes()
        word_counts = np.diff(words.bounds)
        lengths = np.minimum(word_counts, window)
        self._sets = []
        for length in np.unique(lengths[lengths > 0]):
            items = np.flatnonzero(lengths == length)
            counts = word_counts[items] - length + 1
            windows = np.lib.stride_tricks.sliding_window_view(codes, length)[
                concat_ranges(words.bounds[items], counts)
            ]
            patterns, pattern_idx = np.unique(windows, axis=0, return_inverse=True)
            pattern_idx, item_idx = _distinct_pairs(
                pattern_idx.ravel(), np.repeat(items, counts)
            )
            self._sets.append(
                (
                    PatternSet(patterns, encoded.dictionary, hashes),
                    lengths_to_offsets(np.bincount(pattern_idx)),
                    item_idx,
                )
            )

    def search(self, texts: list[bytes]) -> pa.Array:
        words = Words(texts, _TRANSLATION_TABLE)
        word_hashes = words.hashes()
        is_hit = np.zeros(len(words), bool)
        text_item_pairs = [np.empty((2, 0), np.int64)]
        for patterns, item_offsets, items in self._sets:
            match_starts, pattern_idx = patterns.occurrences(words, word_hashes)
            for offset in range(patterns.length):
                is_hit[match_starts + offset] = True
            text_idx, pattern_idx = _distinct_pairs(
                words.text_of(match_starts), pattern_idx
            )
            counts = item_offsets[pattern_idx + 1] - item_offsets[pattern_idx]
            text_item_pairs.append(
                [
                    np.repeat(text_idx, counts),
                    items[concat_ranges(item_offsets[pattern_idx], counts)],
                ]
            )
        text_idx, item_idx = _distinct_pairs(*np.concatenate(text_item_pairs, axis=1))
        item_ids = list_array(
            self._item_ids.take(item_idx),
            np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        )
        return struct_array(
            n_words=np.diff(words.bounds),
            spans=_find_hit_spans(words, is_hit),
            item_ids=item_ids,
        )


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its full ``text`` and the ``benchmark`` (``item_id``, ``text``).

    Adds or replaces ``n_words``; ``n_hit``, the number of words covered by a match; ``spans``, the runs of matched
    words as zero-based, half-open word and character ranges; ``item_ids``, as sorted, distinct strings; and
    ``contaminated``. Null texts have no words, an item with a null id still matches but is not listed, duplicate
    rows are preserved, and an empty benchmark matches nothing.

    The documents are not shuffled. Each task holds the benchmark in memory, so a benchmark larger than
    ``max_benchmark_bytes`` is processed in multiple passes.
    """
    matches = _search(documents, benchmark, window, max_benchmark_bytes)
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    matches = matches.withColumns({"n_hit": n_hit, "contaminated": size("spans") > 0})
    return unpack_columns(
        matches, "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_benchmark_passages`` flags as contaminated and return the rest unchanged."""
    return unpack_columns(
        _search(documents, benchmark, window, max_benchmark_bytes).filter(
            size("spans") == 0
        )
    )


def _search(
    documents: DataFrame, benchmark: DataFrame, window: int, max_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word")
    df = pack_columns(documents)
    for chunk_idx, chunk in enumerate(_chunk_benchmark(benchmark, max_bytes)):
        index = _BenchmarkIndex(
            chunk["item_id"].to_pylist(), chunk["text"].to_pylist(), window
        )
        matches = map_texts(
            "row.text",
            index.search,
            f"n_words long, spans {_SPANS}, item_ids array<string>",
        )
        spans = col("found.spans")
        item_ids = array_compact("found.item_ids")
        if chunk_idx:
            df = materialize(df)
            spans = _merge_spans(concat("spans", spans))
            item_ids = concat("item_ids", item_ids)
        df = df.withColumn("found", matches).select(
            "row",
            "found.n_words",
            spans.alias("spans"),
            sort_array(array_distinct(item_ids)).alias("item_ids"),
        )
    return df


def _chunk_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the benchmark into chunks of at most ``max_bytes``, not counting each chunk's largest item."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), utf8("text").alias("text")
    ).distinct()
    item_bytes = octet_length("text") + octet_length(utf8("item_id")) + 1
    num_chunks = 1
    while True:
        chunk_id = pmod(xxhash64("item_id", "text"), num_chunks)
        chunk_sizes = items.groupBy(chunk_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        largest_chunk_bytes = max(
            (row.bytes for row in chunk_sizes.collect()), default=0
        )
        if largest_chunk_bytes <= max_bytes:
            return (items.filter(chunk_id == i).toArrow() for i in range(num_chunks))
        num_chunks = num_chunks * largest_chunk_bytes // max_bytes + 1


def _merge_spans(spans: Column) -> Column:
    """Sort the spans and merge adjacent or overlapping ones."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", span.end_word).withField("end", span.end)
        return (
            when(span.end_word <= last.end_word, acc)
            .when(
                span.first_word <= last.end_word,
                array_append(F.slice(acc, 1, size(acc) - 1), extended),
            )
            .otherwise(array_append(acc, span))
        )

    return aggregate(sort_array(spans), array().cast(_SPANS), merge_span)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 2**32)


def _find_hit_spans(words: Words, is_hit: np.ndarray) -> pa.Array:
    """Return the spans of consecutive matched words in each text."""
    hit_idx = np.flatnonzero(is_hit)
    text_idx = words.text_of(hit_idx)
    is_span_start = np.diff(hit_idx + text_idx, prepend=-2) > 1
    first = hit_idx[is_span_start]
    last = hit_idx[np.roll(is_span_start, -1)]
    text_idx = text_idx[is_span_start]
    start, end = words.character_places(
        np.stack([words.starts[first], words.ends[last]]), text_idx
    )
    word_offsets = words.bounds[text_idx]
    spans = struct_array(
        first_word=first - word_offsets,
        end_word=last + 1 - word_offsets,
        start=start,
        end=end,
    )
    return list_array(spans, np.searchsorted(first, words.bounds))
