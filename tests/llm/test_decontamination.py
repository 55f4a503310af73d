import random
import re
from pathlib import Path

import numpy as np
import pytest

from doseline.llm.corpus_queries import benchmark_contamination
from doseline.llm.decontamination import (
    MAX_BENCHMARK_BYTES,
    drop_contaminated,
    find_benchmark_passages,
)
from doseline.llm.texts import NOT_ALPHANUMERIC, Words, build_translation_table
from doseline.llm.wu_manber import PatternSet
from doseline.session import create_small_dataframe
from doseline.sql_definitions import sql_definition
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql


def benchmark(spark, items):
    return create_small_dataframe(spark, list(items), "item_id long, text string")


def brute_force_matches(text, items, window_size):
    words = re.findall("[a-z]+", text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = item_text.split()
        n = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
            if n
        }
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(str(item_id))
    return len(words), sorted(matched_positions), sorted(matched_ids)


def test_query_matches_sql_definition(spark, typical):
    result = benchmark_contamination(spark, typical).toArrow()
    assert_matches_sql(
        result,
        sql_definition("benchmark_contamination"),
        Path(typical),
        open_columns=("spans",),
    )
    assert 0 < sum(result["contaminated"].to_pylist()) < len(result) / 10


@pytest.mark.parametrize(
    "max_bytes", [MAX_BENCHMARK_BYTES, 250], ids=["one pass", "several passes"]
)
def test_dense_overlapping_matches_equal_brute_force(spark, max_bytes):
    rng = random.Random(0)
    items = [
        (item_id, " ".join(rng.choices("abcd", k=rng.choice([0, 3, 4, 5, 9, 14]))))
        for item_id in range(30)
    ]
    texts = [", ".join(rng.choices("abcd", k=rng.randint(0, 300))) for _ in range(60)]
    results = collect_sorted(
        find_benchmark_passages(
            documents(spark, texts), benchmark(spark, items), 5, max_bytes
        )
    )
    for row, text in zip(results, texts, strict=True):
        positions = [
            pos
            for span in row["spans"]
            for pos in range(span["first_word"], span["end_word"])
        ]
        assert (row["n_words"], positions, row["item_ids"]) == brute_force_matches(
            text, items, 5
        )
        assert (row["n_hit"], len(row["spans"])) == (
            len(positions),
            sum(pos - 1 not in positions for pos in positions),
        )


def test_spans_locate_passages_ignoring_case_and_punctuation(spark):
    passage = "ONE, two;\nthree – föur five six (seven) eight nine"
    items = [
        (9, "one two three – föur five six seven eight nine ten"),
        (10, passage),
        (10, passage),
        (None, "stray"),
    ]
    texts = [
        f"Ünïcode 😀 first. {passage}! Last.",
        "one two three – föur",
        "five six seven eight nine",
        "A stray word",
    ]
    results = collect_sorted(
        find_benchmark_passages(
            documents(spark, texts).coalesce(1), benchmark(spark, items)
        )
    )
    matched_passages = [
        [row["text"][span["start"] : span["end"]] for span in row["spans"]]
        for row in results
    ]
    assert matched_passages == [[passage], [], [], ["stray"]]
    assert [row["item_ids"] for row in results] == [["10", "9"], [], [], []]


def test_preserves_edge_case_rows_and_detects_passage_at_end_of_long_text(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "spans", "contaminated"
    )
    docs_df = docs_df.union(docs_df)
    benchmark_df = benchmark(
        spark, [(1, None), (2, "..."), (3, EDGE_CASE_TEXTS[-1][-150:])]
    )
    assert (
        collect_sorted(drop_contaminated(docs_df, benchmark_df))
        == collect_sorted(docs_df)[:-2]
    )
    assert collect_sorted(
        drop_contaminated(docs_df, benchmark_df.limit(0))
    ) == collect_sorted(docs_df)
    assert find_benchmark_passages(docs_df.limit(0), benchmark_df).collect() == []


def test_shift_table_skips_most_positions_in_clean_text(monkeypatch):
    translation_table = build_translation_table(NOT_ALPHANUMERIC)
    item, text = (
        Words([make_prose(seed, num_words).encode()], translation_table)
        for seed, num_words in ((1, 200), (2, 20_000))
    )
    patterns = PatternSet(
        np.arange(191)[:, None] + np.arange(10),
        item.spellings(np.arange(200)),
        item.hashes(),
    )
    probe_counts = []
    original_hash = PatternSet._hash_ending_at
    monkeypatch.setattr(
        patterns,
        "_hash_ending_at",
        lambda *args: probe_counts.append(len(args[1])) or original_hash(*args),
    )
    assert len(patterns.occurrences(text, text.hashes())[0]) == 0
    assert sum(probe_counts) < len(text) / 6
