import math
from collections import Counter

import numpy as np
import pytest

from doseline.llm.corpus_queries import temperature_mixture
from doseline.llm.mixing import Targets, choose_exponent, count_tokens, plan_mixture
from doseline.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    with_conflicting_columns,
)

TOKENS = np.array([90_000, 9_000, 1_000])
ONE_EACH = np.ones(3, int)


def weights(exponent):
    return TOKENS**exponent / np.sum(TOKENS**exponent)


def sizes(spark, rows):
    return create_small_dataframe(
        spark, rows, "doc_id long, source string, n_tokens long"
    )


def test_exponent_meets_target_entropy():
    source_weights = weights(
        choose_exponent(
            TOKENS, ONE_EACH, 100_000, Targets(entropy=0.8, max_repeats=100)
        )
    )
    assert -source_weights @ np.log(source_weights) == pytest.approx(0.8 * math.log(3))


def test_max_repeats_takes_precedence_over_target_entropy():
    source_weights = weights(
        choose_exponent(TOKENS, ONE_EACH, 100_000, Targets(entropy=1.0, max_repeats=3))
    )
    assert max(source_weights * 100_000 / TOKENS) == pytest.approx(3)


def test_balanced_corpus_is_not_reweighted_and_infeasible_budget_raises():
    assert choose_exponent(TOKENS, ONE_EACH, 100_000, Targets(entropy=0.1)) == 1
    assert (
        choose_exponent(np.array([50]), np.array([7]), 350, Targets(entropy=1.0)) == 1
    )
    with pytest.raises(ValueError):
        choose_exponent(TOKENS, ONE_EACH, 300_000, Targets(max_repeats=2))


def test_fills_quotas_with_full_epochs_and_whole_blocks(spark, as_if_large):
    sources = ["hot"] * 8 + ["rare", None]
    rows = [(doc_id, sources[doc_id % 10], 5 + doc_id % 7) for doc_id in range(3000)]
    sizes_df = sizes(spark, rows)
    targets = Targets(entropy=0.95, max_repeats=4, block_ids=50)
    mixture = plan_mixture(sizes_df, targets)
    sampled_rows = collect_sorted(
        mixture.draw(sizes_df), [("doc_id", "ascending"), ("epoch", "ascending")]
    )

    for source in mixture.sources.collect():
        source_rows = [row for row in sampled_rows if row["source"] == source.source]
        assert 0 <= source.quota - sum(row["n_tokens"] for row in source_rows) < 11
        repeat_counts = Counter(row["doc_id"] for row in source_rows)
        block_repeats = {
            (doc_id // 50, repeat_counts[doc_id])
            for doc_id, name, _ in rows
            if name == source.source
        }
        assert {count for _, count in block_repeats} == {
            source.passes,
            source.passes + 1,
        }
        assert len(block_repeats) <= 60 + 1
        assert np.mean([row["position"] < 0.5 for row in source_rows]) == pytest.approx(
            0.5, abs=0.15
        )
    repartitioned_sample_df = plan_mixture(sizes_df.repartition(5), targets).draw(
        sizes_df.repartition(3)
    )
    assert (
        collect_sorted(
            repartitioned_sample_df, [("doc_id", "ascending"), ("epoch", "ascending")]
        )
        == sampled_rows
    )


def test_handles_null_token_counts_null_ids_and_duplicate_rows(spark):
    sizes_df = sizes(
        spark,
        [
            (1, "a", 10),
            (1, "a", 10),
            (None, "a", 10),
            (2, "b", 30),
            (3, "b", None),
            (4, "void", -5),
        ],
    )
    assert Counter(
        row.doc_id for row in plan_mixture(sizes_df).resample(sizes_df).collect()
    ) == {1: 2, None: 1, 2: 1, 3: 1}


def test_preserves_edge_case_texts_and_extra_columns(spark, vocabulary):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "weight", "tokens", "end"
    )
    mixture = plan_mixture(count_tokens(docs_df, vocabulary))
    assert collect_sorted(mixture.resample(docs_df)) == collect_sorted(docs_df)
    assert {
        (row["weight"], row["tokens"]) for row in collect_sorted(mixture.draw(docs_df))
    } == {(1.0, "mine")}


def test_empty_input_returns_empty_mixture(spark):
    assert plan_mixture(sizes(spark, [])).draw(sizes(spark, [])).collect() == []


def test_sampled_token_proportions_match_source_weights(spark, typical):
    sample_pdf = temperature_mixture(spark, typical).toPandas()
    token_proportions = (
        sample_pdf.groupby("source")["n_tokens"].sum() / sample_pdf["n_tokens"].sum()
    )
    np.testing.assert_allclose(
        token_proportions, sample_pdf.groupby("source")["weight"].first(), atol=0.01
    )
    assert 0 < sample_pdf["exponent"].max() < 1 and sample_pdf["epoch"].max() == 1
