import random
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from doseline.llm.arrays import lengths_to_offsets
from doseline.llm.attention import (
    Architecture,
    AttentionModel,
    Network,
    TokenTable,
    Windows,
)
from doseline.llm.corpus_queries import language_model_scores
from doseline.llm.likelihood import TrainingConfig, score_documents
from doseline.sql_definitions import sql_definition
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import connect_duckdb

SMALL_ARCHITECTURE = Architecture(
    window=6, stride=4, width=5, classes=3, embedded_tokens=6
)
END = 5
SHORT_TRAINING = TrainingConfig(periods=2, min_lanes=2, lane_steps=60)


@pytest.fixture
def model():
    token_table = TokenTable(
        np.arange(6) + 3, np.arange(6) % 3, np.log([0.2, 0.5, 0.9, 0.8, 0.5, 0.1])
    )
    untrained = AttentionModel.untrained(SMALL_ARCHITECTURE, token_table, seed=0)
    return replace(
        untrained,
        weights=np.random.default_rng(0).normal(0, 0.7, len(untrained.weights)),
    )


def make_windows(*sequences):
    return Windows(
        np.concatenate(sequences),
        lengths_to_offsets([len(seq) for seq in sequences]),
        END,
        SMALL_ARCHITECTURE,
    )


def assert_baseline_matches_sql(result, data_dir):
    conn = connect_duckdb(Path(data_dir))
    conn.from_arrow(result.select(["doc_id", "held_out"])).create("folds")
    expected = conn.sql(
        sql_definition("word_baseline_scores") + " ORDER BY doc_id"
    ).fetchnumpy()
    for name, values in expected.items():
        np.testing.assert_allclose(result.sort_by("doc_id")[name], values, rtol=1e-9)


def test_each_token_is_a_target_exactly_once():
    sequences = [np.arange(length) % 5 for length in (1, 3, 4, 5, 17)]
    _, targets, valid_mask = make_windows(*sequences).batch(slice(None))
    assert targets[valid_mask].tolist() == np.concatenate(sequences).tolist()


def test_batched_scoring_matches_per_token_reference(model):
    sequence = np.random.default_rng(1).integers(0, 6, 23)
    weights = SMALL_ARCHITECTURE.matrices(model.weights)
    expected = 0.0
    for pos, token in enumerate(sequence):
        context_ids = np.append([END] * 3, sequence)[pos - pos % 4 : pos + 3]
        context = weights["embedding"][model.tokens.row[context_ids]]
        query = np.tanh(context[-1] @ weights["query_key"])
        scores = context @ query + weights["position_bias"][pos % 4, : len(context_ids)]
        attention_output = np.exp(scores) @ context / np.exp(scores).sum()
        logits = weights["output"] @ np.tanh(
            context[-1] + attention_output @ weights["value"]
        )
        expected += (
            logits[token % 3]
            - np.log(np.exp(logits).sum())
            + model.tokens.log_share[token]
        )
    assert model.log_probabilities(make_windows([1, 2], sequence, [3]))[
        1
    ] == pytest.approx(expected)


@pytest.mark.parametrize("length", [3, 4, 9])
def test_marginalising_next_token_gives_prefix_probability(model, length):
    prefix = np.arange(length) % 5
    prefix_log_prob, *extended_log_probs = model.log_probabilities(
        make_windows(prefix, *[np.append(prefix, token) for token in range(6)])
    )
    assert np.exp(extended_log_probs).sum() == pytest.approx(np.exp(prefix_log_prob))


def test_gradient_matches_finite_differences(model):
    windows = make_windows([0, 1, 2, 3, 4, 0, 2, END], [3, 3, END])

    def compute_loss(delta):
        return (
            -replace(model, weights=model.weights + delta)
            .log_probabilities(windows)
            .sum()
            / 11
        )

    expected = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in np.eye(len(model.weights)) * 1e-6
    ]
    np.testing.assert_allclose(
        Network(model).gradient(*windows.batch(slice(None))), expected, atol=1e-6
    )


def test_model_outperforms_subword_unigram_baseline_on_holdout_documents(
    spark, typical, vocabulary
):
    result = language_model_scores(spark, typical).toArrow()
    assert_baseline_matches_sql(result, typical)
    texts = (
        spark.read.parquet(f"{typical}/documents.parquet").toArrow()["text"].to_pylist()
    )
    unigram_probs = np.unique(
        vocabulary.encode([text.encode() for text in texts])[0], return_counts=True
    )[1].astype(float)
    unigram_probs /= unigram_probs.sum()
    holdout = result.filter(result["held_out"])
    assert np.sum(holdout["score"]) / np.sum(holdout["n_subwords"]) > 0.85 * (
        unigram_probs @ np.log10(unigram_probs)
    )


def test_baseline_is_exact_for_edge_case_texts_and_words_beyond_task_limit(
    spark, vocabulary, tmp_path, as_if_large
):
    documents(spark, [*EDGE_CASE_TEXTS, make_prose(1), "unseen " * 20]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    docs_df = with_conflicting_columns(
        spark.read.parquet(str(tmp_path / "documents.parquet")),
        "score",
        "ids",
        "held_out",
    )
    result = score_documents(
        docs_df,
        col("doc_id") < 8,
        vocabulary,
        training=SHORT_TRAINING,
        max_words_in_tasks=12,
    ).toArrow()
    assert_baseline_matches_sql(result, tmp_path)
    assert np.all(np.isfinite(result["score"])) and np.max(result["score"]) < 0


def test_scores_depend_on_word_order_but_not_partitioning(spark, vocabulary):
    cycle = "red green blue black white brown".split()
    shuffled_text = " ".join(random.Random(0).sample(cycle * 9, 54))
    docs_df = documents(
        spark, [" ".join(cycle * (9 + i % 5)) for i in range(40)] + [shuffled_text]
    )
    docs_df = docs_df.union(docs_df.filter("doc_id = 0"))
    single_partition, multi_partition = (
        collect_sorted(
            score_documents(
                docs_df.repartition(num_partitions),
                col("doc_id") < 40,
                vocabulary,
                training=SHORT_TRAINING,
            )
        )
        for num_partitions in (1, 5)
    )
    assert [row["score"] for row in single_partition] == pytest.approx(
        [row["score"] for row in multi_partition], rel=1e-5
    )
    assert single_partition[0] == pytest.approx(single_partition[1])
    assert single_partition[0]["base_score"] == pytest.approx(
        single_partition[-1]["base_score"]
    )
    assert single_partition[0]["score"] > single_partition[-1]["score"] + 20


def test_handles_empty_training_set_and_empty_input(spark, vocabulary):
    config = TrainingConfig(periods=1)
    (row,) = collect_sorted(
        score_documents(
            documents(spark, ["a b"]),
            lit(None).cast("boolean"),
            vocabulary,
            training=config,
        )
    )
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
    ) == (3, 0, 0, 0)
    assert row["held_out"] and row["score"] < 0
    assert (
        score_documents(
            documents(spark, []), lit(True), vocabulary, training=config
        ).collect()
        == []
    )
