import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from doseline.llm.corpus_queries import quality_scores, toxicity_scores
from doseline.llm.quality import score_quality, train_quality_model
from doseline.llm.sampling import collect_sample, sample_labelled_documents
from doseline.llm.toxicity import score_toxicity, train_toxicity_model
from doseline.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    make_prose,
    with_conflicting_columns,
)

# Made-up insults.
TOXIC_WORDS = ["grobnik", "zwerfel", "quaxhull"]


def labels(spark, values):
    rows = [(doc_id, value, value) for doc_id, value in enumerate(values)]
    return create_small_dataframe(spark, rows, "doc_id long, quality int, toxic int")


def make_toxic_text(seed):
    words = make_prose(seed).split()
    words.insert(random.Random(seed).randrange(len(words)), TOXIC_WORDS[seed % 3])
    return " ".join(words)


def collect_holdout_predictions(spark, data_dir, query, label_col):
    holdout_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
    )
    return np.array(holdout_df.select("predicted", label_col).collect(), bool).T


def test_sample_is_bounded_keeps_minority_class_and_is_independent_of_partitioning(
    spark,
):
    docs_df = documents(
        spark, [make_prose(seed, 20) for seed in range(1000)] + [EDGE_CASE_TEXTS[-1]]
    )
    labels_df = labels(spark, [1] * 10 + [None, 7] + [0] * 989)
    samples = [
        sample_labelled_documents(
            docs_df.repartition(num_partitions), labels_df, "toxic", 20_000
        )
        for num_partitions in (1, 4)
    ]
    (texts, positive_mask), (repartitioned_texts, _) = map(collect_sample, samples)
    assert texts == repartitioned_texts and positive_mask.sum() == 10
    assert (
        4_000
        < sum(
            len(text)
            for text, is_positive in zip(texts, positive_mask)
            if not is_positive
        )
        <= 10_000
    )


def test_predicts_quality_on_holdout_documents(spark, typical):
    predicted, actual = collect_holdout_predictions(
        spark, typical, quality_scores, "quality"
    )
    assert predicted[actual].mean() > 0.95 and predicted[~actual].mean() < 0.1


def test_predicts_toxicity_on_holdout_documents(spark, test_data):
    predicted, actual = collect_holdout_predictions(
        spark, str(test_data / "sf0.1"), toxicity_scores, "toxic"
    )
    assert predicted[actual].mean() > 0.8 and predicted[~actual].mean() < 0.01


def test_quality_scoring_uses_full_text_and_handles_edge_cases(spark):
    def make_low_quality_text(seed, num_words=80):
        return make_prose(seed, num_words).replace(" ", "### ")

    train_df = documents(
        spark,
        [
            make_prose(seed) if seed % 2 else make_low_quality_text(seed)
            for seed in range(60)
        ]
        + [None],
    )
    model = train_quality_model(
        with_conflicting_columns(train_df, "quality", "size"),
        labels(spark, [0, 1] * 30 + [0]),
    )
    texts = [
        make_prose(100),
        make_prose(100),
        make_prose(100) + make_low_quality_text(101, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    scored = collect_sorted(
        score_quality(
            with_conflicting_columns(documents(spark, texts), "score").coalesce(1),
            model,
        )
    )
    assert [scored[i]["predicted"] for i in (0, 2, -1)] == [1, 0, 1]
    assert (
        scored[0]["score"] == pytest.approx(scored[1]["score"])
        and scored[3]["score"] == scored[4]["score"]
    )
    assert all(0 <= row["score"] <= 1 and row["a.b"] == "mine" for row in scored)


def test_locates_toxic_sentences_from_document_level_labels(spark):
    train_df = documents(
        spark,
        [
            make_toxic_text(seed) if seed % 4 == 0 else make_prose(seed)
            for seed in range(200)
        ],
    )
    model = train_toxicity_model(train_df, labels(spark, [1, 0, 0, 0] * 50))
    texts = [
        "Ünï ka lo. Mi GROBNIK, nu!\nTa re.",
        EDGE_CASE_TEXTS[-1] + " Ka zwerfel",
        *EDGE_CASE_TEXTS,
    ]
    scored = collect_sorted(
        score_toxicity(
            with_conflicting_columns(documents(spark, texts), "score", "offending"),
            model,
        )
    )
    toxic_sentences = [
        [row["text"][span["start"] : span["end"]] for span in row["offending"]]
        for row in scored
    ]
    assert toxic_sentences == [["Mi GROBNIK, nu"], ["Ka zwerfel"]] + [[]] * len(
        EDGE_CASE_TEXTS
    )
    assert [row["predicted"] for row in scored] == [1, 1] + [0] * len(EDGE_CASE_TEXTS)
    sentence_score = scored[0]["offending"][0]["score"]
    assert 1 - scored[0]["score"] == pytest.approx(
        (1 - model.leak) * (1 - sentence_score), abs=1e-9
    )


@pytest.mark.parametrize(
    "train, score, prior",
    [
        (train_quality_model, score_quality, 0.5),
        (train_toxicity_model, score_toxicity, 0.1),
    ],
)
def test_scores_default_to_prior_without_labels(spark, train, score, prior):
    model = train(documents(spark, []), labels(spark, []))
    scored = score(documents(spark, ["Any text", None]), model).collect()
    assert [row.score for row in scored] == pytest.approx([prior] * 2)
    assert score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_holdout_labels_do_not_leak_into_training(spark, test_data, tmp_path, query):
    source_dir = test_data / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(source_dir / "documents.parquet")
    holdout_flag = (crc32(col("doc_id").cast("string")) % 3 == 1).cast("int")
    flipped_cols = {
        name: F.abs(col(name) - holdout_flag) for name in ("quality", "toxic")
    }
    flipped_labels_df = spark.read.parquet(
        str(source_dir / "labels.parquet")
    ).withColumns(flipped_cols)
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted(query(spark, str(tmp_path))) == collect_sorted(
        query(spark, str(source_dir))
    )
