import math
import sys
from collections import Counter

import numpy as np
import pytest

from doseline.llm.corpus_queries import document_languages
from doseline.llm.kneser_ney import CharacterModel, build_suffix_chain
from doseline.llm.language import (
    TrainingConfig,
    drop_rejected,
    identify_languages,
    train_identifier,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    make_prose,
    with_conflicting_columns,
)


def encode_ngrams(ngrams):
    return np.array(
        [[ord(character) for character in ngram] for ngram in ngrams], np.uint32
    ).T


def reference_probability(ngram, counts):
    if not ngram:
        return 1 / (sys.maxunicode + 1)
    backoff_prob = reference_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    discounted_count = max(counts[ngram] - discount, 0)
    return (
        (discounted_count + discount * len(successor_counts) * backoff_prob)
        / sum(successor_counts)
        if successor_counts
        else backoff_prob
    )


def make_two_language_corpus(spark, seeds):
    languages = [("aa", "bb")[seed % 2] for seed in seeds]
    return documents(
        spark,
        [
            make_prose(seed, 10 + seed % 70, lang)
            for seed, lang in zip(seeds, languages)
        ],
        lang=languages,
    )


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_df = documents(
        spark, [make_prose(0, 80, "cc"), None, "123"], lang=[None, "aa", "bb"]
    )
    return train_identifier(
        with_conflicting_columns(
            make_two_language_corpus(spark, range(80)).union(invalid_df), "aside"
        )
    )


def test_character_model_matches_reference_kneser_ney_probabilities():
    text = make_prose(0, 60)
    counts = Counter(text[start : start + 3] for start in range(len(text) - 2))
    model = CharacterModel.from_counts(
        encode_ngrams(counts), np.array(list(counts.values()))
    )
    ngrams = [*list(counts)[:20], "kak", "xka", "xyz", "ka😀", "kak"]
    expected = [-math.log2(reference_probability(ngram, counts)) for ngram in ngrams]
    np.testing.assert_allclose(
        model.bits(build_suffix_chain(encode_ngrams(ngrams))), expected, rtol=1e-5
    )
    ka_trigrams = np.stack(
        np.broadcast_arrays(ord("k"), ord("a"), np.arange(sys.maxunicode + 1))
    ).astype(np.uint32)
    assert np.exp2(-model.bits(build_suffix_chain(ka_trigrams))).sum() == pytest.approx(
        1
    )


def test_holdout_documents_are_classified_correctly_and_accepted(spark, typical):
    predictions_df = document_languages(spark, typical).join(
        spark.read.parquet(f"{typical}/documents.parquet"), "doc_id"
    )
    holdout_rows = predictions_df.filter("held_out").collect()
    assert np.mean([row.lang_pred == row.lang for row in holdout_rows]) > 0.98
    assert np.mean([row.rejected for row in holdout_rows]) < 0.01


def test_rejects_unknown_languages_and_texts_without_letters(spark, identifier):
    texts = [
        make_prose(500),
        make_prose(501, 3, "bb").upper(),
        make_prose(502, 80, "cc"),
        "xqj wvvk hgfd " * 9,
        *EDGE_CASE_TEXTS,
    ]
    results = collect_sorted(
        identify_languages(
            with_conflicting_columns(documents(spark, texts), "score"), identifier
        )
    )
    known_language_results = [
        (results[i]["lang_pred"], results[i]["rejected"]) for i in (0, 1, -1)
    ]
    assert known_language_results == [("aa", False), ("bb", False), ("aa", False)]
    assert all(row["rejected"] and row["lang_pred"] != "und" for row in results[2:4])
    assert {
        (row["lang_pred"], row["score"], row["rejected"]) for row in results[4:8]
    } == {("und", 0, True)}
    assert all(0 <= row["score"] <= 1 for row in results)


def test_cross_entropy_is_independent_of_adjacent_rows(spark, identifier):
    docs_df = documents(
        spark, ["ka lo", "", "ka lo", "sch ung", "?! Ka, lo", None, "ka lo"]
    ).coalesce(1)
    entropies = [
        row["cross_entropy"]
        for row in collect_sorted(identify_languages(docs_df, identifier))
    ]
    assert entropies[::2] == pytest.approx([entropies[0]] * 4)


def test_drop_rejected_preserves_accepted_rows(spark, identifier):
    docs_df = with_conflicting_columns(
        documents(spark, [make_prose(500), make_prose(500), None], doc_id=[1, 1, 2]),
        "rejected",
    )
    assert (
        collect_sorted(drop_rejected(docs_df, identifier))
        == collect_sorted(docs_df)[:2]
    )


def test_false_rejection_rate_matches_calibration_target(spark):
    strict_identifier = train_identifier(
        make_two_language_corpus(spark, range(3000)),
        TrainingConfig(false_rejections=0.2, min_margin=0),
    )
    results = identify_languages(
        make_two_language_corpus(spark, range(3000, 4000)), strict_identifier
    ).collect()
    assert np.mean([row.rejected for row in results]) == pytest.approx(0.2, abs=0.08)


def test_language_is_undetermined_without_training_data(spark):
    empty_identifier = train_identifier(documents(spark, []))
    results = identify_languages(documents(spark, ["ka"]), empty_identifier).collect()
    assert [(row.lang_pred, row.score) for row in results] == [("und", 0)]
    assert identify_languages(documents(spark, []), empty_identifier).collect() == []
