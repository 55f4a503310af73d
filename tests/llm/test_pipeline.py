from collections import Counter

import corpus_pipeline
from doseline.scratch import materialize
from doseline.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tests.llm.test_shards import decode_shard_texts

BENCHMARK_TEXT = make_prose(1000, 30)


def write_benchmark(spark, data_dir):
    create_small_dataframe(
        spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))


def test_each_stage_removes_only_targeted_documents(spark, tmp_path, vocabulary):
    write_benchmark(spark, tmp_path)
    clean_texts = [make_prose(seed, 400) for seed in range(60)]
    bad_texts = [
        *EDGE_CASE_TEXTS[:4],
        make_prose(1, 80, "cc"),
        clean_texts[0].upper(),
        clean_texts[1] + " ka",
        f"{make_prose(2000)} {BENCHMARK_TEXT}",
    ]
    sources = ["hot"] * 45 + ["rare", None, "rare"] * 5 + ["hot"] * 8
    docs_df = documents(
        spark, clean_texts + bad_texts, lang=["aa"] * 60 + [None] * 8, source=sources
    )
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df.filter("doc_id = 3")),
        "score",
        "spans",
        "epoch",
        "fingerprint",
    )

    expected_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == expected_dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage[:3] == [
        sorted([*range(60), 3, 65, 66, 67]),
        [*range(60), 67],
        [*range(60)],
    ]
    assert (
        sum(doc_id < 45 for doc_id in ids_by_stage[3]) < 40
        and max(Counter(ids_by_stage[3]).values()) == 2
    )

    location = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
        .schema["shard"]
        .metadata["location"]
    )
    assert Counter(decode_shard_texts(location, vocabulary)) == Counter(
        clean_texts[doc_id] for doc_id in ids_by_stage[3]
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_shards_contain_only_corpus_documents(spark, test_data, vocabulary):
    index_df = corpus_pipeline.run(spark, str(test_data / "sf0.001"))
    corpus_texts = {
        row.text
        for row in spark.read.parquet(
            str(test_data / "sf0.001" / "documents.parquet")
        ).collect()
    }
    shard_texts = set(
        decode_shard_texts(index_df.schema["shard"].metadata["location"], vocabulary)
    )
    assert shard_texts < corpus_texts and len(shard_texts) > 0.6 * len(corpus_texts)
