import hashlib
from collections import Counter

import numpy as np
import pytest

from doseline.llm.corpus_queries import training_shards
from doseline.llm.feistel import FeistelPermutation
from doseline.llm.shards import Manifest, read_sequences, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    make_prose,
    with_conflicting_columns,
)


def decode_shard_texts(location, vocabulary):
    """Restore the original sequence order using only the manifest, then decode the token stream into texts."""
    manifest = Manifest.read(location)
    slots = FeistelPermutation(manifest.sequences, manifest.key).forward(
        np.arange(manifest.sequences)
    )
    token_stream = np.stack(list(read_sequences(location)))[slots].ravel()
    assert set(token_stream[manifest.tokens - 1 :]) == {manifest.end_id}
    end_positions = np.flatnonzero(token_stream[: manifest.tokens] == manifest.end_id)
    return [
        vocabulary.decode(token_ids)
        for token_ids in np.split(token_stream, end_positions + 1)[:-1]
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, key=7)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == indices.tolist()
    assert (
        permutation.backward(permutation.forward(indices)).tolist() == indices.tolist()
    )


def test_permutation_shuffles_by_key_without_lookup_table():
    indices = np.arange(5000)
    shuffled_a, shuffled_b = (
        FeistelPermutation(5000, key).forward(indices) for key in (1, 2)
    )
    assert (
        np.abs(
            np.corrcoef([indices, shuffled_a, shuffled_b, np.roll(shuffled_a, 1)])
            - np.eye(4)
        ).max()
        < 0.06
    )
    large_permutation = FeistelPermutation(10**17, key=-3)
    assert (
        large_permutation.backward(large_permutation.forward(indices)).tolist()
        == indices.tolist()
    )
    with pytest.raises(ValueError):
        large_permutation.forward(np.array([-1]))


def test_all_documents_round_trip_through_shards(spark, typical, vocabulary):
    location = training_shards(spark, typical).schema["shard"].metadata["location"]
    texts = (
        spark.read.parquet(f"{typical}/documents.parquet").toArrow()["text"].to_pylist()
    )
    assert Counter(decode_shard_texts(location, vocabulary)) == Counter(texts)


def test_edge_case_and_duplicate_rows_round_trip_and_index_matches_files(
    spark, tmp_path, vocabulary
):
    texts = [*EDGE_CASE_TEXTS, "Twice", "Twice", "No id"]
    doc_ids = [*range(8), 8, 8, None]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_id=doc_ids), "slot", "ids", "group"
    )
    index = collect_sorted(
        write_shards(
            docs_df, str(tmp_path), vocabulary, sequence_length=512, shard_sequences=100
        ),
        "slot",
    )

    assert Counter(decode_shard_texts(str(tmp_path), vocabulary)) == Counter(
        text or "" for text in texts
    )
    assert (
        [row["slot"] for row in index]
        == sorted(row["sequence"] for row in index)
        == list(range(len(index)))
    )
    assert {doc_id for row in index for doc_id in row["doc_ids"]} == set(doc_ids)
    assert sum(row["n_tokens"] for row in index) == Manifest.read(str(tmp_path)).tokens
    for row in index:
        content = (tmp_path / row["shard"]).read_bytes()[row["byte_offset"] :][:1024]
        assert hashlib.sha256(content).hexdigest() == row["sha256"]
    resumed_checksums = [
        hashlib.sha256(token_ids).hexdigest()
        for token_ids in read_sequences(str(tmp_path), first_slot=137)
    ]
    assert resumed_checksums == [row["sha256"] for row in index[137:]]


def test_shard_bytes_are_independent_of_partition_and_wave_counts(
    spark, tmp_path, vocabulary
):
    docs_df = documents(spark, [make_prose(seed, 20) for seed in range(200)])

    def write_and_collect_index(dir_name, num_partitions):
        location = str(tmp_path / dir_name)
        return collect_sorted(
            write_shards(
                docs_df.repartition(num_partitions),
                location,
                vocabulary,
                64,
                16,
                waves=num_partitions,
            ),
            "slot",
        )

    assert write_and_collect_index("one", 1) == write_and_collect_index("many", 3)


def test_empty_input_writes_no_shards_and_completed_output_is_not_overwritten(
    spark, tmp_path, vocabulary
):
    assert write_shards(documents(spark, []), str(tmp_path), vocabulary).collect() == []
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, ["More"]), str(tmp_path), vocabulary)
