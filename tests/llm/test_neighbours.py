import math

import numpy as np
import pytest

from doseline.llm.corpus_queries import nearest_embeddings
from doseline.llm.neighbours import CollisionIndex, Search, find_nearest_neighbours
from doseline.session import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_tuples


def table(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")


@pytest.mark.parametrize("scale", [1e-20, 1.0, 1e20])
def test_index_prunes_most_vectors_with_high_recall_at_any_scale(scale, monkeypatch):
    rng = np.random.default_rng(3)
    candidate_counts = []
    verify = CollisionIndex._verify
    vectors = rng.normal(size=(5000, 32)) * scale
    queries = rng.normal(size=(40, 32)) * scale
    monkeypatch.setattr(
        CollisionIndex,
        "_verify",
        lambda *args: candidate_counts.append(len(args[2])) or verify(*args),
    )
    results = CollisionIndex(vectors, Search()).nearest(queries, 10)
    ground_truth = [
        np.argsort(np.linalg.norm(vectors - query, axis=1))[:10] for query in queries
    ]
    assert (
        np.mean(
            [
                np.isin(indices, expected)
                for (indices, _), expected in zip(results, ground_truth)
            ]
        )
        >= 0.95
    )
    assert sum(candidate_counts) < 0.25 * len(vectors) * len(queries)


def test_recall_and_distances_against_brute_force(spark, typical):
    embedding_rows = spark.read.parquet(f"{typical}/embeddings.parquet").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in embedding_rows}
    results = collect_sorted_tuples(nearest_embeddings(spark, typical))
    hits = []
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in sorted(vectors)[::100] for rank in range(1, 11)
    ]
    for query_id, _, vec_id, distance in results:
        distances = sorted(
            np.linalg.norm(vector - vectors[query_id]) for vector in vectors.values()
        )
        assert distance == pytest.approx(
            np.linalg.norm(vectors[vec_id] - vectors[query_id]), rel=1e-12
        )
        hits.append(distance <= distances[10] + 1e-12)
    assert np.mean(hits) >= 0.9


def test_distance_ties_are_broken_by_smallest_id(spark):
    df = table(
        spark,
        [
            (vec_id, [1.0, 2.0] if vec_id % 3 == 0 else [vec_id, -1.0])
            for vec_id in range(300)
        ],
    )
    result_df = find_nearest_neighbours(
        df,
        df.filter("vec_id IN (3, 150)"),
        3,
        Search(shard_vectors=20, block_queries=1),
    )
    assert collect_sorted_tuples(result_df) == [
        (3, 1, 0, 0),
        (3, 2, 6, 0),
        (3, 3, 9, 0),
        (150, 1, 0, 0),
        (150, 2, 3, 0),
        (150, 3, 6, 0),
    ]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [1.0, 3.0]),
        (11, [1.0, 3.0]),
        (11, [9.0, 9.0]),
        (12, [1.0, 0.0, 0.0]),
    ]
    df = with_conflicting_columns(
        table(spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])]),
        "rank",
        "tile",
    )
    assert collect_sorted_tuples(find_nearest_neighbours(df, df)) == [
        (10, 1, 11, 3.0),
        (11, 1, 10, 3.0),
    ]
    assert (
        find_nearest_neighbours(df.limit(0), df).collect()
        == find_nearest_neighbours(df, df.limit(0)).collect()
        == []
    )
