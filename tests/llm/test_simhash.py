import re

import numpy as np
import pytest
import xxhash

from doseline.llm import simhash
from doseline.llm.corpus_queries import simhash_groups
from doseline.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from doseline.llm.vantage_trees import (
    cluster_by_hamming_distance,
    partition_bits,
    build_tree,
)
from doseline.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import get_explain_plan


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance=4):
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    roots = np.arange(len(fingerprints))
    while not np.array_equal(
        roots, min_roots := np.where(adjacency, roots, len(fingerprints)).min(axis=1)
    ):
        roots = min_roots[min_roots]
    return roots.tolist()


def generate_nearby_fingerprints(count, bits=64):
    """Generate distinct fingerprints, most a few bits from an earlier one, so many pairs lie at the distance threshold."""
    rng = np.random.default_rng(count)
    fingerprints = [0]
    while len(fingerprints) < count:
        bits_to_flip = rng.choice(
            bits, rng.choice([1, 3, 4, 4, 5, 6, 20]), replace=False
        )
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << int(bit) for bit in bits_to_flip)
        )
    return rng.permutation(np.unique(np.array(fingerprints, np.uint64)))


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 7])
def test_hamming_clusters_match_brute_force(max_distance):
    fingerprints = generate_nearby_fingerprints(1500)
    component_ids = cluster_by_hamming_distance(
        fingerprints, max_distance, np.random.default_rng(0)
    )
    assert component_ids.tolist() == brute_force_groups(fingerprints, max_distance)


def test_all_close_pairs_and_few_distant_pairs_share_a_leaf():
    fingerprints = generate_nearby_fingerprints(2000)
    rng = np.random.default_rng(0)
    shares_leaf = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for mask, radius in partition_bits(4, rng):
        indices, leaf_ids = build_tree(fingerprints[::3], mask, radius, 8, rng)[
            0
        ].leaves(fingerprints)
        for leaf_id in np.unique(leaf_ids):
            shares_leaf[
                np.ix_(indices[leaf_ids == leaf_id], indices[leaf_ids == leaf_id])
            ] = True
    assert shares_leaf[
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    ].all()
    assert shares_leaf.mean() < 0.25


@pytest.mark.parametrize("crowded", [False, True])
def test_components_stay_connected_across_shards_and_oversized_leaf_tiles(
    spark, crowded
):
    first_mask = int(next(partition_bits(4, np.random.default_rng(0)))[0])
    fingerprints = generate_nearby_fingerprints(
        1200, [bit for bit in range(64) if not (crowded and first_mask >> bit & 1)]
    )
    df = create_small_dataframe(
        spark,
        list(enumerate(fingerprints.view(np.int64).tolist())),
        "id long, fingerprint long",
    )
    settings = SimHash(shard_points=200)
    shards = (
        simhash._assign_to_shards(df, settings)
        .groupBy("tree", "leaf", "tile")
        .count()
        .collect()
    )
    assert max(shard["count"] for shard in shards) < 500
    component_ids = dict(simhash._assign_component_ids(df, settings).collect())
    assert [
        component_ids[fingerprint]
        for fingerprint in fingerprints.view(np.int64).tolist()
    ] == brute_force_groups(fingerprints)


def test_simhash_groups_query_matches_brute_force(spark, typical):
    fingerprints = [
        reference_simhash(row["text"])
        for row in collect_sorted(spark.read.parquet(f"{typical}/documents.parquet"))
    ]
    results = collect_sorted(simhash_groups(spark, typical))
    assert [row["fingerprint"] for row in results] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row["component_id"] for row in results] == brute_force_groups(
        np.array(fingerprints, np.uint64)
    )


def test_handles_edge_case_texts_and_large_duplicate_group(spark, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
        *[make_prose(1), make_prose(1).upper()] * 20,
    ]
    results = collect_sorted(
        find_near_duplicate_groups(
            with_conflicting_columns(documents(spark, texts), "fingerprint", "id")
        )
    )
    assert [row["fingerprint"] % 2**64 for row in results] == [
        reference_simhash(text) for text in texts
    ]
    assert [row["component_id"] for row in results] == [0, 0, 0, 3, 4, 5, 6, 7, 7] + [
        9
    ] * 40


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    texts = [
        make_prose(1),
        make_prose(1),
        make_prose(1).upper(),
        make_prose(2),
        make_prose(3),
        make_prose(3),
        make_prose(1),
        None,
        "",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_id=[5, 5, 6, 5, None, None, None, 8, 7]),
        "component_id",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [("", 7), (make_prose(1), 5), (make_prose(2), 5), (make_prose(3), None)]
    assert sorted(
        (row.text, row.doc_id) for row in deduplicated_df.collect()
    ) == sorted(expected)


def test_deduplication_shuffles_texts_only_once(spark, as_if_large):
    plan = get_explain_plan(
        drop_near_duplicates(documents(spark, ["One text", "Another"]))
    )
    assert plan[: plan.index("Partial")].count("Exchange") == 1


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
