"""Tests comparing each operator with a brute-force implementation on skewed data."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import asc_nulls_last, count, spark_partition_id

from doseline.operators import skew
from doseline.operators.components import (
    connected_components,
    star_edges,
    with_clusters,
)
from doseline.operators.numbering import with_global_row_number
from doseline.operators.rollups import rollup_with_total
from doseline.operators.sequences import with_lag_lead
from doseline.operators.similar_text import similar_text_pairs
from doseline.session import create_small_dataframe, distribute_work
from tests.support import collect_sorted_tuples

SKEWED_ROWS = [
    (n, "hot" if n % 3 == 0 else None if n % 7 == 0 else f"k{n % 100}")
    for n in range(300)
]


@pytest.fixture
def skewed(spark, as_if_large, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return create_small_dataframe(
        spark,
        random.Random(1).sample(SKEWED_ROWS, len(SKEWED_ROWS)),
        "n int, key string",
    )


def test_global_row_numbers_are_consecutive_and_ordered_across_partitions(skewed):
    numbered_df = with_global_row_number(
        skewed, [asc_nulls_last("key"), "n"], "id", start=11
    )
    sorted_rows = sorted(
        SKEWED_ROWS, key=lambda row: (row[1] is None, row[1] or "", row[0])
    )
    assert collect_sorted_tuples(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, start=11)
    ]


def test_global_row_number_handles_empty_input(skewed):
    assert (
        collect_sorted_tuples(
            with_global_row_number(skewed.filter("n < 0"), ["n"], "id")
        )
        == []
    )


def test_hot_key_filter_matches_only_frequent_keys(skewed):
    assert collect_sorted_tuples(
        skewed.filter(skew.hot_key_filter(skewed, ["key"])).select("key").distinct()
    ) == [(None,), ("hot",)]
    assert skew.hot_key_filter(skewed, ["n"]) is None


@pytest.mark.parametrize("join", [skew.lookup, skew.lookup_small])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_is_null_safe_join(spark, skewed, join, how):
    values = {"hot": 1, None: 2, "k1": 3, "absent": 4}
    expected = {
        "left": [(n, key, values.get(key)) for n, key in SKEWED_ROWS],
        "inner": [(n, key, values[key]) for n, key in SKEWED_ROWS if key in values],
        "left_semi": [(n, key) for n, key in SKEWED_ROWS if key in values],
        "left_anti": [(n, key) for n, key in SKEWED_ROWS if key not in values],
    }
    lookup_df = create_small_dataframe(
        spark, list(values.items()), "key string, value int"
    )
    assert collect_sorted_tuples(join(skewed, lookup_df, ["key"], how)) == expected[how]


def test_lookup_table_over_size_limit_is_not_broadcast(skewed, monkeypatch, capsys):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    joined_df = skew.lookup_small(skewed.select("n"), skewed, ["n"])
    joined_df.explain()
    assert (
        "Broadcast" not in capsys.readouterr().out
        and collect_sorted_tuples(joined_df) == SKEWED_ROWS
    )


def test_lag_lead_spans_partition_boundaries_for_hot_keys(skewed):
    expected = []
    for key in {key for _, key in SKEWED_ROWS}:
        group = [None, *[n for n, row_key in SKEWED_ROWS if row_key == key], None]
        expected += [
            (group[i], i, group[i - 1], group[i + 1]) for i in range(1, len(group) - 1)
        ]
    result_df = with_lag_lead(skewed, ["key"], ["n"], ["n"]).selectExpr(
        "n", "position", "previous.n AS a", "next.n AS b"
    )
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(2)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, leaf) for leaf in range(100, 200)],
        (7, 7),
        (300, 300),
    ]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    roots = {node: node for edge in edges for node in edge}
    for _ in roots:
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a int, b int")
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_shared_keys_form_star_edges_and_isolated_nodes_form_singleton_clusters(spark):
    df = create_small_dataframe(
        spark,
        [(1, "a"), (2, "a"), (3, "a"), (3, "b"), (4, "b"), (5, "c")],
        "id int, key string",
    )
    edges_df = star_edges(df, ["key"], "id")
    assert collect_sorted_tuples(edges_df) == [(2, 1), (3, 1), (4, 3)]
    clusters_df = with_clusters(df.select("id").distinct(), "id", edges_df)
    assert collect_sorted_tuples(clusters_df) == [
        (1, 1, 4),
        (2, 1, 4),
        (3, 1, 4),
        (4, 1, 4),
        (5, 5, 1),
    ]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_similar_text_finds_all_pairs_within_edit_distance_two(spark, as_if_large):
    rng = random.Random(3)
    records = []
    for length in (0, 1, 2, 4, 5, 6, 7, 11, 12, 17, 30):
        original = rng.choices("abcdé😀", k=length)
        for _ in range(24):
            chars = list(original)
            for _ in range(rng.randrange(3)):
                pos = rng.randint(0, len(chars))
                chars[pos : pos + rng.randrange(2)] = rng.choices(
                    "abxy", k=rng.randrange(2)
                )
            records.append((len(records), rng.randrange(2), "".join(chars)))
    candidate_pairs = [
        (a, b)
        for a, b in combinations(records, 2)
        if a[1] == b[1] and abs(len(a[2]) - len(b[2])) <= 2
    ]
    expected = [
        (a[0], b[0], distance)
        for a, b in candidate_pairs
        if (distance := edit_distance(a[2], b[2])) <= 2
    ]
    pairs_df = similar_text_pairs(
        create_small_dataframe(spark, records, "id int, block int, name string"),
        "id",
        ["block"],
        "name",
    )
    assert collect_sorted_tuples(pairs_df) == expected


def test_rollup_distinguishes_nulls_from_totals_and_always_includes_grand_total(spark):
    df = create_small_dataframe(spark, [("a", 1), (None, 2)], "key string, value int")
    levels = {"by_key": "key"}
    measures = [count("value").alias("rows")]
    rollup_df = rollup_with_total(df, levels, measures)
    assert collect_sorted_tuples(rollup_df) == [
        ("all", None, 2),
        ("by_key", None, 1),
        ("by_key", "a", 1),
    ]
    assert collect_sorted_tuples(rollup_with_total(df.limit(0), levels, measures)) == [
        ("all", None, 0)
    ]


@pytest.mark.parametrize("rows", [4_999, 5_000])
@pytest.mark.parametrize(
    ("own_type", "their_type"),
    [("int", "bigint"), ("bigint", "int"), ("decimal(5, 2)", "int")],
)
def test_lookup_matches_join_keys_of_different_types_with_and_without_skew(
    spark, rows, own_type, their_type
):
    lookup_df = spark.range(9).selectExpr(
        f"CAST(id AS {their_type}) AS key", "id AS found"
    )
    single_key_df = spark.range(rows).selectExpr(f"CAST(7 AS {own_type}) AS key")
    assert skew.lookup(single_key_df, lookup_df, ["key"], "inner").count() == rows


def test_pair_generation_for_large_block_is_distributed_across_tasks(spark):
    df = spark.range(1_800).selectExpr(
        "id", "1 AS block", "if(id < 1500, 'ada example', 'ida example') AS name"
    )
    partition_counts = (
        similar_text_pairs(df, "id", ["block"], "name")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 1_800 * 1_799 // 2
    assert max(row["count"] for row in partition_counts) < 1_800 * 1_799 // 6


def test_distribute_work_balances_partitions_by_size(spark):
    num_cores = spark.sparkContext.defaultParallelism
    work_df = spark.range(0, 20 * num_cores, 1, 1).selectExpr(
        "id", "if(id % 20 = 0, 1000, 1) AS size"
    )
    assert (
        collect_sorted_tuples(
            distribute_work(work_df, "size").groupBy(spark_partition_id()).sum("size"),
            "sum(size)",
        )
        == [(1019,)] * num_cores
    )
