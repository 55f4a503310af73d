"""Similarity self-join that finds strings within edit distance 2 without comparing all pairs.

The shorter string of a pair is split into segments. Two edits affect at most two segments, so the rest also appear in
the longer string: those before the first edited segment as a prefix, those after the second as a suffix, and those in
between shifted by at most one position. Strings are joined on signatures of the unedited segments, and only strings
that share a signature are compared. There are no false negatives. This extends Li et al., "Pass-Join" (VLDB 2012), to
signatures that cover most of a string.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from doseline.functions.evaluation import typed_literal
from doseline.operators.skew import lookup
from doseline.scratch import checkpoint
from doseline.session import shuffle_partitions

MAX_EDITS = 2
TILE_ROWS = 256
_SEGMENTS = 6


def similar_text_pairs(
    df: DataFrame, id_col: str, blocking_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Find all row pairs that share ``blocking_keys`` and whose ``text_col`` values are within edit distance 2.

    Each pair appears once, with the smaller ID as ``<id_col>_a``, the larger as ``<id_col>_b``, and ``distance``.
    Rows with identical text are hash-bucketed into tiles and each tile pair is expanded independently, which spreads
    a large group of duplicates across many tasks.
    """
    members_df = checkpoint(
        df.select(
            col(id_col).alias("member"), *blocking_keys, col(text_col).alias("text")
        ).dropna()
    )
    multi_row_blocks_df = members_df.groupBy(*blocking_keys).count().filter("count > 1")
    members_df = checkpoint(
        lookup(members_df, multi_row_blocks_df, blocking_keys, "left_semi")
    )
    texts_df = checkpoint(
        members_df.groupBy(*blocking_keys, "text").agg(
            ceil(count("*") / TILE_ROWS).alias("tiles")
        )
    )
    tiled_df = lookup(members_df, texts_df, [*blocking_keys, "text"]).withColumn(
        "tile", pmod(xxhash64("member"), col("tiles"))
    )
    tiles_df = checkpoint(
        tiled_df.groupBy(*blocking_keys, "text", "tile").agg(
            collect_list("member").alias("members")
        )
    )

    def suffix_tile_columns(suffix: str) -> DataFrame:
        return tiles_df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ("text", "tile", "members")}
        )

    exact_matches_df = texts_df.selectExpr(
        *blocking_keys, "text AS text_a", "text AS text_b", "0 AS distance"
    )
    pairs_df = (
        exact_matches_df.unionByName(
            _find_pairs_within_edit_distance(texts_df.drop("tiles"), blocking_keys)
        )
        .join(texts_df.withColumnRenamed("text", "text_b"), [*blocking_keys, "text_b"])
        .join(suffix_tile_columns("a"), [*blocking_keys, "text_a"])
        .withColumn("tile_b", explode(sequence(lit(0), col("tiles") - 1)))
        .join(suffix_tile_columns("b"), [*blocking_keys, "text_b", "tile_b"])
        # Tile pairs are small in bytes but expensive to expand, so prevent AQE from coalescing their partitions.
        .repartition(
            shuffle_partitions(df.sparkSession),
            *blocking_keys,
            "text_a",
            "tile_a",
            "text_b",
            "tile_b",
        )
        .withColumn("member_a", explode("members_a"))
        .withColumn("member_b", explode("members_b"))
        .filter("distance > 0 OR member_a < member_b")
    )
    return pairs_df.select(
        least("member_a", "member_b").alias(f"{id_col}_a"),
        greatest("member_a", "member_b").alias(f"{id_col}_b"),
        "distance",
    )


def _find_pairs_within_edit_distance(
    texts_df: DataFrame, blocking_keys: Sequence[str]
) -> DataFrame:
    """Return pairs of distinct strings within ``MAX_EDITS`` edits in each block, with ``text_a < text_b``."""
    patterns = _edit_patterns()
    base_patterns = [
        pattern
        for pattern in patterns
        if pattern["growth"] == 0 and pattern["shift"] == 0
    ]
    shorter_df = _signatures(texts_df, blocking_keys, base_patterns).withColumnRenamed(
        "text", "shorter"
    )
    longer_df = _signatures(texts_df, blocking_keys, patterns).withColumnRenamed(
        "text", "longer"
    )
    # Force a sort-merge join: Spark's size estimate ignores the fan-out from explode and could trigger a broadcast.
    candidates_df = (
        shorter_df.hint("merge")
        .join(longer_df, [*blocking_keys, "signature"])
        .filter("shorter != longer")
    )
    distances_df = candidates_df.select(
        *blocking_keys,
        least("shorter", "longer").alias("text_a"),
        greatest("shorter", "longer").alias("text_b"),
        levenshtein("shorter", "longer", MAX_EDITS).alias("distance"),
    )
    return distances_df.filter("distance > 0").distinct()


def _edit_patterns() -> list[dict[str, int]]:
    """Enumerate the two-edit patterns: the edited segments (``first``, ``second``), the length increase
    (``growth``), and the offset that the first edit applies to the segments in between (``shift``).
    """
    return [
        {"first": first, "second": second, "growth": growth, "shift": shift}
        for first, second in combinations(range(_SEGMENTS), MAX_EDITS)
        for growth in range(MAX_EDITS + 1)
        for shift in ([0] if second == first + 1 else range(growth - 1, 2))
    ]


def _signatures(
    texts_df: DataFrame, blocking_keys: Sequence[str], patterns: list[dict[str, int]]
) -> DataFrame:
    """Return one row per string and edit pattern, with a hash of the implied source string's unedited segments."""
    pattern_array = typed_literal(
        patterns, "array<struct<first:int, second:int, growth:int, shift:int>>"
    )
    exploded_df = texts_df.select("*", inline(pattern_array)).withColumn(
        "length", length("text") - col("growth")
    )
    first, second = col("first"), col("second")

    def extract_segments(start: Column, stop: Column, offset: Column) -> Column:
        start_pos, end_pos = (
            floor(boundary * col("length") / _SEGMENTS).cast("int")
            for boundary in (start, stop)
        )
        return substring("text", start_pos + offset + 1, end_pos - start_pos)

    signature = xxhash64(
        "length",
        first,
        second,
        extract_segments(lit(0), first, lit(0)),
        extract_segments(first + 1, second, col("shift")),
        extract_segments(second + 1, lit(_SEGMENTS), col("growth")),
    )
    return exploded_df.filter("length >= 0").select(
        *blocking_keys, "text", signature.alias("signature")
    )
