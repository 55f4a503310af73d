"""Probabilistic record linkage, with match weights estimated from the feed itself.

Accounts for every record pair without materializing any:

1. Records are deduplicated into *profiles*: distinct combinations of match attributes, keyed by ``description_id``.
2. For each agreement pattern, grouping the profiles gives the number of pairs with at least that level of agreement,
   since a group of n contains n(n-1)/2 pairs. The match model is fitted to these counts.
3. Patterns that meet the match threshold become match keys. Profiles that share a key are connected, and each
   connected component is one person.

Agreement on number, birth date or postcode is frequency-adjusted: the more profiles share a value, the lower its
weight. A care home's postcode therefore still provides some evidence, while a system default provides almost none.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    md5,
    soundex,
    struct,
    to_json,
    when,
    xxhash64,
)

from doseline.functions.evaluation import typed_literal, with_columns_evaluated_once
from doseline.functions.patients import (
    POSTCODE_DISTRICT,
    POSTCODE_UNIT,
    normalize_demographics,
    is_usable_number,
)
from doseline.functions.text import all_of, matches
from doseline.identity.match_model import (
    LEVELS,
    PATTERN_SHAPE,
    PATTERNS,
    MatchModel,
    Pattern,
    exact_pattern_counts,
)
from doseline.layout import LINEAGE
from doseline.operators.components import star_edges, with_clusters
from doseline.operators.sifting import sift, sift_repeated
from doseline.operators.skew import lookup
from doseline.scratch import checkpoint
from doseline.session import create_small_dataframe

DEFAULT_THRESHOLD = 0.9

# Senders use this date, or an earlier one, as a placeholder for an unknown birth date.
UNKNOWN_BIRTH_DATE = date(1900, 1, 1)

_FREQUENCY_WEIGHTED_FIELDS = ("number", "birth_date", "postcode")

# During fitting, agreement on a value with this multiple of the mean frequency gets half weight.
_HALF_WEIGHT_RATIO = 10


def link_records(parsed: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Assign each distinct record a ``person_id`` and that person's profile count (the ``descriptions`` column).

    Two profiles are linked when their match probability is at least ``threshold``. Records too sparse to meet the
    threshold even on full agreement get a null ``person_id``.
    """
    records = _prepare_match_records(parsed)
    profiles = _build_profiles(records)
    match_patterns = _patterns_meeting_threshold(
        _fit_match_model(profiles), profiles.count(), threshold
    )

    keyed = checkpoint(
        _build_match_keys(profiles, match_patterns, weights={}).drop("weight")
    )
    match_key = ["pattern_no", *LEVELS]
    edges = star_edges(
        checkpoint(sift_repeated(keyed, match_key).candidates),
        match_key,
        "description_id",
    )
    clusters = with_clusters(
        keyed.select("description_id").distinct(), "description_id", edges
    )
    linked = _with_person_ids(
        records,
        profiles.select("description_id").join(clusters, "description_id", "left"),
    )
    return linked.selectExpr(
        *LINEAGE,
        "unique_id",
        "nhs_number",
        "cluster_id AS person_id",
        "cluster_size AS descriptions",
    )


def estimate_match_weights(parsed: DataFrame) -> DataFrame:
    """Fit the match model and return the match weight for each attribute and agreement level."""
    schema = "attribute string, agreement string, same_person_rate double, stranger_rate double, weight double"
    return create_small_dataframe(
        parsed.sparkSession,
        _fit_match_model(_build_profiles(_prepare_match_records(parsed))).weights(),
        schema,
    )


def with_value_frequencies(profiles: DataFrame) -> DataFrame:
    """Add counts of the profiles sharing each number, birth date, postcode, and birth date/postcode combination."""
    result = profiles
    for cols in (*zip(_FREQUENCY_WEIGHTED_FIELDS), ("birth_date", "postcode")):
        freq_col = "_".join([*cols, "uses"])
        counts = (
            profiles.dropna(subset=cols)
            .groupBy(*cols)
            .agg(F.count("*").alias(freq_col))
            .filter(f"{freq_col} > 1")
        )
        result = checkpoint(lookup(result, counts, cols).fillna(1, freq_col))
    return result


def count_agreeing_pairs(
    profiles: DataFrame, weights: dict[str, Column] | None = None
) -> np.ndarray:
    """Count the profile pairs with each exact agreement pattern. Requires the ``with_value_frequencies`` columns.

    With ``weights``, a pair counts as agreeing on an attribute by that fraction and as disagreeing by the remainder.
    Patterns that require agreement on a value unique to a profile are skipped for it, which prunes most patterns.
    """
    shared_flags = [
        col(f"{name}_uses") > 1
        for name in (*_FREQUENCY_WEIGHTED_FIELDS, "birth_date_postcode")
    ]
    bitmask = sum(
        flag.cast("int") * 2**bit for bit, flag in enumerate(reversed(shared_flags))
    )
    patterns_by_mask = [
        [
            pattern_no
            for pattern_no, pattern in enumerate(PATTERNS)
            if np.less_equal(_requires_shared_values(pattern), flags).all()
        ]
        for flags in np.ndindex((2,) * len(shared_flags))
    ]
    keyed = _build_match_keys(
        profiles,
        typed_literal(patterns_by_mask, "array<array<int>>")[bitmask],
        weights or {},
    )
    groups = (
        keyed.groupBy("pattern_no", xxhash64(*LEVELS), "weight")
        .count()
        .filter("count > 1")
    )
    pair_count = (col("weight") * col("count") * (col("count") - 1) / 2).cast(
        "decimal(38, 9)"
    )
    cumulative_counts = np.zeros(PATTERN_SHAPE, dtype=object)
    for pattern_no, total in (
        groups.groupBy("pattern_no").agg(F.sum(pair_count)).collect()
    ):
        cumulative_counts[PATTERNS[pattern_no]] = total
    return exact_pattern_counts(cumulative_counts).astype(float).clip(min=0)


def _with_person_ids(records: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add the cluster of each record's profile from ``clusters``. The cluster may be null.

    Singleton clusters need no lookup, so their records are not shuffled.
    """
    join_key = ["description_id"]
    mapping = checkpoint(
        clusters.filter("cluster_size IS DISTINCT FROM 1").withColumn(
            "is_listed", lit(True)
        )
    )
    candidates, rest = sift(
        with_columns_evaluated_once(records, {"description_id": _profile_id()}),
        join_key,
        mapping,
    )
    joined = lookup(checkpoint(candidates), mapping, join_key).unionByName(
        rest, allowMissingColumns=True
    )
    defaults = {"cluster_id": col("description_id"), "cluster_size": lit(1)}
    return joined.withColumns(
        {c: when(col("is_listed"), col(c)).otherwise(defaults[c]) for c in defaults}
    )


def _requires_shared_values(pattern: Pattern) -> list[bool]:
    agrees = dict(zip(LEVELS, map(bool, pattern)))
    return [
        *[agrees[name] for name in _FREQUENCY_WEIGHTED_FIELDS],
        agrees["birth_date"] and agrees["postcode"],
    ]


def _fit_match_model(profiles: DataFrame) -> MatchModel:
    """Fit the model, down-weighting pairs that share a very common value so they are not mistaken for matches."""
    cardinalities = [
        F.sum(when(isnotnull(name), 1 / col(f"{name}_uses")))
        for name in _FREQUENCY_WEIGHTED_FIELDS
    ]
    mean_exprs = [
        F.count(name) / F.round(count)
        for name, count in zip(_FREQUENCY_WEIGHTED_FIELDS, cardinalities)
    ]
    profile_count, *mean_frequencies = profiles.agg(F.count("*"), *mean_exprs).first()
    weights = {
        name: 1
        / (1 + F.pow(col(f"{name}_uses") / (_HALF_WEIGHT_RATIO * (mean or 1)), 2))
        for name, mean in zip(_FREQUENCY_WEIGHTED_FIELDS, mean_frequencies)
    }
    return MatchModel.fit(count_agreeing_pairs(profiles, weights), profile_count)


def _patterns_meeting_threshold(
    model: MatchModel, profile_count: int, threshold: float
) -> Column:
    """Return the indices of the least strict patterns that meet ``threshold`` given each profile's values.

    A value is penalized to the extent that it occurs in profiles outside the pair more often than the model expects.
    """
    penalties = {
        name: f"log2(greatest(1, ({name}_uses - 2) / {max(profile_count, 1) * model.stranger_rate(name):e}))"
        for name in _FREQUENCY_WEIGHTED_FIELDS
    }
    margins = model.spare_bits(threshold)

    def build_threshold_sql(pattern: Pattern) -> str:
        terms = [
            penalties[name]
            for name, level in zip(LEVELS, pattern)
            if level and name in penalties
        ]
        return (
            f"{' + '.join(terms) or 0} <= {margins[pattern]:e}"
            if margins[pattern] >= 0 and any(pattern)
            else "false"
        )

    def is_minimal_match(pattern: Pattern) -> Column:
        relaxed_patterns = [
            (*pattern[:i], level - 1, *pattern[i + 1 :])
            for i, level in enumerate(pattern)
            if level
        ]
        return expr(
            " AND NOT ".join(map(build_threshold_sql, [pattern, *relaxed_patterns]))
        )

    selected = [
        when(is_minimal_match(pattern), i)
        for i, pattern in enumerate(PATTERNS)
        if margins[pattern] >= 0
    ]
    return array_compact(array(*selected).cast("array<int>"))


def _prepare_match_records(parsed: DataFrame) -> DataFrame:
    """Return distinct records with normalized match attributes. Blanks and placeholders are set to null so that they
    never match."""
    values = normalize_demographics() | {"number": col("nhs_number")}
    is_informative = {
        "number": is_usable_number(values["number"]),
        "forename": values["forename"] != "",
        "surname": values["surname"] != "",
        "birth_date": (values["birth_date"] > UNKNOWN_BIRTH_DATE)
        & (values["birth_date"] <= col("_loaded_at")),
        "postcode": matches(values["postcode"], POSTCODE_DISTRICT + POSTCODE_UNIT),
    }
    cleaned = parsed.withColumns(
        {name: when(is_informative[name], values[name]) for name in LEVELS}
    )
    return checkpoint(
        cleaned.select(*LINEAGE, "unique_id", "nhs_number", *LEVELS).distinct()
    )


def _profile_id() -> Column:
    return md5(to_json(struct(*LEVELS)))


def _build_profiles(records: DataFrame) -> DataFrame:
    soundex_cols = {
        "forename_sound": soundex("forename"),
        "surname_sound": soundex("surname"),
    }
    profiles = with_value_frequencies(checkpoint(records.select(*LEVELS).distinct()))
    return checkpoint(
        profiles.withColumns(soundex_cols | {"description_id": _profile_id()})
    )


def _build_match_keys(
    profiles: DataFrame, pattern_numbers: Column, weights: dict[str, Column]
) -> DataFrame:
    """Explode each profile into one row per pattern whose required attributes are non-null. Each row keeps only the
    attributes that the pattern compares, along with the product of their ``weights``.
    """
    keyed = profiles.withColumn("pattern_no", explode(pattern_numbers))
    key_cols = []
    not_null_checks = []
    weight = lit(1.0)
    for (name, levels), level_by_pattern in zip(LEVELS.items(), zip(*PATTERNS)):
        required_level = typed_literal(level_by_pattern, "array<int>")[
            col("pattern_no")
        ]
        level_exprs = [
            when(required_level == level, col(column))
            for level, column in enumerate(levels, start=1)
        ]
        key_cols.append(coalesce(*level_exprs).alias(name))
        not_null_checks.append((required_level == 0) | isnotnull(name))
        if name in weights:
            weight *= when(required_level > 0, weights[name]).otherwise(1.0)
    return keyed.filter(all_of(not_null_checks)).select(
        "description_id", "pattern_no", *key_cols, weight.alias("weight")
    )
