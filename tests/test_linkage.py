"""Tests for probabilistic record linkage on a synthetic population with known ground truth."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from doseline.identity import linkage
from doseline.identity.match_model import LEVELS, PATTERN_SHAPE
from doseline.identity.queries import (
    linkage_match_weights,
    probabilistic_patient_linkage,
)
from doseline.plans.refine import parse, stage
from doseline.session import create_small_dataframe
from tests.support import column, connect_duckdb, make_patient_number, make_raw_df


def generate_person_records() -> list[dict]:
    """Generate households that share a surname and postcode, plus placeholder records. About a third of the people
    have a duplicate record with one or two fields changed. ``unique_id`` holds the ground-truth person ID.
    """
    rng = random.Random(5)

    def generate_word() -> str:
        return "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou") for _ in range(3)
        )

    forenames = [generate_word() for _ in range(150)]
    surnames = [generate_word() for _ in range(400)]
    generators = {
        "nhs_number": lambda: make_patient_number(rng.randrange(10**7)),
        "person_forename": lambda: rng.choice(forenames),
        "person_surname": lambda: rng.choice(surnames),
        "person_dob": lambda: f"{date(1930, 1, 1) + timedelta(days=rng.randrange(30_000)):%Y%m%d}",
        "person_postcode": lambda: f"Q{rng.randrange(1, 99)} {rng.randrange(9)}{generate_word()[:2].upper()}",
    }
    records = []
    for _ in range(900):
        household = {
            field: generators[field]()
            for field in ("person_surname", "person_postcode")
        }
        for _ in range(rng.randint(1, 4)):
            person = (
                {field: generate() for field, generate in generators.items()}
                | household
                | {"unique_id": str(len(records))}
            )
            records.append(person)
            if rng.random() < 1 / 3:
                changed_fields = rng.sample(
                    list(generators), rng.choice([1, 1, 1, 1, 2])
                )
                records.append(
                    person | {field: generators[field]() for field in changed_fields}
                )
    placeholder = {
        "nhs_number": "9999999999",
        "person_forename": "Unknown",
        "person_surname": "Unknown",
        "person_dob": "19000101",
        "person_postcode": "NO FIXED ADDRESS",
    }
    return records + [placeholder | {"unique_id": f"nobody {n}"} for n in range(200)]


@pytest.fixture(scope="module")
def parsed(spark):
    return parse(stage(make_raw_df(spark, generate_person_records())))


def get_pairs_within_groups(rows, group_col: str) -> set:
    groups = defaultdict(list)
    for i, row in enumerate(rows):
        groups[row[group_col]].append(i)
    return {
        pair
        for key, members in groups.items()
        if key is not None
        for pair in combinations(members, 2)
    }


def test_linkage_has_high_precision_and_recall_and_excludes_placeholders(parsed):
    rows = linkage.link_records(parsed).collect()
    true_pairs = get_pairs_within_groups(rows, "unique_id")
    predicted_pairs = get_pairs_within_groups(rows, "person_id")
    assert len(true_pairs & predicted_pairs) / len(predicted_pairs) > 0.98
    assert len(true_pairs & predicted_pairs) / len(true_pairs) > 0.95
    assert all(
        (row.person_id is None) == row.unique_id.startswith("nobody") for row in rows
    )


def test_high_frequency_values_do_not_link_records(spark):
    defaults = {"person_dob": "19500101", "person_postcode": "QA1 1AA"}
    records = [
        record | defaults if i % 3 == 0 else record
        for i, record in enumerate(generate_person_records())
    ]
    linked_df = linkage.link_records(parse(stage(make_raw_df(spark, records))))
    assert linked_df.agg(F.max("descriptions")).first()[0] < 10


def test_linkage_uses_common_postcode_but_ignores_default_nhs_number(spark):
    defaults = {"nhs_number": make_patient_number(1)}
    records = [
        record | defaults if i % 3 == 0 else record
        for i, record in enumerate(generate_person_records())
    ]
    care_home = {"person_postcode": "QC9 9CC"}
    records[1:900:6] = [record | care_home for record in records[1:900:6]]

    def make_pair_without_nhs_number(
        name: str, dob: str, first_overrides: dict, second_overrides: dict
    ) -> list[dict]:
        person = {
            "unique_id": name,
            "nhs_number": "",
            "person_forename": name,
            "person_dob": dob,
        }
        return [
            person | first_overrides | {"person_surname": "Before"},
            person | second_overrides | {"person_surname": "After"},
        ]

    records += make_pair_without_nhs_number(
        "resident", "19210101", care_home, care_home
    )
    records += make_pair_without_nhs_number(
        "visitor", "19220202", care_home, {"person_postcode": "QD8 8DD"}
    )
    linked_rows = linkage.link_records(
        parse(stage(make_raw_df(spark, records)))
    ).collect()
    person_counts = [
        len({row.person_id for row in linked_rows if row.unique_id == name})
        for name in ("resident", "visitor")
    ]
    assert person_counts == [1, 2]
    predicted_pairs = get_pairs_within_groups(linked_rows, "person_id")
    assert (
        len(predicted_pairs & get_pairs_within_groups(linked_rows, "unique_id"))
        / len(predicted_pairs)
        > 0.98
    )


def test_match_weights_cover_all_attributes_and_agreement_levels(spark, test_data):
    weights = linkage_match_weights(spark, str(test_data / "sf0.001")).collect()
    for attribute, levels in LEVELS.items():
        attribute_rows = [row for row in weights if row.attribute == attribute]
        assert [row.agreement for row in attribute_rows] == [
            "none",
            *levels,
        ] and attribute_rows[0].weight < 0 < attribute_rows[-1].weight
        assert sum(row.same_person_rate for row in attribute_rows) == pytest.approx(1)


def test_event_versions_almost_always_link_to_same_person(spark, test_data):
    """Linkage does not use event IDs, so they serve as held-out labels. A few events really do change patient."""
    linked_df = probabilistic_patient_linkage(spark, str(test_data / "sf0.01")).filter(
        "trim(unique_id) != ''"
    )
    counts_df = linked_df.groupBy("unique_id").agg(
        count("*").alias("rows"), count_distinct("person_id").alias("people")
    )
    assert (
        fmean(
            person_count == 1
            for person_count in column(counts_df.filter("rows > 1"), "people")
        )
        > 0.98
    )


def test_rarer_agreement_has_higher_match_weight(parsed):
    weights = {
        (row.attribute, row.agreement): row.weight
        for row in linkage.estimate_match_weights(parsed).collect()
    }
    assert (
        weights["number", "number"]
        > weights["birth_date", "birth_date"]
        > weights["forename", "forename"]
        > 0
    )
    assert all(weights[attribute, "none"] < 0 for attribute in LEVELS)


def test_agreeing_pair_counts_match_brute_force(spark):
    rng = random.Random(6)

    def generate_attributes() -> dict:
        values = {
            name: rng.choice([None, "aa", "ab", "bb", f"c{rng.randrange(20)}"])
            for name in LEVELS
        }
        return values | {
            f"{name}_sound": values[name] and values[name][0]
            for name in ("forename", "surname")
        }

    people = [generate_attributes() | {"description_id": str(n)} for n in range(80)]
    expected = np.zeros(PATTERN_SHAPE)
    for left, right in combinations(people, 2):
        agreements = {
            name: value is not None and value == right[name]
            for name, value in left.items()
        }
        expected[
            tuple(
                sum(agreements[name] for name in levels) for levels in LEVELS.values()
            )
        ] += 1
    schema = ", ".join(f"{name} string" for name in people[0])
    people_df = linkage.with_value_frequencies(
        create_small_dataframe(
            spark, [tuple(person.values()) for person in people], schema
        )
    )
    assert np.array_equal(linkage.count_agreeing_pairs(people_df), expected)


@pytest.mark.parametrize("data_set", ["awkward_data", "empty_data"])
def test_linkage_returns_one_row_per_distinct_record(
    spark, request, data_set, as_if_large
):
    data_dir = request.getfixturevalue(data_set)
    distinct_count = len(
        connect_duckdb(data_dir)
        .sql("SELECT DISTINCT * FROM raw_vaccinations")
        .fetchall()
    )
    assert probabilistic_patient_linkage(spark, str(data_dir)).count() == distinct_count
