"""Run quality checks on deliberately invalid data, since a correct build never triggers many of them."""

import pytest
from doseline.plans import models
from doseline.plans.refine import stage
from doseline.quality import field_rules, formats, scorecards
from doseline.session import create_small_dataframe
from tests.support import column, make_raw_df, collect_sorted_tuples


def test_detects_ids_with_multiple_current_rows(spark, as_if_large):
    rows = (
        [("hot", True)] * 8
        + [("twice", True)] * 2
        + [("twice", False), ("history", True), ("history", False)]
    )
    facts_df = create_small_dataframe(
        spark,
        [*rows, ("single", True)],
        "vaccination_event_id string, _is_current boolean",
    )
    assert collect_sorted_tuples(
        scorecards.find_duplicate_current_rows(facts_df)
    ) == sorted(rows[:11])
    assert collect_sorted_tuples(
        scorecards.deduplication_scorecard(facts_df.toDF("unique_id", "flag"), facts_df)
    ) == [
        ("Duplicate unique_id", 3),
        ("Multiple active records for same unique_id", 11),
    ]


def test_field_rules_and_format_checks_flag_different_violations(spark):
    staged_df = stage(
        make_raw_df(
            spark,
            [
                {
                    "action_flag": " new",
                    "primary_source": "true",
                    "person_postcode": "Q1\t1AA",
                }
            ],
        )
    )
    rules = (*field_rules.PATIENT_RULES, *field_rules.event_rules())
    violations_df = field_rules.rule_violations(staged_df, rules)
    assert column(violations_df, "column_name") == [
        "person_postcode",
        "primary_source_raw",
    ]
    checks = [
        ("action_flag", "action_flag"),
        ("boolean_text", "primary_source_raw"),
        ("postcode", "person_postcode"),
    ]
    assert column(formats.format_violations(staged_df, checks), "column_name") == [
        "action_flag"
    ]


def test_expected_site_uri_is_configurable(spark):
    staged_df = stage(make_raw_df(spark, [{}, {"site_code_type_uri": "urn:sites/v2"}]))
    violations_df = field_rules.rule_violations(
        staged_df, field_rules.event_rules(site_uri="urn:sites")
    )
    assert column(violations_df, "field_value") == [
        "https://directory.example/Id/organization-code"
    ]


def test_generic_checks_support_arbitrary_schemas(spark):
    df = create_small_dataframe(
        spark,
        [(1, None, "a|b"), (2, "12", " "), (3, "x", "y")],
        "id int, code string, note string",
    )
    assert column(formats.rows_with_delimiter(df), "id") == [1]
    assert column(formats.format_violations(df, [("numeric_code", "code")]), "id") == [
        3
    ]
    assert collect_sorted_tuples(formats.count_incomplete(df, ["code", "note"])) == [
        (2, False)
    ]


def test_generic_checks_support_special_characters_in_column_names(spark):
    df = create_small_dataframe(
        spark, [("a|b", "9"), ("", "x")], "`x.y` string, `odd``name` string"
    )
    assert formats.rows_with_delimiter(df).collect() == [("a|b", "9")]
    assert formats.format_violations(df, [("gender", "odd`name")]).collect() == [
        ("gender", "odd`name", "", "x")
    ]
    assert formats.count_incomplete(df, ["x.y"]).collect() == [(1, False)]
