"""Tests for validation, deduplication and mart rules, each using a minimal input."""

from datetime import date, datetime

from doseline.plans import changes, marts, refine
from tests.support import column, make_raw_df, collect_sorted_tuples

BUILT_AT = datetime(2024, 3, 31, 1, 30)
LATER_LOAD = {"_loaded_at": datetime(2024, 6, 1)}
EARLIER_DOSE = {"date_and_time": "20240210T09000000"}
UPDATE = {"action_flag": "update"}
DELETE = {"action_flag": "delete"}
SURVIVING_RECORD = {"batch_number": "winner"}


def test_first_failed_rule_determines_validation_status(spark):
    cases = [
        ({}, "valid"),
        ({"nhs_number": "  "}, "missing_mandatory"),
        (
            {"nhs_number": "12345", "person_gender_code": "X"},
            "invalid_nhs_number_length",
        ),
        ({"person_forename": None}, "missing_mandatory"),
        ({"person_surname": ""}, "missing_mandatory"),
        ({"person_dob": "19800230"}, "invalid_dob"),
        ({"person_gender_code": "", "person_postcode": ""}, "invalid_gender_code"),
        ({"person_postcode": ""}, "missing_mandatory"),
        ({"date_and_time": "unknown"}, "invalid_datetime"),
        ({"site_code": None}, "missing_mandatory"),
        ({"unique_id": " "}, "missing_mandatory"),
        ({"action_flag": " new"}, "invalid_action_flag"),
        ({"primary_source": None}, "invalid_primary_source"),
        ({"vaccination_procedure_code": ""}, "missing_mandatory"),
        ({"dose_sequence": "x"}, "invalid_dose_sequence"),
        ({"location_code": ""}, "missing_mandatory"),
        (
            {"person_gender_code": None, "action_flag": None, "person_forename": "\t"},
            "valid",
        ),
        (
            {
                "nhs_number": "ABCDEFGHIJ",
                "dose_sequence": "12",
                "expiry_date": "never",
                "action_flag": "NEW",
            },
            "valid",
        ),
    ]
    validated_df = refine.build_validated_records(
        make_raw_df(spark, [overrides for overrides, _ in cases])
    )
    assert column(validated_df, "validation_status", "_load_seq") == [
        status for _, status in cases
    ]


def test_deduplication_precedence(spark):
    cases = {
        "update beats a later new": [
            UPDATE | EARLIER_DOSE | SURVIVING_RECORD,
            LATER_LOAD,
        ],
        "delete removes nothing": [SURVIVING_RECORD, DELETE],
        "invalid update is ignored": [SURVIVING_RECORD, UPDATE | {"site_code": ""}],
        "event time beats load order": [
            UPDATE | SURVIVING_RECORD,
            UPDATE | EARLIER_DOSE | LATER_LOAD,
        ],
        "load time beats file name": [
            LATER_LOAD | SURVIVING_RECORD,
            {"_source_file": "z.csv"},
        ],
        "file name beats line": [
            {"_source_file": "a.csv"} | SURVIVING_RECORD,
            {"_source_file": "Z.csv"},
        ],
        "later line wins": [{}, SURVIVING_RECORD],
    }
    dropped_cases = {"delete only": [DELETE], "no action": [{"action_flag": None}]}
    records = [
        record | {"unique_id": name}
        for name, versions in (cases | dropped_cases).items()
        for record in versions
    ]
    raw_df = make_raw_df(spark, records)
    events_df = refine.build_current_events(raw_df.union(raw_df).repartition(3))
    assert collect_sorted_tuples(
        events_df, "unique_id", "batch_number", "_row_rank"
    ) == [(name, "winner", 1) for name in sorted(cases)]


def test_patient_dimension_uses_latest_load_not_latest_dose(spark):
    older_dose = {
        "unique_id": "e2",
        "person_surname": "Renamed",
        "person_gender_code": None,
    } | EARLIER_DOSE
    other_patient = {"unique_id": "e3", "nhs_number": "1000000001"}
    events_df = refine.build_current_events(
        make_raw_df(spark, [older_dose | LATER_LOAD, {}, other_patient])
    )
    patients_df = marts.patient_dimension(events_df, BUILT_AT)
    assert collect_sorted_tuples(
        patients_df, "patient_id", "person_surname", "person_gender_code", "_valid_from"
    ) == [
        (1, "Example", "2", BUILT_AT),
        (2, "Renamed", None, BUILT_AT),
    ]


def test_dimensions_keep_all_attribute_variants_per_code(spark):
    variants = [
        {"vaccine_product_term": None},
        {},
        {"vaccine_product_code": ""},
        {"vaccine_product_code": None},
    ]
    records = [
        {"unique_id": str(n), "location_code": f"L{n % 2}"} | variant
        for n, variant in enumerate(variants)
    ]
    events_df = refine.build_current_events(make_raw_df(spark, records))
    vaccines_df = marts.vaccine_dimension(events_df, BUILT_AT)
    vaccine_rows = collect_sorted_tuples(
        vaccines_df, "vaccine_id", "vaccine_product_code", "vaccine_product_term"
    )
    assert vaccine_rows == [
        (1, "", "Product A"),
        (2, "200", "Product A"),
        (3, "200", None),
    ]
    assert collect_sorted_tuples(
        marts.site_dimension(events_df, BUILT_AT), "site_id", "site_code"
    ) == [(1, "S1"), (2, "S1")]


def test_summary_keeps_separate_rows_for_product_term_variants(spark):
    events_df = refine.build_current_events(
        make_raw_df(
            spark, [{}, {"unique_id": "e2", "vaccine_product_term": "PRODUCT A"}]
        )
    )
    mart_df = marts.summary_mart(events_df, BUILT_AT)
    summary_rows = collect_sorted_tuples(
        mart_df, "summary_type", "event_count", "unique_patients", "unique_sites"
    )
    assert summary_rows == [
        ("site_date", 2, 1, None),
        ("vaccine_type", 1, 1, 1),
        ("vaccine_type", 1, 1, 1),
    ]


def test_change_log_delete_removes_event_until_reinserted(spark):
    records = [
        {"unique_id": "gone"},
        {"unique_id": "gone", "unique_id_uri": None},
        {"unique_id": "gone"} | DELETE,
        {"unique_id": "back"} | DELETE,
        {"unique_id": "back"},
    ]
    events_df = changes.apply_change_log(
        refine.build_validated_records(make_raw_df(spark, records))
    )
    assert collect_sorted_tuples(events_df, "unique_id", "unique_id_uri") == [
        ("back", "https://issuer.example"),
        ("gone", None),
    ]


def test_changes_since_ignores_reloaded_and_lower_precedence_records(spark):
    initial_records = [
        {"unique_id": name} for name in ("reloaded", "outranked", "corrected")
    ]
    later_records = [
        {"unique_id": "reloaded"},
        {"unique_id": "outranked"} | EARLIER_DOSE,
        {"unique_id": "corrected", "batch_number": None} | UPDATE,
        {"unique_id": "added"},
    ]
    validated_df = refine.build_validated_records(
        make_raw_df(
            spark, initial_records + [record | LATER_LOAD for record in later_records]
        )
    )
    assert collect_sorted_tuples(
        changes.changes_since(validated_df, datetime(2024, 5, 1)).drop(
            "_source_file", "_loaded_at"
        )
    ) == [
        ("added", "inserted", None),
        ("corrected", "updated", "action_flag,batch_number"),
    ]


def test_reverting_to_previous_postcode_creates_new_patient_version(spark):
    postcodes = ["QA1 1AA", "QA1 1AA", "QB2 2BB", "QA1 1AA"]
    records = [
        {
            "unique_id": str(day),
            "person_postcode": postcode,
            "_loaded_at": datetime(2024, 3, day),
        }
        for day, postcode in enumerate(postcodes, start=1)
    ]
    history_df = changes.build_patient_history(
        refine.build_current_events(make_raw_df(spark, records))
    )
    periods_df = history_df.selectExpr(
        "version_no",
        "date(_valid_from) AS begins",
        "date(_valid_to) AS ends",
        "_is_current",
    )
    assert collect_sorted_tuples(periods_df) == [
        (1, date(2024, 3, 1), date(2024, 3, 3), False),
        (2, date(2024, 3, 3), date(2024, 3, 4), False),
        (3, date(2024, 3, 4), None, True),
    ]
