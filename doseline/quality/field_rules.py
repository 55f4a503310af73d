"""Feed specification rules for the staged table. They are stricter than validation and are used only for reporting."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, struct, trim

from doseline.functions.parsing import decimal_number
from doseline.functions.patients import POSTCODE_DISTRICT, POSTCODE_UNIT
from doseline.functions.text import any_of, is_blank
from doseline.layout import ACTIONS, DOSE_NUMBERS, ORGANIZATION_CODE_URI, SOURCE_FLAGS
from doseline.quality.formats import (
    FORMATS,
    Expectation,
    violates_format,
    explode_findings,
    one_of,
    matches_pattern,
)

# Checks the YYYYMMDD format only, so invalid dates such as 30 February pass.
DATE_SHAPE = "[0-9]{4}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])"

# Staged columns that must not be blank.
NON_BLANK_COLUMNS = (
    "nhs_number",
    "person_forename",
    "person_surname",
    "person_dob_raw",
    "person_gender_code",
    "person_postcode",
    "date_and_time_raw",
    "site_code",
    "unique_id",
    "unique_id_uri",
    "action_flag",
    "recorded_date_raw",
    "primary_source_raw",
    "vaccination_procedure_code",
    "location_code",
    "location_code_type_uri",
)

# Composite key: an event id should be unique per issuer.
ISSUED_ID_COLUMNS = ("unique_id", "unique_id_uri")


@dataclass(frozen=True)
class FieldRule:
    """An expectation on a staged column, and the message reported to senders when it is violated."""

    column: str
    expectation: Expectation
    message: str

    def is_broken(self) -> Column:
        value = col(self.column)
        return value.isNotNull() & ~self.expectation(value)


def _allow_blank(expectation: Expectation) -> Expectation:
    return lambda value: is_blank(value) | expectation(value)


PATIENT_RULES = (
    FieldRule("nhs_number", FORMATS["id_length"], "NHS number must be 10 digits"),
    FieldRule(
        "person_gender_code",
        FORMATS["gender"],
        "PERSON_GENDER_CODE must be 0, 1, 2, or 9",
    ),
    FieldRule(
        "person_postcode",
        matches_pattern(f"{POSTCODE_DISTRICT} {POSTCODE_UNIT}"),
        "PERSON_POSTCODE must match UK postcode format",
    ),
)

DATE_RULES = (
    FieldRule(
        "person_dob_raw",
        matches_pattern(DATE_SHAPE),
        "PERSON_DOB must be YYYYMMDD format",
    ),
    FieldRule(
        "date_and_time_raw",
        matches_pattern(DATE_SHAPE + "T[0-9]{8}"),
        "DATE_AND_TIME must be YYYYMMDDThhmmsszz format",
    ),
    FieldRule(
        "recorded_date_raw",
        matches_pattern(DATE_SHAPE),
        "RECORDED_DATE must be YYYYMMDD format",
    ),
    FieldRule(
        "expiry_date_raw",
        _allow_blank(matches_pattern(DATE_SHAPE)),
        "EXPIRY_DATE must be YYYYMMDD format",
    ),
)


def event_rules(site_uri: str = ORGANIZATION_CODE_URI) -> tuple[FieldRule, ...]:
    """Return the rules for event fields. ``site_uri`` is the required prefix of the site code system URI."""
    return (
        FieldRule(
            "site_code_type_uri",
            lambda value: value.startswith(site_uri),
            "SITE_CODE_TYPE_URI should be NHS ODS URI",
        ),
        FieldRule(
            "action_flag",
            one_of(ACTIONS, lambda value: lower(trim(value))),
            "ACTION_FLAG must be new, update, or delete",
        ),
        FieldRule(
            "primary_source_raw",
            one_of(SOURCE_FLAGS),
            "PRIMARY_SOURCE must be TRUE or FALSE (case-sensitive)",
        ),
        FieldRule(
            "vaccination_procedure_code",
            FORMATS["numeric_code"],
            "VACCINATION_PROCEDURE_CODE must be numeric SNOMED code",
        ),
        FieldRule(
            "dose_sequence_raw", one_of(DOSE_NUMBERS), "DOSE_SEQUENCE must be 1-9"
        ),
        FieldRule(
            "dose_amount_raw",
            _allow_blank(lambda value: decimal_number(value).isNotNull()),
            "DOSE_AMOUNT must be a valid decimal number",
        ),
    )


def rule_violations(staged: DataFrame, rules: Iterable[FieldRule]) -> DataFrame:
    """Return one row per record and violated rule, with the source file, column, value and rule message."""

    def build_violation(rule: FieldRule) -> Column:
        return struct(
            lit(rule.column).alias("column_name"),
            col(rule.column).alias("field_value"),
            lit(rule.message).alias("violation"),
        )

    return explode_findings(
        staged, [(rule.is_broken(), build_violation(rule)) for rule in rules]
    ).select("_source_file", "finding.*")


def has_blank_mandatory() -> Column:
    """Check whether any mandatory field is blank. Nulls are left to the not-null constraints."""
    return any_of(map(is_blank, NON_BLANK_COLUMNS))


def has_unknown_action() -> Column:
    """Check for an action flag that validation rejects. Unlike the field rule, this does not trim the value."""
    return violates_format("action_flag", "action_flag")
