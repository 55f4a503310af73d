"""Reusable format checks for any table and column. Nulls pass and empty strings fail."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    contains,
    count_if,
    explode,
    isnotnull,
    lit,
    lower,
    struct,
    upper,
    when,
)
from pyspark.sql.types import StringType

from doseline.functions.patients import PATIENT_NUMBER, POSTCODE_DISTRICT, POSTCODE_UNIT
from doseline.functions.text import any_of, is_missing, matches, named
from doseline.layout import ACTIONS, GENDER_CODES, SOURCE_FLAGS

# A column predicate that is true for valid values and null for null input.
Expectation = Callable[[Column], Column]


def matches_pattern(pattern: str) -> Expectation:
    return lambda value: matches(value, pattern)


def one_of(
    allowed: Sequence[str], normalise: Callable[[Column], Column] | None = None
) -> Expectation:
    return lambda value: (normalise(value) if normalise else value).isin(*allowed)


FORMATS: dict[str, Expectation] = {
    "id_length": matches_pattern(PATIENT_NUMBER),
    "date_shape": matches_pattern("[0-9]{8}"),
    "datetime_shape": matches_pattern("[0-9]{8}T[0-9]{6,8}"),
    "numeric_code": matches_pattern("[0-9]+"),
    "action_flag": one_of(ACTIONS, lower),
    "boolean_text": one_of(SOURCE_FLAGS, upper),
    "gender": one_of(GENDER_CODES),
    "postcode": matches_pattern(rf"{POSTCODE_DISTRICT}\s{POSTCODE_UNIT}"),
}

# Expected formats for the raw table, as (format name, column) pairs.
RAW_COLUMN_FORMATS = (
    ("id_length", "nhs_number"),
    ("date_shape", "person_dob"),
    ("date_shape", "recorded_date"),
    ("date_shape", "expiry_date"),
    ("datetime_shape", "date_and_time"),
    ("numeric_code", "vaccination_procedure_code"),
    ("numeric_code", "vaccine_product_code"),
    ("action_flag", "action_flag"),
    ("boolean_text", "primary_source"),
    ("gender", "person_gender_code"),
    ("postcode", "person_postcode"),
)

# A raw record is incomplete if any of these fields is missing.
RAW_MANDATORY = (
    "nhs_number",
    "person_forename",
    "person_surname",
    "person_dob",
    "person_gender_code",
    "person_postcode",
    "date_and_time",
    "site_code",
    "unique_id",
    "action_flag",
    "recorded_date",
    "primary_source",
    "vaccination_procedure_code",
    "location_code",
)


def violates_format(format_name: str, column: str) -> Column:
    return ~FORMATS[format_name](named(column))


def explode_findings(
    df: DataFrame, cases: Iterable[tuple[Column, Column]]
) -> DataFrame:
    """Return each row once per matching (condition, struct) case, with the struct in a ``finding`` column.

    All cases are evaluated in a single scan.
    """
    findings = array(*[when(condition, details) for condition, details in cases])
    return df.withColumn("finding", explode(findings)).filter(isnotnull("finding"))


def format_violations(df: DataFrame, checks: Iterable[tuple[str, str]]) -> DataFrame:
    """Return each full row once per failed (format name, column) check, prefixed with the check and column names."""
    cases = [
        (
            violates_format(name, column),
            struct(lit(name).alias("check_name"), lit(column).alias("column_name")),
        )
        for name, column in checks
    ]
    return explode_findings(df, cases).select("finding.*", *map(named, df.columns))


def rows_with_delimiter(df: DataFrame, delimiter: str = "|") -> DataFrame:
    """Return rows with the delimiter in any string column, which a reader that ignores quoting would misparse."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    delimiter_literal = lit(delimiter)
    return df.filter(
        any_of(contains(named(column), delimiter_literal) for column in string_columns)
    )


def count_incomplete(df: DataFrame, mandatory_columns: Sequence[str]) -> DataFrame:
    """Return one row with the count of rows missing any of ``mandatory_columns``, and whether that count is zero."""
    incomplete_count = count_if(
        any_of(is_missing(named(column)) for column in mandatory_columns)
    )
    return df.agg(
        incomplete_count.alias("null_mandatory_count"),
        (incomplete_count == 0).alias("passed"),
    )
