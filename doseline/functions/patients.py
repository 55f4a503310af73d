"""Patient number validation (modulus-11 check digit) and demographic normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    pmod,
    regexp_extract,
    replace,
    substring,
    trim,
    upper,
    when,
)

from doseline.functions.text import matches

# Placeholder that senders use for unidentified patients. It passes check digit validation.
UNKNOWN_PATIENT = "9999999999"

PATIENT_NUMBER = "[0-9]{10}"
POSTCODE_DISTRICT = "[A-Z]{1,2}[0-9][0-9A-Z]?"
POSTCODE_UNIT = "[0-9][A-Z]{2}"

# A nine-digit prefix with this check value cannot form a valid patient number.
NO_CHECK_DIGIT = 10


def compute_check_digit(digits: Column) -> Column:
    """Compute the modulus-11 check value (0 to 10) from the first nine digits, weighted from 10 down to 2."""
    weighted_sum = sum(
        (F.ascii(substring(digits, pos, 1)) - ord("0")) * (11 - pos)
        for pos in range(1, 10)
    )
    return pmod(-weighted_sum, 11)


def check_digit_outcome(number: Column) -> Column:
    """Classify a number as ``valid``, ``wrong_digit``, ``unusable_stem`` or ``malformed`` (not ten digits)."""
    expected = compute_check_digit(number)
    actual = F.ascii(substring(number, 10, 1)) - ord("0")
    return (
        when(number.isNull() | ~matches(number, PATIENT_NUMBER), "malformed")
        .when(expected == actual, "valid")
        .when(expected == NO_CHECK_DIGIT, "unusable_stem")
        .otherwise("wrong_digit")
    )


def is_usable_number(number: Column) -> Column:
    """Check that a patient number is valid and is not the unknown-patient placeholder. Never returns null."""
    return (check_digit_outcome(number) == "valid") & (number != UNKNOWN_PATIENT)


def normalize_name(name: Column | str) -> Column:
    return lower(trim(name))


def normalize_postcode(postcode: Column | str) -> Column:
    return replace(replace(upper(postcode), lit(" ")), lit("\t"))


def postcode_district(postcode: Column | str) -> Column:
    """Extract the district (all but the last three characters), or ``unknown`` if the postcode is invalid."""
    district = regexp_extract(
        normalize_postcode(postcode), rf"\A({POSTCODE_DISTRICT}){POSTCODE_UNIT}\z", 1
    )
    return when(district != "", district).otherwise("unknown")


def normalize_demographics() -> dict[str, Column]:
    """Return expressions for a typed record's name, birth date and postcode, with case and whitespace normalized."""
    return {
        "forename": normalize_name("person_forename"),
        "surname": normalize_name("person_surname"),
        "birth_date": col("person_dob"),
        "postcode": normalize_postcode("person_postcode"),
    }
