from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from doseline.functions import file_names, parsing, patients, times
from doseline.session import create_small_dataframe


def assert_maps(spark, function, cases, input_type="string"):
    input_df = create_small_dataframe(
        spark, [(value,) for value in cases], f"value {input_type}"
    )
    assert dict(input_df.select("value", function(col("value"))).collect()) == cases


def test_compact_date_requires_valid_eight_digit_date(spark):
    invalid_inputs = [
        "19000229",
        "20241301",
        "00000101",
        "2023011",
        "2023011 ",
        " 20230101",
        "20230101\n",
        "2023-1-1",
        "",
        None,
    ]
    assert_maps(
        spark,
        parsing.compact_date,
        {"20000229": date(2000, 2, 29)} | dict.fromkeys(invalid_inputs),
    )


def test_compact_time_ignores_timezone_suffix_and_dst(spark):
    valid_cases = {
        "20240331T01300001": datetime(2024, 3, 31, 1, 30),
        "20240210T235959+01:00": datetime(2024, 2, 10, 23, 59, 59),
        "20240210": datetime(2024, 2, 10),
    }
    invalid_inputs = [
        "20240210T240000",
        "20240210T101060",
        "20240210T1010",
        "20240210 101010",
        "20240230T10101000",
        None,
    ]
    assert_maps(
        spark, parsing.compact_time, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_numeric_parsers_accept_sign_and_padding_but_reject_invalid_input(spark):
    assert_maps(
        spark,
        parsing.integer,
        {" +02\t": 2, "-1": -1} | dict.fromkeys(["1.5", "1e1", "2147483648", "\x001"]),
    )
    decimal_cases = {"5e-1": 0.5, " .5": 0.5, "1.": 1}
    assert_maps(
        spark,
        parsing.decimal_number,
        decimal_cases | dict.fromkeys(["0.5d", "NaN", "0,5"]),
    )


def test_formats_timestamps_as_iso_and_compact_strings(spark):
    in_dst_gap = datetime(2024, 3, 31, 1, 30)
    with_microseconds = datetime(2024, 1, 2, 3, 4, 5, 120_000)
    cases = {
        in_dst_gap: "2024-03-31T01:30:00",
        with_microseconds: "2024-01-02T03:04:05.120000",
        None: None,
    }
    assert_maps(spark, times.iso_text, cases, "timestamp_ntz")
    assert_maps(
        spark,
        times.compact_text,
        {with_microseconds: "20240102T030405"},
        "timestamp_ntz",
    )


def test_whole_seconds_between_floors_positive_and_negative_durations(spark):
    start = times.time_literal(datetime(2024, 3, 31))
    cases = {
        datetime(2024, 3, 31, 3, 0, 0, 999_999): 10_800,
        datetime(2024, 3, 30, 23, 59, 59, 999_999): -1,
    }
    assert_maps(
        spark,
        lambda end: times.whole_seconds_between(start, end),
        cases,
        "timestamp_ntz",
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    cases = {
        date(2023, 2, 28): 22,
        date(2023, 3, 1): 23,
        date(2024, 2, 29): 24,
        date(2000, 2, 28): -1,
    }
    assert_maps(
        spark,
        lambda as_of_date: times.completed_years(lit(date(2000, 2, 29)), as_of_date),
        cases,
        "date",
    )


def test_check_digit_outcomes(spark):
    cases = {
        "9000000009": "valid",
        "9000000130": "valid",
        "9000000001": "wrong_digit",
        "9000000050": "unusable_stem",
    }
    malformed = dict.fromkeys(
        ["900000005:", "9000000009\n", "９" * 10, "", None], "malformed"
    )
    assert_maps(spark, patients.check_digit_outcome, cases | malformed)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            patients.is_usable_number,
            {"9000000009": True, "9999999999": False, "9000000001": False, None: False},
        ),
        (
            patients.postcode_district,
            {"qb19\t2tq": "QB19", "Q1 1AA": "Q1", "NO FIXED ADDRESS": "unknown"},
        ),
        (
            file_names.sender_of,
            {"Flu_Vaccinations_v5_ORG_1.csv": "ORG", "a_b_c_": "", "backlog.csv": None},
        ),
        (file_names.is_feed_file, {"a.csv": True, "a.CSV": False, "a.csv.tmp": False}),
    ],
)
def test_parses_and_validates_identifiers(spark, function, cases):
    assert_maps(spark, function, cases)
