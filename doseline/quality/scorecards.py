"""Scorecards that count the records violating each labelled rule. Rules with no violations are omitted."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, length

from doseline.functions.text import any_of, is_missing
from doseline.operators.skew import lookup
from doseline.operators.stacking import union_with_labels
from doseline.plans.marts import EVENT_ID
from doseline.quality.constraints import duplicate_keys
from doseline.quality.formats import violates_format

# Staged fields that identify the patient, the vaccination time and site, and the record.
ESSENTIAL_FIELDS = (
    "nhs_number",
    "person_forename",
    "person_surname",
    "person_dob_raw",
    "date_and_time_raw",
    "site_code",
    "unique_id",
    "action_flag",
)


def staged_rules() -> dict[str, Column]:
    """Return the violation conditions for the staged table, keyed by rule label."""
    return {
        "NHS number length": violates_format("id_length", "nhs_number"),
        "Gender code values": violates_format("gender", "person_gender_code"),
        "Action flag values": violates_format("action_flag", "action_flag"),
        "Primary source values": violates_format("boolean_text", "primary_source_raw"),
        "Missing mandatory fields": any_of(map(is_missing, ESSENTIAL_FIELDS)),
    }


def parsed_rules() -> dict[str, Column]:
    """Return the violation conditions for the parsed table, keyed by rule label."""
    return {
        "NHS number not 10 digits": length("nhs_number") != 10,
        "DOB not YYYYMMDD (parse failed)": isnull("person_dob"),
        "Invalid vaccine procedure code (not numeric)": violates_format(
            "numeric_code", "vaccination_procedure_code"
        ),
        "Dose sequence out of range (1-9)": ~col("dose_sequence").between(1, 9),
        "Site code empty for primary source": col("primary_source")
        & is_missing("site_code"),
    }


def build_scorecard(
    df: DataFrame, rules: Mapping[str, Column], label_column: str = "check_name"
) -> DataFrame:
    """Count the violations of every rule in a single scan."""
    counts = df.agg(
        *[count_if(is_violation).alias(label) for label, is_violation in rules.items()]
    )
    return counts.unpivot([], None, label_column, "failure_count").filter(
        "failure_count > 0"
    )


def deduplication_scorecard(deduplicated: DataFrame, facts: DataFrame) -> DataFrame:
    """Count the ids still duplicated after deduplication, and the fact rows of ids with multiple current rows."""
    counts = {
        "Duplicate unique_id": duplicate_keys(deduplicated, ["unique_id"]).agg(
            F.count("*")
        ),
        "Multiple active records for same unique_id": _find_duplicate_current_ids(
            facts
        ).agg(F.sum("row_count")),
    }
    failure_counts = {
        label: count.toDF("failure_count") for label, count in counts.items()
    }
    return union_with_labels(failure_counts, "check_name").filter("failure_count > 0")


def find_duplicate_current_rows(facts: DataFrame) -> DataFrame:
    """Return all fact rows, current or not, for ids with multiple current rows."""
    return lookup(facts, _find_duplicate_current_ids(facts), [EVENT_ID], "left_semi")


def _find_duplicate_current_ids(facts: DataFrame) -> DataFrame:
    counts = facts.groupBy(EVENT_ID).agg(
        F.count("*").alias("row_count"), count_if("_is_current").alias("current")
    )
    return counts.filter("current > 1")
