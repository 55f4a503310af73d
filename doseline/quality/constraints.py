"""Column constraints on the model tables: not null, unique and accepted values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from doseline.layout import ACTIONS, GENDER_CODES, SOURCE_FLAGS
from doseline.operators.stacking import union_by_name, union_with_labels
from doseline.plans.marts import EVENT_ID
from doseline.plans.models import (
    DEDUPLICATED,
    FACTS,
    PARSED,
    PATIENTS,
    SITES,
    STAGED,
    SUMMARY,
    VACCINES,
    VALIDATED,
)
from doseline.plans.refine import UPSERT_ACTIONS, VALID

NOT_NULL = {
    STAGED: (
        "nhs_number",
        "person_forename",
        "person_surname",
        "person_dob_raw",
        "person_gender_code",
        "person_postcode",
        "date_and_time_raw",
        "site_code",
        "unique_id",
        "action_flag",
        "primary_source_raw",
        "vaccination_procedure_code",
        "location_code",
    ),
    PARSED: (
        "nhs_number",
        "person_dob",
        "vaccination_datetime",
        "recorded_date",
        "primary_source",
    ),
    VALIDATED: ("validation_status", "nhs_number", "unique_id"),
    DEDUPLICATED: ("unique_id",),
    FACTS: (
        EVENT_ID,
        "nhs_number",
        "site_code",
        "vaccination_datetime",
        "primary_source",
    ),
    PATIENTS: ("patient_id", "nhs_number"),
    SITES: ("site_id", "site_code"),
    VACCINES: ("vaccine_id", "vaccine_product_code"),
    SUMMARY: ("summary_type", "event_count", "unique_patients"),
}

UNIQUE = (
    (DEDUPLICATED, "unique_id"),
    (FACTS, EVENT_ID),
    (PATIENTS, "patient_id"),
    (PATIENTS, "nhs_number"),
    (SITES, "site_id"),
    (SITES, "site_code"),
    (VACCINES, "vaccine_id"),
    (VACCINES, "vaccine_product_code"),
)

ACCEPTED_VALUES = {
    (STAGED, "person_gender_code"): GENDER_CODES,
    (STAGED, "action_flag"): ACTIONS,
    (STAGED, "primary_source_raw"): SOURCE_FLAGS,
    (PARSED, "action_flag"): ACTIONS,
    (DEDUPLICATED, "validation_status"): (VALID,),
    (DEDUPLICATED, "action_flag"): UPSERT_ACTIONS,
    (FACTS, "action_flag"): UPSERT_ACTIONS,
    (SUMMARY, "summary_type"): ("site_date", "vaccine_type"),
}


def null_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each column in a single scan. Empty strings do not count as null."""
    counts = table.agg(*[count_if(isnull(column)).alias(column) for column in columns])
    return counts.unpivot([], None, "column_name", "failures")


def duplicate_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Keys containing a null are ignored."""
    return (
        table.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def unexpected_values(
    table: DataFrame, column: str, allowed: Sequence[str]
) -> DataFrame:
    """Return the values not in ``allowed`` with their ``row_count``. Nulls are ignored."""
    return (
        table.filter(~col(column).isin(*allowed))
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )


def not_null_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the null count of every column with a not-null constraint."""
    counts = {
        table: null_counts(tables[table], columns)
        for table, columns in NOT_NULL.items()
    }
    return union_with_labels(counts, "table_name")


def unique_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the duplicate values in every column with a unique constraint."""
    return union_by_name(
        _as_report(duplicate_keys(tables[table], [column]), table, column)
        for table, column in UNIQUE
    )


def accepted_values_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the unexpected values in every column with an accepted-values constraint."""
    return union_by_name(
        _as_report(unexpected_values(tables[table], column, allowed), table, column)
        for (table, column), allowed in ACCEPTED_VALUES.items()
    )


def _as_report(value_counts: DataFrame, table: str, column: str) -> DataFrame:
    return value_counts.select(
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
        col(column).cast("string").alias("field_value"),
        "row_count",
    )
