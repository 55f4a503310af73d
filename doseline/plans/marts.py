"""Marts built from deduplicated events: a fact table, three dimensions and daily summaries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, count, count_distinct, isnotnull, lit

from doseline.functions.times import time_literal
from doseline.layout import (
    LOAD_ORDER,
    PERSON_COLUMNS,
    PRODUCT_COLUMNS,
    SITE_COLUMNS,
    TYPED_NAMES,
)
from doseline.operators.numbering import with_global_row_number
from doseline.operators.ranking import last_per_key
from doseline.plans.refine import with_date

EVENT_ID = "vaccination_event_id"
EVENT_ATTRIBUTES = tuple(name for name in TYPED_NAMES if name != "unique_id")

SITE_DAY_GRAIN = (
    *SITE_COLUMNS,
    "vaccination_date",
    "vaccination_procedure_code",
    "dose_sequence",
)
PRODUCT_DAY_GRAIN = (
    "vaccination_procedure_code",
    "vaccination_procedure_term",
    "vaccine_product_code",
    "vaccine_product_term",
    "vaccine_manufacturer",
    "dose_sequence",
    "vaccination_date",
)
# Event columns required by the two daily summaries.
SUMMARISED_COLUMNS = (
    "nhs_number",
    "vaccination_datetime",
    *[name for name in TYPED_NAMES if name in (*SITE_DAY_GRAIN, *PRODUCT_DAY_GRAIN)],
)
SUMMARY_COLUMNS = (
    "summary_type",
    *SITE_COLUMNS,
    "vaccination_date",
    "vaccination_procedure_code",
    "vaccine_product_code",
    "vaccine_manufacturer",
    "dose_sequence",
    "event_count",
    "unique_patients",
    "unique_sites",
)


def mark_current(df: DataFrame, built_at: datetime) -> DataFrame:
    """Mark rows as current and valid from ``built_at``. Rebuilding a mart does not preserve history."""
    return df.withColumns(
        {"_valid_from": time_literal(built_at), "_is_current": lit(True)}
    )


def select_fact_columns(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the fact table columns: the renamed event ID, the other 33 fields, then ``extra_cols``."""
    return events.selectExpr(f"unique_id AS {EVENT_ID}", *EVENT_ATTRIBUTES, *extra_cols)


def event_facts(events: DataFrame, built_at: datetime) -> DataFrame:
    """Build the fact table, with one row per vaccination."""
    return select_fact_columns(
        mark_current(events, built_at), "_valid_from", "_is_current", "_loaded_at"
    )


def latest_demographics(events: DataFrame) -> DataFrame:
    """Return each patient's demographics from their most recently loaded event, regardless of event time."""
    return last_per_key(events, ["nhs_number"], LOAD_ORDER).select(
        "nhs_number", *PERSON_COLUMNS
    )


def patient_dimension(events: DataFrame, built_at: datetime) -> DataFrame:
    """Return one row per NHS number, with surrogate keys assigned from 1 in NHS number order."""
    return mark_current(
        with_global_row_number(
            latest_demographics(events), ["nhs_number"], "patient_id"
        ),
        built_at,
    )


def _distinct_with_surrogate_key(
    events: DataFrame, columns: Sequence[str], key_col: str
) -> DataFrame:
    """Assign surrogate keys to distinct rows. Sorting by all columns, not just the code, makes them deterministic."""
    return with_global_row_number(
        events.select(*columns).distinct(),
        [asc_nulls_last(column) for column in columns],
        key_col,
    )


def site_dimension(events: DataFrame, built_at: datetime) -> DataFrame:
    """Return one row per reporting site and location. A site code may appear in multiple rows."""
    return mark_current(
        _distinct_with_surrogate_key(events, SITE_COLUMNS, "site_id"), built_at
    )


def vaccine_dimension(events: DataFrame, built_at: datetime) -> DataFrame:
    """Return one row per distinct product description. A product code may appear in multiple rows."""
    with_product_df = events.filter(isnotnull("vaccine_product_code"))
    return mark_current(
        _distinct_with_surrogate_key(with_product_df, PRODUCT_COLUMNS, "vaccine_id"),
        built_at,
    )


def dose_measures() -> list[Column]:
    """Return aggregate expressions for the event count and the exact distinct patient count."""
    return [
        count("*").alias("event_count"),
        count_distinct("nhs_number").alias("unique_patients"),
    ]


def site_day_summary(events: DataFrame) -> DataFrame:
    """Count doses and patients per site, location, day, procedure and dose number."""
    return with_date(events).groupBy(*SITE_DAY_GRAIN).agg(*dose_measures())


def product_day_summary(events: DataFrame) -> DataFrame:
    """Count doses, patients and sites per procedure, product, dose number and day."""
    unique_sites = count_distinct("site_code").alias("unique_sites")
    return (
        with_date(events)
        .groupBy(*PRODUCT_DAY_GRAIN)
        .agg(*dose_measures(), unique_sites)
    )


def summary_mart(events: DataFrame, built_at: datetime) -> DataFrame:
    """Union both daily summaries, distinguished by ``summary_type``.

    Procedure and product terms are grouping keys but are omitted from the output, so rows can look like duplicates.
    """
    by_site_df = site_day_summary(events).withColumn("summary_type", lit("site_date"))
    by_product_df = product_day_summary(events).withColumn(
        "summary_type", lit("vaccine_type")
    )
    combined_df = by_site_df.unionByName(by_product_df, allowMissingColumns=True)
    return mark_current(combined_df.select(*SUMMARY_COLUMNS), built_at)
