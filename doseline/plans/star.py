"""Star schema joins between the fact table and its dimensions."""

from pyspark.sql import DataFrame

from doseline.functions.times import day_of
from doseline.layout import PRODUCT_COLUMNS, SITE_COLUMNS
from doseline.operators.skew import lookup, lookup_small
from doseline.plans.marts import EVENT_ID
from doseline.scratch import checkpoint

_MEASURES = ("vaccination_procedure_code", "dose_sequence", "dose_amount")

# Fact columns required in addition to the event ID.
STAR_COLUMNS = (
    "vaccination_datetime",
    *_MEASURES,
    "nhs_number",
    *SITE_COLUMNS,
    *PRODUCT_COLUMNS,
)


def attach_dimension_keys(
    facts: DataFrame, patients: DataFrame, sites: DataFrame, vaccines: DataFrame
) -> DataFrame:
    """Replace each event's patient, site and product columns with the surrogate keys of the matching dimension rows.

    ``vaccine_id`` is null for events without a product code. The two small dimensions are joined first, so rows
    are narrow by the time they are shuffled for the patient join.
    """
    joined_df = facts.select(EVENT_ID, *STAR_COLUMNS)
    for dim_df, key_col, join_keys in (
        (vaccines, "vaccine_id", PRODUCT_COLUMNS),
        (sites, "site_id", SITE_COLUMNS),
    ):
        joined_df = lookup_small(
            joined_df, dim_df.select(key_col, *join_keys), join_keys
        ).drop(*join_keys)
    joined_df = lookup(
        checkpoint(joined_df),
        patients.select("patient_id", "nhs_number"),
        ["nhs_number"],
    )
    vaccination_date = day_of("vaccination_datetime").alias("vaccination_date")
    return joined_df.select(
        EVENT_ID, "patient_id", "site_id", "vaccine_id", vaccination_date, *_MEASURES
    )
