"""Per-patient dose comparisons. Unknown patients are excluded because they share a placeholder NHS number."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, desc, isnotnull

from doseline.functions.patients import UNKNOWN_PATIENT
from doseline.operators.ranking import first_per_key
from doseline.operators.sequences import with_lag_lead
from doseline.operators.skew import lookup
from doseline.plans.refine import with_date_and_type
from doseline.scratch import checkpoint


def get_known_patient_doses(events: DataFrame) -> DataFrame:
    """Return events for known patients, with the vaccination date and vaccine type added."""
    return with_date_and_type(events).filter(col("nhs_number") != UNKNOWN_PATIENT)


def compute_dose_intervals(events: DataFrame) -> DataFrame:
    """Compute the days between a patient's successive doses of a vaccine type and flag consecutive dose numbers."""
    course_keys = ["nhs_number", "vaccine_type"]
    dose_cols = ["unique_id", "dose_sequence", "vaccination_datetime"]
    doses = checkpoint(get_known_patient_doses(events).select(*course_keys, *dose_cols))
    sequenced_doses = with_lag_lead(
        doses, course_keys, ["vaccination_datetime", "unique_id"], dose_cols
    )
    return sequenced_doses.filter(isnotnull("previous")).select(
        "unique_id",
        *course_keys,
        "dose_sequence",
        col("previous.unique_id").alias("previous_id"),
        col("previous.dose_sequence").alias("previous_dose"),
        datediff("vaccination_datetime", "previous.vaccination_datetime").alias(
            "days_between"
        ),
        (
            col("dose_sequence").cast("bigint") - col("previous.dose_sequence") == 1
        ).alias("in_sequence"),
    )


def find_duplicate_doses(events: DataFrame) -> DataFrame:
    """Find events with the same patient, date and procedure but different IDs. Each duplicate references the
    canonical event, chosen by preferring primary-source records and then the earliest vaccination time.
    """
    dose_keys = ["nhs_number", "vaccination_date", "vaccination_procedure_code"]
    doses = checkpoint(
        get_known_patient_doses(events).select(
            "unique_id",
            *dose_keys,
            "site_code",
            "primary_source",
            "vaccination_datetime",
        )
    )
    canonical = first_per_key(
        doses, dose_keys, [desc("primary_source"), "vaccination_datetime", "unique_id"]
    )
    joined = lookup(
        doses,
        canonical.selectExpr(
            *dose_keys, "unique_id AS kept_id", "site_code AS kept_site"
        ),
        dose_keys,
    )
    return joined.filter("unique_id != kept_id").selectExpr(
        "unique_id", *dose_keys, "kept_id", "site_code = kept_site AS same_site"
    )
