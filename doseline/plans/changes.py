"""Change data capture (CDC) for events and change history for patients."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, struct, when

from doseline.functions.evaluation import evaluate_once
from doseline.functions.text import concat_matching_labels
from doseline.functions.times import time_literal
from doseline.layout import LINEAGE, LOAD_ORDER, PERSON_COLUMNS, TYPED_NAMES
from doseline.operators.ranking import last_per_key
from doseline.operators.sequences import with_lag_lead
from doseline.plans.marts import EVENT_ID
from doseline.plans.refine import filter_change_records, deduplicate, precedence_order
from doseline.scratch import checkpoint


def apply_change_log(validated_df: DataFrame) -> DataFrame:
    """Apply inserts, updates and deletes in load order and return the remaining events.

    Events are keyed by ID and issuer. The latest record wins, so an upsert after a delete restores the event.
    """
    latest_df = last_per_key(
        filter_change_records(validated_df), ["unique_id", "unique_id_uri"], LOAD_ORDER
    )
    return latest_df.filter(col("action_flag") != "delete").select(
        *LINEAGE, *TYPED_NAMES
    )


def changes_since(validated_df: DataFrame, earlier_build: datetime) -> DataFrame:
    """Return the events inserted or updated by loads at or after ``earlier_build``, with their changed fields.

    Reloading an identical record does not count as a change. Earlier and later loads are deduplicated separately
    and then compared, so each record is shuffled only once.
    """

    def get_current_versions(df: DataFrame, alias: str) -> DataFrame:
        version = struct(
            struct(*precedence_order()).alias("rank"), *LINEAGE, *TYPED_NAMES
        )
        return deduplicate(df).select("unique_id", version.alias(alias))

    is_earlier = col("_loaded_at") < time_literal(earlier_build)
    old_df = get_current_versions(validated_df.filter(is_earlier), "old")
    new_df = get_current_versions(validated_df.filter(~is_earlier), "new")
    upserts_df = new_df.join(old_df, "unique_id", "left").filter(
        "old IS NULL OR new.rank > old.rank"
    )

    changed_fields = concat_matching_labels(
        (name, expr(f"new.{name} IS DISTINCT FROM old.{name}")) for name in TYPED_NAMES
    )
    changes_df = upserts_df.select(
        col("unique_id").alias(EVENT_ID),
        when(isnull("old"), "inserted").otherwise("updated").alias("change_type"),
        evaluate_once(when(isnotnull("old"), changed_fields)).alias("changed_fields"),
        "new._source_file",
        "new._loaded_at",
    )
    return changes_df.filter("changed_fields IS DISTINCT FROM ''")


def build_patient_history(events: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension (SCD) of patient demographics.

    A new version starts whenever an event's demographics differ from the patient's previous event in load order.
    It is valid from that event's load time until the next version's.
    """
    patient_key = ["nhs_number"]
    demographics_df = checkpoint(
        events.select(*patient_key, *PERSON_COLUMNS, *LOAD_ORDER)
    )
    lagged_df = with_lag_lead(demographics_df, patient_key, LOAD_ORDER, PERSON_COLUMNS)
    versions_df = lagged_df.filter(
        ~struct(*PERSON_COLUMNS).eqNullSafe(col("previous"))
    ).select(*demographics_df.columns)
    return with_lag_lead(
        checkpoint(versions_df), patient_key, LOAD_ORDER, ["_loaded_at"]
    ).select(
        *patient_key,
        col("position").alias("version_no"),
        *PERSON_COLUMNS,
        col("_loaded_at").alias("_valid_from"),
        col("next._loaded_at").alias("_valid_to"),
        isnull("next").alias("_is_current"),
    )
