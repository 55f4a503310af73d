"""Queries that compute the models from a dataset's raw table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from doseline.functions.times import utc_now
from doseline.layout import LOAD_ORDER, PERSON_COLUMNS
from doseline.plans import changes, marts, models, refine
from doseline.plans.star import STAR_COLUMNS, attach_dimension_keys
from doseline.scratch import (
    checkpoint,
    materialize_in_small_splits,
    scratch_location,
    store,
)
from doseline.session import shuffles_sized_for
from doseline.sources.dataset import read_raw


def stage_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with staging column names."""
    return refine.stage(read_raw(spark, data_dir))


def parse_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's dates, event time, source flag and dose values into typed columns."""
    return refine.parse(stage_rename(spark, data_dir))


def validate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each parsed record as valid or with the status of its first failed rule."""
    return refine.build_validated_records(read_raw(spark, data_dir))


def filter_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid new and update records: all candidate versions of each event before deduplication."""
    return refine.filter_upsert_records(validate_status(spark, data_dir))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one deduplicated record per event."""
    return refine.build_current_events(read_raw(spark, data_dir))


def fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of vaccination events."""
    return marts.event_facts(dedup_events(spark, data_dir), utc_now())


def latest_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's most recently loaded demographics, without the cost of assigning surrogate keys."""
    return marts.latest_demographics(dedup_events(spark, data_dir))


def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patient dimension."""
    return marts.patient_dimension(dedup_events(spark, data_dir), utc_now())


def dim_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site dimension."""
    return marts.site_dimension(dedup_events(spark, data_dir), utc_now())


def dim_vaccine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vaccine dimension."""
    return marts.vaccine_dimension(dedup_events(spark, data_dir), utc_now())


def summary_site_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count doses and patients per site, location, day, procedure and dose number."""
    return marts.site_day_summary(dedup_events(spark, data_dir))


def summary_vaccine_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count doses, patients and sites per procedure, product, dose number and day."""
    return marts.product_day_summary(dedup_events(spark, data_dir))


def vaccination_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary mart as the union of both daily summaries."""
    events = checkpoint(dedup_events(spark, data_dir).select(*marts.SUMMARISED_COLUMNS))
    return marts.summary_mart(events, utc_now())


def fact_with_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its patient, site and vaccine surrogate keys."""
    columns = ("unique_id", *STAR_COLUMNS, *PERSON_COLUMNS, *LOAD_ORDER)
    events = materialize_in_small_splits(dedup_events(spark, data_dir).select(*columns))
    dimensions = models.build_marts(
        events, [models.PATIENTS, models.SITES, models.VACCINES], utc_now()
    )
    return attach_dimension_keys(
        events.withColumnRenamed("unique_id", marts.EVENT_ID), *dimensions.values()
    )


def fact_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log with last-write-wins semantics, including deletes, and store the resulting events."""
    raw_df = read_raw(spark, data_dir)
    with shuffles_sized_for(raw_df):
        return store(
            changes.apply_change_log(refine.build_validated_records(raw_df)),
            scratch_location(spark, "events"),
        )


def fact_changes_since(
    spark: SparkSession, data_dir: str, earlier_build: datetime = datetime(2024, 5, 1)
) -> DataFrame:
    """Return the events inserted or updated since an earlier build."""
    return changes.changes_since(validate_status(spark, data_dir), earlier_build)


def dim_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each patient's demographics with its validity period (SCD Type 2)."""
    return changes.build_patient_history(dedup_events(spark, data_dir))
