"""Programme report queries over a dataset's raw table."""

from pyspark.sql import DataFrame, SparkSession

from doseline.analytics import activity, courses, estimates
from doseline.plans.queries import dedup_events
from doseline.scratch import scratch_location, store
from doseline.sources.dataset import read_raw


def uptake_by_age_and_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count doses and vaccinated patients by vaccine type, home postcode district and age band."""
    return activity.compute_uptake(dedup_events(spark, data_dir))


def site_rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily dose counts per site, with seven-day rolling totals and inactivity gaps."""
    return activity.compute_rolling_site_activity(dedup_events(spark, data_dir))


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exact dose, patient and site counts from site and month level to the programme total."""
    return activity.compute_exact_rollup(dedup_events(spark, data_dir))


def batch_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count doses, patients and sites per vaccine batch."""
    return activity.compute_batch_exposure(dedup_events(spark, data_dir))


def dose_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals between each patient's successive doses of a vaccine type."""
    return courses.compute_dose_intervals(dedup_events(spark, data_dir))


def double_recorded_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate doses that deduplication misses because they were reported under different IDs."""
    return courses.find_duplicate_doses(dedup_events(spark, data_dir))


def approx_patient_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per site and day, and estimate distinct patients at three levels from the stored sketches."""
    sketches = estimates.build_daily_patient_sketches(dedup_events(spark, data_dir))
    return estimates.estimate_distinct_patients(
        store(sketches, scratch_location(spark, "patient-sketches"))
    )


def approx_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting lag percentiles per sender."""
    return estimates.estimate_reporting_lag(
        dedup_events(spark, data_dir), read_raw(spark, data_dir)
    )
