"""Patient matching queries over a dataset's raw table."""

from pyspark.sql import DataFrame, SparkSession

from doseline.identity import linkage, matching
from doseline.plans.queries import latest_patient, parse_types, validate_status


def trace_missing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that lack a usable patient number, with the number traced from their demographics."""
    return matching.trace_patient_numbers(parse_types(spark, data_dir))


def near_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of patient numbers that likely belong to the same person, using fuzzy name matching."""
    return matching.find_near_duplicates(latest_patient(spark, data_dir))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient numbers that are transitively linked by shared demographics."""
    return matching.cluster_patient_numbers(validate_status(spark, data_dir))


def probabilistic_patient_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each record to a person, tolerating differences in number, name, birth date or address."""
    return linkage.link_records(parse_types(spark, data_dir))


def linkage_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match weights estimated from the feed, for review before relying on probabilistic linkage."""
    return linkage.estimate_match_weights(parse_types(spark, data_dir))
