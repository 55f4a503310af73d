"""Deterministic patient matching on name, birth date and postcode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count_distinct, lit, when

from doseline.functions.patients import (
    PATIENT_NUMBER,
    UNKNOWN_PATIENT,
    normalize_demographics,
    is_usable_number,
)
from doseline.functions.text import matches
from doseline.layout import LINEAGE
from doseline.operators.components import star_edges, with_clusters
from doseline.operators.similar_text import similar_text_pairs
from doseline.operators.skew import lookup
from doseline.plans.refine import filter_upsert_records
from doseline.scratch import checkpoint

DEMOGRAPHICS = ("forename", "surname", "birth_date", "postcode")


def trace_patient_numbers(parsed: DataFrame) -> DataFrame:
    """For each record without a usable patient number, count the usable numbers with the same demographics and return
    the number if it is unique. Incomplete demographics never match, and identical rows are deduplicated.
    """
    records = parsed.withColumns(normalize_demographics())
    is_usable = is_usable_number(col("nhs_number"))
    complete_records = records.filter(
        "forename != '' AND surname != '' AND postcode != '' AND birth_date IS NOT NULL"
    )
    candidates = (
        complete_records.filter(is_usable)
        .groupBy(*DEMOGRAPHICS)
        .agg(
            count_distinct("nhs_number").alias("candidates"),
            F.min("nhs_number").alias("candidate"),
        )
    )
    untraced = checkpoint(
        records.filter(~is_usable)
        .select(*LINEAGE, "nhs_number", *DEMOGRAPHICS)
        .distinct()
    )
    return lookup(untraced, candidates, DEMOGRAPHICS).select(
        *LINEAGE,
        "nhs_number",
        coalesce("candidates", lit(0)).alias("candidates"),
        when(col("candidates") == 1, col("candidate")).alias("traced_number"),
    )


def find_near_duplicates(patients: DataFrame) -> DataFrame:
    """Find patient pairs with the same birth date and postcode whose names are within an edit distance of two."""
    blocking_keys = ["birth_date", "postcode"]
    patient_names = patients.withColumns(normalize_demographics()).select(
        "nhs_number",
        *blocking_keys,
        concat("forename", lit(" "), "surname").alias("name"),
    )
    pairs = similar_text_pairs(patient_names, "nhs_number", blocking_keys, "name")
    return pairs.withColumnRenamed("distance", "name_distance")


def cluster_patient_numbers(validated: DataFrame) -> DataFrame:
    """Cluster patient numbers that are transitively linked by upsert records with identical demographics."""
    is_patient_number = matches("nhs_number", PATIENT_NUMBER) & (
        col("nhs_number") != UNKNOWN_PATIENT
    )
    records = (
        filter_upsert_records(validated)
        .filter(is_patient_number)
        .withColumns(normalize_demographics())
    )
    identities = checkpoint(records.select("nhs_number", *DEMOGRAPHICS).distinct())
    edges = star_edges(identities, DEMOGRAPHICS, "nhs_number")
    return with_clusters(
        identities.select("nhs_number").distinct(), "nhs_number", edges
    )
