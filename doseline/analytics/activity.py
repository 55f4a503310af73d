"""Dose and patient counts by area and age, by site, by batch, and overall."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_from_unix_date,
    get,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    trim,
    unix_date,
    upper,
    when,
    zeroifnull,
)

from doseline.functions.patients import postcode_district
from doseline.functions.text import is_missing
from doseline.functions.times import completed_years, month_of
from doseline.layout import LOAD_ORDER
from doseline.operators.ranking import last_per_key
from doseline.operators.rollups import rollup_with_total
from doseline.operators.skew import lookup
from doseline.plans.marts import dose_measures
from doseline.plans.refine import with_date, with_date_and_type
from doseline.scratch import checkpoint

MAX_AGE_BAND = 90
NEGATIVE_AGE_BAND = -1


def compute_uptake(events: DataFrame) -> DataFrame:
    """Count doses and patients by vaccine type, home postcode district and ten-year age band.

    Uses each patient's latest birth date and postcode, like the patient dimension. Age is as of the vaccination date.
    """
    patient_cols = ("nhs_number", "person_dob", "person_postcode")
    doses = checkpoint(
        with_date_and_type(events).select(
            *patient_cols, "vaccine_type", "vaccination_date", *LOAD_ORDER
        )
    )
    patients = last_per_key(doses, ["nhs_number"], LOAD_ORDER).select(
        "nhs_number",
        "person_dob",
        postcode_district("person_postcode").alias("district"),
    )
    enriched = lookup(
        doses.select("nhs_number", "vaccine_type", "vaccination_date"),
        patients,
        ["nhs_number"],
    )
    age = completed_years("person_dob", "vaccination_date")
    age_band = when(age < 0, NEGATIVE_AGE_BAND).otherwise(
        least(age - age % 10, lit(MAX_AGE_BAND))
    )
    return enriched.groupBy("vaccine_type", "district", age_band.alias("age_band")).agg(
        *dose_measures()
    )


def compute_rolling_site_activity(events: DataFrame, days: int = 7) -> DataFrame:
    """Return one row per site and active day with the dose count, rolling dose and exact distinct patient counts
    over the last ``days`` days, and the number of inactive days since the previous active day.

    A patient adds +1 to a site's rolling count on a visit, and -1 once ``days`` days pass without another. A running
    sum of these deltas gives the distinct count without exploding each visit into every window that contains it.
    Window partitions hold at most one row per calendar day, regardless of site or patient skew.
    """
    day = unix_date("vaccination_date").alias("day")
    visits = (
        with_date(events)
        .groupBy("site_code", "nhs_number", day)
        .agg(F.count("*").alias("doses"))
    )
    patient_window = Window.partitionBy("site_code", "nhs_number").orderBy("day")
    flagged_visits = visits.withColumns(
        {
            "enters": coalesce(
                col("day") - lag("day").over(patient_window) >= days, lit(True)
            ),
            "leaves": coalesce(
                lead("day").over(patient_window) - col("day") >= days, lit(True)
            ),
        }
    )
    entry_delta = struct("day", "doses", col("enters").cast("int").alias("change"))
    exit_delta = struct(
        (col("day") + days).alias("day"), lit(0).alias("doses"), lit(-1).alias("change")
    )
    deltas = flagged_visits.select(
        "site_code", inline(array(entry_delta, when(col("leaves"), exit_delta)))
    )
    daily_totals = (
        deltas.filter(isnotnull("day"))
        .groupBy("site_code", "day")
        .agg(F.sum("doses").alias("event_count"), F.sum("change").alias("change"))
    )

    site_window = Window.partitionBy("site_code").orderBy("day")
    active_days = daily_totals.withColumn(
        "patients", F.sum("change").over(site_window)
    ).filter("event_count > 0")
    return active_days.select(
        "site_code",
        date_from_unix_date("day").alias("vaccination_date"),
        "event_count",
        F.sum("event_count")
        .over(site_window.rangeBetween(1 - days, 0))
        .alias(f"events_{days}d"),
        col("patients").alias(f"patients_{days}d"),
        (col("day") - lag("day").over(site_window) - 1).alias("silent_days"),
    )


def compute_exact_rollup(events: DataFrame) -> DataFrame:
    """Roll up exact dose, patient and site counts by vaccine type, month and site.

    Distinct counts are not additive, so they cannot be derived from the daily summaries. First-occurrence markers
    for each patient or site are additive, which avoids duplicating events for each rollup level.
    """
    group_cols = ["vaccine_type", "vaccination_month", "site_code"]
    dated_events = with_date_and_type(events).withColumn(
        "vaccination_month", month_of("vaccination_date")
    )
    visits = dated_events.groupBy(*group_cols, "nhs_number").agg(
        F.count("*").alias("events")
    )
    visits = visits.withColumn(
        "new_patient_from", _first_occurrence_depth("nhs_number", group_cols)
    )
    count_exprs = F.sum("events").alias("events"), F.count("*").alias("patients")
    group_counts = visits.groupBy(*group_cols, "new_patient_from").agg(*count_exprs)
    depths = range(len(group_cols) + 1)

    def count_distinct_by_depth(first_depth_col: str, count: Column) -> Column:
        return array(
            *[
                F.sum(when(col(first_depth_col) <= depth, count).otherwise(0))
                for depth in depths
            ]
        )

    levels = dict(zip(("type", "month", "site"), group_cols))
    totals = rollup_with_total(
        group_counts.withColumn(
            "new_site_from", _first_occurrence_depth("site_code", group_cols)
        ),
        levels,
        measures=[
            zeroifnull(F.sum("events")).alias("event_count"),
            count_distinct_by_depth("new_patient_from", col("patients")).alias(
                "unique_patients"
            ),
            count_distinct_by_depth("new_site_from", lit(1)).alias("unique_sites"),
        ],
    )
    depth = array_position(lit(list(levels)), col("grain")).cast("int")
    return totals.withColumns(
        {name: get(name, depth) for name in ("unique_patients", "unique_sites")}
    )


def _first_occurrence_depth(key_col: str, group_cols: list[str]) -> Column:
    """Return the fewest leading ``group_cols`` to group by for a row to be its group's first for ``key_col``."""
    window = Window.partitionBy(key_col).orderBy(*group_cols)
    depth = when(row_number().over(window) == 1, 0)
    for position, name in enumerate(group_cols, start=1):
        depth = depth.when(~lag(name).over(window).eqNullSafe(col(name)), position)
    return depth


def compute_batch_exposure(events: DataFrame) -> DataFrame:
    """Count doses, patients, sites and expired doses per product batch to support recalls."""
    doses = with_date(events).filter(~is_missing("batch_number"))
    return doses.groupBy(
        upper(trim("batch_number")).alias("batch"), "vaccine_product_code"
    ).agg(
        *dose_measures(),
        count_distinct("site_code").alias("unique_sites"),
        F.min("vaccination_date").alias("first_used"),
        F.max("vaccination_date").alias("last_used"),
        count_if(col("vaccination_date") > col("expiry_date")).alias("expired_doses"),
    )
