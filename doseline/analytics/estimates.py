"""Approximate aggregates using sketches, whose size is bounded regardless of event count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from doseline.functions.file_names import sender_of
from doseline.functions.times import month_of, whole_seconds_between
from doseline.operators.rollups import rollup_with_total
from doseline.plans.refine import with_date

# 2**14 HyperLogLog buckets give a 0.8% standard error in at most 16 KB (far less space for low-volume sites).
SKETCH_PRECISION = 14

# The relative rank error of each sender's quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
LAG_PERCENTILES = (50, 90, 99)


def build_daily_patient_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and a mergeable HyperLogLog sketch of patients per site and day."""
    return (
        with_date(events)
        .groupBy("site_code", "vaccination_date")
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg("nhs_number", SKETCH_PRECISION).alias("patients"),
        )
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to event and approximate patient counts by site and month, by month, and overall.

    Filter the sketches first to query a different period or set of sites.
    """
    return rollup_with_total(
        sketches.withColumn("vaccination_month", month_of("vaccination_date")),
        levels={"month": "vaccination_month", "site_month": "site_code"},
        measures=[
            coalesce(F.sum("event_count"), lit(0)).alias("event_count"),
            hll_sketch_estimate(hll_union_agg("patients", True)).alias(
                "approx_patients"
            ),
        ],
    ).select(
        "grain", "site_code", "vaccination_month", "event_count", "approx_patients"
    )


def estimate_reporting_lag(events: DataFrame, raw: DataFrame) -> DataFrame:
    """Estimate per-sender percentiles of the lag, in seconds, from vaccination to the first load of the event ID."""
    first_loads = raw.groupBy("unique_id").agg(
        F.min("_loaded_at").alias("first_loaded_at")
    )
    lag = whole_seconds_between(col("vaccination_datetime"), col("first_loaded_at"))
    quantiles = percentile_approx(
        lag, [percentile / 100 for percentile in LAG_PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        events.join(first_loads, "unique_id")
        .groupBy(sender_of().alias("sender"))
        .agg(
            count("*").alias("event_count"),
            *[
                quantiles[index].alias(f"lag_p{percentile}")
                for index, percentile in enumerate(LAG_PERCENTILES)
            ],
        )
    )
