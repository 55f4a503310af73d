"""Predict which patients return for a second dose, so that reminders can target those who may not.

The return probability is a linear function of age per vaccine type, multiplied by a site factor. Each component is
shrunk towards "no effect", so vaccine types and sites with few doses fall back on the overall average.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    substring,
    unix_date,
)

from doseline.analytics.courses import get_known_patient_doses
from doseline.functions.text import first_matching_label
from doseline.functions.times import completed_years
from doseline.operators.skew import lookup, lookup_small
from doseline.scratch import checkpoint

RETURN_WINDOW_DAYS = 90
HELD_OUT_LAST_DIGITS = ("0", "1")
OLDEST_AGE = 100

# Prior strengths for shrinkage towards "no effect". Units: doses for a vaccine type's rate, sum of squared age
# deviations (years squared) for its slope, and expected returns for a site's factor.
RATE_PRIOR = 2
SLOPE_PRIOR = 10_000
SITE_PRIOR = 15


def predict_returns(events: DataFrame, open_from: date) -> DataFrame:
    """Return each first dose's data split, observed outcome and predicted return probability.

    Doses on or after ``open_from`` are excluded from training because their outcome is not yet known. Doses of
    held-out patients are also excluded, so that they can be used to evaluate the model.
    """
    split_conditions = [
        ("open", col("vaccination_date") >= open_from),
        ("held_out", substring("nhs_number", -1, 1).isin(*HELD_OUT_LAST_DIGITS)),
    ]
    doses = checkpoint(
        first_doses(events).withColumn(
            "row_role", first_matching_label(split_conditions, "train")
        )
    )
    model = ReturnModel.fit(doses.filter(col("row_role") == "train"))
    return model.predict(doses).select(
        "unique_id", "row_role", "came_back", "return_probability"
    )


def first_doses(events: DataFrame) -> DataFrame:
    """Return first doses with their features and whether a second dose of the same type followed within the window."""
    visit_keys = ["nhs_number", "vaccine_type", "vaccination_date"]
    age = greatest(
        least(completed_years("person_dob", "vaccination_date"), lit(OLDEST_AGE)),
        lit(0),
    )
    early_doses = get_known_patient_doses(events).filter("dose_sequence IN (1, 2)")
    doses = checkpoint(
        early_doses.select(
            "unique_id", *visit_keys, "dose_sequence", "site_code", age.alias("age")
        )
    )

    # Aggregate to one row per course and calendar day, regardless of how many doses were recorded that day.
    visits = doses.groupBy(*visit_keys).agg(
        F.max("dose_sequence").alias("highest_dose")
    )
    course_window = Window.partitionBy("nhs_number", "vaccine_type").orderBy(
        unix_date("vaccination_date")
    )
    returned = (
        F.max("highest_dose")
        .over(course_window.rangeBetween(1, RETURN_WINDOW_DAYS))
        .eqNullSafe(2)
    )
    return lookup(
        doses.filter("dose_sequence = 1"),
        visits.select(*visit_keys, returned.alias("came_back")),
        visit_keys,
    )


@dataclass(frozen=True)
class ReturnModel:
    overall_rate: float
    age_lines: DataFrame
    site_factors: DataFrame

    @classmethod
    def fit(cls, doses: DataFrame) -> "ReturnModel":
        """Fit the model. All sums use integers or decimals, so the result does not depend on aggregation order."""
        count_exprs = [count("*").alias("n"), count_if("came_back").alias("back")]
        dose_counts = checkpoint(
            doses.groupBy("vaccine_type", "site_code", "age").agg(*count_exprs)
        )
        n = col("n")
        n_returned = col("back")
        age = col("age")
        overall_rate = dose_counts.agg(
            coalesce(F.sum(n_returned) / F.sum(n), lit(0.5))
        ).first()[0]

        mean_age = F.sum(n * age) / F.sum(n)
        sum_cross_products = F.sum(n_returned * age) - mean_age * F.sum(n_returned)
        sum_squares = F.sum(n * age * age) - mean_age * F.sum(n * age)
        age_coefficients = dose_counts.groupBy("vaccine_type").agg(
            (
                (F.sum(n_returned) + RATE_PRIOR * overall_rate)
                / (F.sum(n) + RATE_PRIOR)
            ).alias("rate"),
            mean_age.alias("mean_age"),
            (sum_cross_products / (sum_squares + SLOPE_PRIOR)).alias("slope"),
        )

        expected_returns = F.sum((n * col("base_rate")).cast("decimal(28, 9)")).cast(
            "double"
        )
        site_factors = (
            _with_base_rate(dose_counts, age_coefficients, overall_rate)
            .groupBy("site_code")
            .agg(
                (
                    (F.sum(n_returned) + SITE_PRIOR) / (expected_returns + SITE_PRIOR)
                ).alias("site_factor")
            )
        )
        return cls(overall_rate, age_coefficients, checkpoint(site_factors))

    def predict(self, doses: DataFrame) -> DataFrame:
        """Add ``return_probability`` to doses with a ``vaccine_type``, ``age`` and ``site_code``."""
        with_base_rate = _with_base_rate(doses, self.age_lines, self.overall_rate)
        with_site_factor = lookup_small(
            with_base_rate, self.site_factors, ["site_code"]
        )
        probability = least(
            col("base_rate") * coalesce("site_factor", lit(1.0)), lit(1.0)
        )
        return with_site_factor.select(
            *doses.columns, probability.alias("return_probability")
        )


def _with_base_rate(
    doses: DataFrame, age_coefficients: DataFrame, overall_rate: float
) -> DataFrame:
    linear_rate = coalesce(
        col("rate") + col("slope") * (col("age") - col("mean_age")), lit(overall_rate)
    )
    base_rate = greatest(least(linear_rate, lit(1.0)), lit(0.0))
    return lookup_small(doses, age_coefficients, ["vaccine_type"]).withColumn(
        "base_rate", base_rate
    )
