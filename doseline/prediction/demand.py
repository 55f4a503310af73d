"""Forecast daily doses per vaccine type for supply and staffing planning.

Each daily forecast is the expected weekly total multiplied by the weekday's historical share. The weekly total follows
a damped trend fitted to all earlier weeks, with recent weeks weighted most. Weekday shares for low-volume types are
shrunk towards the shares pooled across all types.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    weekday,
)

from doseline.plans.refine import with_date_and_type
from doseline.scratch import checkpoint

# Fitting a trend requires two weeks, so shorter histories are padded with zero-count days.
_MIN_HISTORY = timedelta(weeks=2)

# Weight of each week relative to the next, and the fraction of the trend that is extrapolated.
WEEKLY_DECAY, TREND_DAMPING = 0.6, 0.5

# Prior strength: the dose count at which a type's own weekday shares and the pooled shares have equal weight.
WEEKDAY_PRIOR = 300


def forecast_doses(
    events: DataFrame, vaccine_types: DataFrame, start: date, days: int = 14
) -> DataFrame:
    """Forecast ``predicted_count`` per vaccine type and day from ``start``, training on all earlier days.
    ``actual_count`` holds the doses recorded in ``events`` so far."""
    week = floor(datediff("day", lit(start)) / 7)
    series_df = checkpoint(
        daily_counts(events, vaccine_types, start, days).withColumns(
            {"week": week, "weekday": weekday("day")}
        )
    )
    history_df = series_df.filter("week < 0")
    model_df = _weekday_shares(history_df).join(
        _fit_weekly_trends(history_df), "vaccine_type"
    )
    week_total = col("level") + TREND_DAMPING * col("trend") * (
        col("week") - col("centre")
    )
    return (
        series_df.filter("week >= 0")
        .join(model_df, ["vaccine_type", "weekday"])
        .select(
            "vaccine_type",
            col("day").alias("forecast_date"),
            col("doses").alias("actual_count"),
            (greatest(week_total, lit(0.0)) * col("share")).alias("predicted_count"),
        )
    )


def daily_counts(
    events: DataFrame, vaccine_types: DataFrame, start: date, days: int
) -> DataFrame:
    """Count ``doses`` per known vaccine type and ``day``, filling gaps with 0. Covers ``days`` days from ``start``
    and the preceding full weeks back to the first event."""
    end_date = start + timedelta(days=days - 1)
    dated_df = with_date_and_type(events).select(
        "vaccine_type", col("vaccination_date").alias("day")
    )
    in_range_df = dated_df.filter(col("day") <= end_date)
    counts_df = checkpoint(
        in_range_df.groupBy("vaccine_type", "day").agg(count("*").alias("doses"))
    )
    min_date = min(
        counts_df.agg(F.min("day")).first()[0] or start, start - _MIN_HISTORY
    )
    history_start = date_sub(lit(min_date), (min_date - start).days % 7)
    calendar_df = vaccine_types.select(
        "vaccine_type", explode(sequence(history_start, lit(end_date))).alias("day")
    )
    return calendar_df.join(counts_df, ["vaccine_type", "day"], "left").fillna(
        0, "doses"
    )


def _weekday_shares(history_df: DataFrame) -> DataFrame:
    by_weekday_df = history_df.groupBy("vaccine_type", "weekday").agg(
        F.sum("doses").alias("doses")
    )
    pooled_df = by_weekday_df.withColumn(
        "pooled", F.sum("doses").over(Window.partitionBy("weekday")) + 1
    )
    type_window = Window.partitionBy("vaccine_type")
    pooled_share = col("pooled") / F.sum("pooled").over(type_window)
    share = (col("doses") + WEEKDAY_PRIOR * pooled_share) / (
        F.sum("doses").over(type_window) + WEEKDAY_PRIOR
    )
    return pooled_df.select("vaccine_type", "weekday", share.alias("share"))


def _fit_weekly_trends(history_df: DataFrame) -> DataFrame:
    """Fit each type's weekly totals by weighted least squares: ``level`` at week ``centre``, with slope ``trend``."""
    week = col("week")
    week_total = 7 * col("doses")

    def weighted_mean(value: Column) -> Column:
        # Use decimals so the sums are exact regardless of summation order.
        weight = F.pow(lit(WEEKLY_DECAY), -1 - week)
        weighted_sum, total_weight = (
            F.sum(term.cast("decimal(38, 18)")).cast("double")
            for term in (weight * value, weight)
        )
        return weighted_sum / total_weight

    trend = (
        weighted_mean(week * week_total)
        - weighted_mean(week) * weighted_mean(week_total)
    ) / (weighted_mean(week * week) - weighted_mean(week) * weighted_mean(week))
    return history_df.groupBy("vaccine_type").agg(
        weighted_mean(week).alias("centre"),
        weighted_mean(week_total).alias("level"),
        trend.alias("trend"),
    )
