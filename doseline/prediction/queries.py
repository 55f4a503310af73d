"""Queries that train and apply the predictive models on a dataset's raw table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from doseline.plans.queries import dedup_events
from doseline.prediction.demand import forecast_doses
from doseline.prediction.products import impute_products
from doseline.prediction.returns import predict_returns
from doseline.sources.dataset import read_table


def impute_product_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict product codes for events that lack one, and for a holdout set used to evaluate the model."""
    return impute_products(
        dedup_events(spark, data_dir), read_table(spark, data_dir, "vaccine_types")
    )


def second_dose_return_model(
    spark: SparkSession, data_dir: str, open_from: date = date(2024, 4, 1)
) -> DataFrame:
    """Predict the probability that each first dose is followed by a second within 90 days."""
    return predict_returns(dedup_events(spark, data_dir), open_from)


def forecast_daily_doses(
    spark: SparkSession, data_dir: str, start: date = date(2024, 5, 6)
) -> DataFrame:
    """Forecast two weeks of daily doses per vaccine type from the preceding weeks."""
    return forecast_doses(
        dedup_events(spark, data_dir),
        read_table(spark, data_dir, "vaccine_types"),
        start,
    )
