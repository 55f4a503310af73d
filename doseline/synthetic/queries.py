"""Queries that generate synthetic feeds from a dataset's feed requests."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit, pmod

from doseline.functions.times import time_literal
from doseline.jobs.flow import run_flow
from doseline.lake.catalog import Lake
from doseline.layout import FIELD_NAMES
from doseline.quality.suite import run_suite
from doseline.scratch import scratch_location
from doseline.sources.dataset import read_table
from doseline.sources.feed_reader import with_read_status
from doseline.sources.folders import ARCHIVE, INBOX, list_feed_files
from doseline.synthetic.feeds import Choice, FeedGenerator


def _generator(
    spark: SparkSession, data_dir: str, overrides: Choice | None = None
) -> FeedGenerator:
    vaccine_types, value_pools = (
        read_table(spark, data_dir, name) for name in ("vaccine_types", "value_pools")
    )
    return FeedGenerator(vaccine_types, value_pools, choice=overrides)


def synth_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic records for all requests."""
    records_df = _generator(spark, data_dir).records(
        read_table(spark, data_dir, "feed_requests")
    )
    return records_df.selectExpr(
        "request_id", "record_no", "vaccine_type", *FIELD_NAMES
    )


def synth_chosen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic records for four scenarios, assigned round-robin by request ID: first doses, second doses,
    updates in the hour skipped by a DST transition, and deletes in the last second of a leap day.
    """

    def round_robin(*values: object) -> Column:
        return get(
            array(*map(lit, values)), pmod("request_id", len(values)).cast("int")
        )

    edge_case_times = map(
        time_literal, (datetime(2023, 3, 26, 1, 30), datetime(2024, 2, 29, 23, 59, 59))
    )
    event_time = round_robin(col("requested_at"), col("requested_at"), *edge_case_times)
    overrides = Choice(
        round_robin(1, 2, 5, 3),
        round_robin("new", "new", "update", "delete"),
        event_time,
    )
    records_df = _generator(spark, data_dir, overrides).records(
        read_table(spark, data_dir, "feed_requests")
    )
    return records_df.selectExpr(
        "request_id", "record_no", "vaccine_type", *FIELD_NAMES
    )


def generate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the requested feeds to an inbox, read them back, and return each file with its record count."""
    inbox = scratch_location(spark, INBOX)
    feeds_df = _generator(spark, data_dir).write_files(
        read_table(spark, data_dir, "feed_requests"), inbox
    )
    return feeds_df.join(
        with_read_status(list_feed_files(spark, inbox)).select(
            "file_name", "record_count"
        ),
        "file_name",
    )


def synthetic_feed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end test: generate the requested feeds, load them into a new lake through the full pipeline, and
    run all declared data quality checks. A failed check indicates a pipeline bug or a gap in the code lists.
    """
    inbox = scratch_location(spark, INBOX)
    lake = Lake.scratch(spark)
    _generator(spark, data_dir).write_files(
        read_table(spark, data_dir, "feed_requests"), inbox
    )
    run_flow(inbox, scratch_location(spark, ARCHIVE), lake)
    return run_suite(lake).report
