"""Incremental jobs that use a dataset's raw table as history and its archive as the new load."""

from pyspark.sql import DataFrame, SparkSession

from doseline.functions.times import time_literal
from doseline.incremental.events import EventStore
from doseline.incremental.patients import PatientDimension
from doseline.incremental.summaries import DailySummary
from doseline.layout import PERSON_COLUMNS
from doseline.plans.marts import SITE_DAY_GRAIN, select_fact_columns, site_day_summary
from doseline.plans.refine import (
    PRECEDENCE_COLUMNS,
    build_current_events,
    deduplicate_by_precedence,
)
from doseline.scratch import checkpoint, scratch_location
from doseline.sources.dataset import feed_files, read_raw
from doseline.sources.feed_reader import read_records
from doseline.sources.folders import ARCHIVE
