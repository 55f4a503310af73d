"""Queries that run the batch jobs against scratch lakes and working copies of a dataset's folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseline.functions.times import time_literal
from doseline.jobs import retraction, upkeep
from doseline.jobs.flow import run_flow
from doseline.lake.catalog import Lake
from doseline.lake.tables import FILE_AUDIT, RAW
from doseline.layout import LINEAGE
from doseline.operators.stacking import union_by_name
from doseline.plans.models import DEDUPLICATED, MODEL_NAMES, SUMMARY
from doseline.scratch import materialize, scratch_location
from doseline.sources.dataset import (
    raw_location,
    read_raw,
    create_working_copies,
    create_working_copy,
)
from doseline.sources.folders import ARCHIVE, INBOX


def feed_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end flow from the inbox into a new lake and return its summary mart."""
    folders = create_working_copies(spark, data_dir)
    lake = Lake.scratch(spark)
    run_flow(folders[INBOX], folders[ARCHIVE], lake)
    return lake[SUMMARY]


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table: invalid records as received, with all the validation rules they failed."""
    return upkeep.quarantine(
        read_raw(spark, data_dir), scratch_location(spark, "quarantine")
    ).rejected


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a compacted copy of the raw table, with duplicates from repeated loads removed."""
    return upkeep.compact(
        read_raw(spark, data_dir), scratch_location(spark, "compacted")
    )
