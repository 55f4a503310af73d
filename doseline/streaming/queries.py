"""Queries that run the streaming jobs on a dataset. Each processes all available data and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from doseline.incremental.events import EventStore
from doseline.lake.catalog import Lake
from doseline.lake.tables import RAW
from doseline.operators.stacking import union_with_labels
from doseline.plans.marts import select_fact_columns
from doseline.scratch import scratch_location
from doseline.sources.dataset import (
    read_raw,
    stream_table,
    create_working_copies,
    create_working_copy,
)
from doseline.sources.folders import ARCHIVE, INBOX, list_files
from doseline.streaming.inbox import InboxLoader
from doseline.streaming.marts import LiveSiteCounts, merge_arriving_files
from doseline.streaming.monitors import QualityMonitor, StallMonitor


def stream_drain_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the inbox twice and return each file's final folder and the number of raw rows loaded from it."""
    folders = create_working_copies(spark, data_dir) | {
        "failed": scratch_location(spark, "failed")
    }
    lake = Lake.scratch(spark).bootstrap()
    for _ in range(2):
        InboxLoader(lake, folders[INBOX], folders[ARCHIVE], folders["failed"]).drain()

    files_df = union_with_labels(
        {name: list_files(spark, location) for name, location in folders.items()},
        "folder",
    )
    counts_df = (
        lake[RAW]
        .groupBy(lit(ARCHIVE).alias("folder"), col("_source_file").alias("file_name"))
        .count()
    )
    return files_df.join(counts_df, ["folder", "file_name"], "left").select(
        "folder",
        "file_name",
        "file_size",
        coalesce("count", lit(0)).alias("loaded_records"),
    )


def stream_file_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inbox into a raw table and return the stored outcome of every file, including failures."""
    loader = InboxLoader(
        Lake.scratch(spark).bootstrap(), create_working_copy(spark, data_dir, INBOX)
    )
    loader.watch(poll_seconds=None)
    return loader.outcomes()


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed inbox files into the fact table and return the table."""
    event_store = EventStore(spark, scratch_location(spark, "events"))
    event_store.merge(read_raw(spark, data_dir))
    inbox = create_working_copy(spark, data_dir, INBOX)
    merge_arriving_files(
        event_store, inbox, scratch_location(spark, ARCHIVE), poll_seconds=None
    )
    return select_fact_columns(event_store.read(), "_source_file", "_loaded_at")


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw table and return the daily dose counts per site."""
    site_counts = LiveSiteCounts(spark, scratch_location(spark, "site-counts"))
    site_counts.follow(stream_table(spark, data_dir, RAW), poll_seconds=None)
    return site_counts.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw table and return each sender's daily record counts, rejection counts and alerts."""
    monitor = QualityMonitor(spark, scratch_location(spark, "quality-monitor"))
    monitor.follow(stream_table(spark, data_dir, RAW), poll_seconds=None)
    return monitor.read()


def stream_stalled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the file log and return the deliveries that did not finish within ten minutes."""
    monitor = StallMonitor(spark, scratch_location(spark, "stall-monitor"))
    monitor.follow(stream_table(spark, data_dir, "mailbox_log"), poll_seconds=None)
    return monitor.read()
