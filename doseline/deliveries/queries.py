"""Delivery report queries over a dataset's landing directories and file logs."""

from pyspark.sql import DataFrame, SparkSession

from doseline.deliveries import inspection, messages
from doseline.deliveries.file_log import FileLog, build_end_entries, build_start_entries
from doseline.functions.file_names import is_feed_file
from doseline.functions.times import utc_now
from doseline.operators.stacking import union_with_labels
from doseline.scratch import scratch_location, store
from doseline.sources.bundles import list_with_checksums
from doseline.sources.dataset import (
    feed_files,
    read_bundle,
    read_raw,
    read_table,
    create_working_copies,
)
from doseline.sources.feed_reader import FetchedFiles
from doseline.sources.folders import ARCHIVE, INBOX, list_feed_files, with_checksum


def file_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspect each feed file in the inbox, log its start and end events, and return the stored log."""
    files = feed_files(spark, data_dir, INBOX)
    log = FileLog(spark, scratch_location(spark, "file-log"))
    started_at = utc_now()
    inspected = FetchedFiles(files).files
    log.append(
        build_start_entries(inspected, started_at).union(
            build_end_entries(inspected, max(started_at, utc_now()))
        )
    )
    return log.entries().drop("log_date").withColumnRenamed("timestamp", "logged_at")


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header drift from the expected schema for each archived feed file."""
    return inspection.detect_header_drift(feed_files(spark, data_dir, ARCHIVE))


def feed_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed lines from archived feed files to a quarantine table and return it."""
    malformed = inspection.malformed_lines(feed_files(spark, data_dir, ARCHIVE))
    return store(malformed, scratch_location(spark, "malformed-lines"))


def feed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next pending file (``sample``) and, in more detail, the largest readable archived file (``named``)."""
    folders = create_working_copies(spark, data_dir)
    inbox = list_feed_files(spark, folders[INBOX])
    archive = list_feed_files(spark, folders[ARCHIVE])
    previews = {
        "sample": inspection.preview(
            inspection.find_file([inbox, archive]), max_lines=10, max_columns=10
        ),
        "named": inspection.preview(
            inspection.find_largest_readable_file(archive), max_lines=50
        ),
    }
    return union_with_labels(previews, "preview")


def message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timing and outcome of each delivery attempt. Malformed log lines are written to a table whose
    location is stored under ``quarantine`` in the ``message_id`` column metadata."""
    lines = read_table(spark, data_dir, "mailbox_log")
    location = scratch_location(spark, "unreadable-log-lines")
    messages.quarantine_malformed_log_lines(lines, location)
    return messages.outcomes(messages.get_valid_log_entries(lines)).withMetadata(
        "message_id", {"quarantine": location}
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the delivery logs with the raw table by file name."""
    entries = messages.get_valid_log_entries(read_table(spark, data_dir, "mailbox_log"))
    return messages.reconcile(messages.outcomes(entries), read_raw(spark, data_dir))
