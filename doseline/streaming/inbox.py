"""Exactly-once inbox ingestion: each delivery is loaded, logged, audited and moved out of the inbox.

Senders must upload with a different extension and then rename to ``.csv``, so that partial files are never read.
"""

import json
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from doseline.deliveries.file_log import (
    FAILED,
    FileLog,
    build_end_entries,
    build_start_entries,
)
from doseline.functions.file_names import is_feed_file
from doseline.functions.times import time_literal, utc_now
from doseline.jobs.ingest import record_audit, time_after
from doseline.lake.catalog import Lake
from doseline.lake.tables import FILE_AUDIT, RAW
from doseline.layout import LINEAGE
from doseline.operators.ranking import last_per_key
from doseline.operators.sequences import with_lag_lead
from doseline.operators.stacking import union_by_name
from doseline.scratch import checkpoint, materialize, passing_scratch, scratch_location
from doseline.session import create_small_dataframe
from doseline.sources.feed_reader import ERROR, FetchedFiles
from doseline.sources.folders import (
    list_feed_files,
    list_for_each_row,
    materialize_listing,
    try_to_move,
    with_checksum,
)
from doseline.sources.storage import FAULT, Folder
from doseline.streaming.running import DEFAULT_POLL_SECONDS, start_stream

ARCHIVED = "archived"

# Composite key that distinguishes deliveries with the same file name.
_DELIVERY_KEY = ["file_name", "received_at", "file_size"]
_PROGRESS_FILE = "progress.json"


def watch_folder(
    spark: SparkSession,
    folder: str,
    process_batch: Callable[[DataFrame], object],
    poll_seconds: float | None,
) -> StreamingQuery:
    """Start a stream in which each micro-batch lists the feed files currently in ``folder``.

    ``process_batch`` must move the files out once they are processed, so that the folder itself tracks progress and a
    batch's cost depends only on its own files. Spark's file source is unsuitable because it skips empty files, names
    that start with ``_`` or ``.``, and names it has already seen.
    """
    polls_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    files_df = list_for_each_row(polls_df, folder).filter(is_feed_file())
    checkpoint_dir = scratch_location(spark, "polls")
    return start_stream(
        files_df,
        lambda df: process_batch(materialize_listing(df, folder)),
        checkpoint_dir,
        poll_seconds,
    )


class InboxLoader:
    """Loads feed files from ``inbox`` into a bootstrapped lake, then moves them to ``archive``, or to ``failed`` if
    they are not valid UTF-8. ``archive``, ``failed`` and the loader's ``state`` default to folders in the lake.

    If a file is missing or cannot be opened or moved, the error is logged and the file is retried in the next batch.

    The load timestamp is persisted before any data is written, and the audit rows are written last. If the job crashes
    in between, the next batch replays the load with the same timestamp and skips rows that were already written. Only
    audited files are moved. While any may remain in the inbox, the audit table is checked to avoid reloading them.
    """

    def __init__(
        self,
        lake: Lake,
        inbox: str,
        archive: str | None = None,
        failed: str | None = None,
        state: str | None = None,
    ):
        self.lake = lake
        self.inbox = inbox
        self.archive = (
            (Folder(archive) if archive else lake.folder / "archive").create().location
        )
        self.failed = (
            (Folder(failed) if failed else lake.folder / "failed").create().location
        )
        self.log = FileLog.of(lake)
        self._state = Folder(state) if state else lake.folder / "inbox_state"

    def watch(
        self, poll_seconds: float | None = DEFAULT_POLL_SECONDS
    ) -> StreamingQuery:
        """Start a stream that ingests files as they arrive."""
        return watch_folder(self.lake.spark, self.inbox, self.take, poll_seconds)

    def drain(self) -> DataFrame:
        """Ingest the files currently in the inbox and return the result of ``take``."""
        return self.take(list_feed_files(self.lake.spark, self.inbox))

    @passing_scratch()
    def take(self, listing_df: DataFrame) -> DataFrame:
        """Load and move the files in ``listing_df``, which must be a complete listing of the inbox.

        Returns each ``file_name`` with its ``outcome`` (archived or error) and any ``error_message``.
        """
        progress, dfs_to_move = self._progress(), []
        if "open_load" in progress:
            for table in (RAW, FILE_AUDIT):
                self.lake.recover(table)
        if "unmoved_since" in progress:
            audited_df = self._catch_up_on_log(listing_df, progress["unmoved_since"])
            dfs_to_move.append(
                listing_df.join(audited_df, _DELIVERY_KEY).withColumn(
                    FAULT, lit(None).cast("string")
                )
            )
            listing_df = materialize(
                listing_df.join(audited_df, _DELIVERY_KEY, "left_anti")
            )
        if not listing_df.isEmpty():
            dfs_to_move.append(self._load(listing_df, progress))
        if not dfs_to_move:
            return create_small_dataframe(
                self.lake.spark,
                [],
                "file_name string, outcome string, error_message string",
            )

        self._note(open_load=None)
        files_df = union_by_name(dfs_to_move).withColumn("is_audited", isnull(FAULT))
        move_results_df = try_to_move(
            files_df, when(col("status") == ERROR, self.failed).otherwise(self.archive)
        )
        outcomes_df = move_results_df.withColumn(
            "error_message", coalesce("error_message", FAULT)
        )
        self.log.append(
            build_end_entries(outcomes_df, time_after(self._progress()["last_load"]))
        )
        if move_results_df.filter(col("is_audited") & isnotnull(FAULT)).isEmpty():
            self._note(unmoved_since=None)
        outcome = (
            when(isnull("error_message"), ARCHIVED).otherwise(ERROR).alias("outcome")
        )
        return checkpoint(outcomes_df.select("file_name", outcome, "error_message"))

    def report(self, runs: Sequence[DataFrame]) -> DataFrame:
        """Union successive ``drain`` results, numbered from 1, and add the current raw row count per file name."""
        runs_df = union_by_name(
            [
                df.select(lit(run_no).alias("run_no"), "*")
                for run_no, df in enumerate(runs, start=1)
            ]
        )
        raw_counts_df = (
            self.lake[RAW].groupBy(col("_source_file").alias("file_name")).count()
        )
        stored_records = zeroifnull("count").alias("stored_records")
        return runs_df.join(raw_counts_df, "file_name", "left").select(
            *runs_df.columns, stored_records
        )

    def outcomes(self) -> DataFrame:
        """Return the stored ``status``, ``record_count`` and ``error_message`` of every delivery so far. Deliveries
        that could not be fetched yet have no audit row and are reported with their latest logged error.
        """
        failures_df = (
            self.log.entries()
            .filter(col("event") == FAILED)
            .join(self._audited(), "message_id", "left_anti")
        )
        unfetched_df = last_per_key(failures_df, ["message_id"], ["timestamp"])
        audited_df = self._audited().select(
            "file_name", "status", "record_count", "error_message"
        )
        return audited_df.union(
            unfetched_df.select("filename", lit(ERROR), lit(0), "error")
        )

    def deliveries(self) -> DataFrame:
        """Return the audited deliveries, numbered in order per file name, each with its current raw row count and the
        checksum of the archived file of that name."""
        audited_df = self._audited().select(
            "file_name", "processed_at", "checksum", "status"
        )
        numbered_df = with_lag_lead(
            audited_df, ["file_name"], ["processed_at"], ["checksum"]
        )
        load_keys = col("_source_file").alias("file_name"), col("_loaded_at").alias(
            "processed_at"
        )
        raw_counts_df = (
            self.lake[RAW].groupBy(*load_keys).agg(count("*").alias("record_count"))
        )
        archived_df = with_checksum(list_feed_files(self.lake.spark, self.archive))
        return (
            numbered_df.join(raw_counts_df, ["file_name", "processed_at"], "left")
            .join(
                archived_df.selectExpr("file_name", "checksum AS archive_checksum"),
                "file_name",
                "left",
            )
            .withColumns(
                {
                    "delivery_no": col("position").cast("int"),
                    "record_count": zeroifnull("record_count"),
                }
            )
            .select(
                "file_name",
                "delivery_no",
                "checksum",
                "status",
                "record_count",
                "archive_checksum",
            )
        )

    def _audited(self) -> DataFrame:
        return self.lake[FILE_AUDIT].withColumnRenamed("filename", "file_name")

    def _progress(self) -> dict[str, datetime]:
        """Read the persisted timestamps: ``last_load``, ``open_load`` (an unfinished load) and ``unmoved_since`` (the
        earliest load whose audited files may still be in the inbox)."""
        serialized = (
            json.loads(self._state.read_text(_PROGRESS_FILE))
            if self._state.has_file(_PROGRESS_FILE)
            else {}
        )
        return {name: datetime.fromisoformat(ts) for name, ts in serialized.items()}

    def _note(self, **updates: datetime | None) -> None:
        serialized = {
            name: ts.isoformat()
            for name, ts in (self._progress() | updates).items()
            if ts
        }
        self._state.write_text(_PROGRESS_FILE, json.dumps(serialized))

    def _load(self, listing_df: DataFrame, progress: dict[str, datetime]) -> DataFrame:
        """Write the records, start log entries and audit rows for the listed files, and return the fetched files."""
        loaded_at = progress.get("open_load") or time_after(progress.get("last_load"))
        self._note(
            open_load=loaded_at,
            last_load=loaded_at,
            unmoved_since=progress.get("unmoved_since", loaded_at),
        )
        fetched = FetchedFiles(listing_df)
        records_df = fetched.records(time_literal(loaded_at))
        entries_df = build_start_entries(fetched.files, loaded_at)
        if "open_load" in progress:
            records_df = records_df.join(
                self.lake.between(RAW, loaded_at, loaded_at), list(LINEAGE), "left_anti"
            )
            entries_df = self._not_logged(entries_df, loaded_at)
        self.lake.append(RAW, records_df)
        self.log.append(entries_df)
        record_audit(self.lake, fetched.files.filter(isnull(FAULT)), loaded_at)
        return fetched.files

    def _catch_up_on_log(self, listing_df: DataFrame, since: datetime) -> DataFrame:
        """Backfill the end log entries of deliveries that were moved just before the job stopped.

        Returns all deliveries audited at or after ``since``.
        """
        audited_df = self._audited().filter(col("processed_at") >= time_literal(since))
        audited_df = materialize(
            audited_df.select(
                *_DELIVERY_KEY, "checksum", "status", "error_message"
            ).distinct()
        )
        moved_df = audited_df.join(listing_df, _DELIVERY_KEY, "left_anti")
        self.log.append(
            self._not_logged(build_end_entries(moved_df, max(since, utc_now())), since)
        )
        return audited_df

    def _not_logged(self, entries_df: DataFrame, since: datetime) -> DataFrame:
        # An empty append commits any output that an interrupted write had already finished.
        self.log.append(entries_df.limit(0))
        logged_df = self.log.entries().filter(col("log_date") >= since.date())
        return entries_df.join(logged_df, ["message_id", "event"], "left_anti").select(
            *entries_df.columns
        )
