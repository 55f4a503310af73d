"""Streaming monitors for incoming data quality and stalled deliveries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    timestamp_add,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from doseline.deliveries.messages import get_valid_log_entries, progress_aggregates
from doseline.functions.file_names import sender_of
from doseline.functions.times import day_of, time_literal
from doseline.incremental.keyed import KeyedTable
from doseline.plans.refine import MISSING_MANDATORY, VALID, build_validated_records
from doseline.scratch import materialize
from doseline.sources.versioned import VersionedTable
from doseline.streaming.running import DEFAULT_POLL_SECONDS, start_stream


def daily_sender_quality(
    validated_df: DataFrame, min_records: int = 20, max_rejected_percent: int = 10
) -> DataFrame:
    """Count total and rejected records per load date and sender.

    Sets ``is_alert`` for groups with at least ``min_records`` and a rejection rate above ``max_rejected_percent``.
    """
    status = col("validation_status")
    counts_df = validated_df.groupBy(
        day_of("_loaded_at").alias("load_date"), sender_of().alias("sender")
    ).agg(
        count("*").alias("record_count"),
        count_if(status == MISSING_MANDATORY).alias("missing_count"),
        count_if(~status.isin(VALID, MISSING_MANDATORY)).alias("invalid_count"),
    )
    total = col("record_count")
    rejected = col("missing_count") + col("invalid_count")
    return counts_df.withColumn(
        "is_alert",
        (total >= min_records) & (rejected * 100 > total * max_rejected_percent),
    )


class QualityMonitor:
    """Maintains ``daily_sender_quality`` under ``location``.

    The report has only one row per day and sender, so each update overwrites it in full.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._report = VersionedTable(spark, f"{location}/report")
        self._checkpoint = f"{location}/checkpoint"

    def follow(
        self, raw_df: DataFrame, poll_seconds: float | None = DEFAULT_POLL_SECONDS
    ) -> StreamingQuery:
        """Start a stream that updates the report after each micro-batch of raw records."""
        report_df = daily_sender_quality(build_validated_records(raw_df))
        return start_stream(
            report_df, self._report.replace, self._checkpoint, poll_seconds, "complete"
        )

    def read(self) -> DataFrame:
        return self._report.read()


class StallMonitor:
    """Detects finished or in-progress messages whose duration exceeds ``limit_seconds``.

    The current time is the log's latest event time rather than wall-clock time, so replaying an old log raises no
    false alerts. Per-message state is kept in a table under ``location`` rather than Spark's state store, so late
    entries are never dropped. A separate, small watch list holds the messages that are open or finished late.
    """

    def __init__(self, spark: SparkSession, location: str, limit_seconds: int = 600):
        self._progress = KeyedTable(
            spark, f"{location}/messages", "message_id", order="last_seen_at"
        )
        self._watch_list = VersionedTable(spark, f"{location}/watch_list")
        self._checkpoint = f"{location}/checkpoint"
        self._deadline = timestamp_add("SECOND", lit(limit_seconds), "started_at")

    def follow(
        self, log_lines_df: DataFrame, poll_seconds: float | None = DEFAULT_POLL_SECONDS
    ) -> StreamingQuery:
        """Start monitoring a stream of ``log_line`` text."""
        return start_stream(
            get_valid_log_entries(log_lines_df),
            self._take_entries,
            self._checkpoint,
            poll_seconds,
        )

    def read(self) -> DataFrame:
        """Return the stalled messages, with ``stall`` set to ``slow`` (finished late) or ``unfinished`` (open)."""
        stalled_df = self._watch_list.read().filter(
            coalesce("ended_at", time_literal(self._clock())) > self._deadline
        )
        return stalled_df.withColumn(
            "stall", when(isnull("ended_at"), "unfinished").otherwise("slow")
        )

    def _clock(self) -> datetime:
        stored_time = self._watch_list.version().note.get("clock")
        return datetime.fromisoformat(stored_time) if stored_time else datetime.min

    def _take_entries(self, entries_df: DataFrame) -> None:
        """Upsert a batch of log entries into the progress table. Idempotent, as it uses only min and max aggregates."""
        last_seen = F.max("timestamp").alias("last_seen_at")
        updates_df = materialize(
            entries_df.groupBy("message_id").agg(*progress_aggregates(), last_seen)
        )
        if self._progress.exists():
            grouped = updates_df.unionByName(
                self._progress.rows_for(updates_df)
            ).groupBy("message_id")
            min_aggs = [
                F.min(name).alias(name)
                for name in ("filename", "started_at", "ended_at")
            ]
            updates_df = materialize(
                grouped.agg(*min_aggs, F.max("last_seen_at").alias("last_seen_at"))
            )
        self._progress.upsert(updates_df, note={})
        self._update_watch_list(updates_df)

    def _update_watch_list(self, updates_df: DataFrame) -> None:
        max_event_time = max(
            self._clock(),
            updates_df.agg(F.max("last_seen_at")).first()[0] or datetime.min,
        )
        is_open_or_slow = isnotnull("started_at") & (
            isnull("ended_at") | (col("ended_at") > self._deadline)
        )
        watched_df = updates_df.filter(is_open_or_slow).drop("last_seen_at")
        if self._watch_list.exists():
            watched_df = watched_df.unionByName(
                self._watch_list.read().join(updates_df, "message_id", "left_anti")
            )
        self._watch_list.replace(watched_df, note={"clock": max_event_time.isoformat()})
