"""Marts that are updated incrementally from streaming records.

State is kept in the events table rather than Spark's state store, so it scales like any other table. Merges are
idempotent, so replaying a micro-batch is safe.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from doseline.incremental.events import EventStore
from doseline.incremental.summaries import DailySummary
from doseline.plans.marts import dose_measures
from doseline.plans.refine import with_date
from doseline.sources.feed_reader import FetchedFiles
from doseline.sources.folders import try_to_move
from doseline.sources.storage import Folder
from doseline.streaming.inbox import watch_folder
from doseline.streaming.running import DEFAULT_POLL_SECONDS, start_stream


def merge_arriving_files(
    events: EventStore,
    inbox: str,
    archive: str,
    poll_seconds: float | None = DEFAULT_POLL_SECONDS,
) -> StreamingQuery:
    """Start a stream that merges files arriving in ``inbox`` into ``events`` and then moves them to ``archive``.

    Each file's receipt time is used as its load timestamp, so the result does not depend on batch boundaries. Files
    that cannot be fetched or moved are retried in the next batch.
    """
    archive_location = lit(Folder(archive).create().location)

    def merge_batch(listing_df: DataFrame) -> None:
        if not listing_df.isEmpty():
            fetched = FetchedFiles(listing_df)
            events.merge(fetched.records(loaded_at=col("received_at")))
            try_to_move(fetched.files, archive_location)

    return watch_folder(events.spark, inbox, merge_batch, poll_seconds)


def daily_site_counts(events: DataFrame) -> DataFrame:
    """Count doses and patients per site code and day."""
    return (
        with_date(events).groupBy("site_code", "vaccination_date").agg(*dose_measures())
    )


class LiveSiteCounts:
    """Maintains ``daily_site_counts`` under ``location``. A corrected event is retracted from its previous group."""

    def __init__(self, spark: SparkSession, location: str):
        event_store = EventStore(
            spark, f"{location}/events", columns=("site_code", "nhs_number")
        )
        self._summary = DailySummary(
            event_store, f"{location}/counts", daily_site_counts
        )
        self._checkpoint = f"{location}/checkpoint"

    def follow(
        self, raw_df: DataFrame, poll_seconds: float | None = DEFAULT_POLL_SECONDS
    ) -> StreamingQuery:
        """Start a stream that updates the counts after each micro-batch of raw records."""
        return start_stream(raw_df, self._summary.apply, self._checkpoint, poll_seconds)

    def read(self) -> DataFrame:
        return self._summary.read()
