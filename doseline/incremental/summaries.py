"""Daily summaries maintained incrementally from an event store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from doseline.incremental.events import EventStore
from doseline.sources.versioned import VersionedTable


class DailySummary:
    """Materialized result of applying ``aggregate_fn`` to ``events``. The function must group by ``vaccination_date``.

    Distinct counts are not additive, so each changed day is recomputed in full.
    """

    def __init__(
        self,
        events: EventStore,
        location: str,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ):
        self.events = events
        self.table = VersionedTable(events.spark, location)
        self._summarise = aggregate_fn

    def read(self) -> DataFrame:
        return self.table.read()

    def apply(self, raw: DataFrame) -> set[str]:
        """Merge a load into the event store, refresh the summary and return the rewritten days."""
        self.events.merge(raw)
        return self.refresh()

    def refresh(self) -> set[str]:
        """Recompute the days whose events changed since the last refresh, and return those days.

        The summary tracks the last processed revision of each day, so it catches up after any number of merges or
        after an interruption between a merge and its refresh.
        """
        latest = self.events.revisions()
        processed = self.table.version().note
        if not self.table.exists():
            self.table.replace_days(
                self._summarise(self.events.read()), col("vaccination_date"), (), latest
            )
            return set(self.table.version().folders)
        stale = {day for day in latest if latest[day] != processed.get(day)}
        if stale:
            self.table.replace_days(
                self._summarise(self.events.read(stale)),
                col("vaccination_date"),
                stale,
                latest,
            )
        return stale
