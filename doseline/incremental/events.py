"""Persistent table of deduplicated events, updated by merging new loads."""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, struct

from doseline.functions.text import sql_literal
from doseline.functions.times import day_of
from doseline.incremental.keyed import KeyedTable
from doseline.layout import LINEAGE, TYPED_NAMES
from doseline.plans.refine import (
    PRECEDENCE_COLUMNS,
    build_current_events,
    precedence_order,
)
from doseline.scratch import materialize, passing_scratch
from doseline.session import shuffles_sized_for

_DAY = "_day"


class EventStore:
    """Stores the highest-precedence record per event. Use ``columns`` to store only the fields a consumer needs.

    Stored records include their precedence columns, so a merge never rereads old raw rows. Corrections touch almost
    every day, so instead of being partitioned by day, events are stored in a ``KeyedTable`` by id and sorted by day.
    """

    def __init__(
        self, spark: SparkSession, location: str, columns: Sequence[str] = TYPED_NAMES
    ):
        self.spark = spark
        self._table = KeyedTable(spark, location, "unique_id", order=_DAY)
        self._columns = [
            name
            for name in (*LINEAGE, *TYPED_NAMES)
            if name in (*PRECEDENCE_COLUMNS, *columns)
        ]

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the events, optionally filtered to ``days`` (ISO date strings)."""
        events = self._table.read()
        if days is not None:
            events = events.filter(
                f"{_DAY} IN ({', '.join(f'DATE {sql_literal(day)}' for day in days) or 'NULL'})"
            )
        return events.selectExpr(*self._columns)

    def revisions(self) -> dict[str, str]:
        """Return a revision token per day modified since the initial load. It changes whenever that day's events do."""
        return self._table.note()

    @passing_scratch()
    def merge(self, raw: DataFrame) -> None:
        """Parse and validate raw records, then upsert those that are new or supersede their event's stored record.

        Merging is idempotent and independent of load order and of how records are batched, so an interrupted merge
        can safely be retried.
        """
        incoming = (
            build_current_events(raw)
            .selectExpr(*self._columns)
            .withColumn(_DAY, day_of("vaccination_datetime"))
        )
        if not self._table.exists():
            with shuffles_sized_for(raw) as record_count:
                self._table.create(incoming, record_count, note={})
            return
        incoming = materialize(incoming)
        updates = materialize(
            _get_superseding_records(incoming, self._table.rows_for(incoming))
        )
        if changed_days := _collect_distinct_days(
            updates, explode(array(_DAY, "old_day"))
        ):
            self._table.upsert(
                updates.drop("old_day"),
                self.revisions() | dict.fromkeys(changed_days, uuid.uuid4().hex),
            )

    def fold(self) -> None:
        """Compact recent updates into the base table. The events are unchanged, but reads no longer need a join."""
        self._table.fold()


def _collect_distinct_days(events: DataFrame, day_col: Column) -> set[str]:
    """Collect the distinct days as ISO strings. The result size is bounded by the date range, not the event count."""
    return {
        day.isoformat()
        for (day,) in events.select(day_col).dropna().distinct().collect()
    }


def _get_superseding_records(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming records that outrank all stored records of their event, with its previous day as ``old_day``."""
    precedence = struct(*precedence_order())
    max_precedence = existing.groupBy("unique_id").agg(F.max(precedence).alias("best"))
    updates = incoming.join(max_precedence, "unique_id", "left").filter(
        isnull("best") | (precedence > col("best"))
    )
    return updates.withColumn("old_day", day_of("best.vaccination_datetime")).drop(
        "best"
    )
