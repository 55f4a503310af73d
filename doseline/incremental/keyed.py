"""Merge-on-read table with one row per key, supporting small upserts without a full rewrite or shuffle."""

import math

from pyspark.sql import DataFrame, SparkSession

from doseline.operators.stacking import union_by_name
from doseline.session import parallelism
from doseline.sources.versioned import VersionedTable

# A single task receives and sorts each bucket, using about 1 KB of memory per event.
_FEWEST_BUCKET_ROWS = 10_000
_MOST_BUCKET_ROWS = 250_000


class KeyedTable:
    """Stores rows in a base table (``settled``) and a small delta (``recent``) of inserts and updates.

    The base is bucketed by ``key``, so a join shuffles only the other side. Each bucket is sorted by ``order``, so a
    filter on that column skips most of the data. Upserts write only the delta, which is compacted into the base once
    the cumulative number of rows written reaches the base row count.
    """

    def __init__(self, spark: SparkSession, location: str, key: str, order: str):
        self._spark = spark
        self._key = key
        self._order = order
        self._settled = VersionedTable(spark, f"{location}/settled", versions_kept=2)
        self._recent = VersionedTable(spark, f"{location}/recent")

    def exists(self) -> bool:
        return self._settled.exists()

    def note(self) -> dict:
        """Return the metadata stored with the latest write."""
        return (
            (self._recent if self._has_recent() else self._settled)
            .version()
            .note.get("note", {})
        )

    def read(self) -> DataFrame:
        base = self._settled.read()
        if not self._has_recent():
            return base
        delta = self._recent.read()
        # Each bucket has fewer delta keys than base rows, so they fit in a hash table and the join avoids a sort.
        unchanged = base.join(
            delta.select(self._key).hint("shuffle_hash"), self._key, "left_anti"
        )
        return delta.unionByName(unchanged)

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, including base rows that the delta supersedes."""
        tables = (
            [self._settled, self._recent] if self._has_recent() else [self._settled]
        )
        return union_by_name(
            [
                table.read().join(keys.select(self._key), self._key, "left_semi")
                for table in tables
            ]
        )

    def create(self, df: DataFrame, about_rows: int, note: dict) -> None:
        """Overwrite the table with ``df``. The estimated row count ``about_rows`` determines the number of buckets."""
        parallel_buckets = min(
            parallelism(self._spark), math.ceil(about_rows / _FEWEST_BUCKET_ROWS)
        )
        num_buckets = max(
            1, parallel_buckets, math.ceil(about_rows / _MOST_BUCKET_ROWS)
        )
        metadata = {
            "note": note,
            "folded": self._recent.version().number,
            "rows": about_rows,
        }
        self._settled.replace_bucketed(
            df, self._key, num_buckets, self._order, metadata
        )

    def upsert(self, df: DataFrame, note: dict) -> None:
        """Atomically upsert ``df``, which must be materialized and have unique keys."""
        if not self.exists():
            self.create(df, df.count(), note)
            return
        rows_written = 0
        df = df.select(
            *[field["name"] for field in self._settled.version().schema["fields"]]
        )
        if self._has_recent():
            rows_written = self._recent.version().note["written"]
            df = df.unionByName(self._recent.read().join(df, self._key, "left_anti"))
        rows_written += df.count()
        self._recent.replace(df, {"note": note, "written": rows_written})
        if rows_written >= self._settled.version().note["rows"]:
            self.fold()

    def fold(self) -> None:
        """Compact the delta into the base table. The data is unchanged, but reads no longer need a join."""
        if self._has_recent():
            self.create(
                self.read(),
                self._settled.read().count() + self._recent.read().count(),
                self.note(),
            )

    def _has_recent(self) -> bool:
        return self._recent.version().number > self._settled.version().note.get(
            "folded", 0
        )
