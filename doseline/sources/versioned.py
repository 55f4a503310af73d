"""Versioned Parquet tables that can be safely read and rewritten by the same job.

Plain Parquet cannot be overwritten while it is being read, and an interrupted overwrite loses data. Each update
therefore writes new folders and then commits a small manifest listing the folders that make up the table. Readers see
the previous version until the commit, and a failed update can simply be retried. Concurrent writers are not supported.

A writer deletes the folders it created once none of its retained versions references them, which bounds the storage
used by a long-running job. Folders from earlier runs are not cleaned up. Never expire them by age, because old folders
can hold live partitions; only folders under ``data`` that the latest version does not reference are safe to delete.
"""

import json
import uuid
from collections import deque
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from doseline.functions.text import sql_literal
from doseline.session import limit_listing_parallelism, session_setting
from doseline.sources.storage import Folder, ManagedFolder

_WHOLE_TABLE = "all"


@dataclass(frozen=True)
class Version:
    """The manifest of one committed table version.

    ``folders`` maps each ISO date to its partition folder. ``note`` holds writer-defined metadata that is committed
    together with the data. ``buckets`` holds the bucket column and bucket count if the table is bucketed.
    """

    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)
    note: dict = field(default_factory=dict)
    buckets: tuple[str, int] | None = None


class VersionedTable:
    """A table at ``location`` that is overwritten either in full or by daily partition. Do not mix the two modes."""

    def __init__(self, spark: SparkSession, location: str, versions_kept: int = 8):
        self.spark = spark
        self._root = Folder(location)
        self._versions = self._root / "versions"
        self._own_folders: list[ManagedFolder] = []
        self._needed_names: deque[set[str]] = deque(maxlen=versions_kept)

    def version(self) -> Version:
        """Return the latest version, or version 0 if nothing has been committed."""
        latest = max(
            (
                path
                for path, *_ in self._versions.files(recursive=True)
                if path.endswith(".json")
            ),
            default="",
        )
        folder, _, name = latest.rpartition("/")
        return (
            Version(**json.loads((self._versions / folder).read_text(name)))
            if latest
            else Version()
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the latest version, optionally pruned to ``days``.

        The snapshot remains valid for as long as that version is retained.
        """
        version = self.version()
        if version.number == 0:
            raise FileNotFoundError(
                f"No table has been published at {self._root.location}"
            )
        schema = StructType.fromJson(version.schema)
        relative_paths = [
            path for day, path in version.folders.items() if days is None or day in days
        ]
        full_paths = [f"{self._root.location}/{path}" for path in relative_paths]
        if not version.buckets:
            with limit_listing_parallelism(self.spark):
                return self.spark.read.schema(schema).parquet(*full_paths)
        with _temporary_table_name(self.spark) as table_name:
            storage_clause = "USING parquet CLUSTERED BY ({}) INTO {} BUCKETS".format(
                *version.buckets
            )
            columns = schema.toNullable().toDDL()
            self.spark.sql(
                f"CREATE TABLE {table_name} ({columns}) {storage_clause} LOCATION {sql_literal(*full_paths)}"
            )
            return self.spark.table(table_name)

    def replace(self, df: DataFrame, note: dict | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        folder = self._new_folder("data")
        df.write.parquet((self._root / folder).location)
        self._publish(df, {_WHOLE_TABLE: folder}, note)

    def replace_bucketed(
        self,
        df: DataFrame,
        key: str,
        num_buckets: int,
        sort_by: str,
        note: dict | None = None,
    ) -> None:
        """Overwrite the entire table with ``df``, writing one sorted file per hash bucket of ``key``. Joins on that
        key then avoid shuffling the table."""
        folder = self._new_folder("data")
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(sort_by)
        )
        with _temporary_table_name(self.spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=(self._root / folder).location
            )
        self._publish(df, {_WHOLE_TABLE: folder}, note, (key, num_buckets))

    def replace_days(
        self,
        df: DataFrame,
        day_col: Column,
        days: Collection[str],
        note: dict | None = None,
    ) -> None:
        """Replace the partitions for ``days`` with ``df``, partitioned by ``day_col``.

        Other partitions are neither read nor written. Rebalancing produces one file per small partition and splits
        partitions that are too large for one task.
        """
        folder = self._new_folder("data")
        rebalanced_df = df.withColumn("_day", day_col).hint("rebalance", col("_day"))
        # Many small partitions hold little data but produce many files, so stop AQE from coalescing them into one task.
        with session_setting(
            df.sparkSession,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize",
            "1",
        ):
            rebalanced_df.write.partitionBy("_day").parquet(
                (self._root / folder).location
            )
        subfolders = {
            path.partition("/")[0]
            for path, *_ in (self._root / folder).files(recursive=True)
        }
        written = {
            name.removeprefix("_day="): f"{folder}/{name}"
            for name in subfolders
            if name.startswith("_day=")
        }
        retained = {
            name: path
            for name, path in self.version().folders.items()
            if name not in days
        }
        if overlap := retained.keys() & written.keys():
            raise ValueError(
                f"Rows fall on stored days that are not being replaced: {sorted(overlap)}"
            )
        self._publish(df, retained | written, note)

    def _new_folder(self, parent: str) -> str:
        self._own_folders.append(
            ManagedFolder(self._root / parent, f"{self.version().number + 1:010d}")
        )
        return f"{parent}/{self._own_folders[-1].name}"

    def _publish(
        self,
        df: DataFrame,
        folders: dict[str, str],
        note: dict | None,
        bucket_spec: tuple[str, int] | None = None,
    ) -> None:
        version = Version(
            self.version().number + 1,
            df.schema.jsonValue(),
            folders,
            note or {},
            bucket_spec,
        )
        manifest_folder = self._new_folder("versions")
        (self._root / manifest_folder).write_text(
            "version.json", json.dumps(asdict(version), sort_keys=True)
        )

        self._needed_names.append(
            {path.split("/")[1] for path in (manifest_folder, *folders.values())}
        )
        referenced_names = set().union(*self._needed_names)
        for folder in self._own_folders:
            if folder.name not in referenced_names:
                folder.remove()
        self._own_folders = [
            folder for folder in self._own_folders if folder.name in referenced_names
        ]


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through its catalog. Dropping an external table does not delete its files.
    """
    table_name = f"default.bucketed_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
