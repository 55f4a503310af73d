"""A data lake of Parquet tables under one location, registered in the Spark catalog as ``schema.table``."""

import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import date, datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from doseline.functions.text import sql_literal
from doseline.functions.times import time_literal
from doseline.lake.tables import RAW, SCHEMAS, TABLES, PartitionSpec
from doseline.scratch import scratch_location
from doseline.session import max_split_bytes, read_in_small_splits
from doseline.sources.storage import Folder


class UnknownTable(KeyError):
    """Raised when a table does not exist in the lake."""


class LakeObject(NamedTuple):
    schema_name: str
    table_name: str
    table_type: str


class Lake(Mapping[str, DataFrame]):
    """The lake at ``location``, exposed as a mapping from table names to DataFrames of their current contents.

    Declared tables can be looked up by unqualified name, and any table or view by ``schema.table``. ``prefix`` is
    prepended to schema names so that several lakes can share a catalog. ``raw_location`` registers an existing
    external raw table without copying it.

    The raw table is partitioned by load date and the fact table by vaccination month, which lets ``between`` prune
    partitions. A table at ``raw_location``, or one already stored unpartitioned, keeps its existing layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        prefix: str = "",
        raw_location: str | None = None,
    ):
        if not re.fullmatch("[a-z0-9_]*", prefix):
            raise ValueError(
                f"A schema prefix may only have lower-case letters, digits and underscores: {prefix!r}"
            )
        self.spark = spark
        self.folder = Folder(location)
        self.prefix = prefix
        self.raw_location = raw_location

    @classmethod
    def scratch(cls, spark: SparkSession, raw_location: str | None = None) -> "Lake":
        """Return a new lake in the shared scratch directory for trial runs. Call ``bootstrap`` before using it."""
        return cls(
            spark,
            scratch_location(spark, "lake"),
            f"run_{uuid.uuid4().hex[:12]}_",
            raw_location,
        )

    def bootstrap(self) -> "Lake":
        """Create any missing schemas and tables, leaving existing ones unchanged.

        With a non-persistent catalog, this also registers previously stored data in a new session.
        """
        for schema in SCHEMAS:
            location = (self.folder / schema).location
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.prefix}{schema} LOCATION {sql_literal(location)}"
            )
        if conflicts := set(SCHEMAS) - set(self.schemas()):
            raise ValueError(
                f"The schemas {sorted(conflicts)} belong to another lake; give this one its own prefix"
            )
        for name in TABLES:
            if name not in self:
                self._create(name)
        return self

    def qualified(self, name: str) -> str:
        """Return the quoted, schema-qualified table name for use in SQL."""
        schema, table = (
            (TABLES[name].schema, name) if name in TABLES else name.split(".", 1)
        )
        return f"{_quote_identifier(self.prefix + schema)}.{_quote_identifier(table)}"

    def append(self, name: str, df: DataFrame) -> None:
        self._as_stored(name, df).write.insertInto(self.qualified(name))

    def replace(self, name: str, df: DataFrame) -> None:
        self._as_stored(name, df).write.insertInto(self.qualified(name), overwrite=True)

    def between(self, name: str, start: datetime, end: datetime) -> DataFrame:
        """Filter raw rows by load time, or facts by vaccination time, from ``start`` to ``end`` inclusive."""
        df = self._stored(name)
        bounds = (time_literal(start), time_literal(end))
        if partition_spec := self.filing(name):
            df = df.filter(
                col(partition_spec.name).between(*map(partition_spec.period, bounds))
            ).drop(partition_spec.name)
        return df.filter(col(TABLES[name].filing.time).between(*bounds))

    def latest_period(self, name: str) -> DataFrame:
        """Read the latest partition listed in the catalog, or the whole table if it is unpartitioned."""
        if not (spec := self.filing(name)):
            return self[name]
        partitions = [
            path
            for (path,) in self.spark.sql(
                f"SHOW PARTITIONS {self.qualified(name)}"
            ).collect()
        ]
        latest_date = max(
            re.findall("[0-9]{4}-[0-9]{2}-[0-9]{2}", " ".join(partitions)), default=None
        )
        return (
            self._stored(name)
            .filter(col(spec.name) == lit(latest_date).cast("date"))
            .drop(spec.name)
        )

    def replace_period(self, name: str, partition_date: date, df: DataFrame) -> None:
        """Overwrite a single partition with ``df``, which must not read from the target table."""
        partition_clause = f"PARTITION ({TABLES[name].filing.name} = DATE '{partition_date.isoformat()}')"
        df = df.selectExpr(*TABLES[name].columns)
        self.spark.sql(
            f"INSERT OVERWRITE {self.qualified(name)} {partition_clause} SELECT * FROM {{rows}}",
            rows=df,
        )
        if df.isEmpty():
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS {partition_clause}"
            )

    def recover(self, name: str) -> None:
        """Make the completed output of an interrupted write visible now, before the next write does so silently."""
        self.append(name, self[name].limit(0))
        if self.filing(name):
            self.spark.catalog.recoverPartitions(self.qualified(name))

    def filing(self, name: str) -> PartitionSpec | None:
        """Return the declared partition spec if the stored table uses it, otherwise None."""
        spec = TABLES[name].filing if name in TABLES else None
        return (
            spec
            if spec and spec.name in self.spark.table(self.qualified(name)).columns
            else None
        )

    def schemas(self) -> list[str]:
        """List the catalog schemas located directly under this lake's location, with the prefix removed."""
        schema_names = []
        for (database,) in self.spark.sql(
            f"SHOW SCHEMAS LIKE '{self.prefix}*'"
        ).collect():
            details = dict(
                self.spark.sql(
                    f"DESCRIBE SCHEMA {_quote_identifier(database)}"
                ).collect()
            )
            if self.folder.is_parent_of(unquote(details["Location"])):
                schema_names.append(database.removeprefix(self.prefix))
        return sorted(schema_names)

    def objects(self) -> list[LakeObject]:
        """List all tables and views in this lake's schemas, including undeclared ones, sorted by name."""
        lake_objects = []
        for schema in self.schemas():
            database = _quote_identifier(self.prefix + schema)
            views = {
                view.viewName
                for view in self.spark.sql(f"SHOW VIEWS IN {database}").collect()
                if view.namespace
            }
            for table in self.spark.sql(f"SHOW TABLES IN {database}").collect():
                if not table.isTemporary:
                    table_type = "VIEW" if table.tableName in views else "BASE TABLE"
                    lake_objects.append(LakeObject(schema, table.tableName, table_type))
        return sorted(lake_objects)

    def __getitem__(self, name: str) -> DataFrame:
        return self._stored(name).drop(
            *[table.filing.name for table in TABLES.values() if table.filing]
        )

    def __contains__(self, name: object) -> bool:
        if name in TABLES:
            return self.spark.catalog.tableExists(self.qualified(name))
        return any(name == f"{schema}.{table}" for schema, table, _ in self.objects())

    def __iter__(self) -> Iterator[str]:
        return (name for name in TABLES if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def _stored(self, name: str) -> DataFrame:
        if name not in self:
            raise UnknownTable(name)

        def refresh_and_read(read_session: SparkSession) -> DataFrame:
            # Streams and other applications write through separate sessions, so cached metadata may be stale.
            for session in (self.spark, read_session):
                session.catalog.refreshTable(self.qualified(name))
            return read_session.table(self.qualified(name))

        return (
            read_in_small_splits(self.spark, refresh_and_read)
            if name in TABLES
            else refresh_and_read(self.spark)
        )

    def _as_stored(self, name: str, df: DataFrame) -> DataFrame:
        df = df.selectExpr(*TABLES[name].columns)
        spec = self.filing(name)
        return df.withColumn(spec.name, spec.period(col(spec.time))) if spec else df

    def _create(self, name: str) -> None:
        table = TABLES[name]
        external = name == RAW and self.raw_location
        folder = (
            Folder(self.raw_location)
            if external
            else (self.folder / table.schema / name).create()
        )
        partitioned = (
            table.filing
            and not external
            and not any(path.endswith(".parquet") for path, *_ in folder.files())
        )
        partition_by = (
            f"PARTITIONED BY ({table.filing.name} date)" if partitioned else ""
        )
        # Row groups are not splittable, so one larger than a split would be read and sorted by a single task.
        block_size = f"'parquet.block.size' '{max_split_bytes(self.spark)}'"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({table.column_definitions()}) "
            f"USING parquet {partition_by} OPTIONS (partitionOverwriteMode 'static', compression 'zstd', {block_size}) "
            f"LOCATION {sql_literal(folder.location)}"
        )
        if partitioned:
            self.spark.catalog.recoverPartitions(self.qualified(name))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
