"""Spark session creation and utilities."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, monotonically_increasing_id, spark_partition_id
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

MAX_SPLIT_BYTES_SETTING = "spark.doseline.maxSplitBytes"
DEFAULT_MAX_SPLIT_BYTES = 16 * 2**20

PARTITION_RECORDS_SETTING = "spark.doseline.partitionRecords"
DEFAULT_PARTITION_RECORDS = 250_000

_MAX_FILES_PER_SPLIT = 32
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_ADVISORY_PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MAX_ADVISORY_PARTITION_BYTES = 8 * 2**20

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("doseline").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently.

    Dynamic allocation adds executors only when tasks are pending, so the current core count is an underestimate.
    """
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return max(cores, shuffle_partitions(spark))
    return cores


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def distribute_work(df: DataFrame, size_column: str | None = None) -> DataFrame:
    """Repartition small rows that represent expensive work, such as files, so they do not all run in one task.

    With ``size_column``, rows are assigned round-robin in descending size order to balance the load across tasks.
    """
    num_partitions = parallelism(df.sparkSession)
    if size_column is None:
        return df.repartition(num_partitions)
    partition_id = (
        monotonically_increasing_id() % 2**33 + spark_partition_id()
    ) % num_partitions
    assigned = df.sortWithinPartitions(desc(size_column), *df.columns).withColumn(
        "_turn", partition_id.cast("int")
    )
    return assigned.repartitionById(num_partitions, "_turn").drop("_turn")


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item concurrently, so that one Spark job's stragglers do not leave the cluster idle.

    Results are returned in input order. If a job fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a report, without requiring Python on executors."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: pa.array([row[index] for row in rows])
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a session config value, unless it is already explicitly set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def shuffles_sized_for(df: DataFrame) -> Iterator[int]:
    """Give the shuffles that run in this block one partition per ``spark.doseline.partitionRecords`` of ``records``.

    With a fixed number of partitions, what one task receives and sorts grows with the table. There are never fewer than
    the session asks for. Adaptive execution, which this needs, merges those that turn out small, but only up to 8 MB
    unless the session has chosen a size: it counts compressed bytes, and grouping its usual 64 MB can take a gigabyte.

    ``records`` is counted, which is cheap for a stored table, and the block is given that count.
    """
    spark, row_count = df.sparkSession, df.count()
    num_partitions = math.ceil(
        row_count
        / int(spark.conf.get(PARTITION_RECORDS_SETTING, str(DEFAULT_PARTITION_RECORDS)))
    )
    has_enough_partitions = num_partitions <= shuffle_partitions(spark)
    with (
        (
            nullcontext()
            if has_enough_partitions
            else session_setting(
                spark, _INITIAL_PARTITIONS_SETTING, str(num_partitions)
            )
        ),
        session_setting(
            spark, _ADVISORY_PARTITION_BYTES_SETTING, str(_MAX_ADVISORY_PARTITION_BYTES)
        ),
    ):
        yield row_count


def max_split_bytes(spark: SparkSession) -> int:
    return _parse_byte_size(
        spark.conf.get(MAX_SPLIT_BYTES_SETTING, str(DEFAULT_MAX_SPLIT_BYTES))
    )


def read_in_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """The table that ``read`` opens, with at most ``spark.doseline.maxSplitBytes`` of its files to a task.

    Records take some twenty times as much room in memory as in Parquet, so a task that sorts or groups a split of
    Spark's usual 128 MB needs gigabytes. A scan is split by the settings of the session that opened it, so a second
    session opens this one. The result belongs to ``spark``, whose settings stay as they are.
    """
    split_bytes = min(
        max_split_bytes(spark),
        _parse_byte_size(spark.conf.get("spark.sql.files.maxPartitionBytes")),
    )
    settings = spark.conf.getAll | {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": str(split_bytes // _MAX_FILES_PER_SPLIT),
    }
    df = read_fn(_session_with(spark, frozenset(settings.items())))
    return spark.createDataFrame([], df.schema).limit(0).union(df)


@lru_cache(maxsize=8)
def _session_with(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.difference(session.conf.getAll.items()):
        session.conf.set(key, value)
    # PySpark binds ``RDD.toDF`` to the most recently created session object, so rebind it to the default session.
    SparkSession(spark.sparkContext)
    return session


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``128m``, into bytes."""
    number, unit = re.fullmatch("([0-9]+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing parallelism in this context, so that scans of many paths do not launch one task per path."""
    return session_setting(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(parallelism(spark)),
    )
