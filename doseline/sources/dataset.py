"""Access to a dataset: a folder of Parquet tables that holds everything a site has received.

* ``raw_vaccinations``: the feed lines loaded so far, with their lineage.
* ``inbox_files``, ``archive_files``: the two landing folders, as bundles (see ``doseline.sources.bundles``).
* ``mailbox_log``: the lines of the daily file logs.
* ``feed_requests``: requests for synthetic feeds.
* ``vaccine_types``, ``value_pools``: code lists, and values for synthetic records.
"""

from pyspark.sql import DataFrame, SparkSession

from doseline.scratch import scratch_location
from doseline.session import read_in_small_splits, run_concurrently
from doseline.sources.bundles import restore_folder
from doseline.sources.folders import ARCHIVE, INBOX, list_feed_files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def raw_location(data_dir: str) -> str:
    return f"{data_dir}/raw_vaccinations.parquet"


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_in_small_splits(
        spark, lambda session: session.read.parquet(raw_location(data_dir))
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that picks up new files as they are added."""
    # A streaming source path must be a directory or a glob. The braces turn a single-file table's path into a glob.
    return spark.readStream.schema(read_table(spark, data_dir, name).schema).parquet(
        f"{data_dir}/{{{name}}}.parquet"
    )


def read_bundle(spark: SparkSession, data_dir: str, zone: str) -> DataFrame:
    return read_table(spark, data_dir, f"{zone}_files")


def create_working_copy(spark: SparkSession, data_dir: str, zone: str) -> str:
    """Restore the ``inbox`` or ``archive`` as a scratch folder that jobs may move files in and out of."""
    location = scratch_location(spark, zone)
    restore_folder(read_bundle(spark, data_dir, zone), location)
    return location


def create_working_copies(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Create working copies of the inbox and the archive, and return their locations by zone."""
    zones = (INBOX, ARCHIVE)
    return dict(
        zip(
            zones,
            run_concurrently(
                spark, lambda zone: create_working_copy(spark, data_dir, zone), zones
            ),
        )
    )


def feed_files(spark: SparkSession, data_dir: str, zone: str) -> DataFrame:
    """Create a working copy of the ``inbox`` or ``archive`` and list its feed files."""
    return list_feed_files(spark, create_working_copy(spark, data_dir, zone))
