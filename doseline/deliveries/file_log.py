"""Event log for delivered files, stored as JSON Lines and partitioned by UTC date."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index, when

from doseline.deliveries.inventory import manifest_columns
from doseline.lake.catalog import Lake
from doseline.sources.storage import Folder

STARTED = "move_to_processing"
ARCHIVED = "archive"
FAILED = "error"

ENTRY_SCHEMA = (
    "timestamp string, event string, message_id string, filename string, size bigint, checksum string, "
    "received_at string, error string"
)


def build_start_entries(files: DataFrame, event_time: datetime) -> DataFrame:
    """Build a processing-started log entry for each file. The file listing must include checksums."""
    return _build_entries(files, event_time, lit(STARTED), lit(None))


def build_end_entries(files: DataFrame, event_time: datetime) -> DataFrame:
    """Build a completion log entry for each file: failed if it has an ``error_message``, otherwise archived."""
    error = col("error_message") if "error_message" in files.columns else lit(None)
    return _build_entries(
        files, event_time, when(error.isNull(), ARCHIVED).otherwise(FAILED), error
    )


def _build_entries(
    files: DataFrame, event_time: datetime, event: Column, error: Column
) -> DataFrame:
    return files.select(
        lit(event_time.isoformat(timespec="microseconds")).alias("timestamp"),
        event.alias("event"),
        *manifest_columns(),
        error.cast("string").alias("error"),
    )


class FileLog:
    """Append-only file event log stored in the directory ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Folder(location).create().location

    @classmethod
    def of(cls, lake: Lake) -> "FileLog":
        """Return the lake's file log."""
        return cls(lake.spark, (lake.folder / "file_log").location)

    def append(self, entries: DataFrame) -> None:
        dated = entries.withColumn("log_date", substring_index("timestamp", "T", 1))
        dated.hint("rebalance").write.partitionBy("log_date").json(
            self.location, mode="append", ignoreNullFields=True
        )

    def entries(self) -> DataFrame:
        return self.spark.read.json(
            self.location, schema=f"{ENTRY_SCHEMA}, log_date date"
        )

    def lines(self) -> DataFrame:
        """Read the log as raw ``log_line`` text, the input format of ``doseline.deliveries.messages``."""
        return self.spark.read.text(self.location).withColumnRenamed(
            "value", "log_line"
        )

    def follow(self) -> DataFrame:
        """Return the streaming equivalent of ``lines``."""
        return self.spark.readStream.text(self.location, recursiveFileLookup=True).toDF(
            "log_line"
        )
