"""Queries that run the feed reader and writer against a dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, size

from doseline.functions.file_names import DEFAULT_SENDER, extract_vaccine_type
from doseline.scratch import scratch_location
from doseline.sources import feed_reader, feed_writer
from doseline.sources.dataset import feed_files, read_raw, read_table
from doseline.sources.folders import ARCHIVE


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed field values of every record line in the archive folder."""
    lines = feed_reader.read_lines(feed_files(spark, data_dir, ARCHIVE))
    return lines.select(
        "file_name", "line_no", size("header").alias("header_count"), "field_values"
    )


def feed_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived records as raw table rows, using each file's ``received_at`` as the load time."""
    return feed_reader.read_records(
        feed_files(spark, data_dir, ARCHIVE), loaded_at=col("received_at")
    )


def feed_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived records, mapped to the 34 fields using each file's header."""
    return feed_lineage(spark, data_dir).drop("_loaded_at")


def feed_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw records as feed files, and return the count of each distinct record line."""
    location = scratch_location(spark, "feed")
    feed_writer.write_feed(read_raw(spark, data_dir), location)
    return feed_writer.count_written_lines(spark, location)


def feed_export_by_type(
    spark: SparkSession,
    data_dir: str,
    sender: str = DEFAULT_SENDER,
    exported_at: datetime = datetime(2024, 9, 1),
) -> DataFrame:
    """Export one feed per vaccine type, read each back, and return its record and distinct event ID counts."""
    location = scratch_location(spark, "export")
    vaccine_types = read_table(spark, data_dir, "vaccine_types")
    feeds = feed_writer.export_by_type(
        read_raw(spark, data_dir), vaccine_types, location, sender, exported_at
    )
    exported = feed_reader.read_well_formed(spark, location)
    counts = exported.groupBy(
        extract_vaccine_type("file_name").alias("vaccine_type")
    ).agg(
        count("*").alias("record_count"),
        count_distinct("unique_id").alias("distinct_ids"),
    )
    return feeds.withColumnRenamed("file_name", "feed_name").join(
        counts, "vaccine_type"
    )
