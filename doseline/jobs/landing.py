"""Landing job that archives incoming feed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from doseline.deliveries.file_log import FileLog, build_end_entries, build_start_entries
from doseline.functions.times import utc_now
from doseline.scratch import checkpoint
from doseline.sources.folders import list_feed_files, try_to_move, with_checksum
from doseline.sources.storage import FAULT, Folder


def land_files(
    spark: SparkSession, inbox: str, archive: str, file_log: FileLog
) -> DataFrame:
    """Move feed files from the inbox to the archive, overwriting files with the same name, and log each move.

    Files with unreadable content are still moved; ingestion reports them. Files that are missing or cannot be opened
    or moved are logged as errors and left for the next run. Returns the moved files' original listing, with checksums.
    """
    files = checkpoint(with_checksum(list_feed_files(spark, inbox), tolerant=True))
    file_log.append(build_start_entries(files, utc_now()))
    move_results = try_to_move(files, lit(Folder(archive).create().location))
    file_log.append(
        build_end_entries(
            move_results.withColumnRenamed(FAULT, "error_message"), utc_now()
        )
    )
    return move_results.filter(isnull(FAULT)).drop(FAULT)
