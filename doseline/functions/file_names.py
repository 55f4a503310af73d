"""Helpers for the feed file naming convention: ``{type}_Vaccinations_v5_{sender}_{yyyyMMddTHHmmss}00.csv``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    endswith,
    get,
    left,
    length,
    lit,
    octet_length,
    split,
    substring_index,
)

from doseline.functions.times import compact_text

FEED_SUFFIX = ".csv"
DEFAULT_SENDER = "ABC123"
MAX_NAME_BYTES = 255


def is_feed_file(file_name: Column | str = "file_name") -> Column:
    """Check for a lowercase ``.csv`` extension. In-progress uploads and control files use other extensions."""
    return endswith(file_name, lit(FEED_SUFFIX))


def is_valid_file_name(file_name: Column) -> Column:
    """Check that the name contains no slash or NUL character and fits within ``MAX_NAME_BYTES``."""
    return ~file_name.rlike(r"[/\x00]") & (octet_length(file_name) <= MAX_NAME_BYTES)


def strip_suffix(file_name: Column | str = "file_name") -> Column:
    return left(file_name, length(file_name) - len(FEED_SUFFIX))


def extract_vaccine_type(file_name: Column | str = "_source_file") -> Column:
    """Extract the text before the first underscore. Types share procedure codes, so only the file name identifies one."""
    return substring_index(file_name, "_", 1)


def sender_of(file_name: Column | str = "_source_file") -> Column:
    """Extract the sender (the fourth underscore-delimited field), or null if the name has fewer fields."""
    return get(split(file_name, "_"), 3)


def feed_file_name(vaccine_type: Column, sender: Column, created_at: Column) -> Column:
    timestamp_suffix = concat(compact_text(created_at), lit(f"00{FEED_SUFFIX}"))
    return concat_ws(
        "_", vaccine_type, lit("Vaccinations_v5"), sender, timestamp_suffix
    )
