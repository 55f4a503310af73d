"""Parse potentially corrupt file logs and derive the outcome of each delivery attempt (message)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    from_json,
    get,
    isnotnull,
    lit,
    md5,
    schema_of_variant,
    when,
)

from doseline.deliveries.file_log import ARCHIVED, FAILED, STARTED
from doseline.functions.evaluation import evaluate_once
from doseline.functions.parsing import parse_iso_timestamp
from doseline.functions.text import all_of, first_matching_label, matches
from doseline.scratch import store

_REQUIRED_KEYS = ("timestamp", "event", "message_id", "filename")
_KEYS = (*_REQUIRED_KEYS, "error")
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_log(lines: DataFrame) -> DataFrame:
    """Parse each ``log_line`` into columns and add ``is_entry``, which flags a single complete JSON object with a
    known event, a valid timestamp, a message ID and a file name. Also supports streaming DataFrames.
    """
    # Spark ignores text after a JSON object and coerces numbers to strings. Parse values as variants to detect numbers.
    # To detect trailing text, wrap the line in an array and check that the parser reaches a sentinel (the line's hash).
    schema = f"array<struct<{', '.join(f'{key}: variant' for key in _KEYS)}>>"
    sentinel = md5("log_line")
    json_array = concat(
        lit("["), "log_line", lit(', {"event": "'), sentinel, lit('"}]')
    )
    objects = from_json(
        when(matches("log_line", r"(?s)\s*\{.*\}\s*"), json_array), schema, _STRICT_JSON
    )
    is_complete = get("objects", 1)["event"].cast("string") == sentinel
    parsed = lines.withColumn("objects", evaluate_once(objects)).withColumn(
        "objects", when(is_complete, col("objects"))
    )

    def get_string(key: str) -> Column:
        value = get("objects", 0)[key]
        return when(schema_of_variant(value) == "STRING", value.cast("string"))

    fields = {key: get_string(key) for key in _KEYS} | {
        "timestamp": parse_iso_timestamp(get_string("timestamp"))
    }
    is_entry = all_of(map(isnotnull, _REQUIRED_KEYS)) & col("event").isin(
        STARTED, ARCHIVED, FAILED
    )
    return parsed.withColumns(fields).withColumn("is_entry", is_entry).drop("objects")


def get_valid_log_entries(lines: DataFrame) -> DataFrame:
    return parse_log(lines).filter("is_entry").select(*_KEYS)


def quarantine_malformed_log_lines(lines: DataFrame, location: str) -> DataFrame:
    """Write malformed log lines unchanged to a new table at ``location``."""
    return store(
        parse_log(lines).filter("NOT is_entry").select(*lines.columns), location
    )


def progress_aggregates() -> list[Column]:
    """Build aggregates for a message's file name, start and end. ``min`` is unaffected by entry order or duplicates."""
    is_start = col("event") == STARTED
    return [
        F.min("filename").alias("filename"),
        F.min(when(is_start, col("timestamp"))).alias("started_at"),
        F.min(when(~is_start, col("timestamp"))).alias("ended_at"),
    ]


def outcomes(entries: DataFrame) -> DataFrame:
    """Return one row per message with its start time, end time and outcome: ``archived``, ``failed`` or ``pending``."""
    is_failure = col("event") == FAILED
    outcome_rules = [
        ("archived", bool_or(col("event") == ARCHIVED)),
        ("failed", bool_or(is_failure)),
    ]
    return entries.groupBy("message_id").agg(
        *progress_aggregates(),
        first_matching_label(outcome_rules, "pending").alias("outcome"),
        F.min(when(is_failure, col("error"))).alias("error_text"),
    )


def reconcile(message_outcomes: DataFrame, raw: DataFrame) -> DataFrame:
    """Reconcile logged outcomes with the raw table by file name and report each file's first mismatch."""
    log_stats = message_outcomes.groupBy(col("filename").alias("file_name")).agg(
        count("*").alias("messages"),
        count_if(col("outcome") == "archived").alias("archived_messages"),
    )
    # Raw rows with the same lineage are duplicates, so there is no need to scan the 34 data columns.
    load_stats = raw.groupBy("_source_file", "_loaded_at").agg(
        count("*").alias("rows"), count_distinct("_load_seq").alias("lines")
    )
    raw_stats = load_stats.groupBy(col("_source_file").alias("file_name")).agg(
        count("*").alias("loads"),
        F.sum("rows").alias("row_count"),
        F.sum(col("rows") - col("lines")).alias("replayed_rows"),
    )
    rules = [
        ("not_logged", col("messages") == 0),
        ("not_archived", col("archived_messages") == 0),
        ("no_rows", col("loads") == 0),
        (
            "loaded_again",
            (col("loads") > col("archived_messages")) | (col("replayed_rows") > 0),
        ),
    ]
    return (
        log_stats.join(raw_stats, "file_name", "full")
        .fillna(0)
        .withColumn("finding", first_matching_label(rules, "ok"))
    )
