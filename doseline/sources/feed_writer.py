"""Write records in the feed format: UTF-8 with a header, quoted values, pipe delimiters and CRLF line endings.

Nulls are written as empty values, quotes and backslashes are escaped, and each CR or LF in a value becomes a space.
"""

import uuid
from collections.abc import Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    isnotnull,
    lit,
    md5,
    regexp_replace,
    row_number,
    sort_array,
    spark_partition_id,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from doseline.functions.evaluation import evaluate_once
from doseline.functions.file_names import (
    FEED_SUFFIX,
    feed_file_name,
    extract_vaccine_type,
    strip_suffix,
)
from doseline.functions.times import time_literal
from doseline.layout import FIELD_NAMES, HEADER_NAMES
from doseline.operators.skew import lookup_small
from doseline.scratch import store
from doseline.session import distribute_work
from doseline.sources.folders import list_files, move_files
from doseline.sources.storage import FileRow, Folder, for_each_file

DELIMITER = "|"
LINE_END = "\r\n"
HEADER_LINE = DELIMITER.join(f'"{name}"' for name in HEADER_NAMES)

_CSV_OPTIONS = {
    "sep": DELIMITER,
    "lineSep": LINE_END,
    "quoteAll": True,
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SINGLE_LINE_FIELD_EXPRS = [
    rf"replace(replace({name}, '\r', ' '), '\n', ' ') AS {name.upper()}"
    for name in FIELD_NAMES
]
_PART_SCHEMA = pa.schema(
    {
        "file_name": "utf8",
        "task_no": "int32",
        "spool": "utf8",
        "start": "int64",
        "end": "int64",
    }
)
_COPY_BUFFER_BYTES = 2**20


def write_feed(records: DataFrame, location: str) -> None:
    """Append records to a folder as feed files, one per task, with Spark-generated names."""
    records.selectExpr(*_SINGLE_LINE_FIELD_EXPRS).write.csv(
        location, mode="append", header=True, **_CSV_OPTIONS
    )


def count_written_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read ``write_feed`` output as plain text and return each distinct record line with its count in ``copies``."""
    lines = spark.read.text(location).toDF("line_text")
    # A record may be identical to the header, so subtract the header count instead of filtering headers out.
    header_count = when(
        col("line_text") == HEADER_LINE, len(lines.inputFiles())
    ).otherwise(0)
    return (
        lines.groupBy("line_text")
        .agg((count("*") - header_count).alias("copies"))
        .filter("copies > 0")
    )


def export_by_type(
    raw: DataFrame,
    vaccine_types: DataFrame,
    location: str,
    sender: str,
    exported_at: datetime,
) -> DataFrame:
    """Export raw records as one feed per known vaccine type, following the feed naming convention.

    Returns the ``file_name`` chosen for each ``vaccine_type``.
    """
    file_name = feed_file_name(
        col("vaccine_type"), lit(sender), time_literal(exported_at)
    )
    feeds = vaccine_types.select("vaccine_type", file_name.alias("file_name"))
    records = lookup_small(
        raw.withColumn("vaccine_type", extract_vaccine_type()),
        feeds,
        ["vaccine_type"],
        "inner",
    )
    write_multipart_feeds(records, feeds, location)
    return feeds


def write_multipart_feeds(records: DataFrame, feeds: DataFrame, location: str) -> None:
    """Write each record to the feed named by its ``file_name``. ``feeds`` must contain each name exactly once.

    Records are not shuffled. A feed written by several tasks is split across several files, each with its own header
    and a part number before ``.csv``. No file is written for an empty feed.
    """
    with Folder(location).staging() as staging:
        parts = _write_parts(records, feeds, staging).filter(isnotnull("part"))
        feed_window = Window.partitionBy("file_name")
        part_no = row_number().over(feed_window.orderBy("part"))
        numbered_name = format_string(f"%s-%05d{FEED_SUFFIX}", strip_suffix(), part_no)
        final_name = when(
            count("*").over(feed_window) == 1, col("file_name")
        ).otherwise(numbered_name)
        renames = parts.select(
            "location", final_name.alias("final_name"), col("part").alias("file_name")
        )
        move_files(renames, location, "final_name")


def write_single_file_feeds(
    records: DataFrame, feeds: DataFrame, location: str
) -> None:
    """Write exactly one file for each ``file_name`` in ``feeds``, containing the matching records.

    Records are serialized and written as parts in parallel. Only the final concatenation, a plain byte copy, runs in
    one task per file. Prefer ``write_multipart_feeds`` if the consumer accepts multiple files.
    """
    folder = Folder(location)
    with folder.staging() as staging:

        def concatenate_parts(feed: FileRow) -> None:
            with folder.publishing(feed["file_name"], via=staging) as output:
                output.write((HEADER_LINE + LINE_END).encode())
                for part in feed["parts"] or ():
                    with staging.open(part["spool"]) as spool:
                        for offset in range(
                            part["start"], part["end"], _COPY_BUFFER_BYTES
                        ):
                            output.write(
                                spool.read_at(
                                    min(_COPY_BUFFER_BYTES, part["end"] - offset),
                                    offset,
                                )
                            )

        parts = store(_spool_parts(records, staging), (staging / "parts").location)
        # The collected list is bounded: a feed has at most one part per batch written by a task.
        sorted_parts = sort_array(
            collect_list(struct("task_no", "spool", "start", "end"))
        )
        part_lists = parts.groupBy("file_name").agg(sorted_parts.alias("parts"))
        for_each_file(
            distribute_work(
                feeds.select("file_name").join(part_lists, "file_name", "left")
            ),
            concatenate_parts,
        )


def _spool_parts(records: DataFrame, staging: Folder) -> DataFrame:
    """Write each task's lines to one ``spool`` file, grouped by feed, and return the byte range of each part.

    Spark's built-in writer would create a folder and a file for every part, and then commit them sequentially.
    """

    def write_spool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spool_name = uuid.uuid4().hex
        with staging.publishing(spool_name, via=staging) as spool:
            for batch in batches:
                parts = []
                for (file_name, task_no), lines in groupby(
                    batch.to_pylist(), itemgetter("file_name", "task_no")
                ):
                    part = {
                        "file_name": file_name,
                        "task_no": task_no,
                        "spool": spool_name,
                        "start": spool.tell(),
                    }
                    spool.write(b"".join(map(itemgetter("line"), lines)))
                    parts.append(part | {"end": spool.tell()})
                yield pa.RecordBatch.from_pylist(parts, _PART_SCHEMA)

    task_no = spark_partition_id().alias("task_no")
    lines = (
        _serialize_records(records)
        .sortWithinPartitions("file_name")
        .select("file_name", task_no, "line")
    )
    return lines.mapInArrow(
        write_spool,
        "file_name string, task_no int, spool string, start bigint, end bigint",
    )


def _serialize_records(records: DataFrame) -> DataFrame:
    """Return each record's ``file_name`` and ``line``, serialized to the same bytes that ``write_feed`` produces."""

    def escape(value: Column) -> Column:
        return regexp_replace(translate(value, "\r\n", "  "), r'["\\]', r"\\$0")

    fields_sql = ", ".join(f"coalesce(string({name}), '')" for name in FIELD_NAMES)
    needs_escaping = concat_ws("", "texts").rlike(r'["\\\r\n]')
    values = when(needs_escaping, transform("texts", escape)).otherwise(col("texts"))
    line = concat(lit('"'), concat_ws(f'"{DELIMITER}"', values), lit(f'"{LINE_END}'))
    field_arrays = records.select(
        "file_name", evaluate_once(expr(f"array({fields_sql})")).alias("texts")
    )
    return field_arrays.select("file_name", line.cast("binary").alias("line"))


def _write_parts(records: DataFrame, feeds: DataFrame, staging: Folder) -> DataFrame:
    """Write records partitioned by feed. Returns ``file_name`` with ``location`` and ``part`` (null for empty feeds)."""
    keyed = records.selectExpr("md5(file_name) AS feed", *_SINGLE_LINE_FIELD_EXPRS)
    keyed.write.partitionBy("feed").csv(
        staging.location, mode="append", header=True, **_CSV_OPTIONS
    )
    staged_files = list_files(records.sparkSession, staging.location, recursive=True)
    parts = staged_files.filter(startswith("file_name", lit("part-"))).select(
        substring_index("location", "feed=", -1).alias("feed"),
        "location",
        col("file_name").alias("part"),
    )
    return (
        feeds.select("file_name", md5("file_name").alias("feed"))
        .join(parts, "feed", "left")
        .drop("feed")
    )
