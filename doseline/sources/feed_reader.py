"""Read pipe-delimited feed files, using each file's own header.

Incoming files are malformed in many ways, so parsing is lenient:

* A file that is not valid UTF-8 yields no records. A leading byte-order mark is dropped.
* Lines end at CRLF, LF or CR and are numbered from 1. Lines with only spaces and tabs are skipped.
* The first remaining line is the header, and every later one is a record.
* A line's values are its double-quoted strings, in which ``\\"`` is a quote and ``\\\\`` a backslash. Text outside
  the quotes is ignored, as is an unterminated final value.

The functions take a listing (see ``doseline.sources.folders``). Lines are never shuffled or joined: file-level
metadata is computed per block, before the block is split into lines. Spark estimates the size of the lines from that
of the listing, so materialize them before using them in a join.
"""

import codecs

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    contains,
    count,
    decode,
    every,
    first,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    ltrim,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sha2,
    size,
    some,
    split,
    startswith,
    struct,
    substr,
    substring,
    transform,
    url_decode,
    when,
)

from doseline.functions.evaluation import typed_literal, evaluate_once
from doseline.functions.file_names import FEED_SUFFIX
from doseline.layout import FIELD_NAMES, HEADER_NAMES
from doseline.scratch import materialize
from doseline.sources.folders import (
    LISTING_COLUMNS,
    BlockReader,
    read_blocks,
    with_checksum,
)
from doseline.sources.storage import FAULT

LOADED, EMPTY, ERROR = "loaded", "empty", "error"
NOT_UTF8 = "The file is not valid UTF-8"

_FILE_KEY = ["location", "file_name"]
_LINE_END = r"\r\n|\r|\n"
_LEADING_WHITESPACE = r"\A[ \t\r\n]*+"
_REST_OF_NON_BLANK_LINE = r"[^ \t\r\n][^\r\n]*+"
_TWO_NON_BLANK_LINES = (
    rf"{_LEADING_WHITESPACE}{_REST_OF_NON_BLANK_LINE}[ \t\r\n]*+[^ \t\r\n]"
)
_QUOTED_VALUE = r'(?s)\G[^"]*+"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_ESCAPE = r'\\(["\\])'


class FetchedFiles:
    """A snapshot of the listed files in the shared folder, for jobs that need both their read status and records.

    ``files`` is the listing with each file's ``checksum``, ``status`` and ``error_message``. A file that is missing or
    cannot be opened is also an error, and has ``fault`` set. Later changes to the files do not affect the snapshot.
    Only multi-block files need a second read, for the checksum, and a join to add file context to their blocks.
    """

    def __init__(self, listing: DataFrame):
        listing = listing.select(*LISTING_COLUMNS)
        reader = BlockReader.sized_for(listing, tolerant=True)
        is_single_block = col("file_size") <= reader.block_bytes
        block_stats = {
            "checksum": when(is_single_block, sha2("content", 256)),
            "lines": when(~is_single_block, _count_line_endings()),
            "has_two_lines": _text().rlike(_TWO_NON_BLANK_LINES),
            "is_readable": coalesce("is_readable", lit(False)),
        }
        blocks = materialize(
            _with_block_metadata(reader.blocks(listing)).withColumns(block_stats),
            "zstd",
        )
        self._blocks = blocks.filter(is_single_block & col("is_readable"))
        files = blocks.filter(is_single_block).select(
            *LISTING_COLUMNS, "checksum", FAULT, "is_readable", "has_two_lines"
        )
        if reader.splits_files:
            split_blocks = blocks.filter(~is_single_block)
            split_files = materialize(_aggregate_multi_block_files(split_blocks))
            enriched = _with_file_context(split_blocks.drop("content")).join(
                split_files.filter("is_readable"), _FILE_KEY, "left_semi"
            )
            enriched = split_blocks.select(*_FILE_KEY, "block_no", "content").join(
                enriched, [*_FILE_KEY, "block_no"]
            )
            self._blocks = self._blocks.drop("lines").unionByName(enriched)
            files = files.unionByName(split_files)
        self.files = files.select(
            *LISTING_COLUMNS,
            "checksum",
            FAULT,
            _status(col("has_two_lines")).alias("status"),
            when(~col("is_readable"), coalesce(FAULT, lit(NOT_UTF8))).alias(
                "error_message"
            ),
        )

    def records(self, loaded_at: Column) -> DataFrame:
        """Return the fetched files' records as raw table rows. See ``read_records``."""
        return conform(_parse_lines(self._blocks), loaded_at)


def read_lines(files: DataFrame) -> DataFrame:
    """Return one row per record line: ``line_no``, ``line_text`` and ``field_values``, with its file's ``file_name``,
    ``received_at``, ``header`` and ``header_line_no``."""
    return _parse_lines(_read_blocks_with_file_context(files).filter("is_readable"))


def conform(lines: DataFrame, loaded_at: Column) -> DataFrame:
    """Conform lines to the raw table schema: map values to the 34 fields by header name and add lineage columns.

    Header names and values are paired by position, up to the length of the shorter array. Names must match exactly,
    and the last pair is used if a name is duplicated. Missing fields are empty strings, never null.
    """
    expected_header = typed_literal(HEADER_NAMES, "array<string>")
    reversed_header = reverse(F.slice("header", 1, size("field_values")))

    def lookup_value(name: Column) -> Column:
        reverse_position = array_position("paired", name)
        return when(
            reverse_position > 0,
            get("field_values", (size("paired") - reverse_position).cast("int")),
        )

    paired = lines.withColumn(
        "paired", when(col("header") != expected_header, reversed_header)
    )
    ordered_values = when(isnull("paired"), col("field_values")).otherwise(
        transform(expected_header, lookup_value)
    )
    aligned = paired.select(
        "file_name",
        "line_no",
        loaded_at.alias("_loaded_at"),
        evaluate_once(ordered_values).alias("bound"),
    )
    field_exprs = [
        f"coalesce(get(bound, {index}), '') AS {name}"
        for index, name in enumerate(FIELD_NAMES)
    ]
    return aligned.selectExpr(
        "file_name AS _source_file", "_loaded_at", "line_no AS _load_seq", *field_exprs
    )


def read_records(files: DataFrame, loaded_at: Column) -> DataFrame:
    """Read the files' records as raw table rows. ``loaded_at`` may reference a file's ``received_at``."""
    return conform(read_lines(files), loaded_at)


def read_headers(files: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``header`` of every readable file that has a header."""
    first_header = min_by("header", when(isnotnull("header"), col("block_no")))
    headers = (
        _with_block_metadata(read_blocks(files))
        .groupBy("file_name")
        .agg(first_header.alias("header"), every("is_readable").alias("is_readable"))
    )
    return headers.filter("is_readable AND header IS NOT NULL").drop("is_readable")


def with_read_status(files: DataFrame) -> DataFrame:
    """Read each file and add its ``status``, ``record_count`` and ``error_message``."""
    file_stats = _aggregate_per_file(
        files,
        every(_is_readable()).alias("is_readable"),
        F.sum(regexp_count(_text(), lit(_REST_OF_NON_BLANK_LINE))).alias(
            "filled_lines"
        ),
    )
    has_failed = ~col("is_readable")
    has_records = col("is_readable") & (col("filled_lines") > 1)
    status_columns = {
        "status": _status(has_records),
        "record_count": when(has_records, col("filled_lines") - 1).otherwise(0),
        "error_message": when(has_failed, NOT_UTF8),
    }
    return file_stats.withColumns(status_columns).drop("is_readable", "filled_lines")


def with_line_count(files: DataFrame) -> DataFrame:
    """Add ``line_count``, computed from raw bytes, so it includes blank lines and does not depend on the encoding."""
    bytes_as_text = decode("content", "ISO-8859-1")
    has_unterminated_line = (
        ~substring("content", -1, 1).cast("string").isin("", "\r", "\n")
    )
    line_count = regexp_count(
        bytes_as_text, lit(_LINE_END)
    ) + has_unterminated_line.cast("int")
    return _aggregate_per_file(files, F.sum(line_count).alias("line_count"))


def read_well_formed(spark: SparkSession, location: str) -> DataFrame:
    """Read ``file_name`` and the 34 fields from a folder of feeds known to be well formed, such as an export.
    This fast path supports column pruning and fails on a header mismatch."""
    records = spark.read.csv(
        location,
        schema=", ".join(f"{name} string" for name in FIELD_NAMES),
        sep="|",
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        pathGlobFilter=f"*{FEED_SUFFIX}",
    )
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return records.select(file_name.alias("file_name"), "*").fillna("")


def _parse_lines(blocks: DataFrame) -> DataFrame:
    normalized_text = replace(
        replace(_text(), lit("\r\n"), lit("\n")), lit("\r"), lit("\n")
    )
    file_columns = ["file_name", "received_at", "header", "header_line_no"]
    lines = blocks.select(
        *file_columns,
        "lines_before",
        posexplode(split(normalized_text, "\n")).alias("index", "line_text"),
    )
    numbered = lines.withColumn("line_no", col("lines_before") + col("index") + 1)
    records = numbered.filter(
        (col("line_no") > col("header_line_no"))
        & (ltrim("line_text", lit(" \t")) != "")
    )
    return records.select(
        *file_columns,
        "line_no",
        "line_text",
        evaluate_once(_parse_field_values("line_text")).alias("field_values"),
    )


def _aggregate_per_file(files: DataFrame, *aggregations: Column) -> DataFrame:
    return read_blocks(files).groupBy(*files.columns).agg(*aggregations)


def _read_blocks_with_file_context(files: DataFrame) -> DataFrame:
    """Read blocks with their file's header, a file-level ``is_readable`` flag and the number of preceding lines."""
    reader = BlockReader.sized_for(files)
    is_single_block = col("file_size") <= reader.block_bytes
    single_blocks = _with_block_metadata(reader.blocks(files.filter(is_single_block)))
    if not reader.splits_files:
        return single_blocks

    # Multi-block files are read twice: first to build one small metadata row per block, then to add content to it.
    split_blocks = _with_block_metadata(reader.blocks(files.filter(~is_single_block)))
    return single_blocks.unionByName(
        reader.fetch(
            _with_file_context(
                split_blocks.withColumn("lines", _count_line_endings()).drop("content")
            )
        )
    )


def _with_file_context(block_metadata: DataFrame) -> DataFrame:
    """Replace block-level metadata with file-level values, deriving line offsets from each block's ``lines`` count."""
    running_window = Window.partitionBy(*_FILE_KEY).orderBy("block_no")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_offsets = block_metadata.withColumn(
        "lines_before", F.sum("lines").over(running_window) - col("lines")
    ).drop("lines")
    return with_offsets.withColumns(
        {
            "is_readable": every("is_readable").over(file_window),
            "header": first("header", ignorenulls=True).over(file_window),
            "header_line_no": F.min(col("lines_before") + col("header_line_no")).over(
                file_window
            ),
        }
    )


def _aggregate_multi_block_files(blocks: DataFrame) -> DataFrame:
    """Aggregate the fetched blocks of multi-block files into one row per file, and add its checksum."""
    files = blocks.groupBy(*LISTING_COLUMNS).agg(
        F.min(FAULT).alias("block_fault"),
        every("is_readable").alias("is_readable"),
        (some("has_two_lines") | (count("header") > 1)).alias("has_two_lines"),
    )
    status_columns = {
        FAULT: coalesce("block_fault", FAULT),
        "is_readable": col("is_readable") & isnull(FAULT),
    }
    return (
        with_checksum(files, tolerant=True)
        .withColumns(status_columns)
        .drop("block_fault")
    )


def _status(has_records: Column) -> Column:
    return when(~col("is_readable"), ERROR).when(has_records, LOADED).otherwise(EMPTY)


def _count_line_endings() -> Column:
    return regexp_count(_text(), lit(_LINE_END))


def _with_block_metadata(blocks: DataFrame) -> DataFrame:
    """Add readability, header and line offset columns, treating each block as a standalone file."""
    first_line = regexp_extract(_text(), _REST_OF_NON_BLANK_LINE, 0)
    blank_lines = regexp_count(
        regexp_extract(_text(), _LEADING_WHITESPACE, 0), lit(_LINE_END)
    )
    metadata = struct(
        _is_readable().alias("is_readable"),
        first_line.alias("first_line"),
        blank_lines.alias("blanks"),
    )
    has_header = col("found.first_line") != ""
    return blocks.withColumn("found", evaluate_once(metadata)).select(
        *blocks.columns,
        "found.is_readable",
        when(has_header, _parse_field_values("found.first_line")).alias("header"),
        when(has_header, col("found.blanks") + 1)
        .cast("bigint")
        .alias("header_line_no"),
        lit(0).cast("bigint").alias("lines_before"),
    )


def _text() -> Column:
    """Return a block's content as a string, without the byte-order mark."""
    has_bom = (col("block_no") == 0) & startswith("content", lit(codecs.BOM_UTF8))
    without_bom = substr("content", lit(len(codecs.BOM_UTF8) + 1))
    return when(has_bom, without_bom).otherwise(col("content")).cast("string")


def _is_readable() -> Column:
    return is_valid_utf8(col("content").cast("string"))


def _parse_field_values(line_column: str) -> Column:
    values = regexp_extract_all(line_column, lit(_QUOTED_VALUE), 1)
    unescaped = transform(values, lambda value: regexp_replace(value, _ESCAPE, "$1"))
    return when(contains(line_column, lit("\\")), unescaped).otherwise(values)
