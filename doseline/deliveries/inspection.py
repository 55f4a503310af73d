"""Pre-ingestion inspection of feed files: header drift, malformed lines and previews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_remove,
    col,
    collect_list,
    desc,
    get,
    inline,
    isnotnull,
    posexplode,
    size,
    struct,
    when,
)

from doseline.functions.evaluation import typed_literal
from doseline.functions.text import first_matching_label
from doseline.layout import HEADER_NAMES
from doseline.sources.feed_reader import (
    ERROR,
    read_headers,
    read_lines,
    with_read_status,
)


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Compare each file's header with the 34 expected columns and report missing, duplicate and unknown names."""
    expected_cols = typed_literal(HEADER_NAMES, "array<string>")

    def is_duplicate(name: Column) -> Column:
        return size("header") - size(array_remove("header", name)) > 1

    unknown_cols = F.filter("header", lambda name: ~array_contains(expected_cols, name))
    return read_headers(files).select(
        "file_name",
        size("header").alias("column_count"),
        array_join(array_except(expected_cols, "header"), ",").alias("missing_fields"),
        array_join(F.filter(expected_cols, is_duplicate), ",").alias("repeated_fields"),
        array_join(unknown_cols, ",").alias("unknown_columns"),
        (col("header") == expected_cols).alias("is_canonical"),
    )


def malformed_lines(files: DataFrame) -> DataFrame:
    """Return lines that repeat the header or have the wrong field count and would load with shifted or empty fields."""
    header_count = size("header")
    value_count = size("field_values")
    error_rules = [
        ("no_values", value_count == 0),
        ("repeated_header", col("field_values") == col("header")),
        ("too_few_values", value_count < header_count),
        ("too_many_values", value_count > header_count),
    ]
    classified_lines = read_lines(files).select(
        "file_name",
        "line_no",
        first_matching_label(error_rules, None).alias("problem"),
        header_count.alias("header_count"),
        value_count.alias("value_count"),
        "line_text",
    )
    return classified_lines.filter(isnotnull("problem"))


def find_file(listings: list[DataFrame], file_name: str | None = None) -> DataFrame:
    """Search ``listings`` in order for ``file_name`` (default: the first file by name). Return no rows if not found."""
    for files in listings:
        candidates = (
            files if file_name is None else files.filter(col("file_name") == file_name)
        )
        matched_name = candidates.agg(F.min("file_name")).first()[0]
        if matched_name is not None:
            return files.filter(col("file_name") == matched_name)
    return listings[0].limit(0)


def find_largest_readable_file(files: DataFrame) -> DataFrame:
    """Return the largest valid UTF-8 file, or an empty DataFrame if there is none. Files are checked in descending
    size order, doubling the batch size each time, so usually only one is read."""
    sort_order = [desc("file_size"), "file_name"]
    file_count = files.count()
    offset = 0
    while offset < file_count:
        batch = files.orderBy(*sort_order).offset(offset).limit(offset + 1)
        if (
            largest := with_read_status(batch)
            .filter(col("status") != ERROR)
            .orderBy(*sort_order)
            .first()
        ):
            return files.filter(col("file_name") == largest.file_name)
        offset = 2 * offset + 1
    return files.limit(0)


def preview(
    files: DataFrame, max_lines: int, max_columns: int | None = None
) -> DataFrame:
    """Return each file's first data lines, one row per cell, with the line count up to its last record."""
    row_no = col("line_no") - col("header_line_no")
    sample = collect_list(
        when(row_no <= max_lines, struct("line_no", "header", "field_values"))
    ).alias("shown")
    file_samples = (
        read_lines(files)
        .groupBy("file_name")
        .agg(sample, F.max(row_no).alias("total_rows"))
    )
    col_names = (
        col("header") if max_columns is None else F.slice("header", 1, max_columns)
    )
    cells = file_samples.select("*", inline("shown")).select(
        "*", posexplode(col_names).alias("index", "header_name")
    )
    return cells.filter(col("index") < size("field_values")).select(
        "file_name",
        "line_no",
        (col("index") + 1).alias("column_no"),
        "header_name",
        get("field_values", "index").alias("cell_text"),
        "total_rows",
    )
