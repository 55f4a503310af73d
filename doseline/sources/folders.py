"""Folder listings as DataFrames, and distributed operations on the listed files.

A *listing* has one row per file: ``location`` (its folder), ``file_name``, ``file_size`` and ``received_at`` (its
modification time, UTC). It is a snapshot, so a running job does not pick up files that arrive later. Jobs filter and
join a listing like any table, and then read, checksum or move the remaining files, all on the executors.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    lower,
    sequence,
)

from doseline.functions.file_names import is_feed_file
from doseline.scratch import materialize
from doseline.session import parallelism, distribute_work
from doseline.sources.storage import FAULT, FileRow, Folder, for_each_file, map_files

INBOX, ARCHIVE = "inbox", "archive"
LISTING_COLUMNS = ("location", "file_name", "file_size", "received_at")

# A subfolder with the receipt times of restored files, on storage whose modification times cannot be set.
RECEIPTS = "_receipts"

MAX_BLOCK_BYTES_SETTING = "spark.doseline.maxBlockBytes"
DEFAULT_MAX_BLOCK_BYTES = 8 * 2**20

_PAGE_FILES = 10_000
_MIN_BLOCK_BYTES = 2**20
_BYTES_PER_TASK = 128 * 2**20
_OPEN_COST_BYTES = 2**14
_CHUNK_BYTES = 2**20
_PEEK_BYTES = 2**13
_LINE_END = re.compile(rb"\r\n?|\n")


def list_files(
    spark: SparkSession, location: str, recursive: bool = False
) -> DataFrame:
    """Return a folder's listing, which is empty if it is missing. Like Spark's file index, this reads only metadata."""
    return materialize_listing(
        list_for_each_row(spark.range(1, numPartitions=1), location, recursive),
        location,
    )


def list_for_each_row(
    triggers: DataFrame, location: str, recursive: bool = False
) -> DataFrame:
    """Lazily list a folder on the executors, once per row of ``triggers``, emitting the results in pages."""
    folder = Folder(location)

    def list_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            file
            for batch in batches
            for _ in range(batch.num_rows)
            for file in folder.files(recursive)
        )
        while page := list(islice(entries, _PAGE_FILES)):
            paths, sizes, mtimes = zip(*page)
            parents, _, names = zip(
                *[f"{folder.location}/{path}".rpartition("/") for path in paths]
            )
            columns = (
                pa.array(parents),
                pa.array(names),
                pa.array(sizes),
                pa.array(mtimes, pa.timestamp("us")),
            )
            yield pa.record_batch(list(columns), names=LISTING_COLUMNS)

    return triggers.mapInArrow(
        list_pages,
        "location string, file_name string, file_size bigint, received_at timestamp_ntz",
    )


def materialize_listing(files: DataFrame, location: str) -> DataFrame:
    """Materialize the output of ``list_for_each_row`` in the shared folder and apply any recorded receipt times."""
    spark = files.sparkSession
    folder = Folder(location)
    listing = materialize(files)
    if not any((folder / RECEIPTS).files()):
        return listing
    receipts = spark.read.parquet((folder / RECEIPTS).location)
    latest_receipts = receipts.groupBy("file_name", "file_size").agg(
        F.max("received_at").alias("noted_at")
    )
    joined = listing.join(latest_receipts, ["file_name", "file_size"], "left")
    return joined.withColumn("received_at", coalesce("noted_at", "received_at")).select(
        *LISTING_COLUMNS
    )


def list_feed_files(spark: SparkSession, location: str) -> DataFrame:
    """List the ``*.csv`` files in a folder, non-recursively."""
    return list_files(spark, location).filter(is_feed_file())


def with_checksum(files: DataFrame, tolerant: bool = False) -> DataFrame:
    """Add ``checksum``, the SHA-256 of each file in hex. Files are streamed, so they can be any size."""
    digests = map_files(
        distribute_work(files, "file_size"), _digest, "checksum", tolerant
    )
    return digests.withColumn("checksum", lower(F.hex("checksum")))


def move_files(files: DataFrame, target: str, name_column: str = "file_name") -> None:
    """Move the listed files to the ``target`` folder, taking their new names from ``name_column``."""
    folder = Folder(target).create()
    for_each_file(
        distribute_work(files),
        lambda file: Folder(file["location"]).move(
            file["file_name"], folder, file[name_column]
        ),
    )


def try_to_move(files: DataFrame, target: Column) -> DataFrame:
    """Move each listed file to the existing ``target`` folder, recording any I/O error in ``fault``.

    Skips files that already have a ``fault``, and files replaced since the listing, whose new content is unread.
    """

    def move(file: FileRow) -> None:
        folder = Folder(file["location"])
        name = file["file_name"]
        if not file["earlier_fault"] and not folder.holds_another(
            name, file["file_size"], file["received_at"]
        ):
            folder.move(name, Folder(file["target"]))

    pending_moves = files.withColumn("target", target).withColumnRenamed(
        FAULT, "earlier_fault"
    )
    results = map_files(distribute_work(pending_moves), move, "nothing", tolerant=True)
    return materialize(
        results.withColumn(FAULT, coalesce("earlier_fault", FAULT)).select(
            *files.columns
        )
    )


@dataclass(frozen=True)
class BlockReader:
    """Reads listed files as line-aligned *blocks*, so that a large file can be processed in parallel.

    A block is a listing row with a zero-based ``block_no`` and its ``content``: the lines that start within its byte
    range. Every file, even an empty one, has at least one block. If a block cannot be fetched, a ``tolerant`` reader
    leaves its content null and records the error in ``fault``.
    """

    block_bytes: int
    tasks: int
    splits_files: bool
    tolerant: bool

    @classmethod
    def sized_for(cls, files: DataFrame, tolerant: bool = False) -> "BlockReader":
        spark = files.sparkSession
        sizes = files.agg(
            F.sum(col("file_size") + _OPEN_COST_BYTES), F.max("file_size")
        ).first()
        total_bytes, max_file_bytes = (size or 0 for size in sizes)
        cores = parallelism(spark)
        limit = int(
            spark.conf.get(MAX_BLOCK_BYTES_SETTING, str(DEFAULT_MAX_BLOCK_BYTES))
        )
        block_bytes = min(limit, max(_MIN_BLOCK_BYTES, total_bytes // cores))
        # Use fewer tasks for small inputs to avoid writing one small file per core.
        num_tasks = max(
            1, min(cores, total_bytes // block_bytes), total_bytes // _BYTES_PER_TASK
        )
        return cls(block_bytes, num_tasks, max_file_bytes > block_bytes, tolerant)

    def blocks(self, files: DataFrame) -> DataFrame:
        last_block_no = greatest(ceil(col("file_size") / self.block_bytes) - 1, lit(0))
        return self.fetch(
            files.withColumn("block_no", explode(sequence(lit(0), last_block_no)))
        )

    def fetch(self, blocks: DataFrame) -> DataFrame:
        """Read the block identified by each row into a ``content`` column."""
        read_fn = partial(_read_block, block_bytes=self.block_bytes)
        return map_files(
            blocks.repartition(self.tasks), read_fn, "content", self.tolerant
        )


def read_blocks(files: DataFrame) -> DataFrame:
    """Read all blocks of the listed files."""
    return BlockReader.sized_for(files).blocks(files)


def _digest(file: FileRow) -> bytes:
    digest = hashlib.sha256()
    with Folder(file["location"]).open(file["file_name"]) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            digest.update(chunk)
    return digest.digest()


def _read_block(block: FileRow, block_bytes: int) -> bytes:
    range_start = block["block_no"] * block_bytes
    range_end = min(range_start + block_bytes, block["file_size"])
    with Folder(block["location"]).open(block["file_name"]) as file:
        start = _next_line_start(file, range_start, limit=range_end)
        if start == range_end:
            return b""
        return file.read_at(
            _next_line_start(file, range_end, limit=block["file_size"]) - start, start
        )


def _next_line_start(file: pa.NativeFile, position: int, limit: int) -> int:
    """Return the byte offset of the first line that starts at or after ``position``, capped at ``limit``."""
    if position == 0:
        return 0
    for offset in range(position - 1, limit, _PEEK_BYTES):
        # Read one extra byte to detect a CRLF that spans the buffer boundary.
        line_end = _LINE_END.search(file.read_at(_PEEK_BYTES + 1, offset))
        if line_end and line_end.start() < _PEEK_BYTES:
            return min(offset + line_end.end(), limit)
    return limit
