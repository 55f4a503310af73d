"""Bundles: a folder packed into a table with one row per file (``file_name``, ``received_at``, ``file_bytes``).

Millions of small files are cheaper to store and transfer in this form. Jobs run against the restored folder.
"""

from collections.abc import Iterator
from itertools import chain, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    length,
    lit,
    sequence,
    sha2,
    substring,
)

from doseline.sources.folders import RECEIPTS
from doseline.sources.storage import FileRow, Folder, for_each_task

_CHUNK_BYTES = 2**21


def list_with_checksums(bundle: DataFrame) -> DataFrame:
    """Return the name, size, receipt time and checksum of every file in a bundle."""
    size = length("file_bytes").cast("bigint")
    checksum = sha2("file_bytes", 256)
    return bundle.select(
        "file_name", size.alias("file_size"), "received_at", checksum.alias("checksum")
    )


def restore_folder(bundle: DataFrame, location: str) -> None:
    """Extract a bundle into a folder, preserving each file's ``received_at`` in the folder's listing."""
    folder = Folder(location)
    with folder.staging() as staging:

        def restore_partition(chunks: Iterator[FileRow]) -> None:
            for first in chunks:
                with folder.publishing(
                    first["file_name"], via=staging, modified=first["received_at"]
                ) as stream:
                    for chunk in chain([first], islice(chunks, first["last_piece_no"])):
                        stream.write(chunk["content"])

        for_each_task(_split_into_chunks(bundle), restore_partition)
    if not folder.can_set_times():
        list_with_checksums(bundle).drop("checksum").write.parquet(
            (folder / RECEIPTS).location, mode="append"
        )


def _split_into_chunks(bundle: DataFrame) -> DataFrame:
    """Split each file into consecutive rows of one partition, so Python never holds a whole large file in memory."""
    last_chunk_no = greatest(
        ceil(length("file_bytes") / _CHUNK_BYTES) - 1, lit(0)
    ).cast("int")
    chunk_no = explode(sequence(lit(0), last_chunk_no))
    chunks = bundle.withColumn("last_piece_no", last_chunk_no).withColumn(
        "piece_no", chunk_no
    )
    content = substring("file_bytes", col("piece_no") * _CHUNK_BYTES + 1, _CHUNK_BYTES)
    return chunks.select(
        "file_name", "received_at", "last_piece_no", content.alias("content")
    )
