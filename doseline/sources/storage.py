"""Access to individual files from the driver and from Spark tasks.

Spark's built-in file sources cannot move, name or checksum a file, and they ignore empty files and names that start
with ``_`` or ``.``. A landing zone needs all of that, so it is accessed through Arrow's file systems. A location is a
full URI (``file:``, ``hdfs://``, ``s3a://``, ``gs://``, ``abfs://``), or a path on the cluster's default file system.
"""

import os
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from doseline.session import session_setting

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

FileRow = dict[str, Any]

FAULT = "fault"

_BATCH_BYTES = 4 * 2**20
_MAX_ATTEMPTS = 3
_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)?",
    re.DOTALL,
)
_ARROW_SCHEMES = {"s3a": "s3"}


class _FileSystemCache(dict):
    """Per-process cache of file systems, keyed by root URI. It is pickled empty, so tasks open their own."""

    def __missing__(self, root: str) -> tuple[fs.FileSystem, str]:
        return self.setdefault(root, fs.FileSystem.from_uri(root))

    def __reduce__(self) -> tuple:
        return type(self), ()


_filesystem_cache = _FileSystemCache()


def _qualify_location(location: str) -> str:
    """Resolve a path without a scheme against the default file system, as Spark's built-in readers do."""
    context = SparkContext._active_spark_context
    if context is None or _URI.fullmatch(location):
        return location
    default_fs = context._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return location
    return default_fs.removesuffix("/") + posixpath.join(
        "/user", context.sparkUser(), location
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path of a location. As in Hadoop, the path is taken literally, not URL-decoded."""
    uri = _URI.fullmatch(location)
    if uri is None or uri["scheme"] == "file":
        return fs.LocalFileSystem(), os.path.abspath(uri["path"] if uri else location)
    root = f"{_ARROW_SCHEMES.get(uri['scheme'], uri['scheme'])}://{uri['authority'] or ''}/"
    filesystem, root_path = _filesystem_cache[root]
    return filesystem, root_path.rstrip("/") + (uri["path"] or "")


def _to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)


class Folder:
    """A handle to a local or remote folder, which may not exist yet."""

    def __init__(self, location: str | os.PathLike):
        location = _qualify_location(os.fspath(location).rstrip("/"))
        self._system, self._path = _resolve_filesystem(location)
        self.location = (
            f"file:{self._path}"
            if isinstance(self._system, fs.LocalFileSystem)
            else location
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.location,)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(f"{self.location}/{name}")

    def _file(self, name: str) -> str:
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"Not a plain file name: {name!r}")
        return f"{self._path}/{name}"

    def is_parent_of(self, uri: str) -> bool:
        """Return whether a full URI is a direct child of this folder, without accessing its file system."""
        folder_uri = _URI.fullmatch(self.location)
        parent_uri = _URI.fullmatch(uri.rstrip("/").rpartition("/")[0])
        if parent_uri is None or folder_uri.group("scheme", "path") != parent_uri.group(
            "scheme", "path"
        ):
            return False
        return (
            not folder_uri["authority"]
            or folder_uri["authority"] == parent_uri["authority"]
        )

    def can_set_times(self) -> bool:
        return isinstance(self._system, fs.LocalFileSystem)

    def create(self) -> "Folder":
        self._system.create_dir(self._path)
        return self

    def files(self, recursive: bool = False) -> Iterator[tuple[str, int, int]]:
        """Yield each file's relative path, size and mtime in microseconds, or nothing if the folder is missing."""
        if recursive or not isinstance(self._system, fs.LocalFileSystem):
            selector = fs.FileSelector(
                self._path, allow_not_found=True, recursive=recursive
            )
            for info in self._system.get_file_info(selector):
                if info.is_file:
                    yield info.path[
                        len(self._path) + 1 :
                    ], info.size, info.mtime_ns // 1000
        elif os.path.isdir(self._path):
            # Unlike Arrow, os.scandir iterates over a folder without loading all entries into memory.
            with os.scandir(self._path) as entries:
                for entry in filter(os.DirEntry.is_file, entries):
                    with suppress(FileNotFoundError):
                        yield entry.name, entry.stat().st_size, entry.stat().st_mtime_ns // 1000

    def holds_another(self, name: str, size: int, modified: datetime) -> bool:
        """Return whether the file has been replaced since it was listed with this size and modification time."""
        info = self._system.get_file_info(self._file(name))
        mtime_changed = (
            info.is_file
            and self.can_set_times()
            and info.mtime_ns // 1000 != _to_epoch_micros(modified)
        )
        return mtime_changed or (info.is_file and info.size != size)

    def has_file(self, name: str) -> bool:
        return self._system.get_file_info(self._file(name)).is_file

    def open(self, name: str) -> pa.NativeFile:
        return self._system.open_input_file(self._file(name))

    def read_text(self, name: str) -> str:
        with self.open(name) as file:
            return file.read().decode()

    def move(self, name: str, target: "Folder", new_name: str | None = None) -> None:
        """Move a file, overwriting the destination if it exists. Repeating a completed move is a no-op."""
        new_name = new_name or name
        if self.has_file(name) or not target.has_file(new_name):
            self._system.move(self._file(name), target._file(new_name))

    @contextmanager
    def publishing(
        self, name: str, via: "Folder", modified: datetime | None = None
    ) -> Iterator[pa.NativeFile]:
        """Write a temporary file in ``via`` and move it here once complete, so readers never see a partial file.

        ``modified`` (UTC) becomes its modification time if the file system allows it.
        """
        temp_name = f".{uuid.uuid4().hex}.part"
        with self._system.open_output_stream(
            via._file(temp_name), compression=None
        ) as file:
            yield file
        if modified is not None and self.can_set_times():
            os.utime(via._file(temp_name), ns=(_to_epoch_micros(modified) * 1000,) * 2)
        via.move(temp_name, self, name)

    def write_text(self, name: str, text: str) -> None:
        with self.create().publishing(name, via=self) as file:
            file.write(text.encode())

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Create a hidden staging subfolder for in-progress files, and remove it on exit."""
        staging_folder = ManagedFolder(self, "_staging")
        try:
            yield Folder(staging_folder.location).create()
        finally:
            staging_folder.remove()


class ManagedFolder:
    """A randomly named subfolder owned by this run. Only managed folders are ever deleted."""

    def __init__(self, parent: Folder | str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.location = (
            f"{parent if isinstance(parent, str) else parent.location}/{self.name}"
        )

    def remove(self) -> None:
        filesystem, path = _resolve_filesystem(self.location)
        with suppress(FileNotFoundError):
            filesystem.delete_dir(path)


def map_files(
    files: DataFrame,
    func: Callable[[FileRow], bytes | None],
    column: str,
    tolerant: bool = False,
) -> DataFrame:
    """Apply ``func`` to each row and add the result as a binary ``column``, emitting batches of a few megabytes.

    Each file gets up to three attempts on ``OSError`` before the task fails. If ``tolerant`` is set, the value is null
    instead, and the error is recorded in an additional ``fault`` column.
    """

    def call_with_retry(
        row: FileRow, attempts_left: int = _MAX_ATTEMPTS
    ) -> tuple[bytes | None, str | None]:
        try:
            return func(row), None
        except OSError as error:
            if attempts_left > 1:
                return call_with_retry(row, attempts_left - 1)
            if tolerant:
                return None, f"{type(error).__name__}: {error}"
            raise

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for row_no, row in enumerate(batch.to_pylist(), start=1):
                results.append(call_with_retry(row))
                buffered_bytes += len(results[-1][0] or b"")
                if buffered_bytes >= _BATCH_BYTES or row_no == batch.num_rows:
                    output, (values, errors) = batch.slice(
                        row_no - len(results), len(results)
                    ), zip(*results)
                    output = output.append_column(column, pa.array(values, pa.binary()))
                    yield (
                        output.append_column(FAULT, pa.array(errors, pa.string()))
                        if tolerant
                        else output
                    )
                    results, buffered_bytes = [], 0

    added_fields = [
        StructField(column, BinaryType()),
        *[StructField(FAULT, StringType())] * tolerant,
    ]
    return files.mapInArrow(process_batches, StructType([*files.schema, *added_fields]))


def for_each_file(files: DataFrame, func: Callable[[FileRow], None]) -> None:
    """Run ``func`` for each row on the executors. It must be idempotent, because a task may be retried."""

    def process_rows(rows: Iterator[FileRow]) -> None:
        for row in rows:
            func(row)

    for_each_task(files, process_rows)


def for_each_task(files: DataFrame, func: Callable[[Iterator[FileRow]], None]) -> None:
    """Like ``for_each_file``, but call ``func`` once per partition with an iterator over its rows, in order.

    Rows may contain file contents, so they are sent to Python in batches of a few megabytes and converted one by one.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        func(
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(batch.num_rows)
        )
        yield from ()

    with session_setting(
        files.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(_BATCH_BYTES),
    ):
        files.mapInArrow(process_batches, "done boolean").write.format("noop").mode(
            "append"
        ).save()
