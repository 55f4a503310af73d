"""Tests for restoring bundles that contain large files. All file contents are synthetic."""

import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from doseline.sources.bundles import restore_folder
from doseline.sources.folders import list_files
from tests.support import collect_sorted_tuples

MEGABYTE = 2**20


@pytest.fixture
def largest_batch(spark, tmp_path, monkeypatch):
    """Return a callable that reports the size in bytes of the largest Arrow batch passed to Python so far."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def record_batch_size(batch):
        (tmp_path / f"batch-{batch.nbytes}").touch()
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    return lambda: max(
        int(path.name.removeprefix("batch-")) for path in tmp_path.glob("batch-*")
    )


def test_large_file_is_sent_to_python_in_chunks_and_restored_exactly(
    spark, tmp_path, largest_batch
):
    sizes = [
        0,
        1,
        2 * MEGABYTE - 1,
        2 * MEGABYTE,
        2 * MEGABYTE + 1,
        0,
        20 * MEGABYTE + 7,
        4 * MEGABYTE,
        3,
    ]
    random_bytes = random.Random(0).randbytes
    files = [
        {
            "file_name": f"{day}.csv",
            "received_at": datetime(2024, 3, day),
            "file_bytes": random_bytes(size),
        }
        for day, size in enumerate(sizes, start=1)
    ]
    pq.write_table(
        pa.Table.from_pylist([file for file in files for _ in range(2)]),
        tmp_path / "bundle.parquet",
    )
    folder = tmp_path / "restored"
    restore_folder(spark.read.parquet(str(tmp_path / "bundle.parquet")), str(folder))
    assert all(
        (folder / file["file_name"]).read_bytes() == file["file_bytes"]
        for file in files
    )
    listed_files = collect_sorted_tuples(
        list_files(spark, str(folder)), "file_name", "received_at"
    )
    assert listed_files == [(file["file_name"], file["received_at"]) for file in files]
    assert largest_batch() < 7 * MEGABYTE
