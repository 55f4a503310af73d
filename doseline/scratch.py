"""Store intermediate results under ``spark.checkpoint.dir`` so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from doseline.session import read_in_small_splits
from doseline.sources.storage import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="doseline-"))
    return sc.getCheckpointDir()


def scratch_location(spark: SparkSession, label: str) -> str:
    """Return a new, unused path in the checkpoint directory."""
    folder = ManagedFolder(shared_folder(spark), label)
    if stack := _cleanup_stack.get():
        stack.callback(folder.remove)
    return folder.location


@contextmanager
def passing_scratch() -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. They must not be read after that."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. Best for narrow rows that downstream steps read in full."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, location: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table to a location that does not exist yet, and return the stored table."""
    df.write.parquet(location, mode="errorifexists", compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, enabling column pruning and accurate size statistics downstream."""
    return store(df, scratch_location(df.sparkSession, "rows"), compression)


def materialize_in_small_splits(df: DataFrame) -> DataFrame:
    """Like ``materialize``, for records that downstream tasks sort or group. See ``read_in_small_splits``."""
    location = scratch_location(df.sparkSession, "rows")
    schema = store(df, location).schema
    return read_in_small_splits(
        df.sparkSession, lambda session: session.read.schema(schema).parquet(location)
    )
