"""DataFrame helpers for applying vectorized functions to text columns and passing input columns through unchanged."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, to_json

from doseline.llm.arrays import lengths_to_offsets
from doseline.session import parallelism

BATCH_BYTES = 2**20

_ROW = "row"


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def batch_by_bytes(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[list[bytes]]:
    """Yield the texts in order, in batches that exceed ``batch_bytes`` by at most one text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + batch_bytes))
        yield texts[start:stop].to_pylist()
        start = stop


def map_texts(
    text: Column | str,
    batch_fn: Callable[[list[bytes]], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``batch_fn`` to batches of full texts, producing one value per text. Null texts are treated as empty."""

    def compute_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(batch) for batch in batch_by_bytes(texts, batch_bytes)]
        )

    # The UDF is marked nondeterministic only to stop Spark from evaluating it again in a filter on its result.
    return arrow_udf(compute_batches, return_type).asNondeterministic()(utf8(text))


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_name = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def pack_columns(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all columns into one struct to avoid name collisions, and add ``extra_cols`` as top-level columns."""
    return df.select(
        struct("*").alias(_ROW),
        *[column.alias(name) for name, column in extra_cols.items()],
    )


def serialize_packed_row() -> Column:
    """Serialize the packed row to JSON, giving a sort key that breaks ties between distinct rows."""
    return to_json(_ROW)


def unpack_columns(packed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the columns packed by ``pack_columns`` and append ``extra_cols``, replacing any with the same names."""
    original_cols = [
        name
        for name in packed_df.schema[_ROW].dataType.names
        if name.lower() not in extra_cols
    ]
    return packed_df.select(
        *[col(_ROW)[name].alias(name) for name in original_cols], *extra_cols
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a materialized DataFrame if it has too few partitions to use all cores."""
    num_cores = parallelism(df.sparkSession)
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
