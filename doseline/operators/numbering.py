"""Global row numbering without shuffling to a single partition."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from doseline.scratch import checkpoint

RANGE_PARTITION_ID = "_slice"


def range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Split rows into roughly equal range partitions, numbered in sort order in the ``RANGE_PARTITION_ID`` column.

    Partition boundaries are sampled, so checkpoint the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_PARTITION_ID, spark_partition_id()
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers from ``start``, ordered by ``order_by``.

    Each partition numbers its rows locally, then offsets them by the row counts of the preceding partitions. Only one
    summary row per shuffle partition is collected to the driver.
    """
    sorted_df = range_partition(df, order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    partition_stats = sorted(
        indexed_df.groupBy(RANGE_PARTITION_ID)
        .agg(F.min("_place"), count("*"))
        .collect()
    )

    offsets = np.zeros(
        partition_stats[-1][RANGE_PARTITION_ID] + 1 if partition_stats else 1,
        dtype=np.int64,
    )
    next_row_number = start
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += row_count
    return indexed_df.select(
        (col("_place") + lit(offsets)[col(RANGE_PARTITION_ID)]).alias(output_col),
        *df.columns
    )
