"""Skew-aware ``row_number``, ``lag`` and ``lead`` for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
)

from doseline.operators.numbering import RANGE_PARTITION_ID, range_partition
from doseline.operators.skew import hot_key_filter, join_null_safe
from doseline.scratch import checkpoint


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add each row's ``position`` in its group and the ``value_cols`` of its ``previous`` and ``next`` rows.

    Equivalent to ``row_number``, ``lag`` and ``lead`` over ``order_by``, which must be unique within a group.
    ``previous`` and ``next`` are structs, null at group boundaries. Groups with hot keys are range-partitioned,
    processed per partition and then recombined. ``df`` is read several times, so checkpoint it if it is expensive.
    """
    value_struct = struct(*value_cols)
    is_hot = hot_key_filter(df, keys)
    if is_hot is None:
        return _lag_lead_by_key(df, keys, order_by, value_struct)
    hot_df = _lag_lead_across_partitions(
        df.filter(is_hot), keys, order_by, value_struct
    )
    return _lag_lead_by_key(
        df.filter(~is_hot), keys, order_by, value_struct
    ).unionByName(hot_df)


def _lag_lead_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_struct: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            "position": row_number().over(window).cast("bigint"),
            "previous": lag(value_struct).over(window),
            "next": lead(value_struct).over(window),
        }
    )


def _lag_lead_across_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_struct: Column
) -> DataFrame:
    partitioned_df = checkpoint(range_partition(df, [*keys, *order_by]))
    partition_keys = [*keys, RANGE_PARTITION_ID]
    partition_stats_df = partitioned_df.groupBy(*partition_keys).agg(
        count("*").alias("_size"),
        min_by(value_struct, struct(*order_by)).alias("_first"),
        max_by(value_struct, struct(*order_by)).alias("_last"),
    )
    partition_window = Window.partitionBy(*keys).orderBy(RANGE_PARTITION_ID)
    boundaries_df = partition_stats_df.select(
        *partition_keys,
        (F.sum("_size").over(partition_window) - col("_size")).alias("_rows_before"),
        lag("_last").over(partition_window).alias("_before"),
        lead("_first").over(partition_window).alias("_after"),
    )
    # Safe to broadcast: the boundary row count is at most the number of hot keys plus shuffle partitions.
    joined_df = join_null_safe(
        _lag_lead_by_key(partitioned_df, partition_keys, order_by, value_struct),
        broadcast(boundaries_df),
        partition_keys,
        "inner",
    )
    return joined_df.select(
        *df.columns,
        (col("_rows_before") + col("position")).alias("position"),
        coalesce("previous", "_before").alias("previous"),
        coalesce("next", "_after").alias("next"),
    )
