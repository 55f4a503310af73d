"""Union helpers for DataFrames with the same columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_labels(dfs_by_label: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Union the DataFrames, prepending a ``column`` that holds each one's label."""
    return union_by_name(
        df.select(lit(label).alias(column), "*") for label, df in dfs_by_label.items()
    )
