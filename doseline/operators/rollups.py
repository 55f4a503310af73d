"""Single-pass aggregation at multiple grains."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, grouping, lit

from doseline.functions.text import first_matching_label

GRAND_TOTAL = "all"
IS_DATA = "_is_data"


def with_placeholder_row(df: DataFrame) -> DataFrame:
    """Append a row of nulls with ``IS_DATA`` set to false, so a report's fixed groups exist even for empty input."""
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias(IS_DATA)
    )
    return df.withColumn(IS_DATA, lit(True)).unionByName(
        placeholder_df, allowMissingColumns=True
    )


def rollup_with_total(
    df: DataFrame, levels: Mapping[str, str], measures: Sequence[Column]
) -> DataFrame:
    """Roll up ``measures`` and label each row's aggregation level in ``grain``.

    ``levels`` maps each level name to the grouping column it adds, from coarsest to finest. Unlike Spark's rollup,
    this returns a grand total even for empty input. That requires a placeholder row, so measures must ignore nulls.
    """
    group_cols = list(levels.values())
    padded_df = with_placeholder_row(df)
    grain = first_matching_label(
        [(name, grouping(levels[name]) == 0) for name in reversed(levels)], GRAND_TOTAL
    )
    rollup_df = padded_df.rollup(*group_cols).agg(
        grain.alias("grain"), bool_or(IS_DATA).alias("_has_data"), *measures
    )
    filtered_df = rollup_df.filter(
        col("_has_data") | (col("grain") == GRAND_TOTAL)
    ).drop("_has_data")
    return filtered_df.select(
        "grain", *[column for column in filtered_df.columns if column != "grain"]
    )
