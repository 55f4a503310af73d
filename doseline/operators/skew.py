"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    equal_null,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from doseline.functions.text import all_of
from doseline.scratch import checkpoint
from doseline.session import shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.doseline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 5_000

MIN_HOT_KEYS = 1_000

MAX_BROADCAST_BYTES = 32 * 2**20


def hot_key_filter(rows: DataFrame, keys: Sequence[Column | str]) -> Column | None:
    """Return a predicate matching the most frequent keys in ``rows``, or None if there are no hot keys.

    A key is hot if it has at least ``spark.doseline.hotKeyRows`` rows. The number of hot keys is capped at twice the
    shuffle partition count (at least ``MIN_HOT_KEYS``), so any key beyond the cap has under half the rows of an
    average task. Detection costs one pre-aggregated count over key hashes. The choice of hot keys affects only how
    work is distributed, never the result.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    max_hot_keys = max(MIN_HOT_KEYS, 2 * shuffle_partitions(rows.sparkSession))
    key_hash = xxhash64(*keys)
    hot_keys_df = (
        rows.groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(col("count") >= threshold)
    )
    hot_hashes = [
        row.key_hash
        for row in hot_keys_df.orderBy(desc("count")).limit(max_hot_keys).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def join_null_safe(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``rows``."""
    aliases = {key: f"_their_{key}" for key in keys}
    join_condition = all_of(equal_null(key, alias) for key, alias in aliases.items())
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``rows`` to a lookup ``table`` with at most one row per key. Both sides may be large.

    Rows with hot keys use a broadcast join to avoid a shuffle. This is safe because the number of hot keys is bounded
    and each has at most one match. All other rows use a regular join. ``rows`` is read up to three times, so
    checkpoint it if it is expensive.
    """
    # Equal values of different types hash differently, so cast the keys on both sides to their common type.
    common_schema = rows.select(*keys).union(table.select(*keys)).schema
    is_hot = hot_key_filter(
        rows, [col(key).cast(field.dataType) for key, field in zip(keys, common_schema)]
    )
    if is_hot is None:
        return join_null_safe(rows, table, keys, how)
    table = checkpoint(table)
    hot_df = join_null_safe(
        rows.filter(is_hot), broadcast(table.filter(is_hot)), keys, how
    )
    return join_null_safe(rows.filter(~is_hot), table, keys, how).unionByName(hot_df)


def lookup_small(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table that is usually small, such as a code list. If its estimated size is within
    ``MAX_BROADCAST_BYTES``, broadcast it without scanning ``rows`` for hot keys; otherwise fall back to ``lookup``.
    """
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes > MAX_BROADCAST_BYTES:
        return lookup(rows, table, keys, how)
    return join_null_safe(rows, broadcast(table), keys, how)
