"""Approximate nearest neighbour search in Euclidean distance using LSH collision counting.

Implements query-aware LSH (Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor
Search", VLDB 2015). Each random projection of the vectors is stored as a sorted array. A vector collides with a query
when it falls in a window centred on the query's projection. Widening the windows replaces rehashing at a larger radius
(virtual rehashing), and exact distances are computed for candidates that reach the collision threshold.

The search stops when the k-th nearest candidate is within the radius. Every closer vector is then also within it, and
so has been checked with at least the configured probability, regardless of the data distribution.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from doseline.llm.arrays import concat_ranges

# Window half-width as a multiple of the radius. The paper derives this as optimal for an approximation ratio of 2.
_HALF_WIDTH = 1.36

_MIN_GROWTH_FACTOR = 1.1
_MIN_SHARDS = 8


@dataclass(frozen=True)
class Search:
    """Settings for the nearest neighbour search.

    ``recall`` is the minimum probability of finding each true neighbour. More ``projections`` mean fewer exact distance
    computations, and the radius grows by a factor of at most ``growth`` per iteration. Each task holds up to about
    ``shard_vectors`` vectors and ``block_queries`` queries.
    """

    projections: int = 96
    recall: float = 0.97
    growth: float = 2.0
    shard_vectors: int = 16_384
    block_queries: int = 2_048
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.recall < 1 and self.growth > 1 and 0 < self.projections < 1000
        ):
            raise ValueError(f"Search settings out of range: {self}")

    def collision_threshold(self) -> int:
        """Return the highest collision count that a vector at the search radius reaches with probability ``recall``."""
        n = self.projections
        p = math.erf(_HALF_WIDTH / math.sqrt(2))
        binomial_pmf = [
            math.comb(n, hits) * p**hits * (1 - p) ** (n - hits)
            for hits in range(n + 1)
        ]
        return max(1, int(np.searchsorted(np.cumsum(binomial_pmf), 1 - self.recall)))


class CollisionIndex:
    """LSH index holding the sorted random projections of one shard's vectors."""

    def __init__(self, vectors: np.ndarray, config: Search):
        self._vectors = vectors
        self._growth = config.growth
        self._threshold = config.collision_threshold()
        self._directions = np.random.default_rng(config.seed).normal(
            size=(config.projections, vectors.shape[1])
        )
        projected = self._directions @ vectors.T
        self._order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, self._order, axis=1)
        self._array_starts = np.arange(config.projections) * len(vectors)

    def nearest(
        self, queries: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and distances of the ``k`` nearest vectors found for each query.

        Ties are broken by the lower row index.
        """
        k = min(k, len(self._vectors))
        centres = queries @ self._directions.T
        low = self._places(centres, "left")
        high, radius = low.copy(), np.zeros(len(queries))
        collisions = np.zeros((len(queries), len(self._vectors)), np.int16)
        top_k = [(np.empty(0, np.intp), np.empty(0))] * len(queries)
        kth_distance = np.full(len(queries), np.inf)
        active = np.arange(len(queries))
        while len(active):
            half_width = _HALF_WIDTH * radius[active, None]
            lower = self._places(centres[active] - half_width, "left")
            upper = self._places(centres[active] + half_width, "right")
            for query, new_low, new_high in zip(active, lower, upper):
                new_rows = self._rows_between(new_low, low[query]), self._rows_between(
                    high[query], new_high
                )
                candidates = self._count(collisions[query], new_rows)
                if len(candidates):
                    top_k[query] = self._verify(
                        queries[query], candidates, top_k[query], k
                    )
                    kth_distance[query] = (
                        top_k[query][1][-1] if len(top_k[query][1]) == k else np.inf
                    )
            low[active], high[active] = lower, upper
            active = active[
                (kth_distance[active] > radius[active])
                & (upper - lower < len(self._vectors)).any(axis=1)
            ]
            next_entry_radius = self._radius_to_next_entries(
                centres[active], low[active], high[active]
            )
            expanded_radius = np.maximum(
                radius[active], next_entry_radius
            ) * self._next_growth(collisions[active], k)
            radius[active] = np.minimum(expanded_radius, kth_distance[active])
        return top_k

    def _places(self, values: np.ndarray, side: str) -> np.ndarray:
        return np.stack(
            [
                array.searchsorted(value, side)
                for array, value in zip(self._sorted, values.T)
            ],
            axis=1,
        )

    def _rows_between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return self._order.take(
            concat_ranges(self._array_starts + starts, stops - starts)
        )

    def _count(
        self, collisions: np.ndarray, new_rows: tuple[np.ndarray, ...]
    ) -> np.ndarray:
        """Increment ``collisions`` for rows that just entered a window, and return those that cross the threshold."""
        was_below_threshold = collisions < self._threshold
        for rows in new_rows:
            collisions += np.bincount(rows, minlength=len(collisions))
        return np.flatnonzero(was_below_threshold & (collisions >= self._threshold))

    def _verify(
        self, query: np.ndarray, candidates: np.ndarray, top_k: tuple, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = np.concatenate(
            [top_k[1], np.linalg.norm(self._vectors[candidates] - query, axis=1)]
        )
        candidates = np.concatenate([top_k[0], candidates])
        nearest = np.lexsort((candidates, distances))[:k]
        return candidates[nearest], distances[nearest]

    def _next_growth(self, collisions: np.ndarray, k: int) -> np.ndarray:
        """Return the radius growth factor for each query.

        Growth is damped just before the first ``k`` vectors reach the threshold, to avoid admitting far more than that.
        """
        kth_highest = np.partition(collisions, -k, axis=1)[:, -k]
        damped = np.minimum(
            (self._threshold + 1) / np.maximum(kth_highest, 1) * _MIN_GROWTH_FACTOR,
            self._growth,
        )
        return np.where(kth_highest < self._threshold, damped, self._growth)

    def _radius_to_next_entries(
        self, centres: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the median radius at which the windows that can still expand gain another vector.

        This adapts the search to the scale of the data.
        """
        below = np.where(
            low > 0, centres - self._sorted.take(self._array_starts + low - 1), np.nan
        )
        above = self._sorted.take(self._array_starts + high, mode="clip") - centres
        return (
            np.nanmedian(
                np.fmin(below, np.where(high < len(self._vectors), above, np.nan)),
                axis=1,
            )
            / _HALF_WIDTH
        )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, config: Search = Search()
) -> DataFrame:
    """Return the ``k`` nearest vectors found for each query as (``query_id``, ``rank``, ``vec_id``, ``distance``).

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Vectors are hash-partitioned into shards
    and queries into blocks by id, so duplicate vectors cause no skew. Every block searches every shard. Distances are
    exact in double precision. Ties are broken by the smaller id, and a query never matches its own id.

    Rows are dropped if their id is null, or if their vector is null, all zeros, or contains a null or non-finite value.
    Rows with the same id are deduplicated to the lexicographically smallest vector. Only vectors of the same dimension
    are compared. Empty input produces no rows.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    n_shards = max(_MIN_SHARDS, math.ceil(vectors.count() / config.shard_vectors))
    n_blocks = max(1, math.ceil(queries.count() / config.block_queries))

    def assign_tiles(df: DataFrame, shard: Column, block: Column) -> DataFrame:
        df = df.withColumn("shard", shard).withColumn("block", block)
        tile = (col("shard") * n_blocks + col("block")).cast("long")
        return df.select(
            "vec_id", "embedding", tile.alias("tile"), size("embedding").alias("length")
        )

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard, block, k, config)

    shards = assign_tiles(
        vectors, pmod(xxhash64("vec_id"), n_shards), explode_range(n_blocks)
    ).groupBy("tile", "length")
    blocks = assign_tiles(
        queries, explode_range(n_shards), pmod(xxhash64("vec_id"), n_blocks)
    ).groupBy("tile", "length")
    candidates = shards.cogroup(blocks).applyInArrow(
        search_tile, "query_id long, vec_id long, distance double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    ranked = candidates.filter("query_id != vec_id").select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    )
    return ranked.filter(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    is_finite = (min_value > -math.inf) & (max_value < math.inf)
    valid_df = df.filter(
        col("vec_id").isNotNull()
        & has_no_nulls
        & is_finite
        & ((min_value != 0) | (max_value != 0))
    )
    return valid_df.select(
        col("vec_id").cast("long").alias("vec_id"), col("embedding").alias("embedding")
    )


def _search_tile(shard: pa.Table, block: pa.Table, k: int, config: Search) -> pa.Table:
    """Find ``k + 1`` neighbours in the shard for each query, since one of them may be the query itself."""
    if not shard.num_rows or not block.num_rows:
        return pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "distance": np.empty(0),
            }
        )
    (vector_ids, vectors), (query_ids, queries) = _to_ids_and_matrix(
        shard
    ), _to_ids_and_matrix(block)
    row_indices, distances = zip(
        *CollisionIndex(vectors, config).nearest(queries, k + 1)
    )
    return pa.table(
        {
            "query_id": np.repeat(
                query_ids, [len(neighbours) for neighbours in row_indices]
            ),
            "vec_id": vector_ids[np.concatenate(row_indices)],
            "distance": np.concatenate(distances),
        }
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the table's sorted, deduplicated ids and the matrix of their vectors."""
    ids = table["vec_id"].to_numpy()
    vectors = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(ids), -1)
    )
    order = (
        np.argsort(ids)
        if len(np.unique(ids)) == len(ids)
        else np.lexsort([*vectors.T[::-1], ids])
    )
    unique_ids, first_indices = np.unique(ids[order], return_index=True)
    return unique_ids, vectors[order[first_indices]]
