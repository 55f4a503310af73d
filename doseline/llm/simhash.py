"""Near-duplicate detection with SimHash (Charikar, 2002), matching texts by fingerprint Hamming distance.

Fingerprints are deduplicated first, so exact copies collapse to one point. The top levels of a vantage-point forest,
built on a small sample, then partition all points into overlapping shards, and each shard finds its matching pairs
with local trees. The sample only affects load balancing; matching is exact. A shard emits at most one edge per point,
which is enough to preserve the connected components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, pmod, xxhash64

from doseline.llm.arrays import mix64, concat_ranges
from doseline.llm.frames import (
    map_texts,
    pack_columns,
    serialize_packed_row,
    unpack_columns,
)
from doseline.llm.vantage_trees import (
    cluster_by_hamming_distance,
    partition_bits,
    build_tree,
)
from doseline.operators.components import connected_components
from doseline.operators.ranking import first_per_key
from doseline.operators.skew import lookup
from doseline.scratch import materialize

HASH_SEED = 42

# Cap on the sample size. The sampling rate is at most 1/16 of the distinct fingerprints.
MAX_SAMPLE = 2**20

_SAMPLE_PER_SHARD = 64
_MIN_SHARD_SIZE = 1024
_SHARDS_PER_TREE = 4
_SHINGLES_PER_CHUNK = 2**15
_NULL_ID_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Shingles have ``shingle_words`` words, and fingerprints match within a Hamming distance of
    ``max_distance``. ``shard_points`` is the approximate limit on distinct fingerprints per task.
    """

    shingle_words: int = 4
    max_distance: int = 4
    shard_points: int = 2**18

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance < 64
            or self.shard_points < 1
        ):
            raise ValueError(f"SimHash settings out of range: {self}")


def fingerprint(
    text: Column | str, shingle_words: int = SimHash.shingle_words
) -> Column:
    """Compute the 64-bit SimHash as a signed long: the bits set in over half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace with A-Z lowercased, and shingles are space-joined words. Repeated shingles
    count each time. A text with too few words forms one shingle; a null or blank text has fingerprint zero.
    """

    def fingerprint_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_compute_simhash(text, shingle_words) for text in texts), "<i8"
            )
        )

    return map_texts(text, fingerprint_batch, "long")


def find_near_duplicate_groups(
    documents: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Null and empty texts share fingerprint zero, which is matched like any other. Duplicate rows are preserved. Null
    ids sort last, so ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    fingerprints = _fingerprint_documents(documents, settings)
    joined = lookup(
        fingerprints,
        _assign_component_ids(_points(fingerprints), settings),
        ["fingerprint"],
        "inner",
    )
    return joined.select(
        "doc_id",
        "fingerprint",
        nullif("component_id", lit(_NULL_ID_SENTINEL)).alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Keep only the row with the minimum ``doc_id``, unchanged, from each group of ``find_near_duplicate_groups``.

    Ties on id are broken by row content. Null and empty texts are deduplicated to a single row.
    """
    points = _points(_fingerprint_documents(documents, settings))
    duplicates = connected_components(_links(points, settings)).select(
        "node.fingerprint"
    )
    canonical = points.join(duplicates, "fingerprint", "left_anti")
    keys = ["id", "text_hash"]
    packed = pack_columns(
        documents, id=_doc_id_or_sentinel(), text_hash=xxhash64("text")
    )
    return unpack_columns(
        first_per_key(packed, keys, [xxhash64(serialize_packed_row())]).join(
            canonical, keys, "left_semi"
        )
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, start, None) for start in range(width)])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _doc_id_or_sentinel() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))


def _fingerprint_documents(documents: DataFrame, settings: SimHash) -> DataFrame:
    fingerprint_col = fingerprint("text", settings.shingle_words).alias("fingerprint")
    return materialize(
        documents.select("doc_id", xxhash64("text").alias("text_hash"), fingerprint_col)
    )


def _points(fingerprints: DataFrame) -> DataFrame:
    """Deduplicate by fingerprint, keeping the first row ordered by ``id`` and ``text_hash``."""
    candidates = fingerprints.select(
        _doc_id_or_sentinel().alias("id"), "text_hash", "fingerprint"
    )
    return materialize(first_per_key(candidates, ["fingerprint"], ["id", "text_hash"]))


def _assign_component_ids(points: DataFrame, settings: SimHash) -> DataFrame:
    """Map each distinct fingerprint to its ``component_id``."""
    roots = connected_components(_links(points, settings)).select(
        "node.fingerprint", col("root.id").alias("root")
    )
    component_id = coalesce("root", "id").alias("component_id")
    return points.join(roots, "fingerprint", "left").select("fingerprint", component_id)


def _links(points: DataFrame, settings: SimHash) -> DataFrame:
    """Return edges that span the components of the near-duplicate graph. Endpoints are structs that sort by id."""

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        shard = shard.select(["id", "fingerprint"]).sort_by(
            [("id", "ascending"), ("fingerprint", "ascending")]
        )
        fingerprints = shard["fingerprint"].to_numpy().view(np.uint64)
        roots = cluster_by_hamming_distance(
            fingerprints, settings.max_distance, np.random.default_rng(1)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        nodes = shard.to_struct_array()
        return pa.table(
            {"one": nodes.take(non_roots), "other": nodes.take(roots[non_roots])}
        )

    node_type = "struct<id: long, fingerprint: long>"
    shards = _assign_to_shards(points.select("id", "fingerprint"), settings).groupBy(
        "tree", "leaf", "tile"
    )
    return shards.applyInArrow(find_shard_edges, f"one {node_type}, other {node_type}")


def _assign_to_shards(points: DataFrame, settings: SimHash) -> DataFrame:
    """Replicate each point to every shard (``tree``, ``leaf``, ``tile``) that needs it.

    A leaf that no vantage point can split is hash-partitioned into buckets, and each pair of buckets forms a tile.
    """
    total = points.count()
    shard_points = min(
        settings.shard_points, max(_MIN_SHARD_SIZE, total // _SHARDS_PER_TREE)
    )
    modulus = max(
        max(shard_points, _MIN_SHARD_SIZE) // _SAMPLE_PER_SHARD,
        math.ceil(2 * total / MAX_SAMPLE),
    )
    sample = (
        points.filter(pmod(xxhash64("fingerprint"), modulus) == 0)
        .select("fingerprint")
        .limit(MAX_SAMPLE)
    )
    sample = sample.toArrow()["fingerprint"].to_numpy().view(np.uint64)
    rng = np.random.default_rng(0)
    leaf_size = max(1, shard_points // modulus)
    forest = []
    for mask, overlap in partition_bits(settings.max_distance, rng):
        tree, _, leaves = build_tree(sample, mask, overlap, leaf_size, rng)
        sizes = np.bincount(leaves, minlength=len(tree.inner))
        forest.append((tree, np.maximum(2, -(-2 * sizes // leaf_size))))

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            hashes = (mix64(fingerprints.view(np.uint64)) >> 1).astype(np.int64)
            for tree_id, (tree, n_buckets) in enumerate(forest):
                idx, leaf = tree.leaves(fingerprints.view(np.uint64))
                n_copies = n_buckets[leaf] - 1
                idx = np.repeat(idx, n_copies)
                leaf = np.repeat(leaf, n_copies)
                offset = concat_ranges(1, n_copies)
                bucket = hashes[idx] % n_buckets[leaf]
                paired_bucket = (hashes[idx] % n_buckets[leaf] + offset) % n_buckets[
                    leaf
                ]
                tile = np.minimum(bucket, paired_bucket) * n_buckets[leaf] + np.maximum(
                    bucket, paired_bucket
                )
                shard_key = {
                    "tree": np.full(len(leaf), tree_id),
                    "leaf": leaf,
                    "tile": tile,
                }
                yield pa.record_batch(
                    {**shard_key, "id": ids[idx], "fingerprint": fingerprints[idx]}
                )

    return points.mapInArrow(
        route_to_shards, "tree long, leaf long, tile long, id long, fingerprint long"
    )
