"""Write a corpus as shards of token ids in training order.

Texts are concatenated and split into fixed-length sequences. A keyed Feistel permutation assigns each sequence a slot
(its global position in training order), and ranges of slots are written as shards with a fixed stride. A trainer reads
the shards sequentially and needs only a slot number to resume.
"""

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, row_number, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doseline.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    unpack_rows,
)
from doseline.llm.feistel import FeistelPermutation
from doseline.llm.subwords import Vocabulary
from doseline.scratch import materialize
from doseline.session import session_setting, shuffle_partitions
from doseline.sources.storage import Folder

MANIFEST = "manifest.json"
INDEX = "index"
INDEX_SCHEMA = "slot long, sequence long, shard string, byte_offset long, n_tokens long, doc_ids array<long>, sha256 string"

# Texts are concatenated in hash groups. Capping the group count bounds the size of the broadcast offsets table.
MAX_GROUPS = 2**18
_DOCUMENTS_PER_GROUP = 64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to read the shards. It is written last, so output without a manifest is incomplete."""

    vocabulary: str
    dtype: str
    end_id: int
    tokens: int
    sequence_length: int
    shard_sequences: int
    key: int

    @classmethod
    def read(cls, location: str) -> "Manifest":
        return cls(**json.loads(Folder(location).read_text(MANIFEST)))

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset for a slot."""
        shard, index_in_shard = divmod(slot, self.shard_sequences)
        return f"shard-{shard:08d}.bin", index_in_shard * self.stride


def write_shards(
    documents: DataFrame,
    location: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    shard_sequences: int = 2048,
    key: int = 0,
    waves: int = 3,
) -> DataFrame:
    """Write the full ``text`` of every row to token shards in a new ``location``, and return the persisted index.

    The index has one row per sequence: its ``slot``, its ``sequence`` number before the permutation, its ``shard`` and
    ``byte_offset``, ``n_tokens`` excluding padding, its ordered ``doc_ids``, and the ``sha256`` of its bytes. Only the
    last sequence is padded, using the end token id. Shards are written in ``waves`` sequential batches to limit how
    many tokens are held in shuffle files at once. The output depends only on the rows and the permutation ``key``, not
    on partitioning, waves or retries.

    Null or empty text is written as a single end token. Duplicate rows are all written, but spread apart. A null
    ``doc_id`` is indexed as null, other columns are ignored, and empty input produces no shards. Raises
    ``FileExistsError`` if the location already has a manifest.
    """
    if min(sequence_length, shard_sequences, waves) < 1:
        raise ValueError(
            "The sequence length, the sequences per shard and the waves must be positive"
        )
    spark = documents.sparkSession
    folder = Folder(location).create()
    if folder.has_file(MANIFEST):
        raise FileExistsError(f"{location} already holds training shards")

    with session_setting(
        spark, _SHUFFLE_CLEANUP_CONF, "true"
    ), folder.staging() as staging_folder:
        stream, n_tokens = _build_token_stream(documents, vocabulary, key)
        manifest = Manifest(
            vocabulary.name,
            vocabulary.dtype,
            vocabulary.end_id,
            n_tokens,
            sequence_length,
            shard_sequences,
            key,
        )
        shards_per_wave = math.ceil(manifest.shards / waves) or 1
        index_paths = []
        for first_shard in range(0, manifest.shards, shards_per_wave):
            shards = range(
                first_shard, min(first_shard + shards_per_wave, manifest.shards)
            )
            segments = _split_into_slots(stream, manifest, shards)
            index_paths.append(f"{folder.location}/{INDEX}/from-{first_shard:08d}")
            _write_shard_partitions(
                segments, manifest, folder, staging_folder
            ).write.parquet(index_paths[-1])
    folder.write_text(MANIFEST, json.dumps(asdict(manifest), indent=2))
    return (
        spark.read.schema(INDEX_SCHEMA)
        .parquet(*index_paths)
        .withMetadata("shard", {"location": folder.location})
    )


def read_sequences(location: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Does not require a Spark session."""
    folder = Folder(location)
    manifest = Manifest.read(location)
    for shard, slot_locations in groupby(
        map(manifest.locate, range(first_slot, manifest.sequences)), itemgetter(0)
    ):
        with folder.open(shard) as file:
            for _, offset in slot_locations:
                yield np.frombuffer(
                    file.read_at(manifest.stride, offset), manifest.dtype
                )


def _build_token_stream(
    documents: DataFrame, vocabulary: Vocabulary, key: int
) -> tuple[DataFrame, int]:
    """Tokenize each text and assign it a start offset in a single token stream.

    Returns the (``doc_id``, ``ids``, ``start``) rows and the total token count.
    """
    n_groups = min(MAX_GROUPS, documents.count() // _DOCUMENTS_PER_GROUP + 1)
    encoded = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(col("doc_id").cast("long"), "text", lit(key)).alias("order"),
        vocabulary.ids("text").alias("ids"),
    )
    grouped = encoded.withColumns(
        {"group": pmod("order", n_groups), "length": vocabulary.length("ids")}
    )
    dup_rank = row_number().over(
        Window.partitionBy("group", "order").orderBy("doc_id", "ids")
    )
    window = (
        Window.partitionBy("group")
        .orderBy("repeat", "order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end = (
        grouped.repartition("group")
        .withColumn("repeat", dup_rank)
        .withColumn("end", F.sum("length").over(window))
    )
    persisted = materialize(
        with_end.select("doc_id", "group", "length", "end", "ids"), compression="zstd"
    )

    sizes = (
        persisted.groupBy("group")
        .agg(F.max("end").alias("size"))
        .toArrow()
        .sort_by("group")
    )
    offsets = lengths_to_offsets(sizes["size"].to_numpy())
    offsets_df = persisted.sparkSession.createDataFrame(
        pa.table({"group": sizes["group"], "offset": offsets[:-1]})
    )
    start = col("offset") + col("end") - col("length")
    return persisted.join(broadcast(offsets_df), "group").select(
        "doc_id", "ids", start.alias("start")
    ), int(offsets[-1])


def _split_into_slots(
    stream: DataFrame, manifest: Manifest, shards: range
) -> DataFrame:
    """Split texts at sequence boundaries and return the segments whose slots fall in ``shards``.

    Each partition gets a range of whole shards. Slots are dense, so equal ranges are balanced without sampling.
    """
    n_partitions = min(len(shards), shuffle_partitions(stream.sparkSession))
    permutation = FeistelPermutation(manifest.sequences, manifest.key)
    seq_len = manifest.sequence_length

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = unpack_rows(batch["ids"].to_pylist(), manifest.dtype)
            starts = batch["start"].to_numpy()
            counts = (starts + np.diff(offsets) - 1) // seq_len - starts // seq_len + 1
            text_idx = offsets_to_row_indices(lengths_to_offsets(counts))
            seq_ids = concat_ranges(starts // seq_len, counts)
            segment_starts = np.maximum(seq_ids * seq_len, starts[text_idx])
            slots = permutation.forward(seq_ids)
            shard_ids = slots // manifest.shard_sequences
            segments = {
                "range": (
                    (shard_ids - shards.start) * n_partitions // len(shards)
                ).astype(np.int32),
                "slot": slots,
                "start": segment_starts,
                "doc_id": batch["doc_id"].take(text_idx),
                "ids": binary_array(
                    ids,
                    np.append(
                        offsets[text_idx] + segment_starts - starts[text_idx], len(ids)
                    ),
                ),
            }
            yield pa.record_batch(segments).filter(
                (shard_ids >= shards.start) & (shard_ids < shards.stop)
            )

    segments = stream.mapInArrow(
        split_batches, "range int, slot long, start long, doc_id long, ids binary"
    )
    return segments.repartitionById(n_partitions, "range").drop("range")


def _write_shard_partitions(
    segments: DataFrame, manifest: Manifest, folder: Folder, staging_folder: Folder
) -> DataFrame:
    """Stream each partition's segments into shard files and return one index row per sequence.

    Each shard is staged and only published once complete.
    """
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))
    padding = np.full(
        manifest.sequence_length, manifest.end_id, manifest.dtype
    ).tobytes()

    def write_sequence(file: pa.NativeFile, sequence_rows: Iterator[tuple]) -> dict:
        slots, starts, doc_ids, chunks = zip(*sequence_rows)
        content = b"".join(chunks)
        padded = content + padding[len(content) :]
        file.write(padded)
        n_tokens = len(content) // np.dtype(manifest.dtype).itemsize
        digest = hashlib.sha256(padded).hexdigest()
        entry = (
            slots[0],
            starts[0] // manifest.sequence_length,
            *manifest.locate(slots[0]),
            n_tokens,
            doc_ids,
            digest,
        )
        return dict(zip(schema.names, entry))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for shard, shard_rows in groupby(rows, lambda row: manifest.locate(row[0])[0]):
            with folder.publishing(shard, via=staging_folder) as file:
                entries = [
                    write_sequence(file, sequence)
                    for _, sequence in groupby(shard_rows, itemgetter(0))
                ]
            yield pa.RecordBatch.from_pylist(entries, schema)

    return segments.sortWithinPartitions("slot", "start").mapInArrow(
        write_partition, INDEX_SCHEMA
    )
