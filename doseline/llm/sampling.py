"""Deterministic sampling of labelled documents, with a hard size limit, for training classifiers."""

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    log2,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from doseline.llm.frames import utf8
from doseline.scratch import materialize
from doseline.session import create_small_dataframe

MAX_CLASSES = 1_000

# Per-row overhead added to the text size, so that a byte limit also bounds the row count.
ROW_BYTES = 64

_BUCKETS_PER_HALVING = 64


def class_names(examples: DataFrame) -> list[str]:
    """Return the sorted distinct ``label`` values. Raise ``ValueError`` if there are more than ``MAX_CLASSES``."""
    names = sorted(
        row.label
        for row in examples.select("label").distinct().limit(MAX_CLASSES + 1).collect()
    )
    if len(names) > MAX_CLASSES:
        raise ValueError(f"The labels have more than {MAX_CLASSES} different values")
    return names


def sample_per_class(
    examples: DataFrame, key: Column, size: Column, max_bytes_per_class: int
) -> DataFrame:
    """Sample whole rows up to ``max_bytes_per_class`` for each ``label``, keeping all rows if they fit.

    ``label`` must be a low-cardinality string column. Rows are hashed by ``key`` into at most 4,000 buckets of
    geometrically decreasing size. The size of each bucket is computed, and buckets are then selected greedily, starting
    with the smallest, if they fit the remaining budget. The sample does not depend on partitioning.
    """
    uniform = (shiftrightunsigned(xxhash64(key, lit("sample")), 2) + 1) / 2**62
    bucketed = examples.withColumn("lot", floor(log2(uniform) * _BUCKETS_PER_HALVING))
    used_bytes, selected = Counter(), []
    for label, bucket, bucket_bytes in sorted(
        bucketed.groupBy("label", "lot").agg(F.sum(size + ROW_BYTES)).collect()
    ):
        if used_bytes[label] + bucket_bytes <= max_bytes_per_class:
            used_bytes[label] += bucket_bytes
            selected.append((label, bucket))
    selected_df = create_small_dataframe(
        examples.sparkSession, selected, "label string, lot long"
    )
    return bucketed.join(broadcast(selected_df), ["label", "lot"], "left_semi").drop(
        "lot"
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_bytes`` of (``text`` as bytes, ``positive``) rows, with half the budget for each class.

    ``labels`` needs ``doc_id`` and the column named by ``label_col``; rows whose label is neither 0 nor 1 are dropped.
    Sampling uses only ids and lengths, so no text is shuffled.
    """
    doc_labels = labels.select(
        "doc_id", col(label_col).try_cast("int").cast("string").alias("label")
    )
    doc_sizes = documents.select("doc_id", octet_length(utf8("text")).alias("size"))
    candidates = materialize(
        doc_sizes.join(
            doc_labels.filter(col("label").isin("0", "1")).distinct(), "doc_id"
        )
    )
    sampled = (
        sample_per_class(candidates, col("doc_id"), col("size"), max_bytes // 2)
        .drop("size")
        .distinct()
    )
    texts = documents.select("doc_id", utf8("text").alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return texts.select("text", (col("label") == "1").alias("positive"))


def collect_sample(sample: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """Collect, deduplicate and sort a ``sample_labelled_documents`` result, returning its texts and boolean labels."""
    table = sample.toArrow()
    examples = sorted(
        set(zip(table["text"].to_pylist(), table["positive"].to_pylist()))
    )
    return [text for text, _ in examples], np.array(
        [is_positive for _, is_positive in examples], bool
    )
