"""Corpus pipeline: filter by language, deduplicate, decontaminate, mix sources, and write token shards.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All stages except the last
return input rows with their columns unchanged. See each operator's docstring for how it handles nulls, duplicate rows
and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from doseline.llm.decontamination import drop_contaminated
from doseline.llm.frames import repartition_if_small
from doseline.llm.language import drop_rejected, train_identifier
from doseline.llm.mixing import count_tokens, plan_mixture
from doseline.llm.shards import write_shards
from doseline.llm.simhash import drop_near_duplicates
from doseline.llm.subwords import Vocabulary
from doseline.scratch import materialize, scratch_location
from doseline.sources.dataset import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the ``lang`` column."""
    return drop_rejected(repartition_if_small(docs), train_identifier(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(repartition_if_small(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the dataset's benchmark."""
    return drop_contaminated(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones to balance the corpus while preserving its size."""
    return plan_mixture(
        count_tokens(repartition_if_small(docs), Vocabulary())
    ).resample(docs)


def write_training_order(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Write token shards to the shared directory and return their index, with each path in the ``shard`` column."""
    return write_shards(
        repartition_if_small(docs), scratch_location(spark, "shards"), Vocabulary()
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_shards", write_training_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), compression="zstd")
    return docs
