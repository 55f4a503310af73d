"""Predefined queries that run each corpus operator, with its production settings, on a full table of a dataset.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Queries that train a model exclude one
fold of the documents from training and flag it as ``held_out``, so that the model can be evaluated on unseen rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
)

from doseline.llm.decontamination import find_benchmark_passages
from doseline.llm.extraction import extract_main_text, train_block_classifier
from doseline.llm.frames import repartition_if_small
from doseline.llm.language import identify_languages, train_identifier
from doseline.llm.likelihood import score_documents
from doseline.llm.mixing import count_tokens, plan_mixture
from doseline.llm.neighbours import find_nearest_neighbours
from doseline.llm.quality import score_quality, train_quality_model
from doseline.llm.shards import write_shards
from doseline.llm.simhash import find_near_duplicate_groups
from doseline.llm.subwords import Vocabulary
from doseline.llm.toxicity import score_toxicity, train_toxicity_model
from doseline.scratch import scratch_location
from doseline.sources.dataset import read_table


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance sources with temperature sampling, returning one row per draw of a corpus-sized mixture."""
    token_counts_df = count_tokens(_read_documents(spark, data_dir), Vocabulary())
    mixture = plan_mixture(token_counts_df)
    return mixture.draw(token_counts_df).withColumn("exponent", lit(mixture.exponent))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the attention model and a unigram baseline."""
    return score_documents(
        _read_documents(spark, data_dir), ~_in_fold(2, of=7), Vocabulary()
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10
    ).withColumnRenamed("distance", "score")


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and return the index, with ``location`` in the ``shard`` column metadata."""
    return write_shards(
        _read_documents(spark, data_dir),
        scratch_location(spark, "shards"),
        Vocabulary(),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, count and digest of matched items, and spans."""
    matches_df = find_benchmark_passages(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    spans = to_json("spans").alias("spans")
    return matches_df.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated", spans
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages_df = extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages")),
        train_block_classifier(),
    )
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being labelled good quality."""
    held_out = _in_fold(1, of=3)
    labels_df = read_table(spark, data_dir, "labels")
    model = train_quality_model(
        read_table(spark, data_dir, "documents"), labels_df.filter(~held_out)
    )
    scored_df = score_quality(_read_documents(spark, data_dir), model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging it as ``rejected`` if even the best match is a poor fit."""
    held_out = _in_fold(2, of=4)
    identifier = train_identifier(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    scored_df = identify_languages(_read_documents(spark, data_dir), identifier)
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being labelled toxic and locate its offending sentences."""
    held_out = _in_fold(1, of=3)
    labels_df = read_table(spark, data_dir, "labels")
    model = train_toxicity_model(
        read_table(spark, data_dir, "documents"), labels_df.filter(~held_out)
    )
    scored_df = score_toxicity(_read_documents(spark, data_dir), model).withColumn(
        "offending", to_json("offending")
    )
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
