"""Scoring texts with a causal self-attention language model that is trained on the corpus itself.

Training is one pass over every training token. A hash of each text deals it to one of a few periods, and within that
to a lane of bounded size. The lanes of a period descend from the same weights side by side, and their results are
averaged (McDonald et al., "Distributed Training Strategies for the Structured Perceptron", 2010). Lanes depend on the
texts alone and averages are summed in fixed point, so neither partitioning nor a retried task changes the model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from doseline.llm.arrays import unpack_rows
from doseline.llm.attention import (
    Architecture,
    AttentionModel,
    Network,
    TokenTable,
    Windows,
)
from doseline.llm.descent import Adam
from doseline.llm.frames import batch_by_bytes, map_texts
from doseline.llm.subwords import Vocabulary
from doseline.llm.word_counts import MAX_WORDS_IN_TASKS, count_words
from doseline.scratch import materialize
from doseline.session import shuffle_partitions

_CONTEXT_BUCKETS = 127
_CLUSTERING_STEPS = 12
_PSEUDO_COUNT = 0.05
_FIXED_POINT = 2.0**40


@dataclass(frozen=True)
class TrainingConfig:
    """How the pass over the corpus is divided.

    A lane has about ``lane_tokens`` tokens or fewer. It takes steps of at most ``batch_windows`` windows, and smaller
    ones if it would otherwise take fewer than ``lane_steps``. The rate falls from ``rate`` to zero over all periods.
    """

    periods: int = 3
    min_lanes: int = 4
    lane_tokens: int = 2**22
    lane_steps: int = 400
    batch_windows: int = 128
    rate: float = 0.02
    seed: int = 0


def score_documents(
    documents: DataFrame,
    learn_from: Column,
    vocabulary: Vocabulary,
    sizes: Architecture = Architecture(),
    training: TrainingConfig = TrainingConfig(),
    max_words_in_tasks: int = MAX_WORDS_IN_TASKS,
) -> DataFrame:
    """Train on the rows for which ``learn_from`` is true, and score the whole ``text`` of every row.

    Returns for each row ``doc_id`` and ``held_out``; the word baseline's ``n_tokens``, ``n_known``, ``train_tokens``
    and ``base_score``; and the model's ``score``, ``n_subwords`` and ``perplexity`` per subword. Both scores are log10
    probabilities of the text and its end. A null text is empty. Repeated rows and null ids are scored like any others,
    other columns are ignored, and with nothing to learn from the model stays as it was initialised.
    """
    is_training = coalesce(learn_from, lit(False))
    rows = documents.select("doc_id", "text", (~is_training).alias("held_out"))
    words = count_words(rows.filter(~col("held_out")), max_words_in_tasks)
    encoded = rows.select(
        "doc_id",
        "held_out",
        vocabulary.ids("text").alias("ids"),
        words.tally("text").alias("tally"),
    )
    numbered = encoded.select(
        "doc_id",
        "held_out",
        "ids",
        "tally.*",
        monotonically_increasing_id().alias("row"),
    )
    stored = materialize(numbered, compression="zstd")

    model = train_model(stored.filter(~col("held_out")), vocabulary, sizes, training)
    scored = stored.withColumns(
        {
            "score": log10_probability(model, vocabulary, "ids"),
            "n_subwords": vocabulary.length("ids"),
        }
    ).drop("ids", "rare")
    whole = scored.join(words.rare_totals(stored, "row"), "row", "left").fillna(
        0, ["rare_known", "rare_log_counts"]
    )
    return whole.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + col("rare_known")).alias("n_known"),
        lit(words.tokens).cast("long").alias("train_tokens"),
        words.log10_probability(
            col("n_tokens"), col("log_counts") + col("rare_log_counts")
        ).alias("base_score"),
        "score",
        "n_subwords",
        F.pow(10.0, -col("score") / col("n_subwords")).alias("perplexity"),
    )


def log10_probability(
    model: AttentionModel, vocabulary: Vocabulary, ids: Column | str
) -> Column:
    """The model's score for a column made by ``Vocabulary.ids``."""
    dtype = vocabulary.dtype
    end_id = vocabulary.end_id

    def score(texts: list[bytes]) -> pa.Array:
        windows = Windows(*unpack_rows(texts, dtype), end_id, model.sizes)
        return pa.array(model.log_probabilities(windows) / math.log(10))

    return map_texts(ids, score, "double")


def train_model(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    sizes: Architecture,
    training: TrainingConfig,
) -> AttentionModel:
    """Train on a stored table with ``doc_id`` and ``ids``, which is read once for counts and once for each period."""
    contexts = _count_contexts(encoded, vocabulary)
    model = AttentionModel.untrained(
        sizes, _build_token_table(contexts, sizes), training.seed
    )
    lanes = max(
        training.min_lanes,
        math.ceil(contexts.sum() / training.periods / training.lane_tokens),
    )
    tasks = min(lanes, shuffle_partitions(encoded.sparkSession))
    dealt = encoded.select(
        "ids", pmod(xxhash64("doc_id", "ids"), lanes * training.periods).alias("lot")
    )
    for period in range(training.periods):
        share = dealt.select(
            "ids", (col("lot") - period * lanes).cast("int").alias("lane")
        )
        share = share.filter(col("lane").between(0, lanes - 1)).repartitionById(
            tasks, "lane"
        )
        model = _train_period(share, model, vocabulary, training, period)
    return model


def _train_period(
    share: DataFrame,
    model: AttentionModel,
    vocabulary: Vocabulary,
    training: TrainingConfig,
    period: int,
) -> AttentionModel:
    """The mean of the lanes' models, weighted by their tokens. The cell after the last weight sums those weights."""
    dtype = vocabulary.dtype
    end_id = vocabulary.end_id

    def train_lane(lane: pa.Table) -> pa.Table:
        ids, bounds = unpack_rows(sorted(lane["ids"].to_pylist()), dtype)
        weights = _run_sgd_pass(
            model, Windows(ids, bounds, end_id, model.sizes), training, period
        )
        values = np.append(weights, 1.0) * (
            len(ids) / training.lane_tokens * _FIXED_POINT
        )
        return pa.table(
            {"cell": np.arange(len(values)), "value": values.round().astype(np.int64)}
        )

    trained = share.groupBy("lane").applyInArrow(train_lane, "cell long, value long")
    total = F.sum(col("value").cast("decimal(18, 0)")).cast("double").alias("total")
    totals = (
        trained.groupBy("cell").agg(total).toArrow().sort_by("cell")["total"].to_numpy()
    )
    return (
        replace(model, weights=(totals[:-1] / totals[-1]).astype(np.float32))
        if len(totals)
        else model
    )


def _run_sgd_pass(
    model: AttentionModel, windows: Windows, training: TrainingConfig, period: int
) -> np.ndarray:
    """The weights after one pass over the windows in random order."""
    weights = model.weights.copy()
    limit = model.sizes.largest_weight()
    network = Network(replace(model, weights=weights))
    adam = Adam(weights)
    order = np.random.default_rng(training.seed).permutation(len(windows))
    steps = max(
        min(training.lane_steps, len(order)),
        math.ceil(len(order) / training.batch_windows),
    )
    for step, chosen in enumerate(np.array_split(order, steps)):
        progress = (period + step / steps) / training.periods
        adam.step(
            network.gradient(*windows.batch(chosen)), training.rate * (1 - progress)
        )
        weights.clip(-limit, limit, out=weights)
    return weights


def _count_contexts(encoded: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each token follows the tokens of each bucket. The matrix has a fixed size, and counts every token."""
    dtype = vocabulary.dtype
    cells = vocabulary.size * _CONTEXT_BUCKETS

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells, np.int64)
        for batch in batches:
            for texts in batch_by_bytes(batch["ids"]):
                ids, _ = unpack_rows(texts, dtype)
                np.add.at(
                    counts,
                    ids.astype(np.intp) * _CONTEXT_BUCKETS
                    + np.roll(ids, 1) % _CONTEXT_BUCKETS,
                    1,
                )
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"cell": seen, "count": counts[seen]})

    partial = encoded.select("ids").mapInArrow(count_batches, "cell long, count long")
    totals = partial.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(totals["cell"], totals["count"], cells).reshape(
        -1, _CONTEXT_BUCKETS
    )


def _build_token_table(contexts: np.ndarray, sizes: Architecture) -> TokenTable:
    """Put tokens that follow similar tokens in one class: k-means by likelihood, seeded with the commonest tokens."""
    counts = contexts.sum(axis=1)
    commonest = np.argsort(-counts, kind="stable")
    seen = commonest[: max(sizes.classes, np.count_nonzero(counts))]
    profiles = contexts[seen].astype(np.float64)
    numbers = np.arange(sizes.classes)
    centres = profiles[: sizes.classes] + 0.5
    for _ in range(_CLUSTERING_STEPS):
        nearest = (
            profiles @ np.log(centres / centres.sum(axis=1, keepdims=True)).T
        ).argmax(axis=1)
        nearest[: sizes.classes] = numbers
        centres = (nearest == numbers[:, None]) @ profiles + 0.5
    token_class = np.arange(len(counts)) % sizes.classes
    token_class[seen] = nearest

    row = token_class.copy()
    embedded = seen[: sizes.embedded_tokens]
    row[embedded] = sizes.classes + np.arange(len(embedded))
    smoothed = counts + _PSEUDO_COUNT
    return TokenTable(
        row,
        token_class,
        np.log(smoothed / np.bincount(token_class, smoothed)[token_class]),
    )
