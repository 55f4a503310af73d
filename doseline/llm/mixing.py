"""Temperature sampling to rebalance the sources of a corpus within a token budget.

A source with fraction p of all tokens gets a weight proportional to p ** exponent. An exponent of 1 preserves the
original distribution, and 0 weights all sources equally. A source's quota is its weight times the budget, and is
filled with full epochs over the source followed by a partial one. Each epoch uses a different keyed permutation of the
source's blocks of consecutive ids, and the partial epoch stops at the first document that would exceed the quota.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from doseline.llm.frames import pack_columns, unpack_columns
from doseline.llm.subwords import Vocabulary
from doseline.operators.skew import lookup_small
from doseline.scratch import materialize

_BISECTIONS = 60

# An epoch's cutoff is first narrowed to one of 2 ** _RANGE_BITS block key ranges, then to a document in that range.
_RANGE_BITS = 16


@dataclass(frozen=True)
class Targets:
    """Targets and constraints for a mixture.

    The exponent is lowered until the entropy of the weights reaches ``entropy``, given as a fraction of the maximum,
    subject to no source being read more than ``max_repeats`` times. ``budget`` is in tokens and defaults to the corpus
    size. A block contains one source's documents within a range of ``block_ids`` consecutive ids.
    """

    entropy: float = 0.999
    max_repeats: float = 2.0
    budget: int | None = None
    block_ids: int = 256
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 <= self.entropy <= 1
            or self.max_repeats <= 0
            or self.block_ids < 1
            or (self.budget or 0) < 0
        ):
            raise ValueError(f"Targets out of range: {self}")


@dataclass(frozen=True)
class Mixture:
    """A sampling plan: the exponent and each source's ``tokens``, ``weight``, ``quota``, full ``passes`` and cutoff."""

    targets: Targets
    exponent: float
    sources: DataFrame

    def draw(self, documents: DataFrame) -> DataFrame:
        """Resample the corpus according to the plan, emitting each row zero or more times.

        Adds the source's ``weight``, the row's ``block``, a zero-based ``epoch``, and a ``position`` from 0 to about 1,
        overwriting any columns with those names. When sorted by position, every contiguous range of the result mixes
        the sources according to their weights. Sampling depends only on ``doc_id`` and ``source``, so no text is
        shuffled as long as the number of sources is small.
        """
        progress = col("epoch") + _place(self.targets, "epoch")["block"] / 2.0**64 + 0.5
        sampled = self._draws(documents).withColumn(
            "position", try_divide(progress * col("tokens"), col("quota"))
        )
        return unpack_columns(sampled, "weight", "block", "epoch", "position")

    def resample(self, documents: DataFrame) -> DataFrame:
        """Return the same rows as ``draw`` without adding any columns."""
        return unpack_columns(self._draws(documents))

    def _draws(self, documents: DataFrame) -> DataFrame:
        df = pack_columns(
            documents, doc_id=col("doc_id").cast("long"), source=col("source")
        )
        df = lookup_small(
            df.withColumn("block", _block(self.targets)),
            self.sources,
            ["source"],
            "inner",
        )
        in_partial_epoch = coalesce(
            _place(self.targets, "passes") < col("end"), lit(False)
        )
        sampled = df.withColumn(
            "times", col("passes") + in_partial_epoch.cast("long")
        ).filter("times > 0")
        return sampled.withColumn(
            "epoch", explode(sequence(lit(0).cast("long"), col("times") - 1))
        )


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize the token counts for ``plan_mixture``: the subwords in each full ``text``, plus one end token."""
    return materialize(
        documents.select("doc_id", "source", vocabulary.count("text").alias("n_tokens"))
    )


def plan_mixture(token_counts: DataFrame, targets: Targets = Targets()) -> Mixture:
    """Plan a mixture from a materialized DataFrame with ``doc_id``, ``source`` and ``n_tokens``.

    The input is scanned three times. A null source is treated as its own source. Null and negative token counts are
    treated as 0, and sources without tokens are never sampled. Rows with the same source and id, including a null id,
    are sampled together as one document. A source falls short of its quota by less than one such document. Empty input
    produces an empty mixture with exponent 1.
    """
    tokens = greatest(col("n_tokens").cast("long"), lit(0)).alias("tokens")
    df = token_counts.select(
        col("doc_id").cast("long").alias("doc_id"), "source", tokens
    )
    totals = materialize(
        df.groupBy("source").agg(F.sum("tokens").alias("tokens")).filter("tokens > 0")
    )

    # Safe to collect for any number of sources: N tokens allow at most sqrt(2N) distinct totals.
    histogram = (
        np.array(sorted(totals.groupBy("tokens").count().collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    budget = (
        int(histogram[0] @ histogram[1]) if targets.budget is None else targets.budget
    )
    exponent = choose_exponent(*histogram, budget, targets)

    weight = F.pow("tokens", exponent) / float(histogram[0] ** exponent @ histogram[1])
    quotas = totals.withColumn("weight", weight).withColumn(
        "quota", floor(col("weight") * budget * (1 + 1e-14))
    )
    quotas = quotas.withColumn("passes", expr("quota div tokens"))
    cutoffs = _find_partial_pass_cutoffs(
        df.withColumn("block", _block(targets)), quotas, targets
    )
    return Mixture(
        targets, exponent, materialize(lookup_small(quotas, cutoffs, ["source"]))
    )


def choose_exponent(
    token_counts: np.ndarray, source_counts: np.ndarray, budget: int, targets: Targets
) -> float:
    """Choose the exponent for a corpus in which ``source_counts[i]`` sources have ``token_counts[i]`` tokens each.

    Entropy and repetition both increase as the exponent decreases, so each limit is found by bisection.
    """
    if not len(token_counts):
        return 1.0
    if budget > targets.max_repeats * (token_counts @ source_counts):
        raise ValueError(
            f"A budget of {budget} tokens needs more than {targets.max_repeats} repeats of the corpus"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        powers = (token_counts / token_counts.max()) ** exponent
        return powers / (powers @ source_counts)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent)))
            @ source_counts
        )
        return entropy + 1e-12 >= targets.entropy * math.log(source_counts.sum())

    def is_within_repeat_limit(exponent: float) -> bool:
        return (
            compute_weights(exponent) * budget / token_counts
        ).max() <= targets.max_repeats

    return max(
        _bisect_boundary(meets_entropy_target, 0.0, 1.0),
        _bisect_boundary(is_within_repeat_limit, 1.0, 0.0),
    )


def _bisect_boundary(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Find the value closest to ``target`` that satisfies ``predicate``, which must be true at ``feasible``."""
    if predicate(target):
        return target
    for _ in range(_BISECTIONS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def _block(targets: Targets) -> Column:
    return expr(f"doc_id div {targets.block_ids:d}")


def _place(targets: Targets, epoch_col: str) -> Column:
    """Return a document's sort key within an epoch: the block hash, then the document hash."""
    block_key = xxhash64(lit(targets.seed), "source", epoch_col, "block")
    return struct(
        block_key.alias("block"), xxhash64(block_key, "doc_id").alias("document")
    )


def _find_partial_pass_cutoffs(
    df: DataFrame, quotas: DataFrame, targets: Targets
) -> DataFrame:
    """For each source with a partial epoch, return the sort key ``end`` of the first document to exceed the quota."""
    remainders = quotas.select(
        "source", "passes", (col("quota") % col("tokens")).alias("left")
    ).filter("left > 0")
    keyed = lookup_small(df, remainders, ["source"], "inner").withColumn(
        "end", _place(targets, "passes")
    )
    keyed = keyed.withColumn("range", shiftright("end.block", 64 - _RANGE_BITS))
    cutoff_ranges = materialize(_find_first_overflow(keyed, "range"))
    candidates = lookup_small(
        keyed.drop("left"), cutoff_ranges, ["source", "range"], "inner"
    )
    return materialize(_find_first_overflow(candidates, "end").drop("left"))


def _find_first_overflow(df: DataFrame, order_col: str) -> DataFrame:
    """For each source, find the first ``order_col`` value at which the running token total exceeds ``left``.

    In the result, ``left`` is the quota remaining just before that value.
    """
    totals = df.groupBy("source", "left", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - col("tokens")
    totals = totals.withColumn("left", col("left") - preceding_tokens)
    return totals.filter((col("left") >= 0) & (col("left") < col("tokens"))).drop(
        "tokens"
    )
