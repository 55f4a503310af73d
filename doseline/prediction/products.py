"""Impute missing vaccine product codes.

Sites use up their stock of one product before starting the next, so the best predictor is the product that the same
site administered for the same vaccine type in nearby weeks. If the training data has no such match, the model backs
off to progressively broader contexts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    dayofmonth,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from doseline.functions.text import first_matching_label, is_blank, is_missing
from doseline.operators.ranking import first_per_key
from doseline.operators.skew import lookup, lookup_small
from doseline.plans.refine import with_date_and_type
from doseline.scratch import checkpoint

TRAIN = "train"
HELD_OUT = "held_out"
MISSING = "missing"

# Backoff contexts, from most to least predictive.
CONTEXTS = (
    ("site_code", "vaccine_type", "week"),
    ("site_code", "vaccine_type"),
    ("site_code", "vaccination_procedure_code"),
    ("vaccine_type",),
    ("vaccination_procedure_code",),
    (),
)

# Each event also counts towards this many weeks before and after its own, with its weight halved per week of distance.
NEIGHBOURING_WEEKS = 8

_PREDICTORS = ("site_code", "vaccine_type", "vaccination_procedure_code", "week")
_CONTEXT_KEY = ("context_no", *_PREDICTORS)


def impute_products(
    events: DataFrame, vaccine_types: DataFrame, hold_out_every: int = 5
) -> DataFrame:
    """Predict product codes for events that lack one, and for a holdout set used to evaluate the model.

    Training uses only codes in the product lists. Days of the month divisible by ``hold_out_every`` are held out.
    """
    product_codes_df = vaccine_types.select(
        explode("product_list.code").alias("vaccine_product_code")
    ).distinct()
    known_codes_df = product_codes_df.filter(
        ~is_blank("vaccine_product_code")
    ).withColumn("is_known", lit(True))
    role_conditions = [
        (MISSING, is_missing("vaccine_product_code")),
        (
            HELD_OUT,
            col("is_known") & (dayofmonth("vaccination_date") % hold_out_every == 0),
        ),
        (TRAIN, col("is_known")),
    ]
    features_df = lookup_small(
        with_date_and_type(events), known_codes_df, ["vaccine_product_code"]
    ).withColumns(
        {
            "row_role": first_matching_label(role_conditions, None),
            "week": floor(unix_date("vaccination_date") / 7),
        }
    )
    examples_df = checkpoint(
        features_df.select(
            "unique_id", "row_role", *_PREDICTORS, "vaccine_product_code"
        )
    )
    model_df = train(examples_df.filter(col("row_role") == TRAIN))
    inference_df = examples_df.filter(col("row_role") != TRAIN).drop(
        "vaccine_product_code"
    )
    return predict(model_df, inference_df).select(
        "unique_id", "row_role", "predicted_code"
    )


def train(examples_df: DataFrame) -> DataFrame:
    """Select a product code for each observed context by weighted vote, breaking ties by smallest code."""
    counts_df = examples_df.groupBy(*_PREDICTORS, "vaccine_product_code").count()
    context_counts_df = counts_df.select(
        "vaccine_product_code", "count", inline(_contexts())
    )
    max_distance = when(isnotnull("week"), NEIGHBOURING_WEEKS).otherwise(0)
    exploded_df = context_counts_df.withColumn(
        "distance", explode(sequence(-max_distance, max_distance))
    )
    weight = call_function(
        "shiftleft", col("count"), NEIGHBOURING_WEEKS - F.abs("distance")
    )
    votes_df = (
        exploded_df.withColumn("week", col("week") + col("distance"))
        .groupBy(*_CONTEXT_KEY, col("vaccine_product_code").alias("predicted_code"))
        .agg(F.sum(weight).alias("votes"))
    )
    return first_per_key(
        votes_df, _CONTEXT_KEY, [desc("votes"), "predicted_code"]
    ).drop("votes")


def predict(model_df: DataFrame, examples_df: DataFrame) -> DataFrame:
    """Assign each example the ``predicted_code`` of its highest-priority context found in the model."""
    passthrough_cols = [
        column for column in examples_df.columns if column not in _PREDICTORS
    ]
    candidates_df = lookup(
        examples_df.select(*passthrough_cols, inline(_contexts())),
        model_df,
        _CONTEXT_KEY,
    )
    return first_per_key(
        candidates_df, ["unique_id"], [isnull("predicted_code"), "context_no"]
    )


def _contexts() -> Column:
    """Build an array with one struct of predictors per context, setting unused predictors to null."""

    def build_context_struct(context_no: int, context_cols: tuple[str, ...]) -> Column:
        predictors = [
            when(lit(name in context_cols), col(name)).alias(name)
            for name in _PREDICTORS
        ]
        return struct(lit(context_no).alias("context_no"), *predictors)

    return array(
        *[
            build_context_struct(context_no, context_cols)
            for context_no, context_cols in enumerate(CONTEXTS)
        ]
    )
