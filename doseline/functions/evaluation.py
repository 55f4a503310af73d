"""Helpers that avoid repeated evaluation of expressions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, from_json, inline, lit, struct


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row regardless of downstream use. Can be used only once per ``select``.

    Predicate pushdown inlines the expressions a filter references. For parsing, this doubles the work and can make
    the generated method too large for the JVM to compile. Wrapping the expression in a generator blocks pushdown.
    """
    return explode(array(expr))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns computed once per row, as in ``evaluate_once``. Downstream code gets its own codegen method."""
    return df.select(
        "*",
        inline(array(struct(*[expr.alias(name) for name, expr in columns.items()]))),
    )


def typed_literal(value: object, sql_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of ``sql_type``, decoded at query planning time."""
    return from_json(lit(json.dumps(value)), sql_type)
