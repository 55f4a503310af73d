"""String predicates and helpers for combining conditions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnull, lit, rlike, trim, when


def named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is empty or only spaces. Returns null for null input."""
    return trim(text) == ""


def is_missing(text: Column | str) -> Column:
    """Check whether ``text`` is null, empty or only spaces."""
    return isnull(text) | is_blank(text)


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``. Unlike ``$``, the anchor does not allow a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def concat_matching_labels(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return the labels of all true conditions as a comma-separated string, in input order."""
    return concat_ws(",", *[when(condition, label) for label, condition in conditions])


def first_matching_label(
    conditions: Iterable[tuple[str, Column]], default: str | None
) -> Column:
    """Return the label of the first true condition, or ``default`` if there is none."""
    (label, condition), *remaining = conditions
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)
