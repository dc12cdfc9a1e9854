"""Column expressions that map conditions to labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true. Later conditions are not evaluated."""
    first, *rest = conditions.items()
    case_expr = F.when(first[1], first[0])
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of all labels whose conditions are true, in the given order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )
