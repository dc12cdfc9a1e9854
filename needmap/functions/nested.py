"""Column expressions for arrays and structs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark otherwise re-evaluates repeated expressions in lambdas."""
    return F.transform(F.array(value), body)[0]


def record(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def binary_search_last(sorted_array: Column, target: Column) -> Column:
    """Binary search an ascending array for the index of the last element equal to ``target``; null if not found."""

    def advance(index: Column, bit: Column) -> Column:
        candidate = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate) <= target, candidate).otherwise(
            index
        )

    bits = F.sequence(
        F.log2(F.greatest(F.array_size(sorted_array), F.lit(1)) + 0.5).cast("int"),
        F.lit(0),
    )
    return F.aggregate(
        bits,
        F.lit(-1),
        advance,
        lambda index: F.when(F.get(sorted_array, index) == target, index),
    )
