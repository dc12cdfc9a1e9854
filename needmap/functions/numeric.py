"""Numeric expressions and aggregates that handle missing values and constant data safely."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: Column | str) -> Column:
    """Cast ``value`` to double, replacing NaN and infinite values with null."""
    number = (F.col(value) if isinstance(value, str) else value).cast("double")
    return F.when(F.abs(number) < math.inf, number)


def sum_columns(cols: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``cols``, added from left to right."""
    return reduce(operator.add, cols)


def is_out_of_bounds(
    value: Column, low: Column | float | None, high: Column | float | None
) -> Column:
    """Check whether ``value`` is outside the inclusive bounds. Null values pass, and null bounds are ignored."""
    return F.coalesce((value < low) | (value > high), F.lit(False))


def has_variation(value: Column | str) -> Column:
    """Aggregate: check whether the values differ. Unlike testing variance > 0, this is immune to rounding error."""
    return F.min(value) < F.max(value)


def pearson_corr(x: str, y: str) -> Column:
    """Aggregate: compute Pearson's r over rows where both values are non-null; null if either column is constant."""
    both_present = F.isnotnull(x) & F.isnotnull(y)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    is_defined = (
        has_variation(F.when(both_present, F.col(x)))
        & has_variation(F.when(both_present, F.col(y)))
        & r.isNotNull()
    )
    return F.when(is_defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def sample_skewness(value: str) -> Column:
    """Aggregate: compute skewness adjusted for sample size; null for fewer than three values or a constant column."""
    n = F.count(value).cast("double")
    return F.when(
        (n > 2) & has_variation(value),
        F.skewness(value) * F.try_divide(F.sqrt(n * (n - 1)), n - 2),
    )


def estimate_distinct_count(value: str) -> Column:
    """Aggregate: estimate the distinct count with HyperLogLog (0.8% standard error), using only the set of values.

    The estimate of an unmerged sketch depends on update order. Merging the sketch with itself makes it deterministic.
    """
    sketch = F.hll_sketch_agg(value, 14)
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
