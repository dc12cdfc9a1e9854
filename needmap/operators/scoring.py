"""Composite indices: align, scale, combine and weight indicators. Nulls are handled by reweighting, never imputed.

``fit_index`` computes the statistics needed for scoring. The resulting ``IndexFit`` turns them into column
expressions, so any number of indices can be scored in one projection, on the fitted table or on new data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import combinations_with_replacement
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needmap.errors import FitError, SpecificationError
from needmap.functions.numeric import sum_columns, finite
from needmap.kernels.components import first_principal_component
from needmap.operators.frames import join_dimension, with_columns_once, with_column_once
from needmap.specs import Dimension, IndexSpec, Indicator


def aligned(indicator: Indicator) -> Column:
    """Return the indicator's finite values, negated if necessary so that higher means worse."""
    value = finite(indicator.column)
    return value if indicator.sign > 0 else -value


def is_complete(spec: IndexSpec) -> Column:
    """Return whether a row has a finite value for every indicator in the index."""
    return sum_columns(
        finite(indicator.column) for indicator in spec.indicators
    ).isNotNull()


def effective_weights(
    values: Sequence[Column], weights: Sequence[float]
) -> list[Column]:
    """Normalize ``weights`` per row to sum to 1 over the non-null ``values``. Null values get a null weight."""
    masked_weights = [
        F.when(value.isNotNull(), float(weight))
        for value, weight in zip(values, weights)
    ]
    total_weight = sum_columns(weight.otherwise(0.0) for weight in masked_weights)
    return [F.try_divide(weight, total_weight) for weight in masked_weights]


def weighted_score(values: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return the weighted mean of the non-null ``values``.

    The result is null if every positively weighted value is null, so missing data is not mistaken for zero need.
    """
    terms = [
        value * weight
        for value, weight in zip(values, effective_weights(values, weights))
    ]
    contributing = [value for value, weight in zip(values, weights) if weight > 0]
    zero = F.lit(0.0)
    return F.when(
        F.coalesce(*contributing, F.lit(None)).isNotNull(),
        sum_columns(F.coalesce(term, zero) for term in terms),
    )


def dimension_count(spec: IndexSpec) -> Column:
    """Count the non-null dimension columns in a scored row."""
    return sum_columns(F.isnotnull(name).cast("int") for name in spec.names)


def completeness_label(dimensions: Sequence[str]) -> Column:
    """Return ``full``, or ``partial: a, b unavailable`` listing the ``dimensions`` columns that are null."""
    missing = F.concat_ws(", ", *(F.when(F.isnull(name), name) for name in dimensions))
    return F.when(missing == "", "full").otherwise(
        F.format_string("partial: %s unavailable", missing)
    )


@dataclass(frozen=True)
class Range:
    """The min, max and count of a column's non-null values. Both bounds are None if there are no such values."""

    low: float | None
    high: float | None
    n_present: int

    def scale(self, value: Column) -> Column:
        """Min-max scale ``value`` to [0, 1]. Values outside the fitted range are not clamped."""
        if self.low is None:
            return F.lit(None).cast("double")
        return (value - self.low) / (self.high - self.low)


@dataclass(frozen=True)
class Component:
    """The first principal component of a set of scaled indicators, fitted on complete rows only."""

    loadings: list[float]
    means: list[float]
    scatter: list[list[float]]
    variance_explained: float
    n_fit: int


@dataclass(frozen=True)
class IndexFit:
    """Fitted scaling ranges and principal components.

    Indicator ranges are keyed by column name. Components and their ranges are keyed by comma-joined column names.
    """

    n_rows: int
    ranges: Mapping[str, Range]
    components: Mapping[str, Component]

    def scaled(self, indicator: Indicator) -> Column:
        """Scale the indicator so that the best fitted value is 0 and the worst is 1."""
        return self.ranges[indicator.column].scale(aligned(indicator))

    def component(self, dimension: Dimension) -> Component:
        return self.components[_component_key(dimension)]

    def deviations(self, dimension: Dimension) -> list[Column]:
        """Return the scaled indicators of a composite dimension, centred on their fitted means."""
        means = self.component(dimension).means
        return [
            self.scaled(indicator) - mean
            for indicator, mean in zip(dimension.indicators, means)
        ]

    def projection(self, dimension: Dimension) -> Column:
        """Project each row onto the dimension's principal component. The result is null if any input is missing."""
        loadings = self.component(dimension).loadings
        return sum_columns(
            deviation * loading
            for deviation, loading in zip(self.deviations(dimension), loadings)
        )

    def dimension(self, dimension: Dimension) -> Column:
        if dimension.is_composite:
            return self.ranges[_component_key(dimension)].scale(
                self.projection(dimension)
            )
        return self.scaled(dimension.indicators[0])

    def apply(self, df: DataFrame, spec: IndexSpec) -> DataFrame:
        """Add one column per dimension, plus ``score`` and ``data_completeness``."""
        scaled_df = df.withColumns(
            {dim.name: self.dimension(dim) for dim in spec.dimensions}
        )
        score = weighted_score([F.col(name) for name in spec.names], spec.weights)
        return with_column_once(scaled_df, "score", score).withColumn(
            "data_completeness", completeness_label(spec.names)
        )

    def with_scores(self, df: DataFrame, specs: Mapping[str, IndexSpec]) -> DataFrame:
        """Add one score column per entry in ``specs``. Shared dimensions are computed only once."""
        unique_dims = {
            f"_{_component_key(dim)}": dim
            for spec in specs.values()
            for dim in spec.dimensions
        }
        scores = {
            name: weighted_score(
                [F.col(f"_{_component_key(dim)}") for dim in spec.dimensions],
                spec.weights,
            )
            for name, spec in specs.items()
        }
        scaled_df = df.withColumns(
            {name: self.dimension(dim) for name, dim in unique_dims.items()}
        )
        return with_columns_once(scaled_df, scores).drop(*unique_dims)

    def to_record(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> IndexFit:
        ranges = {name: Range(**fields) for name, fields in record["ranges"].items()}
        components = {
            name: Component(**fields) for name, fields in record["components"].items()
        }
        return cls(record["n_rows"], ranges, components)


def fit_index(df: DataFrame, *specs: IndexSpec) -> IndexFit:
    """Fit all ``specs`` in a single scan, or two scans if any has a composite dimension.

    Raises ``FitError`` if an indicator is constant or a component explains less variance than its index requires.
    """
    fit = fit_components(df, *specs)
    composites = _get_composite_dimensions(specs)
    if not composites:
        return fit
    projected_df = df.select(
        *(fit.projection(dim).alias(name) for name, dim in composites.items())
    )
    stats = projected_df.selectExpr(*map(_range_sql, composites)).collect()[0]
    return replace(
        fit,
        ranges={
            **fit.ranges,
            **{name: _parse_range(name, stats[name]) for name in composites},
        },
    )


def fit_components(df: DataFrame, *specs: IndexSpec) -> IndexFit:
    """Fit indicator ranges and principal components (the first scan of ``fit_index``).

    The result is enough to report scaling ranges and loadings, but not to score a composite dimension.
    """
    indicators = list(
        dict.fromkeys(indicator for spec in specs for indicator in spec.indicators)
    )
    columns = [indicator.column for indicator in indicators]
    if missing_columns := sorted(set(columns) - set(df.columns)):
        raise SpecificationError(
            f"configured indicator(s) absent from the table: {', '.join(missing_columns)}"
        )
    if len(set(columns)) < len(columns):
        raise SpecificationError("an indicator is configured with two directions")

    composites = _get_composite_dimensions(specs)
    aligned_df = df.select(
        *(aligned(indicator).alias(indicator.column) for indicator in indicators)
    )
    stats = aligned_df.selectExpr(
        "count(*)", *map(_range_sql, columns), *map(_moments_sql, composites.values())
    ).collect()[0]
    ranges = {column: _parse_range(column, stats[column]) for column in columns}
    components = {
        name: _fit_component(dim, ranges, *stats[name])
        for name, dim in composites.items()
    }
    for spec in specs:
        for name in (
            _get_composite_dimensions([spec])
            if spec.min_variance_explained is not None
            else ()
        ):
            _require_variance_explained(
                name, components[name], spec.min_variance_explained
            )
    return IndexFit(stats[0], ranges, components)


def score_index(df: DataFrame, spec: IndexSpec) -> DataFrame:
    """Fit ``spec`` on ``df`` and score the same rows."""
    return fit_index(df, spec).apply(df, spec)


def score_within_groups(df: DataFrame, spec: IndexSpec, by: Sequence[str]) -> DataFrame:
    """Add the dimension columns and ``score``, min-max scaling each indicator within its group.

    Supports any number of groups, but only single-indicator dimensions. An indicator that is constant within a group
    scales to null for that group.
    """
    if _get_composite_dimensions([spec]):
        raise SpecificationError("composite dimensions cannot be fitted per group")
    values = {dim.name: aligned(dim.indicators[0]) for dim in spec.dimensions}
    ranges_df = df.groupBy(*by).agg(
        *(
            F.struct(F.min(value).alias("low"), F.max(value).alias("high")).alias(
                f"_{name}"
            )
            for name, value in values.items()
        )
    )
    scaled_cols = {
        name: F.try_divide(
            value - F.col(f"_{name}.low"),
            F.col(f"_{name}.high") - F.col(f"_{name}.low"),
        )
        for name, value in values.items()
    }
    scaled_df = (
        join_dimension(df, ranges_df, by, "inner")
        .withColumns(scaled_cols)
        .drop(*(f"_{name}" for name in values))
    )
    return with_column_once(
        scaled_df,
        "score",
        weighted_score([F.col(name) for name in values], spec.weights),
    )


def _component_key(dimension: Dimension) -> str:
    return ",".join(dimension.columns)


def _get_composite_dimensions(specs: Sequence[IndexSpec]) -> dict[str, Dimension]:
    return {
        _component_key(dim): dim
        for spec in specs
        for dim in spec.dimensions
        if dim.is_composite
    }


def _range_sql(name: str) -> str:
    return f"struct(min(`{name}`), max(`{name}`), count(`{name}`)) AS `{name}`"


def _moments_sql(dimension: Dimension) -> str:
    """Build SQL for the count, means and covariances over rows where all the dimension's indicators are non-null."""
    all_not_null = " AND ".join(
        f"`{column}` IS NOT NULL" for column in dimension.columns
    )
    values = [f"if({all_not_null}, `{column}`, NULL)" for column in dimension.columns]
    means = ", ".join(f"avg({value})" for value in values)
    covariances = ", ".join(
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(values, 2)
    )
    return f"struct(count_if({all_not_null}), array({means}), array({covariances})) AS `{_component_key(dimension)}`"


def _parse_range(name: str, stats: Sequence) -> Range:
    value_range = Range(*stats)
    if value_range.n_present and value_range.low == value_range.high:
        raise FitError(f"{name} is constant and cannot be scaled")
    return value_range


def _require_variance_explained(
    name: str, component: Component, threshold: float
) -> None:
    if not component.n_fit:
        raise FitError(f"no row has all of {name}")
    if not (ratio := component.variance_explained) >= threshold:
        raise FitError(
            f"the first component of {name} explains {ratio:.1%} of the variance, less than {threshold:.0%}"
        )


def _fit_component(
    dimension: Dimension,
    ranges: Mapping[str, Range],
    n_fit: int,
    means: list[float],
    covariances: list[float],
) -> Component:
    """Fit the first principal component of the dimension's scaled indicators.

    Scaling is linear, so their moments can be derived from those of the aligned, unscaled indicators.
    """
    if not n_fit:
        zeros = [0.0] * len(means)
        return Component(zeros, zeros, [zeros] * len(means), math.nan, 0)
    low, high = np.array(
        [(ranges[column].low, ranges[column].high) for column in dimension.columns]
    ).T
    covariance = np.zeros((len(low), len(low)))
    upper_indices = np.triu_indices(len(low))
    covariance[upper_indices] = covariance.T[upper_indices] = covariances
    scatter = n_fit * covariance / np.outer(high - low, high - low)
    loadings, variance_ratio = first_principal_component(scatter)
    return Component(
        loadings.tolist(),
        ((means - low) / (high - low)).tolist(),
        scatter.tolist(),
        float(variance_ratio),
        n_fit,
    )
