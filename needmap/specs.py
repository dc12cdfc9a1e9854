"""Index specifications and the default methodology used by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Any

import yaml

from needmap.errors import SpecificationError

HIGHER_IS_WORSE = "higher_is_worse"
HIGHER_IS_BETTER = "higher_is_better"


@dataclass(frozen=True)
class Indicator:
    """A column of the wide table and the direction in which it indicates need."""

    column: str
    direction: str

    def __post_init__(self) -> None:
        if self.direction not in (HIGHER_IS_WORSE, HIGHER_IS_BETTER):
            raise SpecificationError(
                f"unknown direction {self.direction!r} for {self.column}"
            )

    @property
    def sign(self) -> int:
        """The multiplier that orients the indicator so that higher values mean greater need."""
        return 1 if self.direction == HIGHER_IS_WORSE else -1


@dataclass(frozen=True)
class Dimension:
    """One weighted aspect of need: a single indicator, or the first principal component of several."""

    name: str
    weight: float
    indicators: tuple[Indicator, ...]

    def __post_init__(self) -> None:
        if not self.indicators or not self.weight >= 0:
            raise SpecificationError(
                f"dimension {self.name} needs an indicator and a weight of at least 0"
            )

    @property
    def is_composite(self) -> bool:
        return len(self.indicators) > 1

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(indicator.column for indicator in self.indicators)


@dataclass(frozen=True)
class IndexSpec:
    """A weighted index of any number of dimensions, with methods to derive variants for sensitivity analysis.

    A composite dimension must explain at least ``min_variance_explained`` of its indicators' variance. None disables
    the check.
    """

    dimensions: tuple[Dimension, ...]
    min_variance_explained: float | None = 0.5

    def __post_init__(self) -> None:
        if not self.names or len(set(self.names)) < len(self.names):
            raise SpecificationError(
                "an index needs at least one dimension, and distinct dimension names"
            )

    @classmethod
    def from_mapping(cls, mapping: Mapping[str, Any]) -> IndexSpec:
        """Build a spec from ``{dimensions: {name: {weight, indicators: {column: direction}}}}``."""
        dimensions = tuple(
            Dimension(
                name,
                float(entry["weight"]),
                tuple(Indicator(*item) for item in entry["indicators"].items()),
            )
            for name, entry in mapping["dimensions"].items()
        )
        return cls(
            dimensions,
            mapping.get("min_variance_explained", cls.min_variance_explained),
        )

    @classmethod
    def from_yaml(cls, path: str) -> IndexSpec:
        with open(path, encoding="utf-8") as file:
            return cls.from_mapping(yaml.safe_load(file))

    @property
    def names(self) -> list[str]:
        return [dimension.name for dimension in self.dimensions]

    @property
    def weights(self) -> list[float]:
        return [dimension.weight for dimension in self.dimensions]

    @property
    def indicators(self) -> list[Indicator]:
        return list(
            dict.fromkeys(
                indicator
                for dimension in self.dimensions
                for indicator in dimension.indicators
            )
        )

    @property
    def columns(self) -> list[str]:
        return [indicator.column for indicator in self.indicators]

    @property
    def lead(self) -> Dimension:
        """The first dimension, which determines the ``methodology`` label."""
        return self.dimensions[0]

    @property
    def methodology(self) -> str:
        return f"{'pca' if self.lead.is_composite else 'single_indicator'}:{','.join(self.lead.columns)}"

    def with_weights(self, weights: Mapping[str, float]) -> IndexSpec:
        """Replace the weights of the named dimensions."""
        self._require_dimensions(weights)
        reweighted = (
            replace(dim, weight=weights.get(dim.name, dim.weight))
            for dim in self.dimensions
        )
        return replace(self, dimensions=tuple(reweighted))

    def with_weight_shift(self, shift: float) -> IndexSpec:
        """Add ``shift`` to the first dimension's share, clamped to [0, 1], and rescale the others proportionally."""
        lead_share = min(1.0, max(0.0, self.lead.weight / sum(self.weights) + shift))
        other_weights = (
            self.weights[1:] if any(self.weights[1:]) else [1.0] * len(self.weights[1:])
        )
        shares = [
            lead_share,
            *(
                round((1 - lead_share) * weight / sum(other_weights), 15)
                for weight in other_weights
            ),
        ]
        return self.with_weights(dict(zip(self.names, shares))) if shift else self

    def with_lead_indicators(self, *indicators: Indicator) -> IndexSpec:
        """Replace the indicators of the first dimension."""
        return replace(
            self,
            dimensions=(
                replace(self.lead, indicators=indicators),
                *self.dimensions[1:],
            ),
        )

    def without_dimension(self, name: str) -> IndexSpec:
        self._require_dimensions([name])
        return replace(
            self, dimensions=tuple(dim for dim in self.dimensions if dim.name != name)
        )

    def without_indicator(self, column: str) -> IndexSpec:
        """Drop an indicator, along with any dimension left empty."""
        filtered = [
            (dim, tuple(i for i in dim.indicators if i.column != column))
            for dim in self.dimensions
        ]
        return replace(
            self,
            dimensions=tuple(
                replace(dim, indicators=rest) for dim, rest in filtered if rest
            ),
        )

    def _require_dimensions(self, names: Iterable[str]) -> None:
        if unknown := sorted(set(names) - set(self.names)):
            raise SpecificationError(f"unknown dimension(s): {', '.join(unknown)}")


@dataclass(frozen=True)
class WideColumn:
    """A dataset's column mapping in the wide table, and its inclusive range of plausible values."""

    dataset: str
    name: str
    low: float
    high: float
    category: str | None = None

    @property
    def year(self) -> str:
        return f"{self.name}_year"

    @property
    def fields(self) -> list[str]:
        """The dataset's column names in schema order."""
        return [self.name, *([self.category] if self.category else []), self.year]


WIDE_COLUMNS = (
    WideColumn("poverty", "poverty_rate", 0, 100),
    WideColumn("ipm", "ipm", 0, 100),
    WideColumn("population", "population", 1, 60_000_000),
    WideColumn("education", "participation_rate", 0, 100),
    WideColumn("expenditure", "expenditure_per_capita", 1, 50_000_000),
    WideColumn("stunting", "stunting_rate", 0, 100, category="stunting_category"),
)
MEASURES = tuple(column.name for column in WIDE_COLUMNS)

# The outcome is used to validate the index and estimate the affected population. It is never an input to a score.
OUTCOME_COLUMN = "stunting_rate"

POVERTY = Indicator("poverty_rate", HIGHER_IS_WORSE)
DEVELOPMENT = Indicator("ipm", HIGHER_IS_BETTER)
EXPENDITURE = Indicator("expenditure_per_capita", HIGHER_IS_BETTER)
SCHOOLING = Indicator("participation_rate", HIGHER_IS_BETTER)

PRIMARY_INDEX = IndexSpec(
    (
        Dimension("socioeconomic_vulnerability", 0.5, (EXPENDITURE,)),
        Dimension("education_access", 0.5, (SCHOOLING,)),
    )
)
BENCHMARK_INDEX = PRIMARY_INDEX.with_lead_indicators(POVERTY, DEVELOPMENT, EXPENDITURE)
LOADING_COLUMNS = ("loading_poverty", "loading_ipm", "loading_expenditure")
EQUAL_WEIGHT_INDEX = IndexSpec(
    tuple(Dimension(ind.column, 0.25, (ind,)) for ind in BENCHMARK_INDEX.indicators)
)

# Tier labels in ascending order of need, the fixed policy thresholds, and the borderline margin around each break.
FOUR_TIERS = ("Low", "Medium", "High", "Critical")
FIVE_TIERS = ("Very Low", "Low", "Medium", "High", "Very High")
POLICY_BREAKS = (0.25, 0.5, 0.75)
BORDERLINE_MARGIN = 0.02

REGIONS = ("Western", "Central", "Eastern")
WEIGHT_SHIFTS = (-0.2, -0.1, 0.0, 0.1, 0.2)

# Spatial statistics parameters.
N_NEIGHBOURS = 6
N_PERMUTATIONS = 999
SEED = 12345
SIGNIFICANCE_LEVEL = 0.05

# Geometry simplification tolerances in degrees, keyed by use case.
OUTLINE_TOLERANCES = {"analysis": 0.001, "display": 0.01}
