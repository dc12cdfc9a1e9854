"""Priority tiers. Fitting the breaks is separate from binning the scores, so a tiering can be saved and reused."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needmap.errors import FitError, SpecificationError
from needmap.functions.numeric import sum_columns
from needmap.kernels.breaks import natural_breaks_step
from needmap.operators.histograms import (
    Search,
    unpivot_to_series,
    quantile_search,
    run_search_by_group,
    run_searches,
)
from needmap.specs import BORDERLINE_MARGIN, FIVE_TIERS, FOUR_TIERS, POLICY_BREAKS


@dataclass(frozen=True)
class Tiering:
    """Ascending tier labels and the breaks between them. The first and last tiers are unbounded.

    ``lowest`` and ``highest`` are the min and max scores seen during fitting, or None if the breaks were not fitted.
    """

    labels: Sequence[str]
    breaks: Sequence[float]
    lowest: float | None = None
    highest: float | None = None

    def __post_init__(self) -> None:
        if not 0 < len(self.breaks) == len(self.labels) - 1 or any(
            a >= b for a, b in pairwise(self.breaks)
        ):
            raise SpecificationError(
                f"{self.labels} need one ascending break between each two, not {self.breaks}"
            )

    @property
    def edges(self) -> list[float | None]:
        return [self.lowest, *self.breaks, self.highest]

    def number(self, score: Column) -> Column:
        """Return the 1-based tier number, or null for a null score. A score equal to a break gets the lower tier."""
        return 1 + sum_columns((score > edge).cast("int") for edge in self.breaks)

    def label(self, score: Column) -> Column:
        return F.try_element_at(F.lit(list(self.labels)), self.number(score))

    def is_borderline(self, score: Column, margin: float = BORDERLINE_MARGIN) -> Column:
        """Return whether the score is strictly within ``margin`` of a break. Null scores return false."""
        min_distance = F.array_min(
            F.array(*(F.abs(score - edge) for edge in self.breaks))
        )
        return F.coalesce(min_distance < margin, F.lit(False))


@dataclass(frozen=True)
class QuantileBreaks:
    """Equal-frequency tiers with breaks at interpolated quantiles. Tied scores fall in the same tier."""

    labels: Sequence[str]

    def search(self) -> Search:
        return quantile_search(
            [Fraction(i, len(self.labels)) for i in range(len(self.labels) + 1)]
        )

    def tiering(self, edges: list[float] | None) -> Tiering:
        if edges is None or len(set(edges)) < len(edges):
            raise FitError(
                f"{len(self.labels)} equal-count tiers need distinct edges, not {edges}"
            )
        return Tiering(self.labels, tuple(edges[1:-1]), edges[0], edges[-1])


@dataclass(frozen=True)
class NaturalBreaks:
    """Fisher-Jenks tiers, which minimise the squared deviation from the tier means.

    The result is exact by default. ``slack`` is a relative tolerance on the squared error that trades accuracy for
    fewer passes over the data.
    """

    labels: Sequence[str] = FOUR_TIERS
    slack: float = 0.0

    def search(self) -> Search:
        return partial(natural_breaks_step, classes=len(self.labels), slack=self.slack)

    def tiering(self, edges: list[float] | None) -> Tiering:
        if edges is None:
            raise FitError(
                f"natural breaks need at least {len(self.labels)} distinct scores"
            )
        return Tiering(self.labels, tuple(edges[1:-1]), edges[0], edges[-1])


TierMethod = QuantileBreaks | NaturalBreaks

JENKS = NaturalBreaks()
QUARTILES = QuantileBreaks(FOUR_TIERS)
QUINTILES = QuantileBreaks(FIVE_TIERS)
POLICY_TIERS = Tiering(FOUR_TIERS, POLICY_BREAKS)


def fit_tierings(
    df: DataFrame, requests: Mapping[str, tuple[str, TierMethod]]
) -> dict[str, Tiering]:
    """Fit one tiering per (score column, method) pair in ``requests``, sharing scans between them."""
    score_cols = list(dict.fromkeys(score_col for score_col, _ in requests.values()))
    searches = [
        (score_cols.index(score_col), method.search())
        for score_col, method in requests.values()
    ]
    fitted_edges = run_searches(
        unpivot_to_series(df, [f"`{score_col}`" for score_col in score_cols]), searches
    )
    return {
        name: method.tiering(edges)
        for (name, (_, method)), edges in zip(requests.items(), fitted_edges)
    }


def fit_tiering(
    df: DataFrame, score_col: str = "score", method: TierMethod = JENKS
) -> Tiering:
    return fit_tierings(df, {score_col: (score_col, method)})[score_col]


def fit_group_edges(
    df: DataFrame, score_col: str, by: Sequence[str], method: NaturalBreaks = JENKS
) -> DataFrame:
    """Fit natural-breaks ``edges`` per group. Groups with too few distinct scores get null."""
    return run_search_by_group(df, score_col, by, method.search()).withColumnRenamed(
        "answer", "edges"
    )


def tier_by_edges(
    score: Column, edges: Column, labels: Sequence[str] = FOUR_TIERS
) -> Column:
    """Return the tier label for a score, using the ``edges`` fitted on its group."""
    tier_index = F.array_size(F.filter(edges, lambda edge, i: (i > 0) & (score > edge)))
    return F.when(score.isNotNull(), F.get(F.lit(list(labels)), tier_index))
