"""Build the priority ranking from a wide table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needmap.functions.numeric import finite
from needmap.operators.histograms import iter_search_results, unpivot_to_series
from needmap.operators.ranks import bucket_search, with_ranks
from needmap.operators.scoring import IndexFit, fit_index, score_index
from needmap.operators.tiers import (
    JENKS,
    POLICY_TIERS,
    QUARTILES,
    QUINTILES,
    Tiering,
    TierMethod,
    fit_tierings,
)
from needmap.session import run_concurrently, materialize
from needmap.specs import BENCHMARK_INDEX, OUTCOME_COLUMN, PRIMARY_INDEX, IndexSpec

FITTED_TIER_METHODS = {"jenks": JENKS, "quartile": QUARTILES, "quintile": QUINTILES}


@dataclass(frozen=True)
class Ranking:
    """A ranking table with the fitted index and tierings that produced it."""

    table: DataFrame
    fit: IndexFit
    tierings: dict[str, Tiering]


def reach(population_col: str = "population", rate_col: str = OUTCOME_COLUMN) -> Column:
    """Return the number of people affected, in the unit of ``population_col``. Reported only; not used in the score."""
    return finite(population_col) * finite(rate_col) / 100


def fit_standard_tierings(scored: DataFrame) -> dict[str, Tiering]:
    """Return the four published tierings of ``score``: three fitted ones and the fixed policy tiers."""
    fitted = fit_tierings(
        scored,
        {name: ("score", method) for name, method in FITTED_TIER_METHODS.items()},
    )
    return {**fitted, "policy": POLICY_TIERS}


def natural_tier_columns(tiering: Tiering) -> dict[str, Column]:
    score = F.col("score")
    return {
        "tier_jenks": tiering.label(score),
        "tier_boundary_flag": tiering.is_borderline(score),
    }


def build_priority_ranking(
    wide: DataFrame, spec: IndexSpec = PRIMARY_INDEX, key: str = "area"
) -> DataFrame:
    """Add the core ranking columns: the score, its rank and percentile, and its natural-breaks tier."""
    ranked, finalize_tierings = _rank_and_tier(
        score_index(wide, spec), {"jenks": JENKS}, key
    )
    return ranked.withColumns(natural_tier_columns(finalize_tierings()["jenks"]))


def rank_areas(
    wide: DataFrame,
    spec: IndexSpec = PRIMARY_INDEX,
    benchmark: IndexSpec = BENCHMARK_INDEX,
    key: str = "area",
) -> Ranking:
    """Build the full ranking: the ``spec`` score with its rank and four tierings, plus the ``benchmark`` score."""
    fit = fit_index(wide, spec, benchmark)
    scored = fit.apply(fit.with_scores(wide, {"pca_score": benchmark}), spec)
    context_cols = [
        *spec.names,
        "data_completeness",
        "reach",
        OUTCOME_COLUMN,
        "stunting_category",
    ]
    scored = scored.withColumn("reach", reach()).select(
        key, "score", "pca_score", *context_cols
    )
    ranked, finalize_tierings = _rank_and_tier(scored, FITTED_TIER_METHODS, key)
    ranked, tierings = run_concurrently(
        wide.sparkSession, partial(materialize, ranked), finalize_tierings
    )
    tierings["policy"] = POLICY_TIERS
    table = ranked.select(
        key,
        "score_rank",
        "score_percentile",
        "score",
        *(
            column.alias(name)
            for name, column in natural_tier_columns(tierings["jenks"]).items()
        ),
        *(
            tierings[name].label(F.col("score")).alias(f"tier_{name}")
            for name in ("quartile", "quintile", "policy")
        ),
        "pca_score",
        F.lit(spec.methodology).alias("methodology"),
        *context_cols,
    )
    return Ranking(table, fit, tierings)


def sort_by_rank(ranking: DataFrame, key: str = "area") -> DataFrame:
    """Sort by rank, with the highest-need areas first and unranked rows last."""
    return ranking.orderBy(F.asc_nulls_last("score_rank"), key)


def _rank_and_tier(
    scored: DataFrame, methods: dict[str, TierMethod], key: str
) -> tuple[DataFrame, Callable[[], dict[str, Tiering]]]:
    """Return the ranked rows and a single-use callable that finishes fitting the tierings from the same histograms.

    Rank buckets need fewer passes than exact breaks, so the rows can be sorted while the remaining passes run.
    """
    searches = [
        bucket_search(scored),
        *(method.search() for method in methods.values()),
    ]
    search_results = iter_search_results(
        unpivot_to_series(scored, ["score"]), [(0, search) for search in searches]
    )
    ranked = with_ranks(scored, ["score"], key=key, layouts=[next(search_results)])
    return ranked, lambda: {
        name: method.tiering(edges)
        for (name, method), edges in zip(methods.items(), search_results)
    }
