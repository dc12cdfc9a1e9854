"""Jobs that rank and tier the scored areas."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from needmap.operators import rankings
from needmap.operators.frames import join_dimension, unpivot_columns
from needmap.operators.merging import build_validated_panel
from needmap.operators.ranks import with_group_ranks, with_ranks
from needmap.operators.scoring import IndexFit, dimension_count, score_within_groups
from needmap.operators.tiers import (
    QUARTILES,
    QUINTILES,
    NaturalBreaks,
    Tiering,
    fit_group_edges,
    fit_tiering,
    fit_tierings,
    tier_by_edges,
)
from needmap.plans.inputs import RawData, load_area_scores
from needmap.session import run_concurrently, create_local_df, materialize
from needmap.sources.tables import (
    read_table,
    read_wide_files,
    read_wide_table,
    table_path,
)
from needmap.sources.workspace import Workspace
from needmap.specs import (
    BENCHMARK_INDEX,
    FOUR_TIERS,
    OUTCOME_COLUMN,
    POLICY_BREAKS,
    PRIMARY_INDEX,
    IndexSpec,
)

RANKINGS_TABLE = "rankings"
RANKINGS_REPORT = "reports/rankings"


class RankingRelease(NamedTuple):
    """A ranking ``table``, its source ``wide`` table, and the fit summary of its ``benchmark`` component."""

    table: DataFrame
    wide: DataFrame
    benchmark: dict[str, Any]


def build_rankings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    spec: IndexSpec = PRIMARY_INDEX,
    benchmark: IndexSpec = BENCHMARK_INDEX,
) -> DataFrame:
    """Publish the priority ranking: score, rank, percentile, four tierings, a borderline flag and the benchmark."""
    return publish_rankings(
        Workspace(spark, out_dir),
        table_path(data_dir, "area_indicators"),
        spec,
        benchmark,
    )


def rank_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's national rank and percentile by need score."""
    return with_ranks(load_area_scores(spark, data_dir), ["score"]).select(
        "area", "score", "score_rank", "score_percentile"
    )


def tier_fixed(
    spark: SparkSession,
    data_dir: str,
    *,
    breaks: Sequence[float] = POLICY_BREAKS,
    labels: Sequence[str] = FOUR_TIERS,
) -> DataFrame:
    """Assign tiers using fixed policy thresholds that are independent of the data."""
    return load_area_scores(spark, data_dir).withColumn(
        "tier_policy", Tiering(labels, breaks).label(F.col("score"))
    )


def tier_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign equal-count quartile and quintile tiers, and publish the bin edges to ``reports/quantile_tiers``."""
    scored_df = load_area_scores(spark, data_dir)
    score_col = F.col("score")
    tierings = fit_tierings(
        scored_df,
        {"tier_quartile": ("score", QUARTILES), "tier_quintile": ("score", QUINTILES)},
    )
    edges = {name: tiering.edges for name, tiering in tierings.items()}
    Workspace(spark, out_dir).publish_record("reports/quantile_tiers", edges)
    return scored_df.withColumns(
        {name: tiering.label(score_col) for name, tiering in tierings.items()}
    )


def tier_natural_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign areas to four Jenks natural-breaks tiers and flag those close to a break."""
    scored_df = load_area_scores(spark, data_dir)
    tiering = fit_tiering(scored_df)
    upper_break = F.get(F.lit(tiering.edges), tiering.number(F.col("score")))
    tiered_df = scored_df.withColumns(
        {**rankings.natural_tier_columns(tiering), "upper_break": upper_break}
    )
    return tiered_df.select(
        "area", "score", "tier_jenks", "upper_break", "tier_boundary_flag"
    )


def approx_natural_breaks(
    spark: SparkSession, data_dir: str, *, slack: float = 0.005
) -> DataFrame:
    """Summarise approximate natural-breaks tiers, with squared error guaranteed within ``1 + slack`` times optimal."""
    scored_df = load_area_scores(spark, data_dir)
    score_col = F.col("score")
    tiering = fit_tiering(scored_df, method=NaturalBreaks(slack=slack))
    grouped_by_tier = scored_df.dropna().groupBy(
        tiering.number(score_col).alias("tier_no")
    )
    tier_stats = grouped_by_tier.agg(
        F.expr("min(score) AS min_score"),
        F.expr("max(score) AS max_score"),
        F.expr("count(*) AS n_areas"),
        F.expr("count(*) * var_pop(score) AS squared_error"),
    ).collect()
    n_scored = sum(row.n_areas for row in tier_stats)
    rows = [
        row.asDict() | {"tier": tiering.labels[row.tier_no - 1], "n_scored": n_scored}
        for row in sorted(tier_stats)
    ]
    schema = """
        tier_no int, tier string, n_scored bigint, min_score double, max_score double, n_areas bigint,
        squared_error double"""
    return create_local_df(spark, rows, schema)


def tier_method_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four tiering methods by their breaks and their total and borderline area counts per tier."""
    scored_df = load_area_scores(spark, data_dir)
    score_col = F.col("score")
    tierings = rankings.fit_standard_tierings(scored_df)
    tier_cols = {
        method: F.struct(
            tiering.number(score_col).alias("tier_no"),
            tiering.is_borderline(score_col).alias("is_borderline"),
        )
        for method, tiering in tierings.items()
    }
    grouped_by_tier = unpivot_columns(
        scored_df.dropna(), [], tier_cols, "method", "cut"
    ).groupBy("method", "cut.tier_no")
    tier_counts = {
        row[:2]: row[2:]
        for row in grouped_by_tier.agg(
            F.count("*"), F.count_if("cut.is_borderline")
        ).collect()
    }
    rows = [
        (method, tier_no, *tier, *tier_counts.get((method, tier_no), (0, 0)))
        for method, tiering in tierings.items()
        for tier_no, tier in enumerate(
            zip(tiering.labels, [None, *tiering.breaks], [*tiering.breaks, None]), 1
        )
    ]
    schema = """
        tier_method string, tier_no int, tier string, lower_break double, upper_break double, n_areas bigint,
        n_borderline bigint"""
    return create_local_df(spark, rows, schema)


def ranking_explorer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tiers: Sequence[str] = ("High", "Critical"),
    pattern: str = "north|south|^port",
) -> DataFrame:
    """Filter the ranking by ``tiers`` and the case-insensitive name regex ``pattern``, and publish ``selection``."""
    ranking = rankings.build_priority_ranking(read_wide_table(spark, data_dir))
    filtered_df = ranking.where(
        F.col("tier_jenks").isin(list(tiers)) & F.col("area").rlike(f"(?iu){pattern}")
    )
    columns = [
        "score_rank",
        "area",
        "score_percentile",
        "score",
        "tier_jenks",
        "data_completeness",
        OUTCOME_COLUMN,
    ]
    selection = materialize(filtered_df.select(columns))
    Workspace(spark, out_dir).publish(
        "selection", rankings.sort_by_rank(selection), "csv"
    )
    return selection


def rankings_by_office(
    spark: SparkSession, data_dir: str, *, spec: IndexSpec = PRIMARY_INDEX
) -> DataFrame:
    """Fit the index, ranking and natural-breaks tiers separately for each office in a single run."""
    area_offices = (
        read_table(spark, data_dir, "area_hierarchy")
        .select("area", "office_id")
        .dropna()
    )
    joined_df = read_wide_table(spark, data_dir).join(area_offices, "area")
    scored_df = materialize(
        score_within_groups(joined_df, spec, ["office_id"]).select(
            "area", "office_id", "score"
        )
    )
    ranked_df, edges = run_concurrently(
        spark,
        lambda: with_group_ranks(scored_df, "score", ["office_id"]),
        lambda: fit_group_edges(scored_df, "score", ["office_id"]),
    )
    tier_col = tier_by_edges(F.col("score"), F.col("edges")).alias("tier_jenks")
    return join_dimension(ranked_df, edges, ["office_id"]).select(
        *scored_df.columns, "score_rank", "score_percentile", tier_col
    )


def rankings_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: IndexSpec = PRIMARY_INDEX,
    first_year: int = 2010,
    last_year: int = 2030,
) -> DataFrame:
    """Rank areas within each year of the current files and compute the year-over-year rank change."""
    raw = RawData(spark, data_dir)
    lines = raw.current_lines.where(F.col("ref_year").between(first_year, last_year))
    panel = materialize(
        build_validated_panel(
            lines, raw.dictionary, spec.columns, F.lit(0), ["ref_year"]
        )
    )
    scored_df = score_within_groups(panel, spec, ["ref_year"]).withColumn(
        "n_dimensions", dimension_count(spec)
    )
    scored_df = materialize(
        scored_df.select("area", "ref_year", "score", "n_dimensions").dropna(
            subset="score"
        )
    )
    prev_year_rank = F.max("score_rank").over(
        Window.partitionBy("area").orderBy("ref_year").rangeBetween(-1, -1)
    )
    ranked_df = with_ranks(
        scored_df, ["score"], {"ref_year": range(first_year, last_year + 1)}
    )
    return ranked_df.select(
        *scored_df.columns,
        "score_rank",
        (F.col("score_rank") - prev_year_rank).alias("rank_change"),
    )


def publish_rankings(
    workspace: Workspace,
    wide_path: str,
    spec: IndexSpec,
    benchmark: IndexSpec = BENCHMARK_INDEX,
    tag: str = "",
) -> DataFrame:
    """Rank a stored wide table and publish ``rankings`` as CSV in rank order, described in ``reports/rankings``."""
    ranking = rankings.rank_areas(
        read_wide_files(workspace.spark, wide_path), spec, benchmark
    )

    def publish_report() -> None:
        tier_counts = (
            ranking.table.groupBy("tier_jenks")
            .agg(F.count("*"), F.count_if("tier_boundary_flag"))
            .collect()
        )
        record = {
            "areas_per_tier": {
                tier or "Unscored": n_areas for tier, n_areas, _ in tier_counts
            },
            "n_flagged": sum(n_flagged for _, _, n_flagged in tier_counts),
            "breaks": {
                method: tiering.breaks for method, tiering in ranking.tierings.items()
            },
            "columns": ranking.table.schema.toDDL(),
            "wide_table": wide_path,
            "benchmark": build_benchmark_record(ranking.fit, benchmark),
        }
        workspace.publish_record(RANKINGS_REPORT, record, tag)

    sorted_df = rankings.sort_by_rank(ranking.table)
    run_concurrently(
        workspace.spark,
        publish_report,
        lambda: workspace.publish(RANKINGS_TABLE, sorted_df, "csv", tag),
    )
    return ranking.table


def read_published_ranking(workspace: Workspace) -> RankingRelease:
    """Read the workspace's latest published ranking without rescoring, whichever job or index produced it."""
    report = workspace.read_record(RANKINGS_REPORT)
    table = workspace.read(RANKINGS_TABLE, report["columns"], "csv")
    return RankingRelease(
        table,
        read_wide_files(workspace.spark, report["wide_table"]),
        report["benchmark"],
    )


def build_benchmark_record(fit: IndexFit, benchmark: IndexSpec) -> dict[str, Any]:
    """Return the explained variance and loadings of the benchmark's lead dimension (empty for a single indicator)."""
    if not benchmark.lead.is_composite:
        return {"variance_explained": None, "loadings": {}}
    component = fit.component(benchmark.lead)
    return {
        "variance_explained": component.variance_explained,
        "loadings": dict(zip(benchmark.lead.columns, component.loadings)),
    }
