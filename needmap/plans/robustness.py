"""Jobs that measure the ranking's sensitivity to its weights, indicators, method and assumptions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needmap.operators import stability
from needmap.operators.frames import unpivot_columns
from needmap.operators.merging import latest_year_first, build_validated_panel
from needmap.operators.ranks import with_ranks
from needmap.operators.scoring import (
    fit_components,
    fit_index,
    is_complete,
    score_within_groups,
)
from needmap.operators.statistics import outcome_correlations
from needmap.operators.tiers import JENKS, Tiering, fit_tiering, fit_tierings
from needmap.plans.inputs import RawData
from needmap.session import run_concurrently, create_local_df, materialize
from needmap.sources.tables import read_table
from needmap.sources.workspace import Workspace
from needmap.specs import (
    BENCHMARK_INDEX,
    FOUR_TIERS,
    LOADING_COLUMNS,
    OUTCOME_COLUMN,
    PRIMARY_INDEX,
    WEIGHT_SHIFTS,
    IndexSpec,
)

BASE_SCENARIO = "+0%"


def build_weight_scenarios(
    shifts: Sequence[float], spec: IndexSpec = PRIMARY_INDEX
) -> dict[str, IndexSpec]:
    """Return an index spec for each weight shift, keyed by a label such as ``+10%``."""
    return {
        f"{100 * shift + 0.0:+g}%": spec.with_weight_shift(shift) for shift in shifts
    }


def rank_stability(
    spark: SparkSession, data_dir: str, *, top_ns: Sequence[int] = (5, 10)
) -> DataFrame:
    """Measure rank agreement between the primary index and the PCA benchmark."""
    scores = _score_variants(
        spark, data_dir, {"primary": PRIMARY_INDEX, "pca": BENCHMARK_INDEX}
    )
    pairs = stability.build_ranked_pairs(scores, "primary", ["pca"], "method")
    grouped_by_top_n = pairs.withColumn(
        "top_n", F.explode(F.lit(list(top_ns)))
    ).groupBy("top_n")
    return _join_variant_metrics(
        create_local_df(spark, zip(top_ns), "top_n int"),
        grouped_by_top_n.agg(*stability.rank_agreement_metrics(F.col("top_n"))),
    )


def weight_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    shifts: Sequence[float] = WEIGHT_SHIFTS,
    spec: IndexSpec = PRIMARY_INDEX,
    top_n: int = 4,
) -> DataFrame:
    """Add each of ``shifts`` to the first dimension's weight, rescore, and measure rank stability."""
    scenarios = build_weight_scenarios(shifts, spec)
    scores = _score_variants(spark, data_dir, {BASE_SCENARIO: spec, **scenarios})
    all_weights_positive = all(
        weight > 0
        for scenario in (spec, *scenarios.values())
        for weight in scenario.weights
    )
    pairs = stability.build_ranked_pairs(
        scores,
        BASE_SCENARIO,
        list(scenarios),
        "scenario",
        same_rows=all_weights_positive,
    )
    lead_weights = [
        (name, scenario.lead.weight / sum(scenario.weights))
        for name, scenario in scenarios.items()
    ]
    variants = create_local_df(
        spark, lead_weights, "scenario string, socioeconomic_weight double"
    )
    return _join_variant_metrics(
        variants,
        pairs.groupBy("scenario").agg(*stability.rank_agreement_metrics(top_n)),
    )


def leave_one_indicator_out(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: IndexSpec = BENCHMARK_INDEX,
    top_n: int = 4,
) -> DataFrame:
    """Measure each indicator's influence on the benchmark index by dropping it and refitting."""
    wide_df = read_table(spark, data_dir, "area_indicators")
    reduced_specs = {column: spec.without_indicator(column) for column in spec.columns}
    fit = fit_index(wide_df, spec, *reduced_specs.values())

    def get_variance_explained(column: str, index_spec: IndexSpec) -> float | None:
        """Return the explained variance ratio, under ``index_spec``, of the composite dimension for ``column``."""
        dimension_names = {dim.name for dim in spec.dimensions if column in dim.columns}
        composite_dims = [
            dim
            for dim in index_spec.dimensions
            if dim.name in dimension_names and dim.is_composite
        ]
        return (
            fit.component(composite_dims[0]).variance_explained
            if composite_dims
            else None
        )

    label_col = "dropped_indicator"
    pairs = stability.build_ranked_pairs(
        fit.with_scores(wide_df, {"whole": spec, **reduced_specs}),
        "whole",
        list(reduced_specs),
        label_col,
    )
    metrics_df = pairs.groupBy(label_col).agg(*stability.rank_agreement_metrics(top_n))
    variance_rows = [
        (
            column,
            get_variance_explained(column, spec),
            get_variance_explained(column, index_spec),
        )
        for column, index_spec in reduced_specs.items()
    ]
    variants = create_local_df(
        spark,
        variance_rows,
        f"{label_col} string, explained_with double, explained_without double",
    )
    return _join_variant_metrics(variants, metrics_df).select(
        *metrics_df.columns, "explained_with", "explained_without"
    )


def method_comparison(
    spark: SparkSession, data_dir: str, *, top_n: int = 5
) -> DataFrame:
    """Compare the PCA index with each single-indicator index by outcome correlation and rank agreement."""
    wide_df = read_table(spark, data_dir, "area_indicators")
    label_col = "index_method"
    single_indicator_specs = {
        indicator.column: PRIMARY_INDEX.with_lead_indicators(indicator)
        for indicator in BENCHMARK_INDEX.lead.indicators
    }
    methods = {"pca": BENCHMARK_INDEX, **single_indicator_specs}
    completeness_cols = {
        f"{name}_is_full": is_complete(spec) for name, spec in methods.items()
    }
    scores = fit_index(wide_df, *methods.values()).with_scores(
        wide_df.withColumns(completeness_cols), methods
    )
    scores = materialize(
        scores.select("area", OUTCOME_COLUMN, *methods, *completeness_cols)
    )
    result_cols = {
        name: F.expr(f"struct({name} AS score, {name}_is_full AS is_full)")
        for name in methods
    }
    unpivoted_df = unpivot_columns(
        scores, ["area", OUTCOME_COLUMN], result_cols, label_col, "result"
    ).select("area", OUTCOME_COLUMN, label_col, "result.*")

    def compute_rank_agreement() -> DataFrame:
        pairs = stability.build_ranked_pairs(scores, "pca", list(methods), label_col)
        metrics_df = pairs.groupBy(label_col).agg(
            *stability.rank_agreement_metrics(top_n)
        )
        return metrics_df.select(
            label_col,
            "n_compared",
            "rank_spearman",
            "top_overlap",
            "max_shift",
            "max_shift_area",
        )

    correlations_df, agreement_df = run_concurrently(
        spark,
        lambda: outcome_correlations(
            unpivoted_df, OUTCOME_COLUMN, {label_col: methods}
        ),
        compute_rank_agreement,
    )
    return _join_variant_metrics(
        create_local_df(spark, zip(methods), f"{label_col} string"),
        correlations_df.drop("n_full"),
        agreement_df,
    )


def shortlist_overlap(
    spark: SparkSession, data_dir: str, *, parts: int = 10
) -> DataFrame:
    """Measure shortlist overlap (top decile by default) under alternative weights and the benchmark method."""
    variants = {
        **build_weight_scenarios([shift for shift in WEIGHT_SHIFTS if shift]),
        "pca": BENCHMARK_INDEX,
    }
    scores = _score_variants(
        spark, data_dir, {BASE_SCENARIO: PRIMARY_INDEX, **variants}
    )
    pairs = stability.build_ranked_pairs(
        scores, BASE_SCENARIO, list(variants), "variant"
    )
    metrics_df = pairs.groupBy("variant").agg(
        *stability.shortlist_agreement_metrics(parts)
    )
    return _join_variant_metrics(
        create_local_df(spark, zip(variants), "variant string"), metrics_df
    )


def pca_jackknife(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure each area's influence on the principal component and publish a summary to ``reports/pca_jackknife``."""
    wide_df = read_table(spark, data_dir, "area_indicators")
    dimension = BENCHMARK_INDEX.lead
    fit = fit_components(wide_df, IndexSpec((dimension,), min_variance_explained=None))
    refits = stability.jackknife(wide_df, fit, dimension)
    summary = stability.summarize_jackknife(refits).collect()[0].asDict()
    loadings = (
        dict(zip(dimension.columns, fit.component(dimension).loadings))
        if summary["n_refits"]
        else None
    )
    Workspace(spark, out_dir).publish_record(
        "reports/pca_jackknife", {**summary, "full_fit_loadings": loadings}
    )
    loading_cols = (
        F.col("loadings")[i].alias(name) for i, name in enumerate(LOADING_COLUMNS)
    )
    return refits.select(
        "area", *loading_cols, "variance_explained", "loading_shift", "most_influential"
    )


def tier_stability_refit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shifts: Sequence[float] = WEIGHT_SHIFTS,
) -> DataFrame:
    """Count the areas that change tier in each weight scenario, refitting natural breaks per scenario."""
    scenarios = build_weight_scenarios([0.0, *shifts])
    scores = materialize(_score_variants(spark, data_dir, scenarios))
    tierings = fit_tierings(scores, {name: (name, JENKS) for name in scenarios})
    breaks = [(name, *tiering.breaks) for name, tiering in tierings.items()]
    variants = create_local_df(
        spark, breaks, "scenario string, break_1 double, break_2 double, break_3 double"
    )
    tier_changes = _report_tier_changes(
        Workspace(spark, out_dir), "reports/tier_changes_refit", scores, tierings
    )
    return _join_variant_metrics(variants, tier_changes.drop("n_up", "n_down"))


def tier_stability_fixed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shifts: Sequence[float] = WEIGHT_SHIFTS,
) -> DataFrame:
    """Count the areas that change tier in each weight scenario, holding the baseline breaks fixed."""
    scenarios = build_weight_scenarios([0.0, *shifts])
    scores = materialize(_score_variants(spark, data_dir, scenarios))
    tierings = dict.fromkeys(scenarios, fit_tiering(scores, BASE_SCENARIO))
    return _report_tier_changes(
        Workspace(spark, out_dir), "reports/tier_changes_fixed", scores, tierings
    )


def benchmark_tier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the natural-breaks tiers of the primary index against those of the benchmark."""
    methods = {"primary": PRIMARY_INDEX, "pca": BENCHMARK_INDEX}
    scores = _score_variants(spark, data_dir, methods)
    tierings = fit_tierings(scores, {name: (name, JENKS) for name in methods})
    tiers = scores.select(
        *(tiering.label(F.col(name)).alias(name) for name, tiering in tierings.items())
    )
    pair_counts = {
        (a, b): n for a, b, n in tiers.groupBy(*methods).count().collect() if a and b
    }
    total = sum(pair_counts.values())
    crosstab = [
        (a, b, pair_counts.get((a, b), 0)) for a in FOUR_TIERS for b in FOUR_TIERS
    ]
    rows = [(a, b, n, n / total if total else None) for a, b, n in crosstab]
    return create_local_df(
        spark,
        rows,
        "tier_primary string, tier_pca string, n_areas bigint, area_share double",
    )


def missing_policy_sensitivity(
    spark: SparkSession, data_dir: str, *, spec: IndexSpec = PRIMARY_INDEX
) -> DataFrame:
    """Compare two policies for areas with a missing dimension: reweighting, or exclusion before fitting."""
    wide_df = read_table(spark, data_dir, "area_indicators").withColumn(
        "is_complete", is_complete(spec)
    )
    all_areas_fit, complete_case_fit = run_concurrently(
        spark,
        lambda: fit_index(wide_df, spec),
        lambda: fit_index(wide_df.where("is_complete"), spec),
    )
    scores = complete_case_fit.with_scores(
        all_areas_fit.with_scores(wide_df, {"score": spec}), {"excluding": spec}
    )
    scores = scores.selectExpr(
        "area", "is_complete", "score", "if(is_complete, excluding, NULL) AS excluding"
    )
    return with_ranks(scores, ["score", "excluding"]).selectExpr(
        "area",
        "if(is_complete, 'complete', 'insufficient data') AS coverage",
        "score",
        "score_rank AS rank_reweighted",
        "excluding AS score_excluding",
        "excluding_rank AS rank_excluding",
        "excluding_rank - score_rank AS rank_shift",
    )


def vintage_sensitivity(
    spark: SparkSession, data_dir: str, *, spec: IndexSpec = PRIMARY_INDEX
) -> DataFrame:
    """Compute each area's rank shift when every indicator uses its earliest available year instead of its latest."""
    raw = RawData(spark, data_dir)
    vintages = ["latest", "earliest"]
    lines = raw.current_lines.withColumn("vintage", F.explode(F.lit(vintages)))
    sort_key = F.when(F.col("vintage") == "latest", latest_year_first()).otherwise(
        -latest_year_first()
    )
    panel = materialize(
        build_validated_panel(
            lines, raw.dictionary, spec.columns, sort_key, ["vintage"]
        )
    )
    pivot_cols = (
        F.max(F.when(F.col("vintage") == name, F.col("score"))).alias(name)
        for name in vintages
    )
    scores = (
        score_within_groups(panel, spec, ["vintage"])
        .groupBy("area")
        .agg(*pivot_cols)
        .dropna()
    )
    return with_ranks(materialize(scores), vintages).selectExpr(
        "area",
        "latest AS score_latest",
        "earliest AS score_earliest",
        "latest_rank AS rank_latest",
        "earliest_rank AS rank_earliest",
        "earliest_rank - latest_rank AS rank_shift",
    )


def _score_variants(
    spark: SparkSession, data_dir: str, specs: Mapping[str, IndexSpec]
) -> DataFrame:
    """Return ``area`` and one score column per entry in ``specs``."""
    wide_df = read_table(spark, data_dir, "area_indicators")
    return (
        fit_index(wide_df, *specs.values())
        .with_scores(wide_df, specs)
        .select("area", *(f"`{name}`" for name in specs))
    )


def _join_variant_metrics(variants: DataFrame, *metrics_dfs: DataFrame) -> DataFrame:
    """Left join ``metrics_dfs`` onto ``variants`` using its first column as the key, filling null counts with 0."""
    join_key = variants.columns[0]
    for metrics_df in metrics_dfs:
        count_cols = [
            name
            for name in metrics_df.columns
            if name.startswith("n_") or name in ("top_n", "top_overlap")
        ]
        variants = variants.join(metrics_df, join_key, "left").fillna(0, count_cols)
    return variants


def _report_tier_changes(
    workspace: Workspace,
    report_name: str,
    scores: DataFrame,
    tierings: Mapping[str, Tiering],
) -> DataFrame:
    """Count tier changes per scenario and publish the changed areas, with old and new tiers, as ``report_name``."""
    pairs = stability.build_tier_pairs(scores, BASE_SCENARIO, tierings, "scenario")
    tier_cols = (
        F.get(F.lit(list(FOUR_TIERS)), F.col(name) - 1).alias(f"tier_{name}")
        for name in ("before", "after")
    )
    workspace.publish(
        report_name,
        pairs.where("before != after").select("scenario", "area", *tier_cols),
        "csv",
    )
    return pairs.groupBy("scenario").agg(*stability.tier_change_metrics())
