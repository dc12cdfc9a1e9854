"""Jobs that scale the indicators of the wide table and combine them into indices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needmap.errors import SpecificationError
from needmap.operators.frames import nested_literal, unpivot_columns
from needmap.operators.rankings import reach
from needmap.operators.ranks import with_ranks
from needmap.operators.scoring import (
    aligned,
    dimension_count,
    effective_weights,
    fit_components,
    fit_index,
)
from needmap.plans.inputs import load_scored_areas
from needmap.session import create_local_df
from needmap.sources.tables import read_wide_table
from needmap.specs import (
    BENCHMARK_INDEX,
    EQUAL_WEIGHT_INDEX,
    OUTCOME_COLUMN,
    PRIMARY_INDEX,
    IndexSpec,
)


def scale_indicators(
    spark: SparkSession, data_dir: str, *, spec: IndexSpec = EQUAL_WEIGHT_INDEX
) -> DataFrame:
    """Align each indicator in ``spec`` so that higher means worse, and min-max scale it to [0, 1]."""
    wide_df = read_wide_table(spark, data_dir)
    fit = fit_components(wide_df, spec)
    ranges = nested_literal(
        fit.to_record()["ranges"],
        "map<string, struct<low double, high double, n_present bigint>>",
    )
    aligned_df = unpivot_columns(
        wide_df,
        ["area"],
        {ind.column: aligned(ind) for ind in spec.indicators},
        "indicator",
        "aligned",
    )
    return aligned_df.withColumn("fit", ranges[F.col("indicator")]).selectExpr(
        *aligned_df.columns,
        "(aligned - fit.low) / (fit.high - fit.low) AS scaled",
        "fit.low AS fit_min",
        "fit.high AS fit_max",
        "fit.n_present",
        f"{fit.n_rows} - fit.n_present AS n_missing",
    )


def index_single(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Mapping[str, float] | None = None,
    indicator: str = PRIMARY_INDEX.lead.columns[0],
    include_education: bool = True,
) -> DataFrame:
    """Score every area with the primary index, reweighting over available dimensions and flagging missing ones."""
    candidates = {ind.column: ind for ind in BENCHMARK_INDEX.lead.indicators}
    if indicator not in candidates:
        raise SpecificationError(
            f"the socioeconomic indicator must be one of {', '.join(candidates)}"
        )
    socioeconomic_col, education_col = PRIMARY_INDEX.names
    spec = PRIMARY_INDEX.with_lead_indicators(candidates[indicator]).with_weights(
        weights or {}
    )
    if include_education:
        scored_df = load_scored_areas(spark, data_dir, spec)
    else:
        scored_df = load_scored_areas(
            spark, data_dir, spec.without_dimension(education_col)
        )
        scored_df = scored_df.withColumn(education_col, F.lit(None).cast("double"))
    socioeconomic_weight, education_weight = effective_weights(
        [F.col(socioeconomic_col), F.col(education_col)], spec.weights
    )
    return scored_df.select(
        "area",
        *spec.names,
        socioeconomic_weight.alias("socioeconomic_weight"),
        education_weight.alias("education_weight"),
        "score",
        "data_completeness",
        reach().alias("reach"),
        OUTCOME_COLUMN,
        "stunting_category",
    )


def pca_loadings(
    spark: SparkSession, data_dir: str, *, spec: IndexSpec = BENCHMARK_INDEX
) -> DataFrame:
    """Fit the first principal component of the correlated socioeconomic indicators and report its loadings."""
    fit = fit_components(
        read_wide_table(spark, data_dir),
        IndexSpec((spec.lead,), spec.min_variance_explained),
    )
    component = fit.component(spec.lead)
    rows = [
        (
            *indicator_stats,
            component.variance_explained,
            component.n_fit,
            fit.n_rows - component.n_fit,
        )
        for indicator_stats in zip(
            spec.lead.columns, component.loadings, component.means
        )
    ]
    schema = """
        indicator string, loading double, fit_mean double, variance_explained double, n_fit bigint, n_excluded bigint"""
    return create_local_df(spark, rows, schema)


def index_pca(
    spark: SparkSession, data_dir: str, *, spec: IndexSpec = BENCHMARK_INDEX
) -> DataFrame:
    """Score every area with the benchmark index, whose first dimension is a principal component."""
    wide_df = read_wide_table(spark, data_dir)
    fit = fit_index(wide_df, spec)
    scored_df = fit.apply(
        wide_df.withColumn("component", fit.projection(spec.lead)), spec
    )
    return scored_df.select(
        "area", "component", *spec.names, "score", "data_completeness"
    )


def index_equal_weights(
    spark: SparkSession, data_dir: str, *, spec: IndexSpec = EQUAL_WEIGHT_INDEX
) -> DataFrame:
    """Score and rank every area using ``spec``, which defaults to the equal-weight baseline index."""
    scored_df = load_scored_areas(spark, data_dir, spec).withColumn(
        "n_dimensions", dimension_count(spec)
    )
    return with_ranks(scored_df, ["score"]).select(
        "area", "n_dimensions", "score", "score_rank", "data_completeness"
    )
